"""Classify each block's placement in the page layout, adding markup signals to the text-based ones.

No blocks are removed here, and every cue is checked against the text. A boilerplate name counts against an element
only if its text does not contradict it, and an article declared in the markup is accepted only if it contains the
title or a large enough share of the text.
"""

from collections import Counter
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from enum import Enum, auto
from itertools import accumulate
from typing import NamedTuple

from platewise.llm.html_blocks import HEADING_TAGS, PROSE, Block, Element, Page
from platewise.llm.page_cues import (
    Cue,
    is_comments_heading,
    classify_element,
    is_boilerplate_label,
)


class Placement(Enum):
    """A block's position relative to the page's main article."""

    # Inside boilerplate such as navigation, a footer, an ad or a comment.
    FURNITURE = auto()
    # Inside an element with little prose whose name suggests boilerplate.
    SUSPECT = auto()
    # Outside the article identified from the markup or the title.
    OUTSIDE = auto()
    # Not one of the main paragraphs, on a page with no identifiable article.
    BESIDE = auto()
    UNKNOWN = auto()
    # Inside the article, and marked up as prose or like most of the article's text.
    PARAGRAPH = auto()
    TITLE = auto()


class TextStats(NamedTuple):
    """Text-only statistics for a block.

    Attributes:
        length: Character count, or 0 if the block is mostly links or a copyright notice.
        is_long: Whether the block is long enough to be a paragraph.
        running: Number of characters that read as prose.
        weight: A score that increases with both length and quality.
    """

    length: int
    is_long: bool
    running: int
    weight: int


# The zone of a block, as declared by its ancestor elements.
_FURNITURE, _UNDECLARED, _MAIN, _ARTICLE = range(4)
# Maximum number of blocks for a date, byline or breadcrumbs next to a title. Menus have more.
_BYLINE_BLOCKS = 2
_EXPECTED_HEADER_TAGS = HEADING_TAGS | {"th"}
_CONTAINER_TAGS = {"article", "div", "main", "section"}


class _BlockContext(NamedTuple):
    zone: int = _UNDECLARED
    doubt: Cue = Cue.NONE


def classify_placements(
    page: Page, stats: Sequence[TextStats], min_prose_chars: int, article_share: float
) -> tuple[list[Placement], bool]:
    """Return the placement of each block, and whether the page has an identifiable article.

    ``min_prose_chars`` characters of prose override a boilerplate hint. A declared article without the title must
    contain ``article_share`` of the page's text.
    """
    blocks = page.blocks
    contexts = _compute_block_contexts(page, stats, min_prose_chars)
    placements = [
        _negative_placement(block, context) for block, context in zip(blocks, contexts)
    ]
    for idx in _find_comment_blocks(blocks):
        placements[idx] = Placement.FURNITURE
    zones = [
        _FURNITURE if placement else context.zone
        for placement, context in zip(placements, contexts)
    ]

    content_zone = _find_content_zone(blocks, stats, zones, article_share)
    text_blocks = {
        idx: block
        for idx, block in enumerate(blocks)
        if zones[idx] >= content_zone and stats[idx].length
    }
    article = _find_titled_article(text_blocks, stats, content_zone, article_share)
    if not article and content_zone == _ARTICLE:
        article = _find_dominant_article(
            page.elements, text_blocks, stats, article_share
        )
    if not article and content_zone == _UNDECLARED:
        return [
            a or b
            for a, b in zip(
                placements, _fallback_placements(blocks, text_blocks, stats)
            )
        ], False

    scope = article or page.elements[0]
    content_indices = [
        idx for idx in range(scope.start, scope.stop) if zones[idx] >= content_zone
    ]
    dominant_signature = _key_with_max_weight(
        (_markup_signature(blocks[idx]), stats[idx].weight) for idx in content_indices
    )
    for idx in content_indices:
        block = blocks[idx]
        if block.tag == "h1" and (idx in text_blocks or content_zone == _ARTICLE):
            placements[idx] = Placement.TITLE
        elif (
            block.tag not in _CONTAINER_TAGS
            or block.element.is_code
            or _markup_signature(block) == dominant_signature
        ):
            placements[idx] = Placement.PARAGRAPH
        elif is_boilerplate_label(block.text):
            placements[idx] = Placement.SUSPECT
        else:
            placements[idx] = (
                Placement.UNKNOWN if block.tag == "div" else Placement.PARAGRAPH
            )
    if (
        content_indices
        and Placement.TITLE not in placements
        and (title_idx := _find_leading_title(blocks, stats, zones, content_indices))
        is not None
    ):
        placements[title_idx] = Placement.TITLE
    # Suspect blocks before the title are outside the article, regardless of their text quality.
    for idx in range(
        placements.index(Placement.TITLE) if Placement.TITLE in placements else 0
    ):
        placements[idx] = (
            Placement.OUTSIDE
            if placements[idx] == Placement.SUSPECT
            else placements[idx]
        )
    return [placement or Placement.OUTSIDE for placement in placements], True


def _negative_placement(block: Block, context: _BlockContext) -> Placement | None:
    if context.zone == _FURNITURE:
        return Placement.FURNITURE
    if context.doubt == Cue.HEADER and (
        block.tag in _EXPECTED_HEADER_TAGS or block.is_sentence
    ):
        return None
    return None if context.doubt == Cue.NONE else Placement.SUSPECT


def _find_comment_blocks(blocks: Sequence[Block]) -> Iterator[int]:
    """Yield the indices of the blocks in comment sections.

    A comment section is a comments heading plus the following blocks in its container whose markup does not appear
    before it. This excludes a chapter about comments, which is marked up like the other chapters or contains code.
    """
    first_idx_by_path = {
        block.element.path: idx for idx, block in reversed(list(enumerate(blocks)))
    }
    stop = next(
        (idx for idx, block in enumerate(blocks) if block.tag not in HEADING_TAGS),
        len(blocks),
    )
    for start, heading in enumerate(blocks):
        if (
            start >= stop
            and heading.tag in HEADING_TAGS
            and heading.tag != "h1"
            and is_comments_heading(heading.text)
        ):
            following = range(start + 1, heading.element.box.stop)
            stop = next(
                (
                    idx
                    for idx in following
                    if first_idx_by_path[blocks[idx].element.path] < start
                ),
                following.stop,
            )
            if stop > start + 1 and not any(
                block.tag == "pre" for block in blocks[start:stop]
            ):
                yield from range(start, stop)


def _find_leading_title(
    blocks: Sequence[Block],
    stats: Sequence[TextStats],
    zones: Sequence[int],
    content_indices: Sequence[int],
) -> int | None:
    """Find the title index for an article with no ``h1``: its opening heading, or else an ``h1`` just before it."""
    first_idx = content_indices[0]
    if blocks[first_idx].tag in HEADING_TAGS:
        return (
            first_idx
            if len(content_indices) > 1 and stats[content_indices[1]].length
            else None
        )
    preceding = reversed(range(max(first_idx - _BYLINE_BLOCKS - 1, 0), first_idx))
    return next(
        (
            idx
            for idx in preceding
            if blocks[idx].tag == "h1"
            and zones[idx] != _FURNITURE
            and stats[idx].length
        ),
        None,
    )


def _compute_block_contexts(
    page: Page, stats: Sequence[TextStats], min_prose_chars: int
) -> list[_BlockContext]:
    """Combine the cues of each block's enclosing elements into a context for that block."""
    blocks, (root, *elements) = page
    headings = {
        idx: block.text for idx, block in enumerate(blocks) if block.tag in HEADING_TAGS
    }
    cues = {
        el: classify_element(el, headings.get(el.start, ""))
        for el in elements
        if el.start < el.stop
    }
    text_length = _make_element_sum(s.length for s in stats)
    prose_length = _make_element_sum(s.running for s in stats)
    title_idx = next((idx for idx in headings if blocks[idx].tag == "h1"), 0)

    def has_substantial_text(element: Element) -> bool:
        # Notices also read as prose, but they appear before the title.
        is_prose = prose_length(element) >= min_prose_chars and element.stop > title_idx
        return is_prose or 2 * text_length(element) > text_length(root)

    # Page builders wrap every paragraph in the same classes, so a hint overridden once is also ignored for short ones.
    hinted_containers = (
        el
        for el, cue in cues.items()
        if cue == Cue.HINT and el.box is el and "class" in el.attributes
    )
    exempt_paths = {
        container.path
        for container in hinted_containers
        if has_substantial_text(container)
    }

    def propagate_contexts(
        wrappers: Container[Element],
    ) -> dict[Element, _BlockContext]:
        contexts = {root: _BlockContext()}
        for element, cue in cues.items():
            zone, suspect_cue = contexts[element.parent]
            is_introduction = cue == Cue.HEADER and (
                zone >= _MAIN or element.parent.box.tag == "section"
            )
            if cue == Cue.HINT or is_introduction:
                is_exempt = (
                    has_substantial_text(element)
                    or element.box is element
                    and element.path in exempt_paths
                )
                suspect_cue = (
                    suspect_cue if is_exempt or suspect_cue == Cue.HINT else cue
                )
            elif element not in wrappers:
                zone = _nested_zone(zone, cue)
            contexts[element] = _BlockContext(zone, suspect_cue)
        return contexts

    contexts = propagate_contexts(())
    if wrappers := _find_content_wrappers(blocks, stats, cues, contexts):
        contexts = propagate_contexts(wrappers)
    return [contexts[block.element] for block in blocks]


def _nested_zone(zone: int, cue: Cue) -> int:
    if cue >= Cue.HEADER:
        return _FURNITURE
    if cue == Cue.MAIN or cue == Cue.NAMED_CONTENT and zone == _UNDECLARED:
        return max(zone, _MAIN)
    if cue == Cue.ARTICLE:
        # Per the HTML standard, a nested article is a comment on the outer one.
        return _FURNITURE if zone in (_FURNITURE, _ARTICLE) else _ARTICLE
    return zone


def _find_content_wrappers(
    blocks: Sequence[Block],
    stats: Sequence[TextStats],
    cues: dict[Element, Cue],
    contexts: dict[Element, _BlockContext],
) -> set[Element]:
    """Find elements that look like boilerplate but actually wrap the page's article and most of its text."""
    zones = [contexts[block.element].zone for block in blocks]
    non_boilerplate = [
        (block.tag, stat.length)
        for block, stat, zone in zip(blocks, stats, zones)
        if zone != _FURNITURE
    ]
    lacks_body_text = not any(
        length for tag, length in non_boilerplate if tag not in HEADING_TAGS
    )
    if _ARTICLE in zones:
        # With no body text to comment on, nested articles are sections of the outer article.
        nested_articles = (
            el
            for el, cue in cues.items()
            if cue == Cue.ARTICLE and contexts[el.parent].zone == _ARTICLE
        )
        return set(nested_articles) if lacks_body_text else set()
    if not lacks_body_text and any(tag == "h1" for tag, _ in non_boilerplate):
        return set()
    non_boilerplate_length = sum(length for _, length in non_boilerplate)
    text_length = _make_element_sum(
        0 if block.tag in HEADING_TAGS else stat.length
        for block, stat in zip(blocks, stats)
    )
    title_count = _make_element_sum(block.tag == "h1" for block in blocks)

    candidates = set()
    best_subtree_cues = {
        el: Cue.ARTICLE if el.tag == "article" else cue for el, cue in cues.items()
    }
    for element, cue in reversed(cues.items()):
        best_cue = best_subtree_cues[element]
        best_subtree_cues[element.parent] = min(
            best_subtree_cues.get(element.parent, best_cue), best_cue
        )
        content_signals = [
            title_count(element),
            best_cue
            <= (
                Cue.NAMED_CONTENT
                if lacks_body_text or element.tag == "form"
                else Cue.ARTICLE
            ),
        ]
        if text_length(element) > non_boilerplate_length and (
            any if cue == Cue.NAMED_FURNITURE else all
        )(content_signals):
            candidates.add(element)
    # Exclude the outermost article so that it still declares the article zone.
    articles = [
        element
        for element, cue in cues.items()
        if cue == Cue.ARTICLE and element in candidates
    ]
    return {element for element in candidates if cues[element] >= Cue.HEADER} | set(
        articles[1:]
    )


def _make_element_sum(values: Iterable[int]) -> Callable[[Element], int]:
    """Return a function that sums the per-block ``values`` within an element, using prefix sums."""
    prefix_sums = [0, *accumulate(values)]
    return lambda element: prefix_sums[element.stop] - prefix_sums[element.start]


def _find_content_zone(
    blocks: Sequence[Block],
    stats: Sequence[TextStats],
    zones: Sequence[int],
    article_share: float,
) -> int:
    """Return the narrowest declared zone that contains a title or more than ``article_share`` of the text."""
    text_entries = [
        (zone, block.tag, stat.length)
        for block, stat, zone in zip(blocks, stats, zones)
        if stat.length
    ]
    total_length = sum(length for zone, _, length in text_entries if zone != _FURNITURE)
    for candidate_zone in (_ARTICLE, _MAIN):
        zone_entries = [
            (tag, length)
            for zone, tag, length in text_entries
            if zone >= candidate_zone
        ]
        if (
            any(tag == "h1" for tag, _ in zone_entries)
            or sum(length for _, length in zone_entries) > article_share * total_length
        ):
            return candidate_zone
    return _UNDECLARED


def _find_titled_article(
    text_blocks: dict[int, Block],
    stats: Sequence[TextStats],
    zone: int,
    article_share: float,
) -> Element | None:
    """Find the element that separates the title and its paragraphs from the page's teasers, notices and comments."""
    title_indices = [idx for idx, block in text_blocks.items() if block.tag == "h1"]
    if len(title_indices) != 1:
        return None
    [title_idx] = title_indices
    ancestors = _iter_enclosing_containers(text_blocks[title_idx].element)
    if zone == _ARTICLE:
        article = next(
            (container for container in ancestors if container.tag == "article"), None
        )
        return article if article and article.stop > title_idx + 1 else None

    paragraph_idx = _find_first_paragraph(
        {idx: block for idx, block in text_blocks.items() if idx > title_idx},
        stats,
        article_share,
    )
    if (
        paragraph_idx is None
        or sum(idx not in text_blocks for idx in range(title_idx, paragraph_idx))
        > _BYLINE_BLOCKS
    ):
        return None
    article = next(
        container for container in ancestors if container.stop > paragraph_idx
    )
    later_containers = (
        block.element.box
        for idx, block in text_blocks.items()
        if idx >= article.stop and block.tag not in HEADING_TAGS
    )
    if (next_container := next(later_containers, None)) and _is_article_continuation(
        article, next_container, zone
    ):
        return None
    return (
        article
        if title_idx - article.start <= _BYLINE_BLOCKS
        and article.stop - article.start < len(stats)
        else None
    )


def _find_dominant_article(
    elements: Sequence[Element],
    text_blocks: dict[int, Block],
    stats: Sequence[TextStats],
    article_share: float,
) -> Element | None:
    """Return the longest of several articles if the others are teasers: much shorter, or with a lower-level heading."""
    lengths, headings, stop = {}, {}, 0
    for element in elements:
        if element.start >= stop and element.tag == "article":
            stop = element.stop
            indices = [idx for idx in range(element.start, stop) if idx in text_blocks]
            lengths[element] = sum(
                stats[idx].length
                for idx in indices
                if text_blocks[idx].tag not in HEADING_TAGS
            )
            headings[element] = min(
                (
                    text_blocks[idx].tag
                    for idx in indices
                    if text_blocks[idx].tag in HEADING_TAGS
                ),
                default="",
            )
    if sum(map(bool, lengths.values())) < 2:
        return None
    longest = max(lengths, key=lengths.get)
    other_candidates = (
        el
        for el in lengths
        if el is not longest and lengths[el] >= article_share * lengths[longest]
    )
    return (
        longest
        if all("" < headings[longest] < headings[el] for el in other_candidates)
        else None
    )


def _is_article_continuation(
    article: Element, next_container: Element, zone: int
) -> bool:
    """Return whether ``next_container`` holds another part of the same article."""
    classes = [
        container.attributes.get("class", "") for container in (article, next_container)
    ]
    has_same_markup = (
        article.tag == next_container.tag == "section" or classes[0] == classes[1] != ""
    )
    return _parent_container(next_container) is _parent_container(article) and (
        has_same_markup or zone > _UNDECLARED
    )


def _parent_container(container: Element) -> Element | None:
    return container.parent and container.parent.box


def _iter_enclosing_containers(element: Element) -> Iterator[Element]:
    container = element.box
    while container:
        yield container
        container = _parent_container(container)


def _find_first_paragraph(
    text_blocks: dict[int, Block], stats: Sequence[TextStats], article_share: float
) -> int | None:
    """Return the start index of the first group of sibling blocks with enough text.

    A single paragraph may just be the lead-in to a longer group, so it qualifies only if its group is the longest.
    """
    groups: dict[Element | None, list[int]] = {}
    for idx, block in text_blocks.items():
        container = block.element.box
        has_own_container = (
            block.tag not in PROSE and container.stop - container.start == 1
        )
        groups.setdefault(
            _parent_container(container) if has_own_container else container, []
        ).append(idx)
    lengths = [sum(stats[idx].length for idx in group) for group in groups.values()]
    max_length = max(lengths, default=0)
    for group, length in zip(groups.values(), lengths):
        if length >= max_length * (
            article_share if sum(stats[idx].is_long for idx in group) > 1 else 1
        ):
            return group[0]
    return None


def _fallback_placements(
    blocks: Sequence[Block], text_blocks: dict[int, Block], stats: Sequence[TextStats]
) -> Iterator[Placement]:
    """Yield placements for a page with no identifiable article.

    The main paragraphs are the blocks whose markup signature has the highest total weight, doubled for a signature
    shared with a title. If that signature is not prose, the markup is uninformative and only the block with the most
    prose is marked as a paragraph.
    """
    title_signatures = {
        _markup_signature(block) for block in text_blocks.values() if block.tag == "h1"
    }
    signature_weights = (
        (_markup_signature(block), stats[idx].weight)
        for idx, block in text_blocks.items()
    )
    dominant_signature = _key_with_max_weight(
        (signature, weight * (1 + (signature in title_signatures)))
        for signature, weight in signature_weights
    )
    longest_prose_idx = _key_with_max_weight(
        (idx, stats[idx].running) for idx in text_blocks if stats[idx].running
    )
    for idx, block in enumerate(blocks):
        if not dominant_signature or not dominant_signature[1]:
            yield Placement.PARAGRAPH if idx == longest_prose_idx else Placement.UNKNOWN
        elif _markup_signature(block) == dominant_signature:
            yield (
                Placement.TITLE
                if block.tag == "h1" and idx in text_blocks
                else Placement.PARAGRAPH
            )
        else:
            yield Placement.BESIDE


def _markup_signature(block: Block) -> tuple[int, bool]:
    return block.element.path, block.tag in PROSE


def _key_with_max_weight[Key](weights: Iterable[tuple[Key, int]]) -> Key | None:
    totals: Counter[Key] = Counter()
    for key, weight in weights:
        totals[key] += weight
    return max(totals, key=totals.get, default=None)
