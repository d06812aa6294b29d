"""Classify HTML elements as content or boilerplate from their tag, role, classes and id."""

import re
from enum import IntEnum

from platewise.llm.html_blocks import HEADING_TAGS, PROSE, Element


class Cue(IntEnum):
    """A markup signal, ordered from the strongest evidence of content to the strongest evidence of boilerplate."""

    ARTICLE = 0
    MAIN = 1
    NAMED_CONTENT = 2
    NONE = 3
    # A boilerplate keyword among other words. Ambiguous: it matches ``share-this`` but also ``market-share``.
    HINT = 4
    # The site header, or the introduction to an article or section, depending on its position.
    HEADER = 5
    # An unambiguous boilerplate name, such as ``site-footer``, or a form. Either may still wrap a whole page.
    NAMED_FURNITURE = 6
    FURNITURE = 7


_CUE_BY_TAG = {"article": Cue.ARTICLE, "main": Cue.MAIN, "header": Cue.HEADER}
_CUE_BY_TAG |= dict.fromkeys("fieldset form".split(), Cue.NAMED_FURNITURE)
_CUE_BY_TAG |= dict.fromkeys(
    "aside dialog footer menu nav search".split(), Cue.FURNITURE
)
_CUE_BY_ROLE = {"main": Cue.MAIN, "form": Cue.NAMED_FURNITURE}
_CUE_BY_ROLE |= dict.fromkeys(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split(),
    Cue.FURNITURE,
)

# Keywords that sites use to name boilerplate, content, and the layout parts of either.
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset("""
    ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs consent cookie cookies
    copyright dialog foot footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice
    notices pager pagination popup promo promotion related search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget widgets
    """.split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_LAYOUT_WORDS = _CONTENT_WORDS | frozenset("""
    area articles bar block body bottom box buttons container form inner item left links list outer page panel posts
    reader right section site slot text thread top unit user wrap wrapper
    """.split())

# On sites with auto-generated class names, these attributes hold the meaningful names instead.
_NAMING_ATTRIBUTES = frozenset(["data-component", "data-module", "data-testid"])

_CAMEL_CASE = re.compile(r"(?<=[a-z])(?=[A-Z])")
_WORD = re.compile(r"[^\W\d_]+")


def classify_element(element: Element, heading: str) -> Cue:
    """Return the cue for an element. ``heading`` is the text of its leading heading, or empty if it has none.

    Classes and ids on headings and inside code are ignored, since anchor generators and syntax highlighters derive
    them from the text.
    """
    attributes = element.attributes
    if element.tag == "footer" and element.parent.block_tag in ("blockquote", "figure"):
        # In a quote or figure, a footer holds the attribution.
        return Cue.NONE
    if element.tag == "label" and element.block_tag not in PROSE:
        # Labels inside prose are exempt because they are checklist items.
        return Cue.HINT
    semantic_cue = _semantic_cue(element)
    is_custom = "-" in element.tag
    has_usable_names = (
        (attributes or is_custom)
        and element.block_tag not in HEADING_TAGS
        and not element.is_code
    )
    if not has_usable_names or semantic_cue not in (Cue.ARTICLE, Cue.NONE):
        return semantic_cue

    names = [
        name
        for key in ("class", "itemprop", "role")
        for name in attributes.get(key, "").split()
    ]
    cues = {
        _cue_from_names(_words(name))
        for name in ([*names, element.tag] if is_custom else names)
    }
    if element.block_tag not in PROSE and _has_boilerplate_attributes(attributes):
        cues.add(Cue.HINT)
    # Labels for screen readers and search engines count only if they unambiguously name boilerplate.
    if any(
        is_boilerplate_label(attributes[key].split("/")[-1])
        for key in ("aria-label", "itemtype")
        if key in attributes
    ):
        cues.add(Cue.NAMED_FURNITURE)
    id_words = _words(attributes.get("id", ""))
    # Ids are also often generated from headings, especially on sections. An id that matches its heading is ignored,
    # except on comment sections, the only boilerplate whose heading repeats its name.
    if id_words & _COMMENT_WORDS:
        cues.add(_cue_from_names(id_words))
    elif id_words and id_words != _words(heading):
        cues.add(
            min(_cue_from_names(id_words), Cue.HINT)
            if element.tag == "section"
            else _cue_from_names(id_words)
        )

    name_cue = max(cues - {Cue.NONE}, default=Cue.NONE)
    return (
        semantic_cue
        if semantic_cue == Cue.ARTICLE and name_cue <= Cue.HINT
        else name_cue
    )


def is_boilerplate_label(label: str) -> bool:
    """Return whether the text is only a boilerplate label, such as "Advertisement"."""
    return _cue_from_names(_words(label)) == Cue.NAMED_FURNITURE


def is_comments_heading(heading: str) -> bool:
    """Return whether the heading only introduces a comment section, such as "3 Reader Comments"."""
    words = _words(heading) - _LAYOUT_WORDS
    return bool(words) and words <= _COMMENT_WORDS


def _semantic_cue(element: Element) -> Cue:
    """Return the cue for the element's first recognised ARIA role, falling back to its HTML tag."""
    for role in element.attributes.get("role", "").lower().split():
        if role in _CUE_BY_ROLE:
            return _CUE_BY_ROLE[role]
    return _CUE_BY_TAG.get(element.tag, Cue.NONE)


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    """Return whether the element is ``aria-hidden`` or has data attributes marking it as an ad or other boilerplate."""
    return attributes.get("aria-hidden") == "true" or any(
        key.startswith("data-ad-")
        or key in _NAMING_ATTRIBUTES
        and _words(value) & _BOILERPLATE_WORDS
        for key, value in attributes.items()
    )


def _words(name: str) -> set[str]:
    return set(_WORD.findall(_CAMEL_CASE.sub(" ", name).lower()))


def _cue_from_names(words: set[str]) -> Cue:
    boilerplate_words = words & _BOILERPLATE_WORDS
    if not boilerplate_words:
        return Cue.NAMED_CONTENT if words & _CONTENT_WORDS else Cue.NONE
    if words - boilerplate_words - _LAYOUT_WORDS:
        return Cue.HINT
    return Cue.HEADER if boilerplate_words == {"header"} else Cue.NAMED_FURNITURE
