"""Extract the main text of web pages with two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass grades each block by length, link density and stop word density, which is high in prose and low in
menus and ads. A lookup table maps that grade and the block's placement in the markup to a label. Short and ambiguous
blocks are left undecided, and the second pass labels them from their nearest decided neighbours.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from enum import IntEnum

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from platewise.llm.batches import iter_text_chunks
from platewise.llm.html_blocks import HEADING_TAGS, Block, parse_page
from platewise.llm.page_layout import Placement, TextStats, classify_placements

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it its not of on or
    she so that the their there they this to was we were which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im ist mit nach nicht
    sich sie sind und von war wie wird zu
    à au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas plus pour que qui se sont sur un une
    al como con del el las lo los más no para pero por si su sus una y
    """.split())


class Grade(IntEnum):
    """Classification of a block based only on its text."""

    LINKS = 0
    MANY_LINKS = 1
    COPYRIGHT = 2
    SHORT = 3
    FEW_STOP_WORDS = 4
    NEARLY_PROSE = 5
    PROSE = 6


# An undecided block resolves to GOOD if EITHER or BOTH of its nearest decided neighbours are GOOD, as its label says.
BAD = "bad"
GOOD = "good"
EITHER = "either"
BOTH = "both"

# First-pass labels for each placement, indexed by grade.
_LABELS_BY_PLACEMENT = {
    Placement.FURNITURE: (BAD, BAD, BAD, BAD, BAD, BAD, BAD),
    Placement.SUSPECT: (BAD, BAD, BAD, BAD, BAD, BAD, GOOD),
    Placement.OUTSIDE: (BAD, BAD, BAD, BAD, BAD, BAD, BOTH),
    Placement.BESIDE: (BAD, BAD, BAD, BOTH, BAD, BOTH, EITHER),
    Placement.UNKNOWN: (BAD, BAD, BAD, BOTH, BAD, EITHER, GOOD),
    Placement.PARAGRAPH: (BAD, EITHER, BOTH, EITHER, EITHER, GOOD, GOOD),
    Placement.TITLE: (GOOD, GOOD, GOOD, GOOD, GOOD, GOOD, GOOD),
}
_NON_ARTICLE_PLACEMENTS = (Placement.FURNITURE, Placement.SUSPECT, Placement.OUTSIDE)

_WORD = re.compile(r"\w+")
_COPYRIGHT = re.compile(
    r"^©|(?:copyright\W|\(c\)\W|©)\W*\d{4}\b|(?:copyright|\d{4}) ?©|(?:^copyright\b|©).*rights reserved",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification. Lengths are in characters.

    An article declared in the markup is accepted if it contains the title or ``article_share`` of the page's text.
    """

    short: int = 70
    long: int = 200
    max_link_density: float = 0.4
    max_article_link_density: float = 0.7
    some_stop_words: float = 0.1
    many_stop_words: float = 0.2
    article_share: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


def with_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the content blocks of each row's full ``html``, in page order, one per line.

    Character references are decoded and whitespace within a block is collapsed to single spaces. One line break counts
    as whitespace, and two in a row end the block. A null page, or one without content, yields an empty string. Rows are
    processed independently, without a shuffle, so duplicates are kept. An existing ``text`` column is replaced; other
    columns pass through.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(batches):
            yield pa.array(
                [main_text(html, rules) for html in chunk.to_pylist()], pa.string()
            )

    return pages.withColumn("text", extract(col("html").cast("string")))


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    grades = grade_blocks(page.blocks, rules)
    placements, has_article = classify_placements(
        page,
        list(map(_compute_text_stats, page.blocks, grades)),
        rules.long,
        rules.article_share,
    )
    labelled_blocks = zip(page.blocks, placements, first_pass(grades, placements))
    # Drop boilerplate first, so that an ad between two article paragraphs does not affect their labels.
    labelled_blocks = [
        item
        for item in labelled_blocks
        if not (has_article and item[1] in _NON_ARTICLE_PLACEMENTS and item[2] == BAD)
    ]
    return "\n".join(
        block.text
        for (block, *_), label in zip(labelled_blocks, second_pass(labelled_blocks))
        if label == GOOD
    )


def grade_blocks(blocks: Sequence[Block], rules: BlockRules) -> list[Grade]:
    """Grade each block.

    A page without stop words is assumed to be in an unsupported language and is graded by length and link density.
    """
    grades = [_grade_block(block, rules) for block in blocks]
    if max(grades, default=None) != Grade.FEW_STOP_WORDS:
        return grades
    return grade_blocks(blocks, replace(rules, some_stop_words=0, many_stop_words=0))


def first_pass(grades: Sequence[Grade], placements: Sequence[Placement]) -> list[str]:
    """Label each block from its grade and placement, ignoring its neighbours."""
    return [
        _LABELS_BY_PLACEMENT[placement][grade]
        for grade, placement in zip(grades, placements)
    ]


def second_pass(labelled_blocks: Sequence[tuple[Block, Placement, str]]) -> list[str]:
    """Resolve undecided labels from their neighbours. An ``EITHER`` paragraph with a missing neighbour is kept."""
    labels = [label for *_, label in labelled_blocks]
    neighbours = list(
        zip(_forward_fill_labels(labels), _forward_fill_labels(labels[::-1])[::-1])
    )
    next_label = None
    for idx, (block, placement, label) in reversed(list(enumerate(labelled_blocks))):
        is_last_line = (
            next_label is None and placement == Placement.PARAGRAPH and block.is_closing
        )
        if label in (EITHER, BOTH) and block.tag in HEADING_TAGS and not is_last_line:
            # A heading inherits the label of the block that follows it.
            label = next_label or BAD
        elif label == EITHER:
            is_edge_paragraph = (
                placement == Placement.PARAGRAPH and None in neighbours[idx]
            )
            label = GOOD if is_edge_paragraph or GOOD in neighbours[idx] else BAD
        elif label == BOTH:
            label = GOOD if neighbours[idx] == (GOOD, GOOD) else BAD
        labels[idx] = next_label = label
    return labels


def _grade_block(block: Block, rules: BlockRules) -> Grade:
    if block.link_density > rules.max_link_density:
        is_prose_like = (
            block.is_sentence or block.link_density <= rules.max_article_link_density
        )
        return Grade.MANY_LINKS if is_prose_like else Grade.LINKS
    if (
        len(block.text) < rules.long
        and not block.element.is_code
        and _COPYRIGHT.search(block.text)
    ):
        return Grade.COPYRIGHT
    if len(block.text) < rules.short:
        return Grade.SHORT
    words = _WORD.findall(block.text.lower())
    stop_word_density = sum(map(rules.stop_words.__contains__, words)) / max(
        len(words), 1
    )
    if stop_word_density < rules.some_stop_words:
        return Grade.FEW_STOP_WORDS
    return (
        Grade.PROSE
        if stop_word_density >= rules.many_stop_words and len(block.text) >= rules.long
        else Grade.NEARLY_PROSE
    )


def _compute_text_stats(block: Block, grade: Grade) -> TextStats:
    length = len(block.text) if grade >= Grade.SHORT else 0
    prose_length = length if grade >= Grade.NEARLY_PROSE else 0
    return TextStats(
        length,
        grade > Grade.SHORT,
        prose_length,
        weight=length * (grade - Grade.SHORT + 1),
    )


def _forward_fill_labels(labels: Sequence[str]) -> list[str | None]:
    """Return the nearest decided label before each block, or None if there is none."""
    filled = [None]
    for label in labels:
        filled.append(label if label in (BAD, GOOD) else filled[-1])
    return filled[:-1]
