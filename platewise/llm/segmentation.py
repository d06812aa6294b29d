"""Word segmentation of names written without spaces, using Viterbi decoding with a unigram model.

The model is a table of word counts that can hold a web-scale vocabulary, as it is never collected or pruned. The
substrings of each distinct name are joined to it, producing a small lattice of known words to decode.
"""

import math
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from platewise.functions.columns import aliased_columns
from platewise.llm.expressions import TEXT, let, matches
from platewise.scaling.joins import skew_safe_join

LETTERS = r"\p{L}+"
MAX_WORD_LENGTH = 24

# An out-of-vocabulary (OOV) word costs the same as a word seen once, plus this per letter (26-letter alphabet).
_LETTER_COST = math.log(26)


def word_counts(texts_df: DataFrame) -> DataFrame:
    """Build a unigram model with the count ``n`` of each ``word``, a lowercased letter sequence in the full ``text``."""
    words_df = texts_df.select("text").selectExpr(
        f"explode({matches(f'lower({TEXT})', LETTERS)}) AS word"
    )
    return words_df.groupBy("word").agg(*aliased_columns(n="count(*)"))


def segment_names(
    names_df: DataFrame, lexicon_df: DataFrame, max_word_length: int = MAX_WORD_LENGTH
) -> DataFrame:
    """Segment each distinct ``name`` into ``words`` that cover it fully, using a materialized ``word_counts`` table.

    A substring of any length can be an OOV word, and one longer than ``max_word_length`` always is. With an empty
    lexicon, names are therefore left unsplit. Empty names yield no words, and null names are dropped.
    """
    oov_cost = math.log(lexicon_df.selectExpr("coalesce(sum(n), 0) + 1").first()[0])

    @arrow_udf("ARRAY<STRING>")
    def segment(names: pa.Array, lattices: pa.Array) -> pa.Array:
        edge_lists = (
            [tuple(edge.values()) for edge in lattice or []]
            for lattice in lattices.to_pylist()
        )
        words = (
            viterbi_segment(name, edges, oov_cost)
            for name, edges in zip(names.to_pylist(), edge_lists)
        )
        return pa.array(words, pa.list_(pa.string()))

    # Key substrings by a hash of the name rather than the name itself, so data size stays linear in name length.
    keyed_df = (
        names_df.select("name")
        .where("name IS NOT NULL")
        .distinct()
        .selectExpr("name", "unhex(md5(name)) AS key")
    )
    windows_expr = f"transform(letters, (_, i) -> array_join(slice(letters, i + 1, {max_word_length}), ''))"
    windows_df = keyed_df.selectExpr(
        "key",
        f"posexplode({let(windows_expr, letters="split(name, '')")}) AS (start, ahead)",
    )
    substrings_df = windows_df.where("ahead <> ''").selectExpr(
        "*", "explode(sequence(1, length(ahead))) AS length"
    )
    known_words_df = skew_safe_join(
        substrings_df.selectExpr("key", "start", "left(ahead, length) AS word"),
        lexicon_df,
        ["word"],
        "inner",
    )
    edge_expr = (
        f"struct(start, start + length(word) AS stop, {oov_cost!r}D - ln(n) AS cost)"
    )
    lattices_df = known_words_df.groupBy("key").agg(
        *aliased_columns(lattice=f"sort_array(collect_list({edge_expr}))")
    )
    return keyed_df.join(lattices_df, "key", "left").select(
        "name", segment("name", "lattice").alias("words")
    )


def viterbi_segment(
    name: str, edges: Iterable[tuple[int, int, float]], oov_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation of ``name`` into known and OOV words.

    ``edges`` lists the known words as (start, stop, cost). Ties are broken in favor of the longest last word.
    """
    edges_by_stop = defaultdict(list)
    for start, stop, cost in edges:
        edges_by_stop[stop].append((start, cost))

    # Track (cost, start of last word) for each prefix, and for the best path whose last word is OOV.
    best, best_oov = [(0.0, 0)], (math.inf, 0)
    for stop in range(1, len(name) + 1):
        cost, start = min(best_oov, (best[-1][0] + oov_cost, stop - 1))
        best_oov = (cost + _LETTER_COST, start)
        best.append(
            min(
                [
                    best_oov,
                    *(
                        (best[start][0] + cost, start)
                        for start, cost in edges_by_stop[stop]
                    ),
                ]
            )
        )

    words, stop = [], len(name)
    while stop:
        start = best[stop][1]
        words.append(name[start:stop])
        stop = start
    return words[::-1]
