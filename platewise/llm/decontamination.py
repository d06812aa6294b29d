"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only DataFrame operations.

Each benchmark item is split into sliding windows, and each window is a set of short word shingles. A document can
contain a window only if it contains all of its shingles, so under any ordering the prefix filter needs just one
shingle. Shingles are ordered by corpus frequency, so the rarest is used. A matching document position is a candidate
only if the window, aligned by the shingle's offset, fits within the document. Candidates are then verified against
the window's words, so hash collisions can cost time but never change the result.

The full corpus is never shuffled, regardless of benchmark size. Bounded-size Bloom filters drop nearly all
non-matching positions, and nearly all texts without a candidate, before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platewise.functions.columns import aliased_columns
from platewise.llm.bloom import BloomFilter, bloom_filter_join
from platewise.llm.expressions import (
    CONTENT_HASH,
    TEXT,
    ascii_lower,
    count_matches,
    let,
    matches,
    unique_column_name,
)
from platewise.scaling.checkpoints import Steps, stored_copy
from platewise.scaling.joins import broadcast_if_small, skew_safe_join

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
# Java regexes use a lookup table for individually listed characters, which is many times faster than range checks.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_WORDS = matches(TEXT, _WORD)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shingle: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add columns describing how each row's full ``text`` overlaps with ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item; a shorter item is a single window, and an item without words
    has none. The added columns are ``n_words``; ``occurrences``, the 0-based ``start`` and ``length`` in words of each
    matched window; ``n_hit``, the number of words they cover; ``item_ids``, sorted and distinct; and
    ``contaminated``. An item with a null id still matches but is not listed, and rows that share an id are one item.

    A null text has no words. Every row of ``docs`` is preserved, including duplicates, and an empty benchmark matches
    nothing. Other columns pass through unless an added column has the same name.
    """
    with Steps(docs.sparkSession) as steps:
        windows = steps.store(_build_benchmark_windows(benchmark, window))
        widths = [
            row[0]
            for row in windows.selectExpr(f"least(length, {shingle})")
            .distinct()
            .collect()
        ]
        doc_shingles = _explode_shingles(docs.select("text"), widths or [shingle])
        prefixes = steps.store(
            _select_rarest_shingles(windows, doc_shingles, shingle, steps)
        )
        candidates = steps.store(_find_candidate_spans(doc_shingles, prefixes, steps))
        verified_spans = steps.store(
            _verify_candidates(docs.select("text"), candidates, windows, steps)
        )
        hits = stored_copy(
            _compute_coverage(verified_spans).join(
                _collect_matched_items(verified_spans, windows), "address"
            )
        )

    hash_col = unique_column_name(docs, "address")
    hashed_docs = docs.withColumns(
        {hash_col: expr(CONTENT_HASH), "n_words": expr(count_matches(TEXT, _WORD))}
    )
    hashed_docs = hashed_docs.drop("occurrences", "n_hit", "item_ids", "contaminated")
    return (
        bloom_filter_join(
            hashed_docs, hits.withColumnRenamed("address", hash_col), hash_col, "left"
        )
        .drop(hash_col)
        .withColumns(
            {
                "occurrences": expr("coalesce(occurrences, array())"),
                "n_hit": expr("coalesce(n_hit, 0)"),
                "item_ids": expr("coalesce(item_ids, array())"),
                "contaminated": expr("n_hit IS NOT NULL"),
            }
        )
    )


def _passage_expr(start: str, length: str) -> str:
    """Build SQL that joins and lowercases a slice of ``words``, the normalized form used to compare windows."""
    return ascii_lower(f"concat_ws(' ', slice(words, {start} + 1, {length}))")


def _lowercase_word_hashes(words: str) -> str:
    """Build SQL that hashes each lowercased word. Unicode lowercasing is faster than A-Z and only adds candidates."""
    return f"transform({words}, word -> xxhash64(lower(word)))"


def _word_ngrams(width: int) -> str:
    """Build SQL for the ``width``-gram struct starting at each word hash in ``folded``, null-padded at the end."""
    return f"arrays_zip({', '.join(f'slice(folded, {offset + 1}, size(folded))' for offset in range(width))})"


def _shingle_hash(width: int) -> str:
    """Build SQL that hashes the first ``width`` words of the n-gram ``run``. Null padding does not affect the hash."""
    return f"xxhash64({', '.join(f'run.`{offset}`' for offset in range(width))})"


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Explode each benchmark item into its windows, with columns ``item_id``, ``passage`` and ``length``."""
    window_expr = f"named_struct('passage', {_passage_expr('i', str(window))}, 'length', least(size(words), {window}))"
    item_windows = let(
        f"transform(sequence(0, greatest(size(words) - {window}, 0)), i -> {window_expr})",
        words=_WORDS,
    )
    return (
        benchmark.select("item_id", "text")
        .selectExpr("item_id", f"inline({item_windows})")
        .where("length > 0")
    )


def _explode_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Explode each text into shingles of the given widths, each with its ``position`` and the text's ``n_words``."""
    hashed_texts = texts.selectExpr(f"{CONTENT_HASH} AS address", "text")
    word_hashes = hashed_texts.selectExpr(
        "address", f"explode(array({_lowercase_word_hashes(_WORDS)})) AS folded"
    )
    with_counts = word_hashes.selectExpr("*", "size(folded) AS n_words")
    ngrams = with_counts.selectExpr(
        "address",
        "n_words",
        f"posexplode_outer({_word_ngrams(max(widths))}) AS (position, run)",
    )
    return ngrams.selectExpr(
        "* EXCEPT (run)",
        f"explode(array({', '.join(map(_shingle_hash, widths))})) AS shingle",
    )


def _select_rarest_shingles(
    windows: DataFrame, doc_shingles: DataFrame, shingle: int, steps: Steps
) -> DataFrame:
    """Return the rarest ``shingle`` of each window, with its ``offset`` in the window and the window's ``length``.

    Windows whose rarest shingle does not occur in the corpus are dropped.
    """
    padded_ngrams = let(
        _word_ngrams(shingle), folded=_lowercase_word_hashes("split(passage, ' ')")
    )
    ngrams = f"slice({padded_ngrams}, 1, greatest(length - {shingle - 1}, 1))"
    window_shingles = windows.select("passage", "length").selectExpr(
        "*", f"posexplode({ngrams}) AS (offset, run)"
    )
    window_shingles = window_shingles.selectExpr(
        "* EXCEPT (run)", f"{_shingle_hash(shingle)} AS shingle"
    )
    bloom_filter = BloomFilter(
        steps.store(window_shingles.select("shingle").distinct()),
        "shingle",
        steps.store,
    )
    frequencies = (
        bloom_filter.possible(doc_shingles, "shingle")
        .groupBy("shingle")
        .agg(*aliased_columns(n_uses="count(*)"))
    )
    by_window = skew_safe_join(window_shingles, frequencies, ["shingle"]).groupBy(
        "passage", "length"
    )
    rarest = by_window.agg(
        *aliased_columns(
            rarest="min(struct(coalesce(n_uses, 0) AS n_uses, shingle, offset))"
        )
    )
    return (
        rarest.where("rarest.n_uses > 0")
        .selectExpr("rarest.shingle", "rarest.offset", "length")
        .distinct()
    )


def _find_candidate_spans(
    doc_shingles: DataFrame, prefixes: DataFrame, steps: Steps
) -> DataFrame:
    """Return the ``spans`` that may match a window in each distinct text. There are at most a few per word."""
    prefiltered = BloomFilter(prefixes, "shingle", steps.store).possible(
        doc_shingles, "shingle"
    )
    matched = prefiltered.join(broadcast_if_small(prefixes), "shingle").selectExpr(
        "*", "position - offset AS start"
    )
    in_bounds = matched.where("start >= 0 AND start + length <= n_words")
    return in_bounds.groupBy("address").agg(
        *aliased_columns(spans="collect_set(struct(start, length))")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, windows: DataFrame, steps: Steps
) -> DataFrame:
    """Return the candidate spans whose ``passage`` exactly matches a benchmark window."""
    hashed_texts = texts.selectExpr(f"{CONTENT_HASH} AS address", "text")
    candidate_texts = bloom_filter_join(
        hashed_texts, candidates, "address", "inner", steps.store
    )
    span_expr = (
        f"named_struct('span', s, 'passage', {_passage_expr('s.start', 's.length')})"
    )
    passages = candidate_texts.selectExpr(
        "address", f"inline({let(f'transform(spans, s -> {span_expr})', words=_WORDS)})"
    )
    return skew_safe_join(
        passages.distinct(), windows.select("passage").distinct(), ["passage"], "semi"
    )


def _collect_matched_items(verified_spans: DataFrame, windows: DataFrame) -> DataFrame:
    """Collect the ``item_ids`` of each matched text. Repeated passages are deduplicated first to limit join fan-out."""
    distinct_passages = verified_spans.select("address", "passage").distinct()
    items = skew_safe_join(
        distinct_passages,
        windows.select("passage", "item_id").distinct(),
        ["passage"],
        "inner",
    )
    return items.groupBy("address").agg(
        *aliased_columns(item_ids="sort_array(collect_set(item_id))")
    )


def _compute_coverage(verified_spans: DataFrame) -> DataFrame:
    """Compute ``occurrences`` and ``n_hit`` for each text with at least one match."""
    hits = verified_spans.groupBy("address").agg(
        *aliased_columns(occurrences="sort_array(collect_list(span))")
    )
    end_expr = "greatest(so_far.reach, s.start + s.length)"
    merge_expr = f"named_struct('reach', {end_expr}, 'total', so_far.total + {end_expr} - greatest(so_far.reach, s.start))"
    coverage_expr = f"aggregate(occurrences, named_struct('reach', 0, 'total', 0L), (so_far, s) -> {merge_expr}).total"
    return hits.selectExpr("address", "occurrences", f"{coverage_expr} AS n_hit")
