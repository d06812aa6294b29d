"""Per-document text statistics, computed with native Spark SQL expressions and no shuffle."""

from pyspark.sql import DataFrame

from platewise.functions.columns import literal
from platewise.llm.expressions import NOT_SPACE, TEXT, WORD, count_matches, let, matches

REPEAT_WINDOW = 8


def _count_repeated_words() -> str:
    """Build SQL that counts the words covered by a repeated n-gram. N-grams are compared by 64-bit hash."""

    def merge_ngram_hashes(hashes: str, width: int) -> str:
        return f"zip_with({hashes}, slice({hashes}, {width + 1}, size(words)), (x, y) -> xxhash64(x, y))"

    is_duplicate = (
        "get(by_hash, i - 1).digest = w.digest OR get(by_hash, i + 1).digest = w.digest"
    )
    gaps = f"zip_with(starts, slice(starts, 2, size(starts)), (x, y) -> least({REPEAT_WINDOW}, y - x))"
    covered_word_count = let(
        f"aggregate({gaps}, 0, (total, gap) -> total + gap)",
        by_hash="sort_array(transform(windows, (x, i) -> named_struct('digest', x, 'start', i)))",
        starts=f"sort_array(transform(filter(by_hash, (w, i) -> {is_duplicate}), w -> w.start))",
    )
    return let(
        f"if(size(array_distinct(windows)) = size(windows), 0, {covered_word_count})",
        twos=merge_ngram_hashes("words", 1),
        fours=merge_ngram_hashes("twos", 2),
        windows=f"slice({merge_ngram_hashes('fours', 4)}, 1, greatest(size(words) - {REPEAT_WINDOW - 1}, 0))",
    )


# SQL expressions over `words`, `lines` (non-blank only) and `marks` (the text minus lowercase letters and whitespace).
MEASUREMENTS = {
    "n_words": "size(words)",
    "n_distinct_words": "size(array_distinct(words))",
    "n_short_words": "size(filter(words, word -> length(word) <= 3))",
    "n_repeat_words": _count_repeated_words(),
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": count_matches("marks", "[#*$%&|<>]"),
    "n_capitals": count_matches("marks", r"\p{Lu}"),
    "n_digits": count_matches("marks", r"\p{Nd}"),
    "n_non_letters": count_matches("marks", r"[^\p{L}\p{M}]"),
    "n_exclamations": count_matches("marks", "!"),
    "n_commas": count_matches("marks", "[,，]"),
    "n_full_stops": count_matches("marks", r"[.?。]"),
    "n_lines": "size(lines)",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 2) IN ('- ', '* ', '• ')))",
    "n_ellipsis_lines": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
}


def with_measurements(docs: DataFrame) -> DataFrame:
    """Add the ``MEASUREMENTS`` of each row's full ``text`` as BIGINT columns, replacing columns with the same names.

    Words are split on ASCII whitespace and lines on line feeds. Characters are counted as code points. A line is a
    duplicate if it equals an earlier one. Every measurement is 0 for null, empty or blank text.
    """
    fields = ", ".join(
        f"'{name}', bigint({expr})" for name, expr in MEASUREMENTS.items()
    )
    measurements_struct = let(
        f"named_struct({fields})",
        words=matches(TEXT, WORD),
        lines=f"filter(split({TEXT}, '\\n'), line -> line RLIKE {literal(NOT_SPACE)})",
        marks=f"regexp_replace({TEXT}, {literal(r'[\p{Ll}\s]+')}, '')",
    )
    return docs.drop(*MEASUREMENTS).selectExpr(
        "*", f"inline(array({measurements_struct}))"
    )
