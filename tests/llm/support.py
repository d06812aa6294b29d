"""Synthetic test documents covering clean data and edge cases."""

import random

from pyspark.sql.functions import create_map, lit

from tests.support.awkward import frame

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality BIGINT, toxic BIGINT"
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# Two synthetic languages, each defined by its stopwords and the syllables used to generate other words.
LANGUAGES = {
    "north": ("the of and with".split(), "th sk ow ing er wh ght ck".split()),
    "south": ("la de que una".split(), "ña lo ci ón za mi bu ré".split()),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    address begin blob candidates capture chosen copies count digest draw evidence failed_bits findings fingerprint host
    i item kept key lang_pred level lines mask n_hit n_rows n_words name node original part payload plan position rank
    rules Score shard shingle size start stratum target tie token Verdict words
""".split()


def generate_text(seed: object, n_words: int, language: str = "north") -> str:
    rng, (stopwords, syllables) = random.Random(str(seed)), LANGUAGES[language]

    def generate_word() -> str:
        return (
            rng.choice(stopwords)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )

    return " ".join(generate_word() + "." * (i % 12 == 11) for i in range(n_words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, a duplicate row and a duplicate ID."""
    return [
        (900, None, "north", "a"),
        (901, "", None, "a"),
        (902, " \t\r\n\x0b\x0c ", "north", None),
        (903, "12 + 34 = 46 \x00 \N{NO-BREAK SPACE} 🌶", "south", "b"),
        (904, generate_text("long", 60_000), "north", "a"),
        (905, "th" * 100_000, None, "b"),
        (None, generate_text("no id", 40), "north", "b"),
        (None, None, None, None),
        *[(906, generate_text("repeated", 40, "south"), "south", "a")] * 2,
        (907, generate_text("one", 30), "north", "b"),
        (907, generate_text("other", 30), "north", "b"),
    ]


def documents(spark, rows: list[tuple]):
    """Create a documents DataFrame with an extra column for each conflicting name."""
    return with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows))


def with_conflicting_columns(df):
    return df.withColumns(
        {
            **dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")),
            "odd.name": create_map(lit(1), lit(2)),
        }
    )


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
