"""SQL expression helpers shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from platewise.functions.columns import literal

# Null text is treated as an empty string throughout.
TEXT = "coalesce(text, '')"
CONTENT_HASH = f"unhex(sha2({TEXT}, 256))"

NOT_SPACE = r"[^\x20\x09-\x0D]"
WORD = f"{NOT_SPACE}+"


def matches(text: str, pattern: str) -> str:
    """Build SQL that extracts all regex matches as an array."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def count_matches(text: str, pattern: str) -> str:
    """Build SQL that counts regex matches as a BIGINT."""
    return f"bigint(size({matches(text, pattern)}))"


def ascii_lower(text: str) -> str:
    """Build SQL that lowercases A-Z and leaves all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let-bindings that are each evaluated once. A binding may reference earlier ones.

    An intermediate column is not enough: the optimizer inlines a column's expression into the filters that use it,
    so an array indexed inside a lambda would be recomputed for each of its elements.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def uniform(*values: str) -> str:
    """Build SQL for a deterministic pseudorandom number in the open interval (0, 1), hashed from ``values``."""
    return (
        f"((shiftrightunsigned(xxhash64({', '.join(values)}), 12) + 0.5D) / {1 << 52}D)"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
