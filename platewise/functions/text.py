"""Text normalization for user-entered names."""

from platewise.functions.columns import literal

# The 29 characters that Python's str.strip removes. Spark's trim only removes the ASCII space by default.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches runs of WHITE_SPACE characters. In Java, this character class is three times as fast as an explicit list.
_WHITE_SPACE_RUN = r"[\p{IsWhite_Space}\x1c-\x1f]+"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace, preserving case and Unicode normalization form.

    As a fast path, names that start and end with visible ASCII skip the trim. Most do, and the check is much cheaper.
    """
    has_ascii_ends = f"ascii({text}) BETWEEN 33 AND 126 AND substr(binary({text}), -1) BETWEEN X'21' AND X'7E'"
    return f"if({has_ascii_ends}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def normalize_text(text: str) -> str:
    """Trim, collapse whitespace and lowercase the text; null if the result is empty."""
    return f"nullif(lower(trim(regexp_replace({text}, {literal(_WHITE_SPACE_RUN)}, ' '))), '')"
