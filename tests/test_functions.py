"""Test the SQL expression helpers against their Python equivalents."""

import math
import random
import sys

import numpy as np

from platewise.functions.columns import literal
from platewise.functions.rounding import round_exact, round_scaled
from platewise.functions.text import WHITE_SPACE, normalize_text, strip_whitespace
from tests.support.awkward import frame
from tests.support.plain import fold


def test_rounding_matches_python_and_numpy_bit_for_bit(spark):
    rng = random.Random(0)
    ties = [thousandths / 1000 for thousandths in range(-20_000, 20_000, 5)]
    ties += [
        (rng.randrange(10**digits) + 0.5) / 100
        for digits in range(4, 19)
        for _ in range(200)
    ]
    values = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, tie, math.inf)
    ] + [5e-324, 1e300]

    rounded_df = frame(spark, "x DOUBLE", [(value,) for value in values]).selectExpr(
        "x",
        f"{round_exact('x')} AS cents",
        f"{round_exact('x', 1)} AS tenths",
        f"{round_scaled('x')} AS scaled",
    )
    x, cents, tenths, scaled = rounded_df.toArrow().to_pydict().values()
    assert cents == [round(value, 2) for value in x]
    assert tenths == [round(value, 1) for value in x]
    assert scaled == np.round(x, 2).tolist()


def test_whitespace_characters_match_python_isspace():
    assert list(WHITE_SPACE) == [
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    ]


def test_strip_whitespace_and_normalize_text_match_python(spark):
    padding = [
        *WHITE_SPACE,
        "\N{ZERO WIDTH SPACE}",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\N{MONGOLIAN VOWEL SEPARATOR}",
        "à",
        "—",
        "🌶",
        "",
    ]
    texts = [
        text
        for pad in padding
        for text in (pad, f"{pad}CRÈME{pad} {pad}Brûlée{pad}{pad}")
    ]
    cleaned = (
        frame(spark, "t STRING", [(text,) for text in texts])
        .selectExpr(strip_whitespace("t"), normalize_text("t"))
        .collect()
    )
    assert [tuple(row) for row in cleaned] == [
        (text.strip(), fold(text)) for text in texts
    ]


def test_string_literals_round_trip_through_sql_parser(spark):
    texts = ["it's", "back\\slash\\n", '"; --', "${spark.master}", "{}"]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
