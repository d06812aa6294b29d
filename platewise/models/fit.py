"""Shared utilities for model fitting."""

import sys
from typing import NamedTuple

from pyspark.sql import DataFrame

from platewise.functions.columns import double
from platewise.scaling.joins import skew_safe_join

_FIXED_POINT_SCALE = 2**20


class FitResult(NamedTuple):
    """A model's output rows and a small table of evaluation metrics."""

    rows: DataFrame
    report: DataFrame


def with_venue_split(dishes: DataFrame, menus: DataFrame) -> DataFrame:
    """Add ``venue_split``: ``test`` for one in five venues, otherwise ``train``.

    Splitting by venue avoids leakage, because a venue's menu revisions repeat the same dishes.
    """
    dishes_with_venue = skew_safe_join(
        dishes, menus.selectExpr("menu_id", "venue_id"), ["menu_id"]
    )
    return dishes_with_venue.selectExpr(
        "* EXCEPT (venue_id)",
        "if(pmod(venue_id, 5) = 1, 'test', 'train') AS venue_split",
    )


def log_scale(expr: str) -> str:
    """Return SQL for ``ln(1 + expr)``, clamping negative and overflowed values to keep the result finite."""
    return f"log1p(least(greatest({expr}, 0D), {double(sys.float_info.max)}))"


def deterministic_sum(expr: str) -> str:
    """Return a fixed-point SQL sum of small values (six decimals) that, unlike a double sum, is order-independent."""
    return (
        f"(sum(bigint(rint(({expr}) * {_FIXED_POINT_SCALE}))) / {_FIXED_POINT_SCALE})"
    )


def steady(number: float) -> float:
    """Round a fitted parameter to seven significant digits, dropping noise that depends on summation order."""
    return float(f"{number:.7g}")
