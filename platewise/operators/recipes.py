"""Conform and deduplicate dish rows, and explode their ingredient slots into recipe lines."""

from pyspark.sql import DataFrame

from platewise.functions.columns import quoted
from platewise.functions.slots import select_slot_column
from platewise.functions.text import strip_whitespace
from platewise.schema import (
    DISH_KEY,
    SLOT_FIELDS,
    STANDARD_SLOTS,
    dish_columns,
    slot_numbers,
)

REQUIRED_COLUMNS = [*DISH_KEY, "dish_name", "selling_price"]


def conform_dishes(dishes: DataFrame, slots: int = STANDARD_SLOTS) -> DataFrame:
    """Validate the required columns, add missing slot columns as null and replace NaN with null.

    Other columns pass through in their original positions.
    """
    input_types = dict(dishes.dtypes)
    missing = [name for name in REQUIRED_COLUMNS if name not in input_types]
    if missing:
        raise ValueError(f"The dish table lacks required columns: {', '.join(missing)}")

    expected_types = dish_columns(slots)
    columns = []
    for name, dtype in {**input_types, **expected_types}.items():
        expr = quoted(name) if name in input_types else "NULL"
        if name in expected_types:
            expr = f"CAST({expr} AS {dtype})"
        if dtype.upper() == "DOUBLE":
            expr = f"nanvl({expr}, NULL)"
        columns.append(f"{expr} AS {quoted(name)}")
    return dishes.selectExpr(*columns)


def deduplicate_dishes(dishes: DataFrame, slots: int = STANDARD_SLOTS) -> DataFrame:
    """Conform the dish rows and deduplicate them by dish key."""
    return conform_dishes(dishes, slots).dropDuplicates(DISH_KEY)


def deduplicate_recipes(dishes: DataFrame, slots: int = STANDARD_SLOTS) -> DataFrame:
    """Return distinct dish keys, prices and slots. Comparing whole rows lets Spark hash-aggregate instead of sort."""
    return (
        conform_dishes(dishes, slots)
        .selectExpr(*DISH_KEY, *dish_columns(slots))
        .drop("dish_name")
        .distinct()
    )


def preview(dishes: DataFrame, n: int = 5, slots: int = STANDARD_SLOTS) -> DataFrame:
    """Return the first ``n`` rows of each menu with their ``position``.

    Spark applies the limit within each task before the shuffle, so a large menu is never shuffled in full.
    """
    ranked = conform_dishes(dishes, slots).selectExpr(
        "*", "dense_rank() OVER (PARTITION BY menu_id ORDER BY row_no) AS position"
    )
    first_rows = ranked.where(f"position <= {n}").dropDuplicates(DISH_KEY)
    return first_rows.selectExpr(
        *DISH_KEY,
        "bigint(position) AS position",
        "* EXCEPT (menu_id, row_no, position)",
    )


def explode_slots(dishes: DataFrame, slots: int = STANDARD_SLOTS) -> DataFrame:
    """Explode conformed dish rows into one line per slot, including empty slots, and keep all dish columns."""
    slot_literals = ", ".join(f"{slot}L" for slot in slot_numbers(slots))
    lines = dishes.selectExpr("*", f"explode(array({slot_literals})) AS slot")
    return lines.selectExpr(
        "*",
        *(f"{select_slot_column(field, slots)} AS {field}" for field in SLOT_FIELDS),
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines with a non-null ingredient and quantity. Zero and negative quantities are kept."""
    return lines.where("ingredient IS NOT NULL AND qty_g IS NOT NULL")


def ingredient_keys(lines: DataFrame) -> DataFrame:
    """Add ``ingredient_key``, the trimmed ingredient name used as the join key for prices and emission factors."""
    return lines.selectExpr("*", f"{strip_whitespace('ingredient')} AS ingredient_key")


def recipe_lines(dishes: DataFrame, slots: int = STANDARD_SLOTS) -> DataFrame:
    """Return one line per valid ingredient of each deduplicated dish, with its ``ingredient_key``."""
    return ingredient_keys(
        valid_lines(explode_slots(deduplicate_recipes(dishes, slots), slots))
    )


def explode_raw_lines(dishes: DataFrame, slots: int = STANDARD_SLOTS) -> DataFrame:
    """Like ``recipe_lines``, but skip the deduplication shuffle, keeping duplicate rows and all dish columns."""
    return ingredient_keys(
        valid_lines(explode_slots(conform_dishes(dishes, slots), slots))
    )
