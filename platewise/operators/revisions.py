"""Compare menu revisions, which are successive uploads with the same venue and file name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from platewise.functions.columns import aliased_columns
from platewise.scaling.checkpoints import checkpoint
from platewise.scaling.joins import skew_safe_join
from platewise.scaling.ordered import lead, with_row_number, build_ordered_groups, lag
from platewise.schema import DISH_KEY

MENU_FILE_KEY = ["venue_id", "file_name"]

_COMPARED_COLUMNS = {
    "price": "selling_price",
    "cost": "total_cost",
    "co2e_kg": "co2e_kg",
}


def get_latest_menus(menus: DataFrame) -> DataFrame:
    """Return the latest upload of each menu by upload time, breaking ties by ``menu_id``."""
    other_columns = [
        name
        for name in menus.columns
        if name not in (*MENU_FILE_KEY, "uploaded_at", "menu_id")
    ]
    latest = f"max(struct({', '.join(['uploaded_at', 'menu_id', *other_columns])}))"
    return (
        menus.groupBy(*MENU_FILE_KEY)
        .agg(*aliased_columns(latest=latest))
        .selectExpr(*MENU_FILE_KEY, "latest.*")
    )


def menu_revision_diff(analysis: DataFrame, menus: DataFrame) -> DataFrame:
    """Return the dishes added, removed or changed in price, cost or emissions since the previous upload."""
    is_unchanged = " AND ".join(
        f"old_{name} <=> new_{name}" for name in _COMPARED_COLUMNS
    )
    return diff_consecutive_uploads(analysis, menus, _COMPARED_COLUMNS).where(
        f"change <> 'changed' OR NOT ({is_unchanged})"
    )


def diff_consecutive_uploads(
    analysis: DataFrame, menus: DataFrame, compared_columns: Mapping[str, str]
) -> DataFrame:
    """Compare each upload's named dishes with the previous upload's, with ``old_NAME`` and ``new_NAME`` for each name
    and column in ``compared_columns``. ``change`` is ``added``, ``removed``, or ``changed`` for any dish in both.

    Dishes are matched on name and occurrence number within that name, so row positions do not otherwise matter.
    """
    uploads = build_ordered_groups(
        menus.selectExpr(*MENU_FILE_KEY, "uploaded_at", "menu_id"),
        MENU_FILE_KEY,
        ["uploaded_at", "menu_id"],
    )
    adjacent_uploads = uploads.add(before=lag("menu_id"), after=lead("menu_id")).rows()
    adjacent_uploads = checkpoint(
        adjacent_uploads.where("coalesce(before, after) IS NOT NULL").selectExpr(
            "menu_id", "before", "after"
        )
    )

    columns = dict.fromkeys([*DISH_KEY, "dish_name", *compared_columns.values()])
    dishes = analysis.where("dish_name IS NOT NULL").select(*columns)
    dishes = with_row_number(
        skew_safe_join(dishes, adjacent_uploads, ["menu_id"], "inner"),
        ["menu_id", "dish_name"],
        ["row_no"],
        "occurrence",
    )

    # Emit each dish twice: as the new side of its own upload's diff and as the old side of the next upload's.
    sides = dishes.selectExpr(
        "dish_name",
        "occurrence",
        *compared_columns.values(),
        "stack(2, 'new', menu_id, before, 'old', after, menu_id) AS (side, menu_id, previous_menu_id)",
    ).where("menu_id IS NOT NULL AND previous_menu_id IS NOT NULL")
    value_aggs = {
        f"{side}_{name}": f"max({column}) FILTER (WHERE side = '{side}')"
        for name, column in compared_columns.items()
        for side in ("old", "new")
    }
    change = "CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(side = 'new') THEN 'added' ELSE 'removed' END"
    return sides.groupBy("menu_id", "dish_name", "occurrence", "previous_menu_id").agg(
        *aliased_columns(change=change, **value_aggs)
    )
