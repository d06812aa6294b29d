"""Ingredient price trends over time, per venue and across the market.

All functions take the DataFrame returned by ``prices.get_venue_quotes``.
"""

from pyspark.sql import DataFrame

from platewise.functions.calendar import month_start
from platewise.functions.columns import aliased_columns
from platewise.scaling.checkpoints import checkpoint_if_needed
from platewise.scaling.distributions import compute_lower_median
from platewise.scaling.joins import skew_safe_join
from platewise.scaling.ordered import (
    OrderedGroups,
    lead,
    group_sum,
    last_non_null,
    build_ordered_groups,
    lag,
    row_number,
)
from platewise.schema import DISH_KEY

_SERIES_KEY = ["venue_id", "ingredient"]


def _build_quote_series(quotes: DataFrame) -> OrderedGroups:
    """Order quotes by time per venue and ingredient, adding the row number (``place``) and previous price."""
    return build_ordered_groups(
        quotes, _SERIES_KEY, ["uploaded_at", "price_list_id"]
    ).add(
        place=row_number(), price_before=lag("price_per_g"), n_in_series=group_sum("1L")
    )


def price_history(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per venue, ingredient and run of equal prices, valid until the next run."""
    runs = (
        _build_quote_series(quotes)
        .where("NOT price_per_g <=> price_before")
        .add(
            version=row_number(), valid_to=lead("uploaded_at"), next_place=lead("place")
        )
    )
    return runs.rows().selectExpr(
        *_SERIES_KEY,
        "version",
        "price_per_g",
        "price_list_id",
        "uploaded_at AS valid_from",
        "valid_to",
        "coalesce(next_place, n_in_series + 1) - place AS n_quotes",
    )


def price_creep(quotes: DataFrame) -> DataFrame:
    """Summarize price changes per venue and ingredient; ``creeping`` flags repeated increases with no decrease."""
    series = _build_quote_series(quotes).add(
        rising_since=last_non_null("if(price_per_g > price_before, NULL, place)")
    )
    series_stats = (
        series.where("n_in_series >= 2")
        .rows()
        .groupBy(*_SERIES_KEY)
        .agg(
            *aliased_columns(
                n_quotes="count(*)",
                first_price="min_by(price_per_g, place)",
                last_price="max_by(price_per_g, place)",
                n_rises="count_if(price_per_g > price_before)",
                n_falls="count_if(price_per_g < price_before)",
                longest_rise="max(place - rising_since)",
            )
        )
    )
    return series_stats.selectExpr(
        *_SERIES_KEY,
        "n_quotes",
        "first_price",
        "last_price",
        "(last_price - first_price) / first_price * 100D AS change_pct",
        "n_rises",
        "n_falls",
        "longest_rise",
        "n_rises >= 2 AND n_falls = 0 AS creeping",
    )


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quoted price (``newest_price``) for each venue and ingredient."""
    return quotes.groupBy(*_SERIES_KEY).agg(
        *aliased_columns(
            newest_price="max_by(price_per_g, struct(uploaded_at, price_list_id))"
        )
    )


def fill_prices_as_of_upload(
    costed_lines: DataFrame, menus: DataFrame, quotes: DataFrame
) -> DataFrame:
    """As-of join each unpriced recipe line to its venue's latest quote at the menu's upload time.

    Lines and quotes are unioned into one timeline per venue and ingredient, and the latest quote is
    forward-filled. No line is ever paired with more than one quote.
    """
    unpriced = costed_lines.where("unit_cost IS NULL").selectExpr(
        *DISH_KEY, "slot", "ingredient_key AS ingredient", "qty_g"
    )
    timestamped_lines = skew_safe_join(
        unpriced, menus.selectExpr("menu_id", "venue_id", "uploaded_at"), ["menu_id"]
    )

    # Lines have a null price_list_id, so they sort after quotes with the same timestamp.
    events = checkpoint_if_needed(timestamped_lines).unionByName(
        checkpoint_if_needed(quotes), allowMissingColumns=True
    )
    timeline = build_ordered_groups(
        events, _SERIES_KEY, ["uploaded_at", "price_list_id", *DISH_KEY]
    ).add(
        quote=last_non_null(
            "if(slot IS NULL, struct(price_list_id, price_per_g, uploaded_at), NULL)"
        )
    )

    filled = timeline.where("slot IS NOT NULL").rows()
    return filled.selectExpr(
        *DISH_KEY,
        "slot",
        "ingredient AS ingredient_key",
        "quote.price_list_id AS source_list_id",
        "quote.price_per_g",
        "bigint(datediff(date(uploaded_at), date(quote.uploaded_at))) AS age_days",
        "qty_g * quote.price_per_g + 0D AS added_cost",
    )


def compute_monthly_medians(quotes: DataFrame) -> DataFrame:
    """Compute ``median_price`` and ``n_quotes`` per ingredient and calendar month."""
    monthly = quotes.selectExpr(
        "ingredient", f"{month_start('uploaded_at')} AS month_start", "price_per_g"
    )
    medians = compute_lower_median(
        monthly, ["ingredient", "month_start"], "price_per_g"
    )
    return medians.toDF("ingredient", "month_start", "median_price", "n_quotes")


def monthly_price_index(quotes: DataFrame) -> DataFrame:
    """Index each ingredient's monthly median price to its first month (100) and add the month-over-month ratio."""
    quotes = checkpoint_if_needed(quotes)
    venue_counts = quotes.groupBy(
        "ingredient", *aliased_columns(month_start=month_start("uploaded_at"))
    ).agg(*aliased_columns(n_venues="count(DISTINCT venue_id)"))
    # Each ingredient has one row per month here, so the window partitions stay small.
    month_window = "OVER (PARTITION BY ingredient ORDER BY month_start)"
    return (
        compute_monthly_medians(quotes)
        .join(venue_counts, ["ingredient", "month_start"])
        .selectExpr(
            "ingredient",
            "month_start",
            "n_quotes",
            "n_venues",
            "median_price",
            f"100D * median_price / first(median_price) {month_window} AS index_value",
            f"""CASE WHEN lag(month_start) {month_window} = add_months(month_start, -1)
                THEN median_price / lag(median_price) {month_window} END AS month_ratio""",
        )
    )
