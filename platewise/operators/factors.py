"""Carbon emission factors and lookup helpers."""

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.columns import double, literal
from platewise.scaling.joins import skew_safe_join

# Default emission factors in kg CO2e per kg, used when the caller provides none.
BUILTIN_FACTORS = {
    "Arborio Rice": 1.8,
    "Avocado": 2.2,
    "Beef Mince": 27.0,
    "Broccoli": 0.6,
    "Bun": 1.2,
    "Cheese": 13.5,
    "Chicken Breast": 6.9,
    "Chickpeas": 0.9,
    "Coconut Milk": 2.9,
    "Couscous": 1.7,
    "Cucumber": 0.4,
    "Lettuce": 0.8,
    "Mushrooms": 1.2,
    "Parmesan": 10.0,
    "Pasta": 1.1,
    "Quinoa": 1.5,
    "Soy Sauce": 3.2,
    "Tofu": 1.9,
    "Tomato": 1.4,
    "Tomato Sauce": 2.5,
    "Tortilla": 1.0,
    "White Fish": 5.5,
    "Yogurt": 2.1,
}
_BUILTIN_FACTOR_ENTRIES = [
    f"{literal(name)}, {double(factor)}" for name, factor in BUILTIN_FACTORS.items()
]


def carbon_factors(spark: SparkSession) -> DataFrame:
    """Return the built-in factors as a DataFrame with ``ingredient`` and ``co2e_per_kg`` columns."""
    values_sql = ", ".join(f"({entry})" for entry in _BUILTIN_FACTOR_ENTRIES)
    return spark.sql(f"VALUES {values_sql} AS factors (ingredient, co2e_per_kg)")


def with_carbon_factor(lines: DataFrame, factors: DataFrame | None = None) -> DataFrame:
    """Append ``has_factor``, ``co2e_per_kg`` and ``line_co2e_kg``. Unknown ingredients get a factor of 0.

    ``factors`` must have one row per ingredient and defaults to the built-in factors.
    """
    return lookup_factor(lines, "ingredient_key", "_factor", factors).selectExpr(
        "* EXCEPT (_factor)",
        "_factor IS NOT NULL AS has_factor",
        f"{factor_or_zero_sql('_factor')} AS co2e_per_kg",
        f"{line_co2e_sql('qty_g', 'co2e_per_kg')} AS line_co2e_kg",
    )


def lookup_factor(
    df: DataFrame, key_expr: str, output_col: str, factors: DataFrame | None = None
) -> DataFrame:
    """Append ``output_col``, the factor for the ingredient given by the SQL ``key_expr``, or null if it is unknown."""
    if factors is None:
        # Unlike a join, a map literal is pruned from the query plan when no footprint column is selected.
        return df.selectExpr(
            "*",
            f"try_element_at(map({', '.join(_BUILTIN_FACTOR_ENTRIES)}), {key_expr}) AS {output_col}",
        )
    return skew_safe_join(
        df,
        factors.selectExpr("ingredient", f"co2e_per_kg AS {output_col}"),
        {key_expr: "ingredient"},
    )


def factor_or_zero_sql(factor: str) -> str:
    """Return SQL that replaces a null or NaN factor with 0."""
    return f"nanvl(coalesce({factor}, 0D), 0D)"


def line_co2e_sql(qty_g: str, co2e_per_kg: str) -> str:
    """Return SQL for a recipe line's footprint in kilograms, or 0 if the quantity is null."""
    return f"(coalesce({qty_g} / 1000D * {co2e_per_kg}, 0D) + 0D)"
