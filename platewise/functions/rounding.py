"""Rounding and exact summation for monetary amounts and carbon footprints.

Totals and ratios use two different rounding methods that disagree near ties. Spark's ``round``
and ``bround`` match neither, because both operate on a double's shortest decimal representation.
Neither rounding function in this module returns negative zero.
"""


def round_exact(value: str, places: int = 2) -> str:
    """Round the exact binary value half to even, matching Python's ``round``.

    Scaling can only give the wrong result when the scaled double is exactly on a half. In that case,
    the sign of the multiplication's rounding error breaks the tie. Splitting the value into a float
    and a remainder makes both partial products exact, so the error can be recovered with plain arithmetic.
    """
    scale = f"{10**places}D"
    scaled = f"({value}) * {scale}"
    high_part = f"double(float({value}))"
    rounding_error = (
        f"({high_part} * {scale} - {scaled}) + (({value}) - {high_part}) * {scale}"
    )
    return f"""(CASE
        WHEN abs({scaled}) >= {2**53}D THEN {value}
        WHEN abs({scaled} - rint({scaled})) = 0.5D THEN rint({scaled} + signum({rounding_error}) * 0.5D) / {scale}
        ELSE rint({scaled}) / {scale}
    END + 0D)"""


def round_scaled(value: str, places: int = 2) -> str:
    """Scale, round half to even and scale back, matching NumPy and pandas."""
    return f"(rint(({value}) * {10**places}D) / {10**places}D + 0D)"


def to_hundredths(value: str) -> str:
    """Convert a two-decimal value to whole hundredths, so that sums are exact and order-independent.

    The result stays a double, which is exact up to 90 trillion euros, so that a single outlier cannot
    overflow a sum and fail the job for every other menu.
    """
    return f"rint(({value}) * 100D)"


def mean_of_hundredths(total: str, count: str) -> str:
    """Compute the mean in original units from a sum of hundredths; null when the count is 0."""
    return f"(try_divide({total}, {count}) / 100D)"


def exact_mean(value: str) -> str:
    """Build an aggregate for the mean of non-null two-decimal values that is independent of partitioning."""
    return mean_of_hundredths(f"sum({to_hundredths(value)})", f"count({value})")
