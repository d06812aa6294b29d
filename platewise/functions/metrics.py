"""Per-dish metric expressions and the low-margin and high-CO2e warning rules."""

from dataclasses import dataclass

from platewise.functions.columns import double, literal
from platewise.functions.rounding import round_scaled

# Warning labels. The two trailing spaces in the first act as a separator when both are concatenated.
LOW_MARGIN_LABEL = "⚠️ Low margin  "
HIGH_CO2E_LABEL = "🌍 High CO₂"


def margin_at(cost: str) -> str:
    """Compute the margin at the given cost as a percentage of ``selling_price``; null if the price is zero or null."""
    return round_scaled(f"try_divide(selling_price - {cost}, selling_price) * 100D")


def profit_at(cost: str) -> str:
    """Compute the profit in euros: ``selling_price`` minus the given cost."""
    return round_scaled(f"selling_price - {cost}")


@dataclass(frozen=True)
class Limits:
    """Thresholds that flag a dish with a margin below ``min_margin`` percent or a footprint above ``max_co2e`` kg."""

    min_margin: float = 60
    max_co2e: float = 3

    def low(self, margin: str = "margin_pct", cost: str = "total_cost") -> str:
        """Build the low-margin predicate, which is never null. A free dish with a positive cost counts as low."""
        return f"coalesce({margin} < {double(self.min_margin)}, selling_price = 0 AND {cost} > 0, false)"

    def high(self, co2e: str = "co2e_kg") -> str:
        """Build the high-footprint predicate."""
        return f"({co2e} > {double(self.max_co2e)})"

    def flag(self) -> str:
        """Concatenate the warning labels that apply to a dish; an empty string if none apply."""
        low_label = literal(LOW_MARGIN_LABEL)
        high_label = literal(HIGH_CO2E_LABEL)
        return f"concat(if({self.low()}, {low_label}, ''), if({self.high()}, {high_label}, ''))"


DEFAULT_LIMITS = Limits()
