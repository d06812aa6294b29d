"""Calendar expressions for UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""


def week_start(timestamp: str) -> str:
    """Truncate the timestamp to the Monday of its week."""
    return f"trunc(date({timestamp}), 'week')"


def month_start(timestamp: str) -> str:
    """Truncate the timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'month')"


def format_month(timestamp: str) -> str:
    """Format the timestamp as ``yyyy-MM``, e.g. 2025-03."""
    return f"date_format(date({timestamp}), 'yyyy-MM')"
