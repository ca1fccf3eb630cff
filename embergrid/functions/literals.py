"""Format Python values as Spark SQL literals."""

from collections.abc import Iterable
from datetime import date


def double(value: float) -> str:
    """Format a DOUBLE literal. A bare `0.01` would be DECIMAL and bin points on grid lines differently."""
    return f"({float(value)!r}D)"


def day(value: date) -> str:
    """Format a DATE literal."""
    return f"DATE '{value.isoformat()}'"


def array(items: Iterable[object]) -> str:
    """Format an array of integers or SQL expressions."""
    return f"array({', '.join(map(str, items))})"
