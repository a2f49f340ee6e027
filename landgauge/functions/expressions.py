"""SQL literals and common helpers for building expressions."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping


def double(value: float) -> str:
    """Format a double literal. Without the ``D`` suffix, Spark parses a number with a decimal point as DECIMAL."""
    if abs(value) > sys.float_info.max:
        return "double('inf')" if value > 0 else "double('-inf')"
    return f"({float(value)!r}D)"


def literal(value: str | int | float) -> str:
    """Format a string, integer or double as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return double(value) if isinstance(value, float) else str(value)


def is_in(value: str, allowed_values: Iterable[str | int | float]) -> str:
    """Build a null-safe ``IN`` predicate that evaluates to false for a null value."""
    literals = ", ".join(map(literal, allowed_values))
    return f"({value} IS NOT NULL AND {value} IN ({literals}))" if literals else "false"


def lookup(key: str, mapping: Mapping) -> str:
    """Look up a key in a small constant mapping with a ``CASE`` expression. Unknown keys yield null."""
    branches = " ".join(
        f"WHEN {literal(name)} THEN {literal(value)}" for name, value in mapping.items()
    )
    return f"(CASE {key} {branches} END)"


def is_finite(value: str) -> str:
    """Check whether a value is finite. The upper bound also excludes NaN, which Spark sorts above infinity."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def clamp(value: str, low: str = "0D", high: str = "1D") -> str:
    """Clamp a value to ``[low, high]``. The value must not be null."""
    return f"least(greatest({value}, {low}), {high})"


def floor_div(dividend: str, divisor: int | str) -> str:
    """Divide integers, rounding down. Unlike ``div``, this does not truncate negative results towards zero."""
    if isinstance(divisor, int) and divisor.bit_count() == 1:
        return f"shiftright({dividend}, {divisor.bit_length() - 1})"
    return f"((({dividend}) - pmod({dividend}, {divisor})) div {divisor})"


def explode_range(count: str) -> str:
    """Generate one row per integer from 0 to ``count - 1``. Unlike ``sequence``, a count of 0 yields no rows."""
    return f"explode(CASE WHEN {count} = 1 THEN array(0L) WHEN {count} > 1 THEN sequence(0L, {count} - 1) END)"


def evaluate_once(value: str) -> str:
    """Wrap an expensive expression in a single-row generator to prevent repeated evaluation.

    During predicate pushdown, Catalyst inlines a regular column's expression into filters, even inside a
    lambda body, where it then runs once per element. It never inlines through a generator.
    """
    return f"explode(array({value}))"
