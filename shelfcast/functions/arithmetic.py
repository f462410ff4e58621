"""SQL expressions for sums, means and ratios, with consistent null handling across the library."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

# Largest common denominator for which weights are scaled to integers.
_MAX_EXACT_DENOMINATOR = 2**32


def double(value: float) -> str:
    """Format a number as a SQL double literal; a plain `1.3` would be parsed as a decimal."""
    return f"{float(value)!r}D"


def total(value: str, condition: str | None = None) -> str:
    """Sum `value` over a group's rows matching `condition`; 0 if there are no non-null values."""
    filter_clause = "" if condition is None else f" FILTER (WHERE {condition})"
    return f"coalesce(sum({value}){filter_clause}, 0)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles; division by zero returns null rather than NaN or infinity."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"


def exact_mean(value: str) -> str:
    """Average a group's non-null decimals or integers; the result is independent of row order."""
    return safe_divide(f"sum({value})", f"count({value})")


def weighted_sum(values: Sequence[str], weights: Sequence[Fraction]) -> str:
    """Compute the weighted sum of `values` as a double; null if any value is null.

    Weights with a small common denominator are scaled to integers, with one final division, so
    rounding cannot push a weighted mean of integers outside the range of its inputs.
    """
    denominator = math.lcm(*(weight.denominator for weight in weights))
    if denominator > _MAX_EXACT_DENOMINATOR:
        denominator = 1
    terms = [
        f"{double(w * denominator)} * {v}" for v, w in zip(values, weights, strict=True)
    ]
    return f"(({' + '.join(terms)}) / {double(denominator)})"


def row_mean(values: Sequence[str]) -> str:
    """Compute the row-wise mean of the given columns; null if any is null."""
    return safe_divide(" + ".join(values), str(len(values)))


def row_median(values: Sequence[str]) -> str:
    """Compute the exact row-wise median of the given columns; null if any is null."""
    sorted_array = f"sort_array(array({', '.join(values)}))"
    mid_indices = sorted({(len(values) - 1) // 2, len(values) // 2})
    all_not_null = " AND ".join(f"{value} IS NOT NULL" for value in values)
    return f"if({all_not_null}, {row_mean([f'{sorted_array}[{i}]' for i in mid_indices])}, NULL)"


def case_when(
    selector: str, cases: Mapping[str | int, str], default: str = "NULL"
) -> str:
    """Build a CASE expression that maps values of `selector` to the expressions in `cases`."""
    branches = " ".join(f"WHEN {key!r} THEN {value}" for key, value in cases.items())
    return f"CASE {selector} {branches} ELSE {default} END" if cases else default
