"""Helpers for deriving and reshaping columns.

A *series* is a group of indexed columns, such as `sales_0` to `sales_14` by week or
`sales_win_1` to `sales_win_8` by window length. Keeping a series in wide format means that it is
shuffled and joined once, not once per index.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_exprs(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_expr_once(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Like `with_exprs`, for an expensive expression that downstream filters depend on.

    Spark inlines a plain projection into every filter on it. Predicate pushdown stops at a
    generator, so wrapping the expression in one evaluates it only once per row.
    """
    return with_exprs(rows, **{name: f"explode(array({expression}))"})


def aggregate(rows: DataFrame, keys: Sequence[str], /, **expressions: str) -> DataFrame:
    """Group by `keys` and compute the named SQL aggregate expressions."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {c}") for c, sql in expressions.items())
    )


def series_columns_by_index(rows: DataFrame, prefix: str) -> dict[int, str]:
    """Map a series' indices to column names in ascending order; empty if the series is absent."""
    matches = (re.fullmatch(rf"{prefix}_(\d+)", column) for column in rows.columns)
    return dict(sorted((int(match[1]), match[0]) for match in matches if match))


def series_columns(rows: DataFrame, prefix: str) -> list[str]:
    """Return the column names of a series, sorted by index."""
    return list(series_columns_by_index(rows, prefix).values())


def unstack(
    rows: DataFrame,
    id_cols: Sequence[str],
    index_col: str,
    values: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Unpivot equal-length lists of expressions into rows, numbered from 1 in `index_col`."""
    row_exprs = zip(*values.values(), strict=True)
    stack_rows = [", ".join([str(i), *exprs]) for i, exprs in enumerate(row_exprs, 1)]
    names = ", ".join([index_col, *values])
    return rows.selectExpr(
        *id_cols, f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({names})"
    )
