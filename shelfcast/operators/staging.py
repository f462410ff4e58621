"""Stage fact rows with their parsed date and week so that later runs can skip parsing."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from shelfcast.errors import StoreError
from shelfcast.functions.arithmetic import total
from shelfcast.operators.cleaning import parse_dates, week_bucket
from shelfcast.operators.columns import aggregate, with_exprs
from shelfcast.sources.store import TableStore

STAGED = "staged"
QUARANTINE = "quarantine"
RECENT = "recent"
STAGING_ROUTE_EXPR = f"if(data_date IS NULL, '{QUARANTINE}', '{STAGED}')"


def add_date_and_week(
    raw_facts: DataFrame, anchor: date, strict: bool = False
) -> DataFrame:
    """Parse dates and assign weeks; rows without a valid date keep their original in `raw_row`."""
    raw_columns = [
        "date_text AS data_date" if c == "data_date" else c for c in raw_facts.columns
    ]
    parsed = parse_dates(with_exprs(raw_facts, date_text="data_date"), strict=strict)
    raw_row_expr = f"if(data_date IS NULL, struct({', '.join(raw_columns)}), NULL)"
    return with_exprs(week_bucket(parsed, anchor), raw_row=raw_row_expr).drop(
        "date_text"
    )


def stage_table(
    store: TableStore,
    raw_facts: DataFrame,
    anchor: date,
    strict: bool = False,
    recent: str | None = None,
    **metadata: str,
) -> None:
    """Atomically replace the staged and quarantine tables in a single pass over `raw_facts`.

    With `strict`, a malformed date fails the job and leaves the store unchanged. Staged rows that
    match the `recent` predicate go to the `RECENT` partition, which can be read separately.
    """
    columns_by_table = {
        STAGED: [*raw_facts.columns, "own_week"],
        QUARANTINE: ["raw_row"],
    }
    route_expr = STAGING_ROUTE_EXPR
    if recent:
        columns_by_table[RECENT] = columns_by_table[STAGED]
        route_expr = (
            f"if(data_date IS NOT NULL AND ({recent}), '{RECENT}', {route_expr})"
        )
    with store.update(anchor=anchor.isoformat(), **metadata) as txn:
        txn.split(
            add_date_and_week(raw_facts, anchor, strict), route_expr, columns_by_table
        )
        if recent:
            txn.fold_in(STAGED, RECENT)


def is_staged(store: TableStore, anchor: date) -> bool:
    """Whether a store holds a complete staged table whose weeks count from `anchor`."""
    return store.notes.get("anchor") == anchor.isoformat() and store.is_complete(STAGED)


def read_staged(
    store: TableStore, anchor: date, partitions: Iterable[str] | None = None
) -> DataFrame:
    """Read the staged table, optionally restricted to `partitions`.

    Raises `StoreError` if the table is missing, incomplete or staged for a different anchor.
    """
    if not is_staged(store, anchor):
        raise StoreError(
            f"{store.root.path} has no complete staged table for the anchor {anchor}"
        )
    return store.read(STAGED, partitions)


def read_quarantine(store: TableStore) -> DataFrame:
    """Read the raw rows that were quarantined for a missing or invalid date."""
    return store.read(QUARANTINE).select("raw_row.*")


def summarize_staged_weeks(
    staged: DataFrame, fact_name: str, measure: str
) -> DataFrame:
    """Return the row count, date range and sum of `measure` for each week of a staged table."""
    return aggregate(
        with_exprs(staged, fact=repr(fact_name)),
        ["fact", "own_week"],
        row_count="count(*)",
        first_date="min(data_date)",
        last_date="max(data_date)",
        total=total(measure),
    )
