"""Tests that incremental loads match a full rebuild after interruptions and reruns."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from shelfcast import DEFAULT_CONFIG
from shelfcast.errors import InputError, StoreError
from shelfcast.operators.ledger import APPLIED_BATCHES
from shelfcast.operators.loads import WEEKLY_SALES, advance_history, read_history
from shelfcast.plans import history, incremental, incremental_sql
from shelfcast.plans.shop import ShopDataset
from shelfcast.sources.store import TableStore
from tests.odd_shop import HEADER
from tests.support import (
    ANCHOR_DATE,
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    sale_row,
    stop_at_publish,
    write_input_tables,
)

parametrize_incremental_jobs = pytest.mark.parametrize(
    ("job", "statement"),
    [
        (incremental.weekly_sales_upsert, incremental_sql.MERGED_WEEKLY_SALES),
        (incremental.advance_sales_window, incremental_sql.ADVANCED_SALES_WINDOW),
    ],
    ids=["weekly_sales_upsert", "advance_sales_window"],
)


@parametrize_incremental_jobs
def test_restarts_are_idempotent(spark, small_dir, tmp_path, job, statement):
    # Interrupt each job after it has applied only some of its batches.
    with stop_at_publish(4), pytest.raises(SimulatedCrash):
        job(spark, small_dir, tmp_path)
    assert 1 <= len(TableStore(spark, tmp_path).notes[APPLIED_BATCHES]) <= 2
    assert_matches_sql(job(spark, small_dir, tmp_path), statement, small_dir)
    assert_matches_sql(job(spark, small_dir, tmp_path), statement, small_dir)


def test_batch_rewrites_only_affected_weeks_and_accepts_new_rows(spark, tmp_path):
    def run_upsert(sales):
        data_dir = write_input_tables(tmp_path / "in", goods_sale=sales)
        merged_df = incremental.weekly_sales_upsert(spark, data_dir, tmp_path / "out")
        assert_matches_sql(merged_df, incremental_sql.MERGED_WEEKLY_SALES, data_dir)
        return set(TableStore(spark, tmp_path / "out").paths(WEEKLY_SALES))

    initial_sales = [
        sale_row("a", week, loaded=datetime(2018, 3, 1)) for week in (2, 20, 40)
    ]
    late_sales = [sale_row("a", 2, loaded=datetime(2018, 3, day)) for day in (5, 6, 20)]
    assert (
        len(run_upsert(initial_sales) & run_upsert(initial_sales + late_sales[:1])) == 2
    )
    run_upsert(initial_sales + late_sales)
    assert list(TableStore(spark, tmp_path / "out").notes[APPLIED_BATCHES]) == [
        "0",
        "1",
        "3",
    ]


def test_history_advances_repeatedly_and_by_multiple_weeks(spark, odd_dir, tmp_path):
    sales_df = ShopDataset(spark, odd_dir).raw_sales
    store = TableStore(spark, tmp_path)
    for anchor in (date(2018, 1, 5), date(2018, 1, 12), ANCHOR_DATE):
        advance_history(store, sales_df.filter(f"loaded_at < '{anchor}'"), anchor, 15)
    config = replace(DEFAULT_CONFIG, anchor=ANCHOR_DATE + timedelta(weeks=3))
    advance_history(store, sales_df, config.anchor, 15)
    rebuilt_df = history.sales_pivot(spark, odd_dir, config)
    assert_same_rows(read_history(store).drop("status").collect(), rebuilt_df.collect())

    for anchor in (ANCHOR_DATE, config.anchor + timedelta(days=3)):
        with pytest.raises(StoreError, match="not a whole number of weeks after"):
            advance_history(store, sales_df, anchor, 15)


@parametrize_incremental_jobs
def test_tied_late_and_corrected_rows_match_full_rebuild(
    spark, tmp_path, job, statement
):
    initial = [
        sale_row("a", 2, loaded=datetime(2018, 3, 2)),
        sale_row("a", 0),
        sale_row("b", 0),
    ]
    same_timestamp = [sale_row("a", 0, 7), sale_row("a", 2, 9), sale_row("c", 30)]
    for sales in (initial, initial + same_timestamp, initial + [sale_row("a", 0, 8)]):
        data_dir = write_input_tables(tmp_path / "in", goods_sale=sales)
        df = job(spark, data_dir, tmp_path / "out")
        expected_sql = statement
        if len(sales) == 4 and "status" in df.columns:
            # A week that was restated and then reverted is still marked as restated.
            df = df.drop("status")
            expected_sql = f"SELECT * EXCLUDE status FROM ({statement})"
        assert_matches_sql(df, expected_sql, data_dir)


@parametrize_incremental_jobs
def test_rejects_sales_without_loaded_at(spark, tmp_path, job, statement):
    (tmp_path / "goods_sale.csv").write_text(f"{HEADER}\n20180301,a,5,1,1\n")
    with pytest.raises(InputError, match="lacks the columns loaded_at"):
        job(spark, tmp_path)


def test_applied_batches_can_be_omitted_fully_but_not_partially(spark, tmp_path):
    def run_upsert(*load_days):
        sales = [sale_row("a", 2, loaded=datetime(2018, 3, day)) for day in load_days]
        data_dir = write_input_tables(tmp_path / "in", goods_sale=sales)
        return (
            incremental.weekly_sales_upsert(spark, data_dir, tmp_path / "out")
            .first()
            .units
        )

    assert (run_upsert(1), run_upsert(5), run_upsert(5, 6)) == (1, 2, 3)
    with pytest.raises(InputError, match="batch 1 lacks its rows loaded at 2018-03-05"):
        run_upsert(7)
