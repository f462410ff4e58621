"""Streaming results match batch results regardless of arrival order, batching or restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.operators.staging import read_quarantine
from shelfcast.plans import streams, streams_sql
from shelfcast.sources.inputs import read_stream
from shelfcast.sources.schemas import SALES, TRAFFIC
from shelfcast.sources.store import TableStore
from shelfcast.streaming import sales as sales_jobs
from shelfcast.streaming.closed_weeks import LATE_SALES
from tests.odd_shop import make_edge_case_tables
from tests.support import (
    LOADED_AT,
    assert_matches_sql,
    assert_same_rows,
    sale_row,
    stop_at_publish,
    write_rows,
)

SQL_BY_JOB = {
    streams.stream_stage_sales: streams_sql.MAPPED_SALES,
    streams.stream_weekly_sales: streams_sql.PRICED_WEEKLY_SALES,
    streams.stream_closed_weeks: streams_sql.CLOSED_WEEKS,
    streams.stream_rule_forecast: streams_sql.SELLING_TARGET_FORECAST,
    streams.stream_target_traffic: streams_sql.GOODS_TRAFFIC_WINDOWS,
    streams.stream_launch_dates: streams_sql.GOODS_LAUNCH_DATES,
    streams.stream_sales_per_click: streams_sql.WEEKLY_UNITS_PER_CLICK,
}
FACT_TABLES = (SALES.name, TRAFFIC.name)


@pytest.fixture
def inbox(tmp_path):
    """Create an input directory with the edge-case static tables and empty fact directories."""
    for name, rows in make_edge_case_tables().items():
        if name in FACT_TABLES:
            (tmp_path / "in" / f"{name}.parquet").mkdir(parents=True)
        else:
            write_rows(tmp_path / "in" / f"{name}.parquet", name, rows)
    return tmp_path / "in"


def deliver(input_dir: Path, table: str, rows) -> None:
    table_dir = input_dir / f"{table}.parquet"
    write_rows(table_dir / f"{len(list(table_dir.iterdir()))}.parquet", table, rows)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_stream_matches_batch_with_out_of_order_input_and_restarts(
    spark, inbox, tmp_path, job
):
    tables = make_edge_case_tables()
    for name in FACT_TABLES:
        random.Random(3).shuffle(tables[name])

    for batch_index in range(3):
        for name in FACT_TABLES:
            deliver(inbox, name, tables[name][batch_index::3])
        if batch_index > 0:
            with stop_at_publish(1, after=batch_index == 1), pytest.raises(
                StreamingQueryException
            ):
                job(spark, inbox, tmp_path / "out")
        result_df = job(spark, inbox, tmp_path / "out")
    assert_matches_sql(result_df, SQL_BY_JOB[job], inbox)


@pytest.mark.parametrize(
    "job", [streams.stream_weekly_sales, streams.stream_closed_weeks]
)
def test_stream_starts_with_empty_source(spark, inbox, tmp_path, job):
    assert job(spark, inbox, tmp_path / "out").count() == 0
    deliver(inbox, SALES.name, [sale_row("s1", 0)])
    assert_matches_sql(job(spark, inbox, tmp_path / "out"), SQL_BY_JOB[job], inbox)


def test_running_query_ingests_new_files(spark, inbox, tmp_path):
    store = TableStore(spark, tmp_path / "out")
    job = sales_jobs.weekly_sales(
        read_stream(spark, inbox, SALES, maxFilesPerTrigger=1)
    )
    query = job.start(store, processingTime="100 milliseconds")
    try:
        for expected_units in (2, 4):
            write_rows(tmp_path / "draft", SALES.name, [sale_row("s", 0, units=2)])
            (inbox / f"{SALES.name}.parquet" / f"{expected_units}.parquet").hardlink_to(
                tmp_path / "draft"
            )
            query.processAllAvailable()
            assert job.read(store).first().units == expected_units
        assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_undated_rows_are_quarantined_unchanged(spark, inbox, tmp_path):
    undated_rows = [sale_row("s1", "n/a", paid="1,000"), sale_row(None, None)]
    for row in undated_rows:
        deliver(inbox, SALES.name, [row, sale_row("s1", 0)])
        staged_df = streams.stream_stage_sales(spark, inbox, tmp_path / "out")
    assert staged_df.count() == 2
    assert_same_rows(
        read_quarantine(TableStore(spark, tmp_path / "out")).collect(), undated_rows
    )


def test_weekly_total_is_finalized_after_grace_period(spark, inbox, tmp_path):
    def ingest_and_collect(week, units, load_day):
        deliver(
            inbox,
            SALES.name,
            [sale_row("s", week, units, loaded=LOADED_AT.replace(day=load_day))],
        )
        closed_weeks_df = streams.stream_closed_weeks(
            spark, inbox, tmp_path / "out", more_to_come=True
        )
        return closed_weeks_df.collect()

    assert ingest_and_collect(week=0, units=5, load_day=19) == []
    assert ingest_and_collect(week=-1, units=1, load_day=20) == [("s", 0, 5, 0, 0)]
    assert ingest_and_collect(week=0, units=2, load_day=21) == [("s", 0, 5, 2, 1)]
    late_sales_df = TableStore(spark, tmp_path / "out").read(LATE_SALES)
    assert late_sales_df.select("sku_id", "own_week", "goods_num").collect() == [
        ("s", 0, 2)
    ]
