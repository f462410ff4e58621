"""Staging writes rows without buffering them in task memory, even with Spark's default settings."""

import re
from contextlib import ExitStack

import pytest
from pyspark import TaskContext

from shelfcast.operators import joins
from shelfcast.plans import rules, staging, streams
from shelfcast.plans.shop import ShopDataset
from shelfcast.session import raised_setting
from shelfcast.sources.store import MAX_FILE_WRITERS_KEY
from tests.support import (
    LOADED_AT,
    get_physical_plan,
    product_row,
    sale_row,
    settings,
    write_input_tables,
)

NUM_ROWS = 6000
SPILL_THRESHOLD_KEY = "spark.shuffle.spill.numElementsForceSpillThreshold"


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    early_loaded_at = LOADED_AT.replace(month=1)
    sales = [
        sale_row("a", None, loaded=early_loaded_at),
        *(sale_row("a", n % 20, loaded=early_loaded_at) for n in range(NUM_ROWS)),
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("busy"), "a", sku_map=[("a", "g")], goods_sale=sales
    )


@pytest.fixture
def spilled_bytes(spark):
    """Force sorts of over 1,000 rows to spill, and yield a function returning the bytes spilled so far."""
    scala_context = spark.sparkContext._jsc.sc()

    def run_marker_stage():
        return spark.sparkContext.range(1, numSlices=1).map(get_stage_id).first()

    def get_stage_id(_):
        return TaskContext.get().stageId()

    def get_spilled_bytes():
        stage_ids = range(first_stage_id, run_marker_stage())
        scala_context.listenerBus().waitUntilEmpty()
        return sum(
            scala_context.statusStore().lastStageAttempt(stage_id).diskBytesSpilled()
            for stage_id in stage_ids
        )

    first_stage_id = run_marker_stage()
    scala_context.env().conf().set(SPILL_THRESHOLD_KEY, "1000")
    with settings(spark, {MAX_FILE_WRITERS_KEY: "0"}):
        yield get_spilled_bytes
    scala_context.env().conf().remove(SPILL_THRESHOLD_KEY)


def test_weekly_runs_do_not_spill(spark, busy_dir, spilled_bytes):
    assert rules.weekly_forecast_runs(spark, busy_dir, runs=2).dropna().count() == 2
    assert spilled_bytes() == 0
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"


def test_raised_setting_is_restored_after_last_context_exits(spark):
    session = spark.newSession()
    session.conf.unset(MAX_FILE_WRITERS_KEY)
    with ExitStack() as outer_stack:
        with raised_setting(session, MAX_FILE_WRITERS_KEY, 5):
            outer_stack.enter_context(raised_setting(session, MAX_FILE_WRITERS_KEY, 3))
        assert session.conf.get(MAX_FILE_WRITERS_KEY) == "5"
    assert session.conf.get(MAX_FILE_WRITERS_KEY, None) is None


def test_single_weekly_run_does_not_spill(spark, busy_dir, spilled_bytes):
    forecast_df = rules.weekly_forecast_run(spark, busy_dir)
    assert forecast_df.select("sku_id", "week1").collect() == [("a", NUM_ROWS / 20)]
    assert spilled_bytes() == 0


def test_batch_staging_does_not_spill(spark, busy_dir, spilled_bytes):
    assert staging.stage_sales(spark, busy_dir).count() == NUM_ROWS
    assert spilled_bytes() == 0


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_stream_staging_does_not_spill(spark, busy_dir, spilled_bytes, broadcast_bytes):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert (
            streams.stream_stage_sales(spark, busy_dir).filter("goods_id = 'g'").count()
            == NUM_ROWS
        )
    assert spilled_bytes() == 0


def test_hash_join_partition_count_scales_with_lookup_size(
    spark, without_broadcasts, monkeypatch
):
    lookup = joins.LookupTable(
        spark.range(100).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    monkeypatch.setattr(joins, "_HASHED_BYTES_PER_TASK", lookup.size // 10)
    joined_df = lookup.join(
        spark.range(900).selectExpr("id", "least(id, 99) AS key"), spread_by="id"
    )
    plan = get_physical_plan(joined_df)
    assert "ShuffledHashJoin" in plan and plan.count(", 10), REPARTITION_BY_NUM") == 2
    assert sorted(joined_df.collect()) == [
        (n, min(n, 99), -min(n, 99)) for n in range(900)
    ]


@pytest.mark.parametrize("key", ["sku_id", "goods_id"])
def test_panel_does_not_broadcast_large_sku_map_or_catalog(spark, tmp_path, key):
    skus = [f"s{n}" for n in range(NUM_ROWS)]
    sku_map = [(sku, f"g{sku}") for sku in skus]
    goods_info = [product_row(goods_id) for _, goods_id in sku_map]
    shop = ShopDataset(
        spark,
        write_input_tables(tmp_path, skus, sku_map=sku_map, goods_info=goods_info),
    )
    # Each table is below this threshold when compressed on disk, but exceeds it in memory.
    broadcast_threshold = 2 * max(
        file.stat().st_size for file in tmp_path.glob("*.parquet")
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)}
    ):
        panel_df = shop.panel().select("sku_id", "goods_id")
        assert sorted(panel_df.collect()) == sorted(sku_map)
    assert not re.search(rf"BroadcastHashJoin \[{key}#", get_physical_plan(panel_df))
