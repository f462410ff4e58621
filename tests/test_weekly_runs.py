"""A series of weekly runs aggregates history once and publishes the same output as individual runs."""

from dataclasses import replace
from datetime import datetime, timedelta

from shelfcast import DEFAULT_CONFIG
from shelfcast.operators.staging import read_quarantine, read_staged
from shelfcast.plans import rules
from shelfcast.sources.store import TableStore
from tests.support import (
    ANCHOR_DATE,
    product_row,
    sale_row,
    stages_run,
    write_input_tables,
)

EARLY_LOADED_AT = datetime(2018, 1, 1)


def test_later_runs_do_not_rescan_history_or_catalog(spark, tmp_path):
    sales = [sale_row("a", 3 + n % 20, loaded=EARLY_LOADED_AT) for n in range(4000)] + [
        sale_row("a", 0)
    ]
    sku_map = [(f"s{n}", "g") for n in range(1000)]
    data_dir = write_input_tables(tmp_path, "a", goods_sale=sales, sku_map=sku_map)
    with stages_run(spark) as stages:
        rules.weekly_forecast_runs(spark, data_dir, runs=3)
    # Each run scans the sales to stage them, and the first run also reads the staged table.
    assert (
        sum(stage.inputRecords() for stage in stages)
        < 4 * len(sales) + len(sku_map) + 100
    )


def test_run_series_matches_single_runs_on_edge_cases(spark, tmp_path):
    first_cutoff = datetime(2018, 3, 4)
    sales = [
        *(
            sale_row("steady", week, week + 1, loaded=EARLY_LOADED_AT)
            for week in range(-1, 19)
        ),
        *[sale_row("steady", 9, 7)] * 2,
        sale_row("ahead", 1, 5, loaded=EARLY_LOADED_AT),
        sale_row("long ago", 40, loaded=EARLY_LOADED_AT),
        sale_row("long ago, late", 40),
        sale_row("edge", 2, 3, loaded=first_cutoff),
        sale_row("edge", 2, 5, loaded=first_cutoff - timedelta(microseconds=1)),
        sale_row("no units", 0, None),
        sale_row("undated", "n/a"),
        sale_row("undated", None, loaded=EARLY_LOADED_AT),
        sale_row(None, 0),
        sale_row("not yet", 0, loaded=datetime(2018, 3, 18)),
    ]
    data_dir = write_input_tables(
        tmp_path / "in",
        [*dict.fromkeys(row[1] for row in sales), "steady", "never"],
        goods_sale=sales,
        sku_map=[("steady", "g"), ("ahead", None), ("edge", "g"), ("edge", "h")],
        goods_info=[product_row("g", season=4), product_row("h", season=None)],
    )
    actual = rules.weekly_forecast_runs(
        spark, data_dir, tmp_path / "series", runs=3
    ).collect()

    expected = []
    for anchor in (ANCHOR_DATE - timedelta(weeks=n) for n in (2, 1, 0)):
        config = replace(DEFAULT_CONFIG, anchor=anchor)
        single_run_df = rules.weekly_forecast_run(
            spark, data_dir, tmp_path / "single", config=config
        )
        expected += [(anchor, *row) for row in single_run_df.collect()]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)

    stores = [
        TableStore(spark, tmp_path / name / "sales") for name in ("series", "single")
    ]
    for read_table in (lambda store: read_staged(store, ANCHOR_DATE), read_quarantine):
        series_rows, single_run_rows = (
            sorted(read_table(store).collect(), key=repr) for store in stores
        )
        assert series_rows == single_run_rows
