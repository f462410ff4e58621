"""Report tests on datasets small enough to calculate the expected results by hand."""

from datetime import date

import pytest

from shelfcast.plans import calibration, features, quality, reports, rules, steps
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    collect_by_key,
    week_date_str,
    product_row,
    sale_row,
    traffic_row,
    write_input_tables,
)

PATH, OTHER_PATH = "1_2_3_4_5", "9_2_3_4_5"
CATALOG = {
    "sku_map": [
        ("a", "g"),
        ("b", "g"),
        ("c", "g"),
        ("d", "h"),
        ("e", "k"),
        ("lost", "gone"),
    ],
    "goods_info": [
        product_row("g", season=4),
        product_row("h", brand=None),
        product_row("k", OTHER_PATH[::2]),
    ],
}
WEEK_FACTORS = (1, 1.3, 1.7, 2.23125, 0.74375)


@pytest.fixture
def run(spark, tmp_path):
    def run_with_catalog(job, *targets, **fact_tables):
        return job(
            spark, write_input_tables(tmp_path, targets, **CATALOG, **fact_tables)
        )

    return run_with_catalog


def make_constant_sales(sku, units, weeks=15):
    """Build sales rows with constant weekly units, so smoothing has no effect."""
    return [sale_row(sku, week, units) for week in range(weeks)]


def test_category_funnel_counts_clicks_once_per_product(run):
    sales = [sale_row("a", 0, 3), sale_row("b", 0, 2), sale_row("lost", 0, 7)]
    funnel_df = run(
        reports.category_funnel,
        goods_sale=sales,
        goods_daily=[traffic_row(1, "g", 0, 20)],
    )
    expected = [
        ("1", 0, 20, 3, 2, 1, 5, 0.15, 0.05, 0.25),
        ("nan", 0, 0, 0, 0, 0, 7, *[None] * 3),
    ]
    assert_same_rows(funnel_df.collect(), expected)


def test_launch_curve_aligns_products_by_weeks_since_launch(run):
    traffic = [
        traffic_row(1, "g", 0, onsale_days=14),
        traffic_row(2, "h", 0, onsale_days=70),
    ]
    sales = [
        sale_row("a", 2, 4),
        sale_row("b", 2, 1),
        sale_row("d", 10, 3),
        sale_row("d", week_date_str(10, 1), 9),
    ]
    curve_df = run(reports.launch_curve, goods_sale=sales, goods_daily=traffic)
    assert_same_rows(curve_df.collect(), [("1", 0, 8, 2, 4.0), ("1", -1, 9, 1, 9.0)])


def test_recovers_known_price_elasticity_regardless_of_sku_volume(run):
    sales = [sale_row("a", week, 64 // 4**week, paid=str(2**week)) for week in range(4)]
    sales += [
        sale_row("d", week, 8100 // 9**week, paid=str(50 * 3**week))
        for week in range(3)
    ]
    assert_same_rows(
        run(reports.price_response, goods_sale=sales).collect(), [("1", 7, 2, -2.0)]
    )


def test_sales_spectrum_detects_weekly_cycle_and_harmonics(run):
    spectrum_df = run(
        reports.sales_spectrum, goods_sale=make_constant_sales("a", 14, weeks=52)
    )
    expected_peaks = [(PATH, 52 * n, 7 / n, 2.0) for n in (1, 2, 3)]
    assert_same_rows(spectrum_df.filter("amplitude > 1e-6").collect(), expected_peaks)


def test_horizon_factors_are_estimated_from_prior_year_sales(run):
    sales = [sale_row("a", 52, 3), sale_row("a", 53, 5), sale_row("b", 45, 99)]
    sales += [sale_row("a", 46 - k, 2 * k) for k in range(1, 6)]
    factors_df = run(calibration.season_horizon_factors, goods_sale=sales)
    assert_same_rows(
        factors_df.collect(), [(4, k, 1, 4.0, 2 * k, k / 2) for k in range(1, 6)]
    )


def test_best_sellers_have_at_least_two_percent_of_category_path_sales(run):
    sales = [
        sale_row("a", 0, 975),
        sale_row("b", 1, 20),
        sale_row("d", 2, 5),
        sale_row("a", 3, -900),
    ]
    best_sellers_df = run(reports.approx_best_sellers, goods_sale=sales)
    assert_same_rows(
        best_sellers_df.collect(), [("a", PATH, 975, 1000), ("b", PATH, 20, 1000)]
    )


def test_key_integrity_report_counts_violations_per_check(run):
    sales = [sale_row("a", 0)] * 3 + [
        sale_row("A", 0),
        sale_row("A", 1),
        sale_row(None, 0),
    ]
    traffic = [
        traffic_row(1, "g", 0),
        traffic_row(2, "g", 0),
        traffic_row(3, "gone", 0),
    ]
    report_df = run(
        quality.key_integrity_report, "a", "new", goods_sale=sales, goods_daily=traffic
    )
    assert {name: tuple(counts) for name, *counts in report_df.collect()} == {
        "sale_sku_unmapped": (6, 3, 1),
        "traffic_goods_unknown": (3, 1, 1),
        "map_goods_unknown": (6, 1, 1),
        "target_unmapped": (2, 1, 1),
        "traffic_day_repeated": (3, 1, 1),
        "sale_row_repeated": (6, 2, 1),
    }


def test_target_coverage_reports_missing_data_per_sku(run):
    sales = [
        sale_row("a", 0),
        sale_row("a", 1, 2),
        sale_row("a", 1, -2),
        sale_row("a", 20),
        sale_row("new", "never"),
    ]
    fact_tables = {"goods_sale": sales, "goods_daily": [traffic_row(1, "gone", 0)]}
    expected = [
        ("a", True, True, False, 4, date(2017, 10, 27), date(2018, 3, 16), 1),
        ("lost", True, False, True, 0, None, None, 0),
        ("new", False, False, False, 0, None, None, 0),
    ]
    assert_same_rows(
        run(quality.target_coverage, "a", "lost", "new", **fact_tables).collect(),
        expected,
    )


def test_relisted_product_has_conflicting_launch_dates(run):
    traffic = [
        traffic_row(1, "g", 0, onsale_days=1),
        traffic_row(2, "g", 1, onsale_days=8),
    ]
    traffic += [
        traffic_row(3, "h", 0, onsale_days=9),
        traffic_row(4, "h", 1, onsale_days=2),
    ]
    launch_date = date(2018, 3, 1)
    relaunch_date = date(2018, 3, 15)
    conflicts_df = run(quality.launch_date_conflicts, goods_daily=traffic)
    assert conflicts_df.collect() == [
        ("g", 2, launch_date, relaunch_date, relaunch_date, launch_date)
    ]


def test_quarantine_lists_every_missing_or_malformed_value(run):
    sales = [
        sale_row("a", 0, paid=" 1,000 ", listed=""),
        sale_row("b", "20180230", None, paid="n/a"),
    ]
    traffic = [traffic_row(1, None, 0, clicks=None)]
    violations_df = run(
        quality.quarantine_bad_facts, goods_sale=sales, goods_daily=traffic
    )
    expected = [
        ("sales", "b", LOADED_AT, "data_date", "malformed", "20180230"),
        ("sales", "b", LOADED_AT, "goods_num", "missing", None),
        ("sales", "b", LOADED_AT, "goods_price", "malformed", "n/a"),
        ("traffic", None, LOADED_AT, "goods_id", "missing", None),
    ]
    assert_same_rows(violations_df.collect(), expected)


def test_feature_drift_is_scaled_by_training_stddev(run):
    sales = [
        sale_row("a", 7, 1),
        sale_row("b", 7, 5),
        sale_row("a", 0, 9),
        sale_row("b", 0, 9),
    ]
    fact_tables = {"goods_sale": sales, "goods_daily": [traffic_row(1, "g", 0)]}
    drift_by_feature = collect_by_key(
        run(features.feature_drift, "a", "b", "new", **fact_tables), "feature"
    )
    assert drift_by_feature["sales_win_1"][1:] == (1, 1, 3, 9, 2, 0, 3)
    assert drift_by_feature["onsale"][1:] == (1, 1, 100, 152, 0, 0, None)


def test_forecast_rollup_sums_seasonally_adjusted_levels(run):
    rollup_df = run(
        rules.forecast_rollup,
        *"abd",
        goods_sale=make_constant_sales("a", 4) + make_constant_sales("d", 3)
    )
    groups = [
        ("goods", "g", 2, 1, 2),
        ("brand", "brand", 2, 1, 2),
        ("cat1", "1", 3, 2, 5),
    ]
    groups += [
        ("goods", "h", 1, 1, 3),
        ("brand", "nan", 1, 1, 3),
        ("path", PATH, 3, 2, 5),
    ]
    groups += [("all", "all", 3, 2, 5)]
    expected = [
        (*key, *(float(level * factor) for factor in WEEK_FACTORS))
        for *key, level in groups
    ]
    assert_same_rows(rollup_df.collect(), expected)


def test_cold_start_levels_fall_back_to_most_specific_group(run):
    levels_df = run(
        rules.cold_start_levels,
        *"abcde",
        goods_sale=make_constant_sales("a", 2) + make_constant_sales("b", 6)
    )
    expected = [
        ("a", 2.0, "own"),
        ("b", 6.0, "own"),
        ("c", 4.0, "goods"),
        ("d", 4.0, "path"),
    ]
    assert_same_rows(levels_df.collect(), [*expected, ("e", 4.0, "all")])


def test_top_down_levels_are_allocated_by_recent_sales_share(run):
    # The two SKUs total 8 units per week, and "b" accounts for two of the latest eight weeks.
    sales = [sale_row("b" if week in (0, 1) else "a", week, 8) for week in range(15)]
    levels_df = run(rules.top_down_levels, "a", "b", goods_sale=sales).drop("own_level")
    assert_same_rows(
        levels_df.collect(), [("a", "g", 8.0, 0.75, 6.0), ("b", "g", 8.0, 0.25, 2.0)]
    )


def test_backtest_error_on_constant_sales_reflects_horizon_factors(run):
    sales = make_constant_sales("d", 10, weeks=30) + make_constant_sales(
        "e", 70, weeks=30
    )
    errors = collect_by_key(
        run(rules.rule_backtest, "d", "e", goods_sale=sales), "origin_week", "horizon"
    )
    for horizon, factor in enumerate(WEEK_FACTORS, 1):
        relative_error = abs(factor - 1)
        assert errors[11, horizon][2:] == pytest.approx(
            (2, 80, 80 * factor, 50 * relative_error, 40 * relative_error)
        )
    assert errors[30, 1][2:] == (0, 0, 0, None, None)


def test_stage_table_returns_staged_rows(run):
    staged_df = run(
        steps.stage_table,
        goods_daily=[traffic_row(1, "gone", 3), traffic_row(2, "g", "never")],
    )
    assert [(row.line_no, row.own_week) for row in staged_df.collect()] == [(1, 3)]


@pytest.mark.parametrize(
    ("job", "column", "train", "score"),
    [
        (steps.lag_frame, "sales_1", 11, 10),
        (steps.window_mean, "mean_sale", 9.125, 10),
        (steps.window_median, "median_sale", 9.5, 10),
    ],
)
def test_returns_both_frames_and_reweights_only_training_frame(
    run, job, column, train, score
):
    frames_df = run(job, "a", goods_sale=make_constant_sales("a", 10)).select(
        "frame", column
    )
    assert dict(frames_df.collect()) == {"train": train, "score": score}
