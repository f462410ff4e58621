"""Tests for features and rule-based forecasts on a dataset small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from shelfcast import ForecastConfig
from shelfcast.plans import features, history, rules
from tests.support import (
    collect_by_key,
    product_row,
    sale_row,
    traffic_row,
    write_input_tables,
)

OTHER_CATEGORY_PATH = ("9", None, "-1", "", None)
TIED_UNITS = {"t1": 0, "t2": 0, "t3": 5, "t4": 5, "t5": 5, "t6": 9}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    goods_by_sku = {
        "ramp": "solo",
        "two": "trio",
        "six": "trio",
        "never": "trio",
        "old": "dormant",
    }
    goods_by_sku |= {
        "stray": "uncatalogued",
        "unranked": "ranked",
        **dict.fromkeys(TIED_UNITS, "ranked"),
    }
    return write_input_tables(
        tmp_path_factory.mktemp("shop"),
        goods_by_sku,
        sku_map=[*goods_by_sku.items(), ("no target", "trio")],
        goods_info=[
            product_row("solo", "solo!", season=4),
            product_row("trio", OTHER_CATEGORY_PATH, brand=None, season=2),
            product_row("dormant", "quiet"),
            product_row("ranked", "ranks", season=None),
        ],
        goods_sale=[
            *(sale_row("ramp", week, week + 1) for week in range(15)),
            *(sale_row(sku, 0, units) for sku, units in TIED_UNITS.items()),
            *(
                sale_row("two", 0, 2),
                sale_row("six", 0, 6),
                sale_row("no target", 0, 100),
                sale_row("stray", 0, 3),
            ),
            sale_row("old", 20, 1, paid="80", listed="100"),
            sale_row("old", 21, 9, paid="60", listed="100"),
            sale_row("old", -1, 1, paid=None, listed="130"),
        ],
        goods_daily=[
            traffic_row(1, "solo", "20180305", clicks=20, onsale_days=2),
            traffic_row(2, "solo", "20180301", clicks=0, onsale_days=10),
            traffic_row(3, "solo", 0, clicks=10),
            traffic_row(4, "trio", 0, clicks=40, onsale_days=None),
            traffic_row(5, "trio", 1, onsale_days=7),
            traffic_row(6, "uncatalogued", 0),
            traffic_row(7, None, 0),
        ],
    )


@pytest.fixture(scope="module")
def panel(spark, shop):
    return collect_by_key(history.sku_panel(spark, shop), "sku_id")


@pytest.fixture(scope="module")
def model_rows(spark, shop):
    return collect_by_key(features.model_features(spark, shop), "sku_id", "frame")


@pytest.fixture(scope="module")
def windows(spark, shop):
    score_df = features.window_feature_table(spark, shop).filter("frame = 'score'")
    return collect_by_key(score_df, "sku_id", "win")


def test_sales_are_zero_for_dormant_sku_and_null_for_never_sold_sku(panel):
    assert [panel["old"][f"sales_{week}"] for week in range(15)] == [0] * 15
    assert [panel["never"][f"sales_{week}"] for week in range(15)] == [None] * 15


def test_mean_prices_are_unweighted_and_skip_nulls_per_column(panel):
    row = panel["old"]
    assert (row.orginal_shop_price, row.goods_price, row.discount) == (110, 70, 40)


def test_uncatalogued_sku_keeps_sales_but_has_null_goods_and_traffic(panel):
    row = panel["stray"]
    assert (row.sales_0, row.category_path) == (3, "nan_nan_nan_nan_nan")
    assert (row.goods_id, row.goods_click_0, row.open_date) == (None, None, None)
    assert panel["two"].category_path == "9_nan_-1__nan"


def test_launch_date_uses_only_first_traffic_line(panel):
    row = panel["ramp"]
    assert (row.open_date, row.onsale_train, row.onsale_test) == (
        date(2018, 3, 3),
        13,
        65,
    )
    assert panel["two"].open_date is None


def test_scoring_frame_features_for_linear_sales(model_rows):
    row = model_rows["ramp", "score"]
    assert [row[f"sales_win_{i}"] for i in range(1, 9)] == [1, 3, 6, 10, 15, 21, 28, 36]
    assert (row.label, row.mean_sale, row.median_sale, row.onsale) == (
        None,
        4.5,
        4.5,
        65,
    )
    assert row.guize == pytest.approx(3.206595, abs=1e-6)


def test_training_frame_is_reweighted_except_for_label_and_level(model_rows):
    row = model_rows["ramp", "train"]
    expected_sums = [8, 17.9, 29.9, 40.9, 48.1, 57.2, 68.4, 81.9]
    assert [row[f"sales_win_{i}"] for i in range(1, 9)] == expected_sums
    assert (row.label, row.mean_sale, row.median_sale, row.onsale) == (
        1,
        10.2375,
        10.45,
        13,
    )
    assert row.guize == pytest.approx(9.967857, abs=1e-6)


def test_group_features_cover_targets_only_and_skip_nulls(windows):
    group_rows = [windows[sku, 1] for sku in ("two", "six", "never")]
    assert [row.goods_total for row in group_rows] == [8, 8, 8]
    assert [row.goods_share for row in group_rows] == [0.25, 0.75, None]
    assert [(row.path_mean, row.path_deviation) for row in group_rows] == [
        (4, -2),
        (4, 2),
        (4, None),
    ]


def test_share_is_null_for_zero_total_or_null_group_key(windows):
    assert (windows["old", 1].goods_total, windows["old", 1].goods_share) == (0, None)
    assert (windows["two", 1].brand_total, windows["two", 1].brand_share) == (
        None,
        None,
    )


def test_ties_get_average_rank(windows):
    ranks = [windows[sku, 1].path_rank for sku in (*TIED_UNITS, "unranked")]
    assert ranks == [1.5, 1.5, 4, 4, 4, 6, None]


def test_traffic_windows_are_cumulative_except_for_clicks(windows):
    window_rows = [windows["ramp", win] for win in (1, 2, 3)]
    assert [row.click_win for row in window_rows] == [10, 20, 0]
    assert [row.sales_per_click for row in window_rows] == [0.1, 0.15, None]
    assert [row.cart_win for row in window_rows] == [3, 6, 9]
    assert (windows["never", 1].click_total, windows["never", 1].click_share) == (
        120,
        1 / 3,
    )


def test_forecast_applies_season_and_horizon_factors(spark, shop, model_rows):
    forecast = collect_by_key(rules.rule_forecast(spark, shop), "sku_id")
    for sku, season_factor in {"ramp": 0.5, "two": 0.9, "t6": 1, "stray": 1}.items():
        adjusted_level = model_rows[sku, "score"].guize * season_factor
        expected = [
            adjusted_level * factor for factor in (1, 1.3, 1.7, 2.23125, 0.74375)
        ]
        assert forecast[sku][1:] == pytest.approx(expected)
    assert (forecast["old"][1:], forecast["never"][1:]) == ((0,) * 5, (None,) * 5)


def test_frames_respect_custom_config(spark, shop):
    config = ForecastConfig(
        anchor=date(2018, 3, 9),
        lead_days=10,
        lags=3,
        week_factors=(1, 1, 1, 0.25, 2),
        train_level_weights=(1, 1, 1),
        score_level_weights=(3, 2, 1),
        horizon_factors=(1, 2),
    )
    row = collect_by_key(features.lag_frames(spark, shop, config), "sku_id", "frame")[
        "ramp", "train"
    ]
    assert (row.label, row.sales_0, row.sales_1, row.sales_2) == (
        2,
        4,
        Decimal("1.25"),
        12,
    )
    row = collect_by_key(
        features.model_features(spark, shop, config), "sku_id", "frame"
    )["ramp", "train"]
    assert (len(row), row.median_sale, row.sales_win_3, row.onsale) == (18, 4, 17.25, 6)
    assert rules.rule_forecast(spark, shop, config=config).columns == [
        "sku_id",
        "week1",
        "week2",
    ]


def test_rolling_features_do_not_leak_future_data(spark, tmp_path):
    past_sales = [sale_row("a", week, week) for week in range(12, 40)]
    future_sales = [sale_row("a", week, 999, paid="5000") for week in range(12)]
    before, after = (
        collect_by_key(features.rolling_training_set(spark, data_dir), "label_week")[
            5
        ].asDict()
        for data_dir in (
            write_input_tables(tmp_path / "before", ["a"], goods_sale=past_sales),
            write_input_tables(
                tmp_path / "after", ["a"], goods_sale=past_sales + future_sales
            ),
        )
    )
    assert (before.pop("label"), after.pop("label")) == (0, 999)
    assert before == after
