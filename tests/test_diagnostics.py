"""Tests for detecting stockouts, bot traffic, demand patterns and late sales in synthetic data."""

from datetime import date, datetime

import pytest

from shelfcast.plans import quality, rules
from tests.support import (
    collect_by_key,
    week_date_str,
    sale_row,
    traffic_row,
    write_input_tables,
)


def test_demand_classes(spark, tmp_path):
    patterns = {
        "smooth": [5, 6, 5, 4],
        "erratic": [1, 30, 2, 1],
        "intermittent": [0, 5, 0, 6],
        "lumpy": [0, 1, 0, 30],
        "none": [0, -1],
    }
    sales = [
        sale_row(sku, *week_and_units)
        for sku, units in patterns.items()
        for week_and_units in enumerate(units)
    ]
    classes_df = quality.demand_classes(
        spark, write_input_tables(tmp_path, patterns, goods_sale=sales)
    )
    assert dict(classes_df.select("sku_id", "demand_class").collect()) == {
        p: p for p in patterns
    }


def test_sales_gap_is_flagged_as_stockout_only_for_daily_seller(spark, tmp_path):
    sales = [
        sale_row("daily", week_date_str(0, days_ago), units=2)
        for days_ago in (0, *range(11, 60))
    ]
    sales += [
        sale_row("rare", week_date_str(0, days_ago)) for days_ago in (0, 11, 25, 40)
    ]
    (stockout,) = quality.stockout_suspects(
        spark, write_input_tables(tmp_path, goods_sale=sales)
    ).collect()
    assert (*stockout[:4], stockout.missed_units) == (
        "daily",
        date(2018, 3, 6),
        10,
        28,
        20,
    )


def test_ongoing_stockout_is_marked_open(spark, tmp_path):
    sales = [
        sale_row("daily", week_date_str(0, days_ago)) for days_ago in range(20, 80)
    ]
    (stockout,) = quality.stockout_suspects(
        spark, write_input_tables(tmp_path, goods_sale=sales)
    ).collect()
    assert (stockout.first_day, stockout.days_out, stockout.is_open) == (
        date(2018, 2, 25),
        20,
        True,
    )


def test_click_surge_with_cart_adds_is_not_flagged_as_spike(spark, tmp_path):
    traffic = [traffic_row(week, "g", week, clicks=20) for week in range(2, 9)]
    traffic += [
        traffic_row(0, "g", 0, clicks=2000),
        traffic_row(1, "g", 1, clicks=2000, others=(300, 0, 0)),
    ]
    spikes_df = quality.traffic_spikes(
        spark, write_input_tables(tmp_path, goods_daily=traffic)
    )
    assert spikes_df.collect() == [("g", date(2018, 3, 16), 2000, 3, 20)]


def test_revisions_separate_late_sales_and_new_week_effects(spark, tmp_path):
    before_cutoff = datetime(2018, 3, 10, 2)
    sales = [
        sale_row(sku, week, 4, loaded=before_cutoff)
        for sku in ("late", "new")
        for week in range(1, 16)
    ]
    sales += [sale_row("late", 0, 4), sale_row("late", 2, 10), sale_row("new", 0, 14)]
    data_dir = write_input_tables(tmp_path, ["late", "new", "never"], goods_sale=sales)
    revisions = collect_by_key(rules.forecast_revisions(spark, data_dir), "sku_id")
    assert revisions["late"].previous_level == revisions["new"].previous_level == 4
    assert revisions["late"].late_effect > 1 and revisions["new"].late_effect == 0
    assert revisions["new"].new_week_effect == pytest.approx(revisions["new"].level - 4)
    assert revisions["never"][1:] == (0, 0, 0, 0)
