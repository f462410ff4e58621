"""Compare every job that has an exact result with its DuckDB reference query.

Each job runs on sample data, on skewed edge-case data without broadcast joins, and on empty input.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.plans import (
    calibration,
    calibration_sql,
    deliveries,
    deliveries_sql,
    features,
    features_sql,
    history,
    history_sql,
    incremental,
    incremental_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    rules,
    rules_sql,
    shop_sql,
    staging,
    staging_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    staging.stage_sales: staging_sql.STAGED_SALES,
    staging.stage_traffic: staging_sql.STAGED_TRAFFIC,
    staging.preprocess_facts: staging_sql.STAGED_WEEKS,
    deliveries.ingest_sale_files: deliveries_sql.DELIVERED_SALES,
    deliveries.replace_resent_files: deliveries_sql.CURRENT_DELIVERED_SALES,
    quality.quarantine_bad_facts: quality_sql.FAULTY_VALUES,
    quality.key_integrity_report: quality_sql.KEY_INTEGRITY_REPORT,
    quality.target_coverage: quality_sql.TARGET_COVERAGE,
    quality.launch_date_conflicts: quality_sql.LAUNCH_DATE_CONFLICTS,
    quality.demand_classes: quality_sql.DEMAND_CLASSES,
    quality.stockout_suspects: quality_sql.STOCKOUT_SUSPECTS,
    quality.traffic_spikes: quality_sql.TRAFFIC_SPIKES,
    incremental.weekly_sales_upsert: incremental_sql.MERGED_WEEKLY_SALES,
    incremental.advance_sales_window: incremental_sql.ADVANCED_SALES_WINDOW,
    history.clean_prices: history_sql.CLEAN_PRICES,
    history.sku_catalog: shop_sql.SKU_CATALOG,
    history.launch_dates: history_sql.LAUNCH_DATES,
    history.weekly_sales: history_sql.WEEKLY_SALES,
    history.weekly_traffic: history_sql.WEEKLY_TRAFFIC,
    history.sales_pivot: history_sql.SALES_PIVOT,
    history.traffic_pivot: history_sql.TRAFFIC_PIVOT,
    history.mean_prices: history_sql.MEAN_PRICES,
    history.sku_panel: history_sql.SKU_PANEL,
    history.smooth_sales: history_sql.SMOOTH_SALES,
    history.smooth_full_history: history_sql.SMOOTH_FULL_HISTORY,
    features.lag_frames: features_sql.LAG_FRAMES,
    features.recency_level: features_sql.RECENCY_LEVEL,
    features.window_mean_median: features_sql.WINDOW_MEAN_MEDIAN,
    features.cumulative_sales: features_sql.CUMULATIVE_SALES,
    features.traffic_windows: features_sql.TRAFFIC_WINDOWS,
    features.group_totals: features_sql.GROUP_TOTALS,
    features.sales_shares: features_sql.SALES_SHARES,
    features.click_share: features_sql.CLICK_SHARE,
    features.category_deviation: features_sql.CATEGORY_DEVIATION,
    features.category_rank: features_sql.CATEGORY_RANK,
    features.sales_per_click: features_sql.SALES_PER_CLICK,
    features.window_feature_table: features_sql.WINDOW_FEATURES,
    features.model_features: features_sql.MODEL_FEATURES,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.rolling_training_set: features_sql.ROLLING_TRAINING_SET,
    rules.rule_forecast: rules_sql.RULE_FORECAST,
    rules.weekly_forecast_run: rules_sql.FORECAST_OF_ARRIVED_SALES,
    rules.weekly_forecast_runs: rules_sql.WEEKLY_FORECASTS,
    rules.rule_backtest: rules_sql.RULE_BACKTEST,
    rules.forecast_revisions: rules_sql.FORECAST_REVISIONS,
    rules.forecast_rollup: rules_sql.FORECAST_ROLLUP,
    rules.cold_start_levels: rules_sql.COLD_START_LEVELS,
    rules.top_down_levels: rules_sql.TOP_DOWN_LEVELS,
    reports.category_funnel: reports_sql.CATEGORY_FUNNEL,
    reports.top_skus_per_category: reports_sql.TOP_SKUS_PER_CATEGORY,
    reports.launch_curve: reports_sql.LAUNCH_CURVE,
    reports.price_response: reports_sql.PRICE_RESPONSE,
    reports.sales_spectrum: reports_sql.SALES_SPECTRUM,
    reports.approx_price_quantiles: reports_sql.PRICE_QUANTILES,
    reports.approx_best_sellers: reports_sql.BEST_SELLERS,
    calibration.season_horizon_factors: calibration_sql.SEASON_HORIZON_FACTORS,
    streams.stream_stage_sales: streams_sql.MAPPED_SALES,
    streams.stream_weekly_sales: streams_sql.PRICED_WEEKLY_SALES,
    streams.stream_closed_weeks: streams_sql.CLOSED_WEEKS,
    streams.stream_rule_forecast: streams_sql.SELLING_TARGET_FORECAST,
    streams.stream_target_traffic: streams_sql.GOODS_TRAFFIC_WINDOWS,
    streams.stream_launch_dates: streams_sql.GOODS_LAUNCH_DATES,
    streams.stream_sales_per_click: streams_sql.WEEKLY_UNITS_PER_CLICK,
    steps.parse_dates: steps_sql.DATE_TEXTS,
    steps.week_bucket: steps_sql.SALES_DAYS,
    steps.target_goods: shop_sql.TARGET_GOODS,
    steps.filter_target_traffic: steps_sql.RAW_TARGET_TRAFFIC,
    steps.first_row_per_key: steps_sql.FIRST_ROW_PER_GOODS,
    steps.launch_date: streams_sql.GOODS_LAUNCH_DATES,
    steps.days_on_sale: steps_sql.DAYS_ON_SALE,
    steps.category_path: steps_sql.CATEGORY_PATHS,
    steps.reweight_weeks: steps_sql.REWEIGHTED_WEEKS,
    steps.season_adjust: steps_sql.SEASON_ADJUSTED_LEVELS,
    steps.spread_horizon: steps_sql.SPREAD_LEVELS,
    steps.stage_table: shop_sql.DATED_TRAFFIC,
    steps.price_discount: steps_sql.TARGET_PRICES,
    steps.lag_frame: steps_sql.SALES_LAGS,
    steps.window_mean: steps_sql.LAG_MEANS,
    steps.window_median: steps_sql.LAG_MEDIANS,
    steps.cumulative_traffic: steps_sql.CUMULATIVE_GOODS_TRAFFIC,
    steps.click_lags: steps_sql.GOODS_CLICK_LAGS,
    steps.forecast_sink: steps_sql.IMPUTED_FORECAST,
}


def assert_job_matches(spark, job, data_dir):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since small jobs mostly wait on Spark."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    futures = {}
    pool = ThreadPoolExecutor(6)
    for exports, job in (
        (params["exports"], params["job"]) for params in selected_params
    ):
        session = no_broadcast_session if exports == "odd_dir" else spark
        data_dir = request.getfixturevalue(exports)
        futures[exports, job] = pool.submit(assert_job_matches, session, job, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
@pytest.mark.parametrize("exports", ["medium_dir", "odd_dir", "empty_dir"])
def test_job_matches_reference_sql(comparisons, exports, job):
    comparisons[exports, job].result()
