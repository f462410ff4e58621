"""DuckDB SQL for the results of `features`, with one row per week where the jobs use columns."""

from shelfcast.plans.history_sql import (
    MEASURES,
    SKU_PANEL,
    SMOOTHED_WEEKS,
    SMOOTHER_DENOMINATOR,
    SMOOTHER_NUMERATORS,
    TARGET_WEEKS,
    WEEKLY_TRAFFIC,
)
from shelfcast.plans.shop_sql import PRICED_SALES, TARGET_CATALOG, expand_template

_WINDOWS = range(1, 9)
_GROUPS = {
    "goods": "goods_id",
    "brand": "brand_id",
    "cat1": "cat_level1_id",
    "path": "category_path",
}

# Each frame's weeks, with their factor on sales and their weight in the level.
LAGS = """
SELECT 'score' AS frame, lag, lag AS own_week, 1.0 AS factor,
    [13, 7, 6, 5, 4, 3, 2, 1][lag + 1] AS weight
FROM range(8) AS lags(lag)
UNION ALL
SELECT 'train', lag, lag + 7, [1.0, 1.1, 1.2, 1.0, 0.6, 0.7, 0.8, 0.9][lag + 1],
    [13, 7, 6, 5, 4, 5, 0, 1][lag + 1]
FROM range(8) AS lags(lag)
"""

SALES_LAGS = f"""
SELECT sku_id, frame, lag, (units * factor)::DECIMAL(20, 1) AS sales
FROM ({TARGET_WEEKS}) JOIN ({LAGS}) USING (own_week)
"""

TRAFFIC_LAGS = f"""
WITH weekly AS ({WEEKLY_TRAFFIC}),
weeks AS (
    SELECT sku_id, goods_id, goods_id IN (SELECT goods_id FROM weekly) AS seen,
        unnest(range(15)) AS own_week
    FROM ({TARGET_CATALOG}))
SELECT sku_id, frame, lag, {", ".join(f"if(seen, coalesce({m}, 0), NULL) AS {m}" for m in MEASURES)}
FROM weeks JOIN ({LAGS}) USING (own_week) LEFT JOIN weekly USING (goods_id, own_week)
"""

_LAG_COLUMNS = ", ".join(
    expand_template(range(8), f"max({name}) FILTER (lag = #) AS {name}_#")
    for name in ("sales", "sales_smo", *MEASURES)
)

LAG_FRAMES = f"""
WITH smooth AS (
    SELECT sku_id, frame, lag, smoothed AS sales_smo
    FROM ({SMOOTHED_WEEKS}) JOIN ({LAGS}) USING (own_week)),
lags AS (
    SELECT sku_id, frame, {_LAG_COLUMNS}
    FROM ({SALES_LAGS})
    JOIN smooth USING (sku_id, frame, lag)
    JOIN ({TRAFFIC_LAGS}) USING (sku_id, frame, lag)
    GROUP BY sku_id, frame)
SELECT sku_id, frame, goods_id, brand_id, goods_season, cat_level1_id, category_path,
    orginal_shop_price, goods_price, discount,
    if(frame = 'train', onsale_train, onsale_test) AS onsale,
    if(frame = 'train', panel.sales_0, NULL) AS label,
    lags.* EXCLUDE (sku_id, frame)
FROM ({SKU_PANEL}) AS panel JOIN lags USING (sku_id)
"""

RECENCY_LEVEL = f"""
SELECT sku_id, frame, sum(weight * numerator)::DOUBLE / (41 * {SMOOTHER_DENOMINATOR}) AS level
FROM ({SMOOTHED_WEEKS}) JOIN ({LAGS}) USING (own_week)
GROUP BY sku_id, frame
"""

WINDOW_MEAN_MEDIAN = f"""
SELECT sku_id, frame, sum(sales)::DOUBLE / 8 AS mean_sale,
    list_sum(list(sales ORDER BY sales)[4:5])::DOUBLE / 2 AS median_sale
FROM ({SALES_LAGS})
GROUP BY sku_id, frame
"""

CUMULATIVE_SALES = f"""
SELECT sku_id, frame, (lag + 1)::INTEGER AS win,
    (sum(sales) OVER (PARTITION BY sku_id, frame ORDER BY lag))::DECIMAL(20, 1) AS sales_win
FROM ({SALES_LAGS})
"""

TRAFFIC_WINDOWS = f"""
SELECT sku_id, frame, (lag + 1)::INTEGER AS win, goods_click AS click_win,
    (sum(cart_click) OVER newest)::BIGINT AS cart_win,
    (sum(favorites_click) OVER newest)::BIGINT AS favorites_win,
    (sum(sales_uv) OVER newest)::BIGINT AS uv_win
FROM ({TRAFFIC_LAGS})
WINDOW newest AS (PARTITION BY sku_id, frame ORDER BY lag)
"""

_GROUPED_WINDOWS = (
    f"SELECT * FROM ({CUMULATIVE_SALES}) JOIN ({TARGET_CATALOG}) USING (sku_id)"
)

GROUP_TOTALS = f"""
SELECT hierarchy, group_id, frame, win, count(*) AS sku_count,
    sum(coalesce(sales_win, 0))::DECIMAL(20, 1) AS total
FROM (
    SELECT frame, win, sales_win, unnest({list(_GROUPS)}) AS hierarchy,
        unnest([{", ".join(_GROUPS.values())}]) AS group_id
    FROM ({_GROUPED_WINDOWS}))
WHERE group_id IS NOT NULL
GROUP BY hierarchy, group_id, frame, win
"""

_TOTALS = ", ".join(
    f"""if({key} IS NULL, NULL, sum(coalesce(sales_win, 0)) OVER (PARTITION BY {key}, frame, win))
        ::DECIMAL(20, 1) AS {name}_total"""
    for name, key in _GROUPS.items()
)
_SKU_TOTALS = (
    f"SELECT sku_id, frame, win, sales_win, {_TOTALS} FROM ({_GROUPED_WINDOWS})"
)

SALES_SHARES = f"""
SELECT sku_id, frame, win, sales_win,
    {", ".join(f"sales_win::DOUBLE / nullif({g}_total, 0)::DOUBLE AS {g}_share" for g in _GROUPS)}
FROM ({_SKU_TOTALS})
"""

CLICK_SHARE = f"""
SELECT *, click_win / nullif(click_total, 0) AS click_share
FROM (
    SELECT sku_id, frame, win, click_win,
        if(goods_id IS NULL, NULL, sum(coalesce(click_win, 0)) OVER goods)::BIGINT AS click_total
    FROM ({TRAFFIC_WINDOWS}) JOIN ({TARGET_CATALOG}) USING (sku_id)
    WINDOW goods AS (PARTITION BY goods_id, frame, win))
"""

CATEGORY_DEVIATION = f"""
SELECT *, sales_win::DOUBLE - path_mean AS path_deviation
FROM (
    SELECT sku_id, frame, win, category_path, sales_win,
        (sum(sales_win) OVER peers)::DOUBLE / count(sales_win) OVER peers AS path_mean
    FROM ({_GROUPED_WINDOWS})
    WINDOW peers AS (PARTITION BY category_path, frame, win))
"""

CATEGORY_RANK = f"""
SELECT sku_id, frame, win, category_path, sales_win,
    if(sales_win IS NULL, NULL, (rank() OVER peers + count(*) OVER peers) / 2) AS path_rank
FROM ({_GROUPED_WINDOWS})
WINDOW peers AS (PARTITION BY category_path, frame, win ORDER BY sales_win NULLS LAST)
"""

SALES_PER_CLICK = f"""
SELECT sku_id, frame, win, sales_win, click_win,
    sales_win::DOUBLE / nullif(click_win, 0) AS sales_per_click
FROM ({CUMULATIVE_SALES}) JOIN ({TRAFFIC_WINDOWS}) USING (sku_id, frame, win)
"""

WINDOW_FEATURES = f"""
SELECT sku_id, frame, win, totals.sales_win, traffic.click_win, cart_win, favorites_win, uv_win,
    click_total, goods_total, brand_total, cat1_total, path_total,
    goods_share, brand_share, cat1_share, path_share,
    click_share, sales_per_click, path_mean, path_deviation, path_rank
FROM ({_SKU_TOTALS}) AS totals
JOIN ({TRAFFIC_WINDOWS}) AS traffic USING (sku_id, frame, win)
JOIN ({SALES_SHARES}) USING (sku_id, frame, win)
JOIN ({CLICK_SHARE}) USING (sku_id, frame, win)
JOIN ({SALES_PER_CLICK}) USING (sku_id, frame, win)
JOIN ({CATEGORY_DEVIATION}) USING (sku_id, frame, win)
JOIN ({CATEGORY_RANK}) USING (sku_id, frame, win)
"""

_MODEL_WINDOW = """max(sales_win::DOUBLE) FILTER (win = #) AS sales_win_#,
    max(goods_share) FILTER (win = #) AS goods_share_#,
    max(path_share) FILTER (win = #) AS path_share_#"""

MODEL_FEATURES = f"""
WITH windows AS (
    SELECT sku_id, frame, {expand_template(_WINDOWS, _MODEL_WINDOW)}
    FROM ({SALES_SHARES})
    GROUP BY sku_id, frame)
SELECT sku_id, frame, if(frame = 'train', sales_0, NULL) AS label, level AS guize,
    mean_sale, median_sale, goods_price, discount,
    if(frame = 'train', onsale_train, onsale_test) AS onsale, windows.* EXCLUDE (sku_id, frame)
FROM windows
JOIN ({RECENCY_LEVEL}) USING (sku_id, frame)
JOIN ({WINDOW_MEAN_MEDIAN}) USING (sku_id, frame)
JOIN ({SKU_PANEL}) USING (sku_id)
"""

FEATURE_DRIFT = f"""
WITH padded AS (SELECT * FROM ({MODEL_FEATURES}) UNION ALL BY NAME SELECT 'neither' AS frame),
cells AS (
    SELECT frame, feature, cell
    FROM (SELECT frame, COLUMNS(* EXCLUDE (sku_id, frame, label))::DOUBLE FROM padded)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (frame)))))
SELECT *, if(train_std >= 1e-9, (score_mean - train_mean) / train_std, NULL) AS shift
FROM (
    SELECT feature,
        count(*) FILTER (frame = 'train' AND cell IS NULL) AS train_nulls,
        count(*) FILTER (frame = 'score' AND cell IS NULL) AS score_nulls,
        avg(cell) FILTER (frame = 'train') AS train_mean,
        avg(cell) FILTER (frame = 'score') AS score_mean,
        stddev_pop(cell) FILTER (frame = 'train') AS train_std,
        stddev_pop(cell) FILTER (frame = 'score') AS score_std
    FROM cells
    GROUP BY feature)
"""

# The weight in the scoring level of the week j weeks before an origin.
LEVEL_DENOMINATOR = 41 * SMOOTHER_DENOMINATOR
LEVEL_NUMERATORS = f"""
SELECT j, sum(weight * numerator) AS numerator
FROM ({SMOOTHER_NUMERATORS}) JOIN ({LAGS}) ON own_week = i AND frame = 'score'
GROUP BY j
"""

_WINDOW_AT_ORIGIN = "sum(if(j BETWEEN 0 AND # - 1, units, 0))::BIGINT AS sales_win_#"

ROLLING_TRAINING_SET = f"""
WITH replayed AS (
    SELECT sku_id, own_week, coalesce(goods_num, 0) AS units, goods_price,
        unnest(range(7, 40)) AS origin
    FROM ({PRICED_SALES}) JOIN forecast_targets USING (sku_id))
SELECT sku_id, (origin - 7)::INTEGER AS label_week,
    sum(if(own_week = origin - 7, units, 0))::BIGINT AS label,
    sum(coalesce(numerator, 0) * units)::DOUBLE / {LEVEL_DENOMINATOR} AS level,
    (sum(goods_price) FILTER (own_week >= origin))::DOUBLE
        / count(goods_price) FILTER (own_week >= origin) AS goods_price,
    {expand_template(_WINDOWS, _WINDOW_AT_ORIGIN)}
FROM (SELECT *, own_week - origin AS j FROM replayed) LEFT JOIN ({LEVEL_NUMERATORS}) USING (j)
GROUP BY sku_id, origin
HAVING max(own_week) >= origin
"""
