"""DuckDB SQL equivalents of the jobs in `steps`."""

from shelfcast.plans.features_sql import LAG_FRAMES, LAGS, WINDOW_MEAN_MEDIAN
from shelfcast.plans.history_sql import (
    LAUNCH_DATES,
    MEAN_PRICES,
    MEASURES,
    TARGET_WEEKS,
)
from shelfcast.plans.rules_sql import COLD_START_LEVELS, HORIZON_FACTORS, TARGET_LEVELS
from shelfcast.plans.shop_sql import (
    DATED_SALES,
    DATED_TRAFFIC,
    FIRST_TRAFFIC_ROWS,
    PATH,
    TARGET_GOODS,
    parse_date_sql,
    expand_template,
)

DATE_TEXTS = f"""
SELECT date_text, {parse_date_sql("date_text")} AS data_date, count(*) AS row_count
FROM (SELECT data_date AS date_text FROM goods_sale)
GROUP BY date_text
"""

SALES_DAYS = f"""
SELECT data_date, own_week, count(*) AS row_count
FROM ({DATED_SALES})
GROUP BY data_date, own_week
"""

RAW_TARGET_TRAFFIC = f"SELECT * FROM goods_daily WHERE goods_id IN ({TARGET_GOODS})"

FIRST_ROW_PER_GOODS = f"""
SELECT goods_id, line_no, data_date, {", ".join(MEASURES)}, onsale_days, loaded_at
FROM ({FIRST_TRAFFIC_ROWS})
"""

DAYS_ON_SALE = f"""
SELECT sku_id, frame, open_date, onsale
FROM ({LAG_FRAMES}) LEFT JOIN ({LAUNCH_DATES}) USING (goods_id)
"""

CATEGORY_PATHS = f"""
SELECT goods_id, {expand_template(range(1, 6), "cat_level#_id")}, {PATH} AS category_path
FROM goods_info
"""

TARGET_PRICES = (
    f"SELECT * FROM forecast_targets LEFT JOIN ({MEAN_PRICES}) USING (sku_id)"
)

REWEIGHTED_WEEKS = f"""
SELECT sku_id, {expand_template(range(15), "max(sales) FILTER (own_week = #) AS sales_#")}
FROM (
    SELECT sku_id, own_week, (units * factor)::DECIMAL(20, 1) AS sales
    FROM ({TARGET_WEEKS}) JOIN ({LAGS}) USING (own_week))
GROUP BY sku_id
"""

SALES_LAGS = f"""
SELECT sku_id, frame, label, {expand_template(range(8), "sales_#")}
FROM ({LAG_FRAMES})
"""

LAG_MEANS = f"""
SELECT * EXCLUDE (median_sale)
FROM ({SALES_LAGS}) JOIN ({WINDOW_MEAN_MEDIAN}) USING (sku_id, frame)
"""

LAG_MEDIANS = f"""
SELECT * EXCLUDE (mean_sale)
FROM ({SALES_LAGS}) JOIN ({WINDOW_MEAN_MEDIAN}) USING (sku_id, frame)
"""

_GOODS_WINDOWS = f"""
SELECT *, own_week BETWEEN 0 AND win - 1 AS inside
FROM (SELECT *, unnest(range(1, 9))::INTEGER AS win FROM ({DATED_TRAFFIC}))
WHERE goods_id IS NOT NULL
"""

CUMULATIVE_GOODS_TRAFFIC = f"""
SELECT goods_id, win, coalesce(sum(cart_click) FILTER (inside), 0)::BIGINT AS cart_win,
    coalesce(sum(favorites_click) FILTER (inside), 0)::BIGINT AS favorites_win,
    coalesce(sum(sales_uv) FILTER (inside), 0)::BIGINT AS uv_win
FROM ({_GOODS_WINDOWS})
GROUP BY goods_id, win
"""

GOODS_CLICK_LAGS = f"""
SELECT goods_id, win, coalesce(sum(goods_click) FILTER (own_week = win - 1), 0)::BIGINT AS click_win
FROM ({_GOODS_WINDOWS})
GROUP BY goods_id, win
"""

SEASON_ADJUSTED_LEVELS = f"""
SELECT sku_id, goods_season, level, season_factor, adjusted FROM ({TARGET_LEVELS})
"""

SPREAD_LEVELS = (
    f"SELECT sku_id, adjusted, week1, week2, week3, week4, week5 FROM ({TARGET_LEVELS})"
)

IMPUTED_FORECAST = f"""
SELECT sku_id,
    {expand_template(range(1, 6), f"filled.level * season_factor * {HORIZON_FACTORS}[#] AS week#")}
FROM ({COLD_START_LEVELS}) AS filled JOIN ({TARGET_LEVELS}) USING (sku_id)
"""
