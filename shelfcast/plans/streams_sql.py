"""DuckDB SQL equivalents of the `streams` output tables after all input has been processed."""

from shelfcast.plans.history_sql import WEEKLY_TRAFFIC
from shelfcast.plans.rules_sql import TARGET_LEVELS
from shelfcast.plans.shop_sql import (
    DATED_SALES,
    DATED_TRAFFIC,
    FIRST_TRAFFIC_ROWS,
    PRICED_SALES,
)

MAPPED_SALES = f"""
SELECT data_date, own_week, sku_id, goods_id, goods_num, goods_price, orginal_shop_price, loaded_at
FROM ({PRICED_SALES}) LEFT JOIN sku_map USING (sku_id)
"""

PRICED_WEEKLY_SALES = f"""
SELECT sku_id, own_week, sum(coalesce(goods_num, 0))::BIGINT AS units, count(*) AS row_count,
    sum(goods_price)::DOUBLE / count(goods_price) AS goods_price
FROM ({PRICED_SALES})
WHERE sku_id IS NOT NULL
GROUP BY sku_id, own_week
"""

CLOSED_WEEKS = f"""
SELECT sku_id, own_week, coalesce(sum(goods_num) FILTER (NOT late), 0)::BIGINT AS units,
    coalesce(sum(goods_num) FILTER (late), 0)::BIGINT AS late_units,
    count(*) FILTER (late) AS late_rows
FROM (SELECT *, loaded_at >= DATE '2018-03-20' - 7 * own_week AS late FROM ({DATED_SALES}))
WHERE sku_id IS NOT NULL
GROUP BY sku_id, own_week
"""

SELLING_TARGET_FORECAST = f"""
SELECT sku_id, level, week1, week2, week3, week4, week5
FROM ({TARGET_LEVELS})
WHERE level IS NOT NULL
"""

GOODS_TRAFFIC_WINDOWS = f"""
SELECT goods_id, win::INTEGER AS win,
    sum(if(own_week = win - 1, goods_click, 0))::BIGINT AS click_win,
    sum(if(own_week BETWEEN 0 AND win - 1, cart_click, 0))::BIGINT AS cart_win,
    sum(if(own_week BETWEEN 0 AND win - 1, favorites_click, 0))::BIGINT AS favorites_win,
    sum(if(own_week BETWEEN 0 AND win - 1, sales_uv, 0))::BIGINT AS uv_win
FROM (SELECT *, unnest(range(1, 9)) AS win FROM ({WEEKLY_TRAFFIC}))
GROUP BY goods_id, win
"""

GOODS_LAUNCH_DATES = (
    f"SELECT goods_id, line_no, open_date, last_seen FROM ({FIRST_TRAFFIC_ROWS})"
)

WEEKLY_UNITS_PER_CLICK = f"""
WITH sold AS (
    SELECT goods_id, own_week, sum(coalesce(goods_num, 0))::BIGINT AS units
    FROM ({DATED_SALES}) JOIN sku_map USING (sku_id)
    GROUP BY goods_id, own_week),
clicked AS (
    SELECT goods_id, own_week, sum(coalesce(goods_click, 0))::BIGINT AS goods_click
    FROM ({DATED_TRAFFIC})
    GROUP BY goods_id, own_week)
SELECT *, units / nullif(goods_click, 0) AS units_per_click
FROM sold FULL JOIN clicked USING (goods_id, own_week)
WHERE goods_id IS NOT NULL
"""
