"""DuckDB reference SQL for `quality`."""

from shelfcast.plans.history_sql import WEEKLY_SALES
from shelfcast.plans.shop_sql import (
    DATED_SALES,
    DATED_TRAFFIC,
    parse_date_sql,
    parse_price_sql,
    clean_price_sql,
)

FAULTY_VALUES = f"""
WITH cells AS (
    SELECT 'sales' AS fact, sku_id AS entity_id, loaded_at,
        unnest(['data_date', 'sku_id', 'goods_num', 'goods_price', 'orginal_shop_price'])
            AS column_name,
        unnest([data_date, sku_id, goods_num::VARCHAR, goods_price, orginal_shop_price]) AS cell
    FROM goods_sale
    UNION ALL
    SELECT 'traffic', goods_id, loaded_at, unnest(['data_date', 'goods_id', 'onsale_days']),
        unnest([data_date, goods_id, onsale_days::VARCHAR])
    FROM goods_daily)
SELECT fact, entity_id, loaded_at, column_name,
    if(cell IS NULL, 'missing', 'malformed') AS reason, cell AS raw_value
FROM cells
WHERE CASE
    WHEN column_name LIKE '%price' THEN {clean_price_sql("cell")} != '' AND {parse_price_sql("cell")} IS NULL
    WHEN column_name = 'data_date' THEN {parse_date_sql("cell")} IS NULL
    ELSE cell IS NULL END
"""

KEY_INTEGRITY_REPORT = """
WITH checked AS (
    SELECT 'sale_sku_unmapped' AS check_name, sku_id AS id,
        (sku_id IN (SELECT sku_id FROM sku_map)) IS NOT TRUE AS failed
    FROM goods_sale
    UNION ALL
    SELECT 'traffic_goods_unknown', goods_id,
        (goods_id IN (SELECT goods_id FROM goods_info)) IS NOT TRUE
    FROM goods_daily
    UNION ALL
    SELECT 'map_goods_unknown', goods_id,
        (goods_id IN (SELECT goods_id FROM goods_info)) IS NOT TRUE
    FROM sku_map
    UNION ALL
    SELECT 'target_unmapped', sku_id, (sku_id IN (SELECT sku_id FROM sku_map)) IS NOT TRUE
    FROM forecast_targets
    UNION ALL
    SELECT 'traffic_day_repeated', goods_id, goods_id IS NOT NULL AND data_date IS NOT NULL
        AND row_number() OVER (PARTITION BY goods_id, data_date ORDER BY line_no) > 1
    FROM goods_daily
    UNION ALL
    SELECT 'sale_row_repeated', sku_id, row_number() OVER (
        PARTITION BY data_date, sku_id, goods_num, goods_price, orginal_shop_price, loaded_at) > 1
    FROM goods_sale),
checks AS (
    SELECT unnest(['sale_sku_unmapped', 'traffic_goods_unknown', 'map_goods_unknown',
        'target_unmapped', 'traffic_day_repeated', 'sale_row_repeated']) AS check_name)
SELECT check_name, count(failed) AS rows_checked, count(*) FILTER (failed) AS rows_failed,
    count(DISTINCT id) FILTER (failed) AS ids_failed
FROM checks LEFT JOIN checked USING (check_name)
GROUP BY check_name
"""

TARGET_COVERAGE = f"""
WITH sold AS (
    SELECT sku_id, count(*) AS sale_rows, min(data_date) AS first_sale, max(data_date) AS last_sale
    FROM ({DATED_SALES})
    GROUP BY sku_id),
selling AS (
    SELECT sku_id, count(*) AS weeks
    FROM ({WEEKLY_SALES})
    WHERE own_week BETWEEN 0 AND 14 AND units > 0
    GROUP BY sku_id)
SELECT sku_id, goods_id IS NOT NULL AS mapped,
    (goods_id IN (SELECT goods_id FROM goods_info)) IS TRUE AS catalogued,
    (goods_id IN (SELECT goods_id FROM ({DATED_TRAFFIC}))) IS TRUE AS has_traffic,
    coalesce(sale_rows, 0) AS sale_rows, first_sale, last_sale,
    coalesce(weeks, 0)::INTEGER AS selling_weeks
FROM forecast_targets
LEFT JOIN sku_map USING (sku_id)
LEFT JOIN sold USING (sku_id)
LEFT JOIN selling USING (sku_id)
"""

LAUNCH_DATE_CONFLICTS = f"""
SELECT goods_id, count(DISTINCT launch) AS date_count, min(launch) AS earliest,
    max(launch) AS latest, first(launch ORDER BY line_no) AS by_file_order,
    first(launch ORDER BY data_date, onsale_days) AS by_date_order
FROM (SELECT *, data_date - onsale_days AS launch FROM ({DATED_TRAFFIC}))
WHERE goods_id IS NOT NULL AND launch IS NOT NULL
GROUP BY goods_id
HAVING date_count > 1
"""

DEMAND_CLASSES = f"""
WITH skus AS (
    SELECT sku_id, count(units) AS selling_weeks,
        (max(own_week) + 1) / count(units) AS mean_interval,
        (count(units) * sum(units * units) - sum(units) * sum(units)) / (sum(units) * sum(units))
            AS size_variation
    FROM forecast_targets
    LEFT JOIN (SELECT * FROM ({WEEKLY_SALES}) WHERE own_week >= 0 AND units > 0) USING (sku_id)
    GROUP BY sku_id)
SELECT *, coalesce(
    ['smooth', 'erratic', 'intermittent', 'lumpy']
        [1 + (size_variation >= 0.49)::INTEGER + 2 * (mean_interval >= 1.32)::INTEGER],
    'none') AS demand_class
FROM skus
"""

STOCKOUT_SUSPECTS = f"""
WITH sold AS (SELECT * FROM ({DATED_SALES}) WHERE goods_num > 0),
pauses AS (
    SELECT sku_id, data_date + 1 AS first_day,
        lead(data_date) OVER (PARTITION BY sku_id ORDER BY data_date) AS next_sale,
        (coalesce(next_sale, DATE '2018-03-17') - first_day)::INTEGER AS days_out
    FROM (SELECT DISTINCT sku_id, data_date FROM sold))
SELECT sku_id, first_day, days_out, count(DISTINCT data_date) AS selling_days,
    exp(lgamma(29) - lgamma(29 - selling_days)
        + lgamma(29 - selling_days + days_out) - lgamma(29 + days_out)) AS chance,
    sum(goods_num) * days_out / 28 AS missed_units, next_sale IS NULL AS is_open
FROM pauses JOIN sold USING (sku_id)
WHERE days_out > 0 AND first_day - data_date BETWEEN 1 AND 28
GROUP BY sku_id, first_day, days_out, next_sale
HAVING chance < 1e-4
"""

TRAFFIC_SPIKES = f"""
WITH days AS (
    SELECT goods_id, data_date, sum(coalesce(goods_click, 0))::BIGINT AS clicks,
        sum(coalesce(cart_click, 0))::BIGINT AS carts, clicks / (greatest(carts, 0) + 1) AS per_cart
    FROM ({DATED_TRAFFIC})
    GROUP BY goods_id, data_date),
usual AS (
    SELECT goods_id, median(clicks) AS usual_clicks, median(per_cart) AS usual_per_cart
    FROM days
    GROUP BY goods_id)
SELECT goods_id, data_date, clicks AS goods_click, carts AS cart_click, usual_clicks
FROM days JOIN usual USING (goods_id)
WHERE clicks >= 10 * greatest(usual_clicks, 1) AND per_cart >= 10 * greatest(usual_per_cart, 1)
"""
