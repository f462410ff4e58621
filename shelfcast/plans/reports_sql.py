"""DuckDB reference SQL for `reports`, including exact values for its approximate aggregates."""

from shelfcast.plans.history_sql import MEASURES, TARGET_WEEKS
from shelfcast.plans.shop_sql import (
    ANCHOR,
    CATALOGUED_SALES,
    DATED_TRAFFIC,
    FIRST_TRAFFIC_ROWS,
    TARGET_CATALOG,
)

CATEGORY_FUNNEL = f"""
WITH facts AS (
    SELECT coalesce(cat_level1_id, 'nan') AS category, own_week, {", ".join(MEASURES)}
    FROM ({DATED_TRAFFIC}) LEFT JOIN goods_info USING (goods_id)
    UNION ALL BY NAME
    SELECT coalesce(cat_level1_id, 'nan') AS category, own_week, goods_num AS units
    FROM ({CATALOGUED_SALES})),
sums AS (
    SELECT category AS cat_level1_id, own_week,
        {", ".join(f"sum(coalesce({m}, 0))::BIGINT AS {m}" for m in (*MEASURES, "units"))}
    FROM facts
    GROUP BY category, own_week)
SELECT *, cart_click / nullif(goods_click, 0) AS cart_rate,
    sales_uv / nullif(goods_click, 0) AS buyer_rate,
    units / nullif(goods_click, 0) AS units_per_click
FROM sums
"""

_RECENT_UNITS = f"""
SELECT sku_id, category_path, sum(units)::BIGINT AS units
FROM ({TARGET_WEEKS}) JOIN ({TARGET_CATALOG}) USING (sku_id)
WHERE own_week < 8
GROUP BY sku_id, category_path
"""

TOP_SKUS_PER_CATEGORY = f"""
SELECT category_path,
    (row_number() OVER (PARTITION BY category_path ORDER BY units DESC, sku_id))::INTEGER AS place,
    sku_id, units, units / sum(units) OVER (PARTITION BY category_path) AS path_share
FROM ({_RECENT_UNITS})
WHERE units > 0
QUALIFY place <= 10
"""

LAUNCH_CURVE = f"""
SELECT cat_level1_id, floor((data_date - open_date) / 7)::INTEGER AS age_week,
    sum(coalesce(goods_num, 0))::BIGINT AS units, count(DISTINCT goods_id) AS goods_count,
    units / goods_count AS units_per_goods
FROM ({CATALOGUED_SALES})
JOIN (SELECT goods_id, open_date FROM ({FIRST_TRAFFIC_ROWS})) USING (goods_id)
WHERE cat_level1_id IS NOT NULL AND open_date IS NOT NULL
GROUP BY cat_level1_id, age_week
"""

PRICE_RESPONSE = f"""
WITH weeks AS (
    SELECT cat_level1_id, sku_id, sum(goods_num) AS units, avg(goods_price) AS price
    FROM ({CATALOGUED_SALES})
    WHERE cat_level1_id IS NOT NULL
    GROUP BY cat_level1_id, sku_id, own_week
    HAVING units > 0 AND price > 0),
centred AS (
    SELECT cat_level1_id, sku_id, ln(price) - avg(ln(price)) OVER (PARTITION BY sku_id) AS x,
        ln(units) - avg(ln(units)) OVER (PARTITION BY sku_id) AS y
    FROM weeks)
SELECT cat_level1_id, count(*) AS observations, count(DISTINCT sku_id) AS sku_count,
    if(sum(x * x) >= 1e-9, sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred
GROUP BY cat_level1_id
"""

SALES_SPECTRUM = f"""
WITH days AS (
    SELECT category_path, {ANCHOR} - data_date AS d, sum(coalesce(goods_num, 0))::DOUBLE AS x
    FROM ({CATALOGUED_SALES})
    WHERE d BETWEEN 0 AND 363
    GROUP BY category_path, d)
SELECT category_path, k::INTEGER AS cycles, 364 / k AS period_days,
    sqrt(pow(sum(x * cos(2 * pi() * k * d / 364)), 2)
        + pow(sum(x * sin(2 * pi() * k * d / 364)), 2)) / 364 AS amplitude
FROM (SELECT *, unnest(range(1, 183)) AS k FROM days)
GROUP BY category_path, k
"""

PRICE_QUANTILES = f"""
WITH prices AS (
    SELECT coalesce(cat_level1_id, 'nan') AS category,
        list(goods_price ORDER BY goods_price) AS ordered
    FROM ({CATALOGUED_SALES})
    WHERE goods_price IS NOT NULL
    GROUP BY category)
SELECT category AS cat_level1_id, pct, len(ordered) AS price_count,
    ordered[ceil(pct * len(ordered) / 100)::BIGINT] AS price
FROM (SELECT *, unnest([1, 25, 50, 75, 99]) AS pct FROM prices)
"""

BEST_SELLERS = f"""
SELECT sku_id, category_path, sum(goods_num)::BIGINT AS units,
    (sum(sum(goods_num)) OVER (PARTITION BY category_path))::BIGINT AS path_units
FROM ({CATALOGUED_SALES})
WHERE sku_id IS NOT NULL AND goods_num > 0
GROUP BY sku_id, category_path
QUALIFY units * 50 >= path_units
"""

EXACT_SELLING_SKUS = f"""
SELECT coalesce(cat_level1_id, 'nan') AS cat_level1_id, (own_week - back)::INTEGER AS own_week,
    count(*) FILTER (back = 0) AS sale_rows, count(DISTINCT sku_id) FILTER (back = 0) AS skus_week,
    count(DISTINCT sku_id) AS skus_8_weeks
FROM (SELECT *, unnest(range(8)) AS back FROM ({CATALOGUED_SALES}))
WHERE sku_id IS NOT NULL AND goods_num > 0
GROUP BY 1, 2
HAVING sale_rows > 0
"""

EXACT_CATEGORY_PERCENTILE = f"""
SELECT *, if(units IS NULL, NULL, (rank() OVER rising - 1 + count(*) OVER rising) / 2)
    / count(units) OVER (PARTITION BY category_path) AS rank_fraction
FROM ({_RECENT_UNITS})
WINDOW rising AS (PARTITION BY category_path ORDER BY units NULLS LAST)
"""
