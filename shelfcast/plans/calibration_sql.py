"""DuckDB reference queries for the non-iterative steps of `calibration`."""

from shelfcast.plans.history_sql import WEEKLY_SALES
from shelfcast.plans.shop_sql import SKU_CATALOG

SEASON_HORIZON_FACTORS = f"""
WITH used AS (
    SELECT sku_id, goods_season, own_week, units AS sold
    FROM ({WEEKLY_SALES}) JOIN ({SKU_CATALOG}) USING (sku_id)
    WHERE goods_season IS NOT NULL
    QUALIFY max(own_week) OVER (PARTITION BY sku_id) >= 52)
SELECT goods_season, k::INTEGER AS horizon, count(DISTINCT sku_id) AS sku_count,
    sum(if(own_week IN (52, 53), sold, 0)) / 2 AS base_units,
    sum(if(own_week = 46 - k, sold, 0))::BIGINT AS units, units / nullif(base_units, 0) AS factor
FROM (SELECT *, unnest(range(1, 6)) AS k FROM used)
GROUP BY goods_season, k
"""

# The SKU-week observations used to fit the market-wide week factors.
WEEK_FACTOR_CELLS = f"""
WITH weekly AS ({WEEKLY_SALES}),
spans AS (
    SELECT sku_id, range(greatest(min(own_week), 0), least(max(own_week), 14) + 1) AS weeks
    FROM weekly
    GROUP BY sku_id)
SELECT sku_id, own_week, greatest(coalesce(units, 0), 0) AS units
FROM (SELECT sku_id, unnest(weeks) AS own_week FROM spans) LEFT JOIN weekly USING (sku_id, own_week)
"""
