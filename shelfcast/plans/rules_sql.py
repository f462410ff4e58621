"""DuckDB SQL equivalents of the jobs in `rules`."""

from shelfcast.plans.features_sql import (
    LEVEL_DENOMINATOR,
    LEVEL_NUMERATORS,
    RECENCY_LEVEL,
    SALES_SHARES,
)
from shelfcast.plans.history_sql import WEEKLY_SALES
from shelfcast.plans.shop_sql import (
    ANCHOR,
    DATED_SALES,
    TARGET_CATALOG,
    expand_template,
)

_HORIZONS = range(1, 6)
HORIZON_FACTORS = "([1, 1.3, 1.7, 2.23125, 0.74375]::DOUBLE[])"
_SEASON_FACTOR = """(CASE WHEN goods_season = 4 THEN 0.5 WHEN goods_season IN (1, 2, 3) THEN 0.9
    ELSE 1 END)::DOUBLE"""

TARGET_LEVELS = f"""
SELECT *, {expand_template(_HORIZONS, f"adjusted * {HORIZON_FACTORS}[#] AS week#")}
FROM (
    SELECT *, {_SEASON_FACTOR} AS season_factor, level * {_SEASON_FACTOR} AS adjusted
    FROM ({TARGET_CATALOG}) JOIN ({RECENCY_LEVEL}) USING (sku_id)
    WHERE frame = 'score')
"""

RULE_FORECAST = (
    f"SELECT sku_id, week1, week2, week3, week4, week5 FROM ({TARGET_LEVELS})"
)


def _forecast_as_of_sql(weeks_ago: int) -> str:
    anchor = f"({ANCHOR} - {7 * weeks_ago})"
    loaded_sales_sql = f"(SELECT * FROM goods_sale WHERE loaded_at < {anchor} + 2)"
    forecast_sql = RULE_FORECAST.replace(ANCHOR, anchor).replace(
        "goods_sale", loaded_sales_sql
    )
    return f"SELECT {anchor} AS anchor, * FROM ({forecast_sql})"


FORECAST_OF_ARRIVED_SALES = f"SELECT * EXCLUDE (anchor) FROM ({_forecast_as_of_sql(0)})"

WEEKLY_FORECASTS = "\nUNION ALL ".join(map(_forecast_as_of_sql, range(6)))

RULE_BACKTEST = f"""
WITH weekly AS (SELECT * FROM ({WEEKLY_SALES}) JOIN forecast_targets USING (sku_id)),
replayed AS (SELECT *, unnest(range(11, 40)) AS origin FROM weekly),
levels AS (
    SELECT sku_id, origin,
        sum(coalesce(numerator, 0) * units)::DOUBLE / {LEVEL_DENOMINATOR} AS level
    FROM (SELECT *, own_week - origin AS j FROM replayed) LEFT JOIN ({LEVEL_NUMERATORS}) USING (j)
    GROUP BY sku_id, origin
    HAVING max(own_week) >= origin),
cells AS (
    SELECT *, origin - 6 - k AS own_week
    FROM (SELECT origin, unnest(range(1, 6)) AS k FROM range(11, 40) AS origins(origin))),
outcomes AS (
    SELECT origin, k, coalesce(units, 0) AS actual,
        level * {_SEASON_FACTOR} * {HORIZON_FACTORS}[k] AS forecast
    FROM levels
    JOIN ({TARGET_CATALOG}) USING (sku_id)
    JOIN cells USING (origin)
    LEFT JOIN weekly USING (sku_id, own_week))
SELECT origin::INTEGER AS origin_week, k::INTEGER AS horizon, count(actual) AS sku_count,
    coalesce(sum(actual), 0)::BIGINT AS actual_units, coalesce(sum(forecast), 0) AS forecast_units,
    sqrt(avg(pow(forecast - actual, 2))) AS rmse, avg(abs(forecast - actual)) AS mae
FROM cells LEFT JOIN outcomes USING (origin, k)
GROUP BY origin, k
"""

FORECAST_REVISIONS = f"""
WITH replayed AS (
    SELECT sku_id, goods_num, loaded_at, origin, own_week - origin AS j
    FROM (SELECT *, unnest([0, 1]) AS origin FROM ({DATED_SALES}))),
terms AS (
    SELECT *, (numerator * goods_num)::DOUBLE AS term
    FROM replayed JOIN ({LEVEL_NUMERATORS}) USING (j)),
levels AS (
    SELECT sku_id,
        coalesce(sum(term) FILTER (origin = 1 AND loaded_at < TIMESTAMP '2018-03-11'), 0)
            / {LEVEL_DENOMINATOR} AS previous_level,
        coalesce(sum(term) FILTER (origin = 1), 0) / {LEVEL_DENOMINATOR} AS restated,
        coalesce(sum(term) FILTER (origin = 0), 0) / {LEVEL_DENOMINATOR} AS level
    FROM forecast_targets LEFT JOIN terms USING (sku_id)
    GROUP BY sku_id)
SELECT sku_id, previous_level, restated - previous_level AS late_effect,
    level - restated AS new_week_effect, level
FROM levels
"""

FORECAST_ROLLUP = f"""
SELECT hierarchy, coalesce(id, 'nan') AS group_id, count(*) AS sku_count,
    count(week1) AS forecast_count, {expand_template(_HORIZONS, "sum(coalesce(week#, 0)) AS week#")}
FROM (
    SELECT *, unnest(['goods', 'brand', 'cat1', 'path', 'all']) AS hierarchy,
        unnest([goods_id, brand_id, cat_level1_id, category_path, 'all']) AS id
    FROM ({TARGET_LEVELS}))
GROUP BY hierarchy, group_id
"""

COLD_START_LEVELS = f"""
SELECT sku_id, coalesce(own, goods, peers, everyone) AS level,
    CASE WHEN own IS NOT NULL THEN 'own' WHEN goods IS NOT NULL THEN 'goods'
        WHEN peers IS NOT NULL THEN 'path' WHEN everyone IS NOT NULL THEN 'all' END AS source
FROM (
    SELECT sku_id, level AS own,
        if(goods_id IS NULL, NULL, avg(level) OVER (PARTITION BY goods_id)) AS goods,
        avg(level) OVER (PARTITION BY category_path) AS peers, avg(level) OVER () AS everyone
    FROM ({TARGET_LEVELS}))
"""

TOP_DOWN_LEVELS = f"""
SELECT *, if(goods_share IS NULL, own_level, goods_level * goods_share) AS level
FROM (
    SELECT sku_id, goods_id, level AS own_level,
        if(goods_id IS NULL, NULL, sum(coalesce(level, 0)) OVER (PARTITION BY goods_id))
            AS goods_level,
        goods_share
    FROM ({TARGET_LEVELS}) JOIN ({SALES_SHARES}) USING (sku_id, frame)
    WHERE win = 8)
"""
