"""DuckDB reference SQL for `history`."""

from shelfcast.plans.shop_sql import (
    ANCHOR,
    DATED_SALES,
    FIRST_TRAFFIC_ROWS,
    PRICED_SALES,
    TARGET_CATALOG,
    TARGET_GOODS,
    TARGET_TRAFFIC,
    parse_date_sql,
    parse_price_sql,
    clean_price_sql,
    expand_template,
)

MEASURES = ("goods_click", "cart_click", "favorites_click", "sales_uv")


def weekly_pivot_sql(measure: str, prefix: str) -> str:
    """Build SQL expressions that sum `measure` into one column per week, for weeks 0 to 14."""
    template = (
        f"coalesce(sum({measure}) FILTER (own_week = #), 0)::BIGINT AS {prefix}_#"
    )
    return expand_template(range(15), template)


CLEAN_PRICES = f"""
SELECT day AS data_date, sku_id, goods_num, paid AS goods_price, list AS orginal_shop_price,
    (paid IS NULL AND coalesce(paid_text, '') != '')
        OR (list IS NULL AND coalesce(list_text, '') != '') AS bad_price
FROM (
    SELECT sku_id, goods_num, {parse_date_sql("data_date")} AS day,
        {parse_price_sql("goods_price")} AS paid, {clean_price_sql("goods_price")} AS paid_text,
        {parse_price_sql("orginal_shop_price")} AS list, {clean_price_sql("orginal_shop_price")} AS list_text
    FROM goods_sale)
"""

LAUNCH_DATES = f"""
SELECT goods_id, line_no, data_date, open_date,
    ({ANCHOR} - open_date)::INTEGER AS onsale_train,
    (DATE '2018-05-07' - open_date)::INTEGER AS onsale_test
FROM ({FIRST_TRAFFIC_ROWS})
WHERE goods_id IN ({TARGET_GOODS})
"""

WEEKLY_SALES = f"""
SELECT sku_id, own_week, sum(coalesce(goods_num, 0))::BIGINT AS units
FROM ({DATED_SALES})
WHERE sku_id IS NOT NULL
GROUP BY sku_id, own_week
"""

WEEKLY_TRAFFIC = f"""
SELECT goods_id, own_week, {", ".join(f"sum(coalesce({m}, 0))::BIGINT AS {m}" for m in MEASURES)}
FROM ({TARGET_TRAFFIC})
GROUP BY goods_id, own_week
"""

SALES_PIVOT = f"""
SELECT sku_id, {weekly_pivot_sql("units", "sales")}
FROM ({WEEKLY_SALES})
GROUP BY sku_id
"""

TRAFFIC_PIVOT = f"""
SELECT goods_id, {", ".join(weekly_pivot_sql(measure, measure) for measure in MEASURES)}
FROM ({WEEKLY_TRAFFIC})
GROUP BY goods_id
"""

MEAN_PRICES = f"""
SELECT *, orginal_shop_price - goods_price AS discount
FROM (
    SELECT sku_id,
        sum(orginal_shop_price)::DOUBLE / count(orginal_shop_price) AS orginal_shop_price,
        sum(goods_price)::DOUBLE / count(goods_price) AS goods_price
    FROM ({PRICED_SALES})
    WHERE sku_id IS NOT NULL
    GROUP BY sku_id)
"""

SKU_PANEL = f"""
SELECT *
FROM ({TARGET_CATALOG})
LEFT JOIN (SELECT * EXCLUDE (line_no, data_date) FROM ({LAUNCH_DATES})) USING (goods_id)
LEFT JOIN ({MEAN_PRICES}) USING (sku_id)
LEFT JOIN ({SALES_PIVOT}) USING (sku_id)
LEFT JOIN ({TRAFFIC_PIVOT}) USING (goods_id)
"""

TARGET_WEEKS = f"""
WITH weekly AS ({WEEKLY_SALES})
SELECT sku_id, own_week,
    CASE WHEN sku_id IN (SELECT sku_id FROM weekly) THEN coalesce(units, 0) END AS units
FROM (SELECT sku_id, unnest(range(15)) AS own_week FROM forecast_targets)
LEFT JOIN weekly USING (sku_id, own_week)
"""

# With unit variances, the weight of week j in smoothed week i is a product of two Fibonacci
# numbers divided by the 31st Fibonacci number. The weight of week 0 is doubled.
SMOOTHER_DENOMINATOR = 1346269
SMOOTHER_NUMERATORS = """
SELECT i, j,
    (if(j = 0, 2, 1)
        * round(pow((1 + sqrt(5)) / 2, 2 * least(i, j) + 2) / sqrt(5))
        * round(pow((1 + sqrt(5)) / 2, 29 - 2 * greatest(i, j)) / sqrt(5)))::HUGEINT AS numerator
FROM (SELECT i, unnest(range(15)) AS j FROM range(15) AS weeks(i))
"""

SMOOTHED_WEEKS = f"""
SELECT sku_id, i AS own_week, sum(numerator * units) AS numerator,
    sum(numerator * units)::DOUBLE / {SMOOTHER_DENOMINATOR} AS smoothed
FROM ({TARGET_WEEKS}) JOIN ({SMOOTHER_NUMERATORS}) ON own_week = j
GROUP BY sku_id, i
"""

SMOOTH_SALES = f"""
SELECT sku_id, {expand_template(range(15), "max(smoothed) FILTER (own_week = #) AS sales_smo_#")}
FROM ({SMOOTHED_WEEKS})
GROUP BY sku_id
"""

# The same smoother weights for a series of weeks 0 to n, rearranged to avoid overflow.
SMOOTH_FULL_HISTORY = f"""
WITH sold AS (SELECT sku_id, own_week AS j, units FROM ({WEEKLY_SALES}) WHERE own_week >= 0),
weeks AS (
    SELECT sku_id, n, unnest(range(n + 1)) AS i, (3 - sqrt(5)) / 2 AS decay
    FROM (SELECT sku_id, max(j) AS n FROM sold GROUP BY sku_id))
SELECT sku_id, i::INTEGER AS own_week, sum(if(i = j, units, 0))::BIGINT AS units,
    sum(units * if(j = 0, 2, 1) * pow(decay, abs(i - j))
        * (1 - pow(decay, 2 * least(i, j) + 2)) * (1 + pow(decay, 2 * (n - greatest(i, j)) + 1))
        / sqrt(5) / (1 + pow(decay, 2 * n + 3))) AS smoothed
FROM weeks JOIN sold USING (sku_id)
GROUP BY sku_id, i
"""
