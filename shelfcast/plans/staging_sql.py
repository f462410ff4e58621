"""DuckDB SQL equivalents of the jobs in `staging`."""

from shelfcast.plans.shop_sql import DATED_SALES, TARGET_TRAFFIC

STAGED_SALES = DATED_SALES

STAGED_TRAFFIC = TARGET_TRAFFIC

STAGED_WEEKS = f"""
SELECT fact, own_week, count(*) AS row_count, min(data_date) AS first_date,
    max(data_date) AS last_date, sum(coalesce(measure, 0))::BIGINT AS total
FROM (
    SELECT 'sales' AS fact, own_week, data_date, goods_num AS measure FROM ({STAGED_SALES})
    UNION ALL
    SELECT 'traffic', own_week, data_date, goods_click FROM ({STAGED_TRAFFIC}))
GROUP BY fact, own_week
"""
