"""DuckDB reference SQL for `incremental`, computing each result as a full rebuild."""

from shelfcast.plans.history_sql import weekly_pivot_sql
from shelfcast.plans.shop_sql import DATED_SALES

MERGED_WEEKLY_SALES = f"""
SELECT sku_id, own_week, sum(coalesce(goods_num, 0))::BIGINT AS units, count(*) AS row_count,
    max(if(loaded_at < TIMESTAMP '2018-03-03', 0, (loaded_at::DATE - DATE '2018-03-03') // 7 + 1))
        ::INTEGER AS last_batch
FROM ({DATED_SALES})
WHERE sku_id IS NOT NULL
GROUP BY sku_id, own_week
"""

ADVANCED_SALES_WINDOW = f"""
SELECT sku_id,
    CASE WHEN bool_and(in_second_load) THEN 'new'
        WHEN bool_or(in_second_load AND own_week BETWEEN 1 AND 14) THEN 'restated'
        ELSE 'shifted' END AS status,
    {weekly_pivot_sql("goods_num", "sales")}
FROM (SELECT *, loaded_at >= TIMESTAMP '2018-03-11' AS in_second_load FROM ({DATED_SALES}))
WHERE sku_id IS NOT NULL
GROUP BY sku_id
"""
