"""DuckDB reference queries for the `deliveries` jobs."""

from shelfcast.plans.shop_sql import OWN_WEEK, parse_date_sql, parse_price_sql


def _fields(line: str) -> str:
    """A line's unquoted fields, or null if it has an unclosed quote."""
    return f"""CASE WHEN len(regexp_extract_all({line}, '"')) % 2 = 0 THEN list_transform(
        regexp_extract_all({line} || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) END"""


def _field_expr(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


ACCEPTED_FILES = rf"""
WITH files AS (
    SELECT file_name, file_id, loaded_at,
        regexp_split_to_array(regexp_replace(body, '^' || chr(65279), ''), '\r?\n') AS lines
    FROM sale_files)
SELECT *
FROM (SELECT *, {_fields("lines[1]")} AS names FROM files)
WHERE list_sort(list_filter(names, lambda name: name IN
        ('data_date', 'goods_num', 'goods_price', 'orginal_shop_price', 'sku_id')))
    = ['data_date', 'goods_num', 'goods_price', 'orginal_shop_price', 'sku_id']
"""

DELIVERED_SALES = f"""
WITH lines AS (SELECT file_id, names, unnest(lines[2:]) AS line FROM ({ACCEPTED_FILES})),
sales AS (
    SELECT file_id, {parse_date_sql(_field_expr("data_date"))} AS data_date, {_field_expr("sku_id")} AS sku_id,
        try_cast(regexp_extract({_field_expr("goods_num")}, '^-?[0-9]+$') AS BIGINT) AS goods_num,
        {parse_price_sql(_field_expr("goods_price"))} AS goods_price,
        {parse_price_sql(_field_expr("orginal_shop_price"))} AS orginal_shop_price
    FROM (SELECT *, {_fields("line")} AS fields FROM lines)
    WHERE len(fields) = len(names))
SELECT * FROM sales WHERE data_date IS NOT NULL
"""

CURRENT_DELIVERED_SALES = f"""
WITH versions AS (
    SELECT file_name, file_id
    FROM ({ACCEPTED_FILES})
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY loaded_at DESC, file_id DESC) = 1)
SELECT file_name, file_id, data_date, {OWN_WEEK} AS own_week, sku_id, goods_num, goods_price,
    orginal_shop_price
FROM versions JOIN ({DELIVERED_SALES}) USING (file_id)
"""
