"""DuckDB SQL for the base views over the exports, shared by the other queries.

Every query in the `*_sql` modules is self-contained, reads views named after the exports, and
hardcodes the default configuration.
"""

ANCHOR = "DATE '2018-03-16'"
OWN_WEEK = f"floor(({ANCHOR} - data_date) / 7)::INTEGER"


def parse_date_sql(column: str) -> str:
    """Return SQL that parses `column` as a `yyyyMMdd` date, yielding null if invalid."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{8}}') AND {column} >= '0001'
        THEN try_strptime({column}, '%Y%m%d')::DATE END"""


def clean_price_sql(column: str) -> str:
    """Return SQL that strips commas and surrounding spaces from a price string."""
    return f"trim(replace({column}, ',', ''), ' ')"


def parse_price_sql(column: str) -> str:
    """Return SQL that parses a price string as a decimal, yielding null if invalid."""
    return f"""CASE WHEN regexp_full_match({clean_price_sql(column)}, '-?[0-9]+([.][0-9]+)?')
        THEN try_cast({clean_price_sql(column)} AS DECIMAL(18, 4)) END"""


def expand_template(indices: range, template: str) -> str:
    """Substitute each index for `#` in `template` and join the results with commas."""
    return ",\n    ".join(template.replace("#", str(index)) for index in indices)


def _dated_table_sql(table: str) -> str:
    return f"""
SELECT *, {OWN_WEEK} AS own_week
FROM (SELECT * REPLACE ({parse_date_sql("data_date")} AS data_date) FROM {table})
WHERE data_date IS NOT NULL
"""


DATED_SALES = _dated_table_sql("goods_sale")

DATED_TRAFFIC = _dated_table_sql("goods_daily")

PRICED_SALES = f"""
SELECT * REPLACE (
    {parse_price_sql("goods_price")} AS goods_price,
    {parse_price_sql("orginal_shop_price")} AS orginal_shop_price)
FROM ({DATED_SALES})
"""

TARGET_GOODS = """
SELECT DISTINCT goods_id
FROM forecast_targets JOIN sku_map USING (sku_id)
WHERE goods_id IS NOT NULL
"""

TARGET_TRAFFIC = f"SELECT * FROM ({DATED_TRAFFIC}) WHERE goods_id IN ({TARGET_GOODS})"

PATH = f"""concat_ws('_', {expand_template(range(1, 6), "coalesce(cat_level#_id, 'nan')")})"""

SKU_CATALOG = f"""
SELECT sku_id, goods_id, brand_id, goods_season, {expand_template(range(1, 6), "cat_level#_id")},
    {PATH} AS category_path
FROM sku_map JOIN goods_info USING (goods_id)
"""

TARGET_CATALOG = f"""
SELECT * REPLACE ({PATH} AS category_path)
FROM forecast_targets LEFT JOIN ({SKU_CATALOG}) USING (sku_id)
"""

CATALOGUED_SALES = f"""
SELECT * REPLACE ({PATH} AS category_path)
FROM ({PRICED_SALES}) LEFT JOIN ({SKU_CATALOG}) USING (sku_id)
"""

FIRST_TRAFFIC_ROWS = f"""
SELECT *, data_date - onsale_days AS open_date,
    max(data_date) OVER (PARTITION BY goods_id) AS last_seen
FROM ({DATED_TRAFFIC})
WHERE goods_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY goods_id ORDER BY line_no) = 1
"""
