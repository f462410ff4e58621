"""Synthetic test data for a small shop, covering malformed values, missing data and key skew."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support import week_date_str, product_row, sale_row, traffic_row

BAD_DATES = [
    *(
        None,
        "",
        "n/a",
        "2018-03-01",
        " 20180105",
        "20180105 ",
        "2018031",
        "20180230",
        "20171301",
    ),
    *(
        "00000000",
        "00000101",
        "+2018011",
        "0180305 ",
        "2018.301",
        "٢٠١٨٠٣٠١",
        "20180301\n",
    ),
]
PRICES = [
    *(
        None,
        "",
        " ",
        ",",
        "0",
        "-3.5",
        "25",
        " 12 ",
        "1,146.99",
        "0.00005",
        "99999999999999.99995",
    ),
    *(
        "n/a",
        "NaN",
        "1e3",
        "+5",
        ".5",
        "5.",
        "12.5.0",
        "1 299.00",
        "١٢٥",
        "7\n",
        "\t7",
        "x" * 3000,
    ),
]
BYTE_ORDER_MARK = "\ufeff"
HEADER = "data_date,sku_id,goods_num,goods_price,orginal_shop_price"

# IDs that expose bugs in quoting, trimming or case folding.
EDGE_CASE_SKUS = [
    "",
    " s0",
    "s0 ",
    "S0",
    'a,"b"',
    "two\nlines",
    "nan",
    "é",
    "😀",
    "\uffee",
]
EDGE_CASE_SKUS += [
    "cr\rid",
    "crlf\r\nid",
    "#first",
    "back\\",
    "\ttab",
    "nul\0",
    "NULL",
    '"',
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of all six input tables, keyed by table name."""
    rng = random.Random(7)
    skus = [f"s{n}" for n in range(420)] + EDGE_CASE_SKUS
    goods_ids = [f"g{n}" for n in range(24)] + ["", "nan", "G0"]

    # Map a third of the SKUs to one goods ID to create a hot key.
    parent_ids = [*goods_ids, None, "uncatalogued"]
    sku_map = [
        (sku, "g0" if n % 3 == 0 else rng.choice(parent_ids))
        for n, sku in enumerate(skus)
    ]
    targets = [sku for n, sku in enumerate(skus) if n % 9 != 8 or sku in EDGE_CASE_SKUS]
    targets += [
        "unmapped",
        "never",
        "long ago",
        "ahead",
        "undated",
        "no units",
        "returned",
    ]
    return {
        "goods_sale": _make_sales_rows(rng, skus[:150] + EDGE_CASE_SKUS),
        "goods_daily": _make_traffic_rows(
            rng, [*goods_ids[:20], "", "uncatalogued", None]
        ),
        "sku_map": sku_map + [("never", "lonely"), ("returned", "g1")],
        "goods_info": [_random_product_row(rng, goods_id) for goods_id in goods_ids]
        + [product_row("lonely", "abcde")],
        "forecast_targets": [(sku,) for sku in targets],
        "sale_files": _make_file_rows(),
    }


def _random_product_row(rng: random.Random, goods_id: str) -> tuple:
    top_category = rng.choice(["1", "1", "2", "nan", None])
    subcategories = rng.choice(
        [("a", "b", "-1", None), ("a", "b", "-1", None), (None,) * 4, ("", *"xyz")]
    )
    brand = rng.choice(["big", "big", "small", "nan", None])
    return product_row(
        goods_id,
        (top_category, *subcategories),
        brand,
        rng.choice([0, 1, 2, 3, 4, 6, None]),
    )


def _random_date_and_load_time(rng: random.Random) -> tuple[str | None, datetime]:
    date_str = week_date_str(
        rng.choice([rng.randint(-2, 16), rng.randint(-2, 58)]), rng.randint(0, 6)
    )
    delay = timedelta(hours=rng.choice([-30, 25, 25, 25, 96, 240, 1000]))
    loaded_at = datetime.strptime(date_str, "%Y%m%d") + delay
    return (rng.choice(BAD_DATES) if rng.random() < 0.06 else date_str), loaded_at


def _make_sales_rows(rng: random.Random, skus: list[str]) -> list[tuple]:
    def random_price() -> str | None:
        return (
            rng.choice(PRICES)
            if rng.random() < 0.3
            else f"{rng.randint(500, 900) / 100}"
        )

    rows = []
    for n in range(2400):
        sku = "s0" if n % 3 == 0 else rng.choice([*skus, None, "unknown", "unmapped"])
        date_str, loaded_at = _random_date_and_load_time(rng)
        units = rng.choice([1, 1, 1, 2, 3, 0, -2, 500, None])
        rows.append(
            sale_row(sku, date_str, units, random_price(), random_price(), loaded_at)
        )
    rows += rows[:40] + [sale_row("s1", 3)] * 300
    rows += [
        sale_row("long ago", "20120229"),
        sale_row("ahead", "99991231"),
        sale_row("undated", "n/a"),
    ]
    rows += [sale_row("no units", 2, None, None, None), sale_row("returned", 1, -4)]
    # Boundary cases: rows loaded exactly at, and just before, a week close or load cutoff.
    for cutoff in (datetime(2018, 3, 3), datetime(2018, 3, 11), datetime(2018, 3, 13)):
        for loaded_at in (cutoff, cutoff - timedelta(microseconds=1)):
            rows.append(sale_row(f"edge {loaded_at}", 1, loaded=loaded_at))
    return rows


def _make_traffic_rows(rng: random.Random, goods_ids: list[str | None]) -> list[tuple]:
    rows = []
    for n, line_no in enumerate(rng.sample(range(-50, 5000), 900)):
        date_str, loaded_at = _random_date_and_load_time(rng)
        clicks, *other_counts = (
            rng.choice([0, 1, 7, 40, 90000, None]) for _ in range(4)
        )
        onsale_days = rng.choice([-1, 0, 30, 400, None])
        goods_id = "g0" if n % 3 == 0 else rng.choice(goods_ids)
        rows.append(
            traffic_row(
                line_no,
                goods_id,
                date_str,
                clicks,
                onsale_days,
                loaded_at,
                other_counts,
            )
        )
    rows += [(line_no + 10_000, *rest) for line_no, *rest in rows[:20]]
    return rows + [traffic_row(20_000, "g20", 40), traffic_row(20_001, "g21", "n/a")]


def _make_file_rows() -> list[tuple]:
    early = datetime(2017, 6, 1)
    late = datetime(2018, 1, 1)
    valid_line = "20180301,s1,2,9.50,10"
    dirty_lines = [
        valid_line,
        valid_line,
        "",
        '20180302," s,""1"" ",-3,"1,234.50", 12 ',
        '"20180303","",1.5,n/a,',
        "20180304,s1,9223372036854775808,1e3,-0.00005",
        "20180305,s1,-9223372036854775808,1,1",
        "20180306,s1,+1,1,1",
        '20180307,"s1,1,1,1',
        "20180308,s1,1,1",
        "20180309,s1,1,1,1,",
        "20180230,s1,1,1,1",
        ",,,,",
        " ",
        HEADER,
    ]
    reordered_header = (
        'note,goods_price,"sku_id",orginal_shop_price,goods_num,data_date'
    )
    windows_lines = [
        reordered_header,
        '"a, b",5,s2,6,1,20180310',
        "",
        ",5,s3,6,1,20180317",
    ]
    files = [
        ("dirty", early, "\n".join([HEADER, *dirty_lines])),
        ("windows", late, BYTE_ORDER_MARK + "\r\n".join(windows_lines)),
        ("corrected", early, f"{HEADER}\n{valid_line}\n"),
        ("corrected", late, f"{HEADER}\n20180301,s1,3,9.50,10\n"),
        ("Corrected", early, f"{HEADER}\n{valid_line}\n"),
        ("emptied", early, f"{HEADER}\n{valid_line}\n"),
        ("emptied", late, HEADER),
        ("out of order", late, f"{HEADER}\n20180301,newer,1,1,1"),
        ("out of order", early, f"{HEADER}\n20180301,older,1,1,1"),
        ("tied", late, f"{HEADER}\n20180301,lower id,1,1,1"),
        ("tied", late, f"{HEADER}\n20180301,higher id,1,1,1"),
        ("dirty", late, None),
        ("dirty", late, ""),
        ("dirty", late, BYTE_ORDER_MARK),
        ("dirty", late, f"\n{HEADER}\n{valid_line}"),
        ("dirty", late, f"{HEADER.upper()}\n{valid_line}"),
        ("dirty", late, f"{HEADER},sku_id\n{valid_line},s1"),
        ("dirty", late, f'{HEADER},"note\n{valid_line},x'),
    ]
    return [(file_id, *file) for file_id, file in enumerate(files, 1)]
