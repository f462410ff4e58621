"""Reports on demand by category.

Sales are summed per SKU and period before they meet the catalog. The join then carries at most a
calendar's worth of rows for any SKU, however often it sold.
"""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.functions.arithmetic import safe_divide, total
from shelfcast.functions.dates import days_before, whole_weeks
from shelfcast.functions.parsing import mean_price
from shelfcast.functions.series_kernels import fourier_amplitudes
from shelfcast.operators.catalog import or_unknown, sku_catalog, with_catalog
from shelfcast.operators.columns import aggregate, with_exprs, unstack
from shelfcast.operators.launch import infer_launch_dates
from shelfcast.operators.ranking import get_top_n_per_group
from shelfcast.operators.weekly import weekly_sales
from shelfcast.sources.schemas import PAID_PRICE, TRAFFIC_MEASURES
from shelfcast.sources.scratch import materialize

WEEKS_PER_YEAR = 52

# Below this much variation in log price, a category's prices count as constant.
_MIN_PRICE_VARIATION = 1e-9


def build_category_funnel(
    sales: DataFrame, traffic: DataFrame, sku_map: DataFrame, goods_info: DataFrame
) -> DataFrame:
    """Traffic, units and their rates per click, by top category and week."""
    traffic_sums = {measure: total(measure) for measure in TRAFFIC_MEASURES}
    visits = aggregate(traffic, ["goods_id", "own_week"], **traffic_sums)
    visits = visits.join(goods_info, "goods_id", "left")
    sold = aggregate(sales, ["sku_id", "own_week"], units=total("goods_num"))
    sold = with_catalog(sold, sku_catalog(sku_map, goods_info))

    facts = visits.unionByName(sold, allowMissingColumns=True)
    funnel = aggregate(
        with_exprs(facts, cat_level1_id=or_unknown("cat_level1_id")),
        ["cat_level1_id", "own_week"],
        **traffic_sums,
        units=total("units"),
    )
    return with_exprs(
        funnel,
        cart_rate=safe_divide("cart_click", "goods_click"),
        buyer_rate=safe_divide("sales_uv", "goods_click"),
        units_per_click=safe_divide("units", "goods_click"),
    )


def rank_top_skus_by_path(
    sku_units: DataFrame, catalog: DataFrame, places: int
) -> DataFrame:
    """The SKUs with the most `units` in each category path, with `place` and the `path_units`."""
    skus = materialize(
        with_catalog(sku_units, catalog).select("category_path", "sku_id", "units")
    )
    leaders = get_top_n_per_group(skus, "category_path", "units DESC, sku_id", places)
    totals = aggregate(skus, ["category_path"], path_units="sum(units)")
    return leaders.join(totals, "category_path")


def get_top_skus_per_category(
    sales: DataFrame, targets: DataFrame, catalog: DataFrame, places: int
) -> DataFrame:
    """Each path's best-selling targets in `sales`, among those with positive units."""
    sellers = aggregate(sales, ["sku_id"], units="sum(goods_num)").filter("units > 0")
    return rank_top_skus_by_path(
        sellers.join(targets, "sku_id"), catalog, places
    ).selectExpr(
        "category_path",
        "place",
        "sku_id",
        "units",
        f"{safe_divide('units', 'path_units')} AS path_share",
    )


def compute_launch_curve(
    sales: DataFrame, traffic: DataFrame, sku_map: DataFrame, goods_info: DataFrame
) -> DataFrame:
    """Units and selling goods by top category and by product age in weeks."""
    launches = (
        infer_launch_dates(traffic)
        .select("goods_id", "open_date")
        .filter("open_date IS NOT NULL")
    )
    goods = goods_info.filter("cat_level1_id IS NOT NULL").join(launches, "goods_id")
    daily = aggregate(sales, ["sku_id", "data_date"], units=total("goods_num"))
    aged = with_exprs(
        daily.join(sku_catalog(sku_map, goods), "sku_id"),
        age_week=whole_weeks("datediff(data_date, open_date)"),
    )
    point = ["cat_level1_id", "age_week"]
    by_goods = aggregate(aged, [*point, "goods_id"], units="sum(units)")
    curve = aggregate(by_goods, point, units="sum(units)", goods_count="count(*)")
    return with_exprs(curve, units_per_goods=safe_divide("units", "goods_count"))


def estimate_season_horizon_factors(
    sales: DataFrame, catalog: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """By season code, how demand moved a year ago from the anchor to each forecast week.

    Only SKUs that were already on sale then are used, so launches do not pass for seasonality.
    """
    weeks = {
        f"units{k}": WEEKS_PER_YEAR - config.weeks_ahead(k) for k in config.horizons
    }
    sums = {
        "base": total(
            "goods_num", f"own_week IN ({WEEKS_PER_YEAR}, {WEEKS_PER_YEAR + 1})"
        ),
        **{
            name: total("goods_num", f"own_week = {week}")
            for name, week in weeks.items()
        },
    }
    skus = aggregate(sales, ["sku_id"], first_week="max(own_week)", **sums)
    used = skus.filter(f"first_week >= {WEEKS_PER_YEAR}").join(catalog, "sku_id")
    seasons = aggregate(
        used.filter("goods_season IS NOT NULL"),
        ["goods_season"],
        sku_count="count(*)",
        **{name: f"sum({name})" for name in sums},
    )
    keep = ["goods_season", "sku_count", "base / 2 AS base_units"]
    return unstack(seasons, keep, "horizon", {"units": list(weeks)}).selectExpr(
        "goods_season",
        "horizon",
        "sku_count",
        "base_units",
        "units",
        f"{safe_divide('units', 'base_units')} AS factor",
    )


def estimate_price_elasticity(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Price elasticity by top category: log weekly units on log price, within each SKU."""
    weekly = weekly_sales(sales, price=mean_price(PAID_PRICE))
    skus = aggregate(
        with_exprs(
            weekly.filter("units > 0 AND price > 0"), x="ln(price)", y="ln(units)"
        ),
        ["sku_id"],
        observations="count(*)",
        xy="covar_pop(x, y) * count(*)",
        xx="var_pop(x) * count(*)",
    )
    return aggregate(
        skus.join(catalog, "sku_id").filter("cat_level1_id IS NOT NULL"),
        ["cat_level1_id"],
        observations="sum(observations)",
        sku_count="count(*)",
        elasticity=f"if(sum(xx) >= {_MIN_PRICE_VARIATION}, sum(xy) / sum(xx), NULL)",
    )


def compute_sales_spectrum(
    sales: DataFrame, catalog: DataFrame, anchor: date, days: int = 7 * WEEKS_PER_YEAR
) -> DataFrame:
    """The amplitude of every cycle in each category path's daily units over the newest `days`.

    A whole number of weeks puts the weekly cycle exactly on one frequency.
    """

    @arrow_udf("array<double>")
    def spectrum(sold: pa.Array) -> pa.Array:
        return fourier_amplitudes(sold, days)

    recent = with_exprs(sales, day=days_before(anchor, "data_date"))
    recent = recent.filter(f"day BETWEEN 0 AND {days - 1}")
    by_sku = with_catalog(
        aggregate(recent, ["sku_id", "day"], units="sum(goods_num)"), catalog
    )
    daily = aggregate(by_sku, ["category_path", "day"], units=total("units"))
    paths = aggregate(daily, ["category_path"], sold="collect_list(struct(day, units))")
    return paths.select("category_path", posexplode(spectrum("sold"))).selectExpr(
        "category_path",
        "pos + 1 AS cycles",
        f"{days} / (pos + 1) AS period_days",
        "col AS amplitude",
    )
