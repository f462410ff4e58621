"""Data quality checks for invalid values, key violations and coverage gaps in the exports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from shelfcast.functions.arithmetic import total
from shelfcast.functions.parsing import is_bad_price
from shelfcast.operators.cleaning import parse_dates
from shelfcast.operators.columns import aggregate, with_exprs
from shelfcast.operators.joins import salted_join
from shelfcast.operators.weekly import weekly_sales
from shelfcast.sources.schemas import PRICES

# Duplicate detection tasks per input split. Each task holds its distinct rows twice, in Spark's
# partial and final aggregation.
_TASKS_PER_SPLIT = 4


@dataclass(frozen=True)
class QualityCheck:
    """A column-level data quality check, with the SQL condition that detects a violation."""

    column: str
    reason: str
    condition: str


def _build_null_checks(*columns: str) -> list[QualityCheck]:
    return [QualityCheck(column, "missing", f"{column} IS NULL") for column in columns]


_MALFORMED_DATE_CHECK = QualityCheck(
    "data_date", "malformed", "data_date IS NOT NULL AND day IS NULL"
)

SALES_CHECKS = (
    *_build_null_checks("data_date", "sku_id", "goods_num"),
    _MALFORMED_DATE_CHECK,
    *(QualityCheck(column, "malformed", is_bad_price(column)) for column in PRICES),
)
TRAFFIC_CHECKS = (
    *_build_null_checks("data_date", "goods_id", "onsale_days"),
    _MALFORMED_DATE_CHECK,
)


def find_invalid_rows(
    raw_facts: DataFrame, checks: Sequence[QualityCheck]
) -> DataFrame:
    """Return the full rows that fail any of `checks`, with their violations listed in `faults`."""
    violations_sql = ", ".join(
        f"if({check.condition}, named_struct('column_name', '{check.column}', "
        f"'reason', '{check.reason}', 'raw_value', string({check.column})), NULL)"
        for check in checks
    )
    parsed = parse_dates(with_exprs(raw_facts, day="data_date"), "day")
    invalid_rows = parsed.filter(
        " OR ".join(f"({check.condition})" for check in checks)
    )
    return with_exprs(
        invalid_rows, faults=f"array_compact(array({violations_sql}))"
    ).drop("day")


def explode_violations(
    invalid_rows: DataFrame, fact_name: str, id_column: str
) -> DataFrame:
    """Explode `find_invalid_rows` output to one row per violation, with fact name and entity id."""
    return invalid_rows.selectExpr(
        f"'{fact_name}' AS fact",
        f"{id_column} AS entity_id",
        "loaded_at",
        "inline(faults)",
    )


def build_key_integrity_report(
    raw_sales: DataFrame,
    raw_traffic: DataFrame,
    sku_map: DataFrame,
    goods_info: DataFrame,
    targets: DataFrame,
) -> DataFrame:
    """Count the rows and ids that fail each referential integrity or uniqueness check."""
    has_traffic_key = "goods_id IS NOT NULL AND data_date IS NOT NULL"
    reports = [
        _summarize_key_violations(
            _count_rows_per_id(raw_sales, "sku_id", alike=raw_sales.columns),
            sku_map.select("sku_id"),
            orphans="sale_sku_unmapped",
            repeats="sale_row_repeated",
        ),
        _summarize_key_violations(
            _count_rows_per_id(
                raw_traffic,
                "goods_id",
                alike=["goods_id", "data_date"],
                where=has_traffic_key,
            ),
            goods_info.select("goods_id"),
            orphans="traffic_goods_unknown",
            repeats="traffic_day_repeated",
        ),
        _summarize_key_violations(
            _count_rows_per_id(sku_map, "goods_id"),
            goods_info.select("goods_id"),
            orphans="map_goods_unknown",
        ),
        _summarize_key_violations(
            _count_rows_per_id(targets, "sku_id"),
            sku_map.select("sku_id"),
            orphans="target_unmapped",
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def compute_target_coverage(
    sales: DataFrame,
    traffic: DataFrame,
    sku_map: DataFrame,
    goods_info: DataFrame,
    targets: DataFrame,
    weeks: int,
) -> DataFrame:
    """Report which inputs cover each target, and how many of the most recent `weeks` had sales."""
    weekly = weekly_sales(
        with_exprs(
            sales, own_week=f"if(own_week BETWEEN 0 AND {weeks - 1}, own_week, NULL)"
        ),
        sale_rows="count(*)",
        first_sale="min(data_date)",
        last_sale="max(data_date)",
    )
    sales_summary = aggregate(
        weekly,
        ["sku_id"],
        sale_rows="sum(sale_rows)",
        first_sale="min(first_sale)",
        last_sale="max(last_sale)",
        selling_weeks="count_if(own_week IS NOT NULL AND units > 0)",
    )
    in_catalog = goods_info.selectExpr("goods_id", "true AS catalogued")
    in_traffic = traffic.selectExpr("goods_id", "true AS has_traffic")
    goods = aggregate(
        in_catalog.unionByName(in_traffic, allowMissingColumns=True),
        ["goods_id"],
        catalogued="any(catalogued)",
        has_traffic="any(has_traffic)",
    )
    skus = salted_join(targets.join(sku_map, "sku_id", "left"), goods, ["goods_id"])
    return skus.join(sales_summary, "sku_id", "left").selectExpr(
        "sku_id",
        "goods_id IS NOT NULL AS mapped",
        "coalesce(catalogued, false) AS catalogued",
        "coalesce(has_traffic, false) AS has_traffic",
        "coalesce(sale_rows, 0) AS sale_rows",
        "first_sale",
        "last_sale",
        "int(coalesce(selling_weeks, 0)) AS selling_weeks",
    )


def _count_rows_per_id(
    df: DataFrame, key: str, alike: Sequence[str] = (), where: str | None = None
) -> DataFrame:
    """Return each id's `row_count` and `repeats`: duplicates on `alike`, excluding the first."""
    if alike:
        # Repartition first: duplicates are rare, so map-side aggregation would buffer a whole
        # split while barely reducing the shuffle.
        num_splits = max(df.rdd.getNumPartitions(), 1)
        df = df.repartition(_TASKS_PER_SPLIT * num_splits, *alike)
    counts = aggregate(df, alike or [key], copies="count(*)")
    return aggregate(
        counts, [key], row_count="sum(copies)", repeats=total("copies - 1", where)
    )


def _summarize_key_violations(
    id_counts: DataFrame, known_ids: DataFrame, **check_names: str
) -> DataFrame:
    """Return one report row for each metric (`orphans` or `repeats`) in `check_names`."""
    joined = id_counts.join(
        with_exprs(known_ids, known="true"), known_ids.columns, "left"
    )
    checks_sql = ", ".join(
        f"named_struct('check_name', '{name}', 'rows_checked', {total('row_count')}, "
        f"'rows_failed', {total(metric)}, "
        f"'ids_failed', count(if({metric} > 0, {known_ids.columns[0]}, NULL)))"
        for metric, name in check_names.items()
    )
    violation_counts = with_exprs(joined, orphans="if(known, 0, row_count)")
    return violation_counts.selectExpr(f"array({checks_sql}) AS checks").selectExpr(
        "inline(checks)"
    )
