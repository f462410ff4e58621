"""Helpers for building small input datasets and comparing results with DuckDB."""

from __future__ import annotations

import io
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import schemas
from shelfcast.sources.files import HadoopPath

ANCHOR_DATE = date(2018, 3, 16)
LOADED_AT = datetime(2018, 3, 17, 1, 30)

TABLES = {
    table.name: table
    for table in (
        schemas.SALES,
        schemas.TRAFFIC,
        schemas.SKU_MAP,
        schemas.GOODS_INFO,
        schemas.TARGETS,
        schemas.SALE_FILES,
    )
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def week_date_str(week: int, days_earlier: int = 0) -> str:
    """Return the last day of `week`, minus `days_earlier`, in the inputs' yyyyMMdd format."""
    return (ANCHOR_DATE - timedelta(weeks=week, days=days_earlier)).strftime("%Y%m%d")


def sale_row(
    sku, week_or_date, units=1, paid="10", listed="12", loaded=LOADED_AT
) -> tuple:
    """Build a `goods_sale` row; `week_or_date` is a week number or a date string."""
    return (
        week_date_str(week_or_date) if isinstance(week_or_date, int) else week_or_date,
        sku,
        units,
        paid,
        listed,
        loaded,
    )


def traffic_row(
    line_no,
    goods_id,
    week_or_date,
    clicks=10,
    onsale_days=100,
    loaded=LOADED_AT,
    others=(3, 2, 1),
):
    """Build a `goods_daily` row; `others` holds the cart, favourite and buyer counts."""
    date_str = (
        week_date_str(week_or_date) if isinstance(week_or_date, int) else week_or_date
    )
    return (line_no, date_str, goods_id, clicks, *others, onsale_days, loaded)


def product_row(
    goods_id, categories=("1", "2", "3", "4", "5"), brand="brand", season=0
) -> tuple:
    """Build a `goods_info` row."""
    return (goods_id, *categories, brand, season)


def write_rows(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows of one input table to a Parquet file."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[dtype]
            for name, dtype in TABLES[table_name].columns.items()
        }
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_input_tables(
    data_dir: Path, targets: Iterable[str | None] = (), **tables: Iterable[tuple]
) -> str:
    """Write all input tables to `data_dir` and return its path; omitted tables are empty."""
    tables = {"forecast_targets": [(sku,) for sku in targets], **tables}
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = list(path.glob("*.parquet")) if path.is_dir() else [path]
        if path.stem in TABLES and files:
            connection.read_parquet(list(map(str, files))).create_view(path.stem)
    return connection


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    """Run `sql` in DuckDB against the input tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same schema and rows as `sql` run in DuckDB, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
        actual = zip(*df.toArrow().to_pydict().values(), strict=True)
        assert_same_rows(actual, expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        value_pairs = zip(actual_row, expected_row, strict=True)
        assert actual_row == expected_row or all(
            _values_equal(a, b) for a, b in value_pairs
        ), f"{actual_row} != {expected_row}"


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that each key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def to_pandas_by_sku(df: DataFrame) -> pd.DataFrame:
    """Convert a DataFrame with one row per SKU to pandas, indexed and sorted by `sku_id`."""
    return (
        df.toArrow().to_pandas().set_index("sku_id", verify_integrity=True).sort_index()
    )


def rank_correlation(a: pd.Series, b: pd.Series) -> float:
    """Return Spearman's correlation over the index entries where both series are non-null."""
    return pd.concat([a, b], axis=1).dropna().rank().corr().iloc[0, 1]


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan with untruncated paths."""
    full_paths_conf = {"spark.sql.maxMetadataStringLength": "1000"}
    with settings(df.sparkSession, full_paths_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""

    def run_marker_stage() -> int:
        return spark.sparkContext.range(1, numSlices=1).map(get_stage_id).first()

    def get_stage_id(_) -> int:
        return TaskContext.get().stageId()

    stages, start_marker_id = [], run_marker_stage()
    yield stages
    stage_ids = range(start_marker_id + 1, run_marker_stage())
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    planned_stages = (
        context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    )
    stages += [stage for stage in planned_stages if stage.numCompleteTasks()]


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_at_publish(number: int, after: bool = False) -> Iterator[None]:
    """Raise `SimulatedCrash` just before, or just `after`, the `number`-th manifest is written."""
    create_text = HadoopPath.create_text
    publish_counter = itertools.count(1)

    def create_text_or_crash(path: HadoopPath, text: str) -> None:
        should_crash = next(publish_counter) == number
        if after or not should_crash:
            create_text(path, text)
        if should_crash:
            raise SimulatedCrash

    with mock.patch.object(HadoopPath, "create_text", create_text_or_crash):
        yield


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _row_sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
