"""Read the shop's Parquet or CSV exports as DataFrames.

Each table is stored in the input directory as `<name>.parquet` or `<name>.csv`, which may be a
single file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import InputError
from shelfcast.functions.parsing import value_or_raise
from shelfcast.operators.columns import with_exprs
from shelfcast.sources.csv_files import read_csv_records
from shelfcast.sources.files import HadoopPath
from shelfcast.sources.schemas import InputTable
from shelfcast.sources.scratch import materialize_as_parquet

# Session config that allows multiline quoted CSV fields but limits reads to one task per file.
CSV_LINE_BREAKS_KEY = "spark.shelfcast.csvLineBreaks"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33

# Cap the micro-batch size so that an interruption while processing a backlog loses little work.
_DEFAULT_READ_LIMIT = {"maxBytesPerTrigger": 256 * 2**30}


def locate(spark: SparkSession, data_dir: str, table: InputTable) -> str:
    """Return the path of `table` in the input directory."""
    for extension in ("parquet", "csv"):
        location = HadoopPath(spark, f"{data_dir}/{table.name}.{extension}")
        if location.exists():
            return location.path
    raise InputError(
        f"{data_dir} has neither {table.name}.parquet nor {table.name}.csv"
    )


def read_table(spark: SparkSession, data_dir: str, table: InputTable) -> DataFrame:
    """Read `table` with its declared schema. Raises `InputError` if a required column is missing."""
    path = locate(spark, data_dir, table)
    scan = csv_scan if path.endswith(".csv") else parquet_scan
    return scan(spark, path, table)


def read_stream(
    spark: SparkSession, data_dir: str, table: InputTable, **limit: int
) -> DataFrame:
    """Read the Parquet files of `table` as a stream with its declared schema.

    Raises `InputError` if the existing files are missing a column. `limit` may set
    `maxFilesPerTrigger` or `maxBytesPerTrigger`.
    """
    name = f"{table.name}.parquet"
    location = HadoopPath(spark, f"{data_dir}/{name}")
    if not location.exists():
        raise InputError(f"{data_dir} has no {name} to read as a stream")
    if location.has_files():
        _require_columns(
            location.path, spark.read.parquet(location.path), table.columns
        )
    # The streaming file source accepts a directory or a glob, but not a single file path.
    pattern = f"{{{name}}}" if location.is_file() else name
    reader = spark.readStream.schema(table.ddl).options(
        **(limit or _DEFAULT_READ_LIMIT)
    )
    return reader.parquet(f"{data_dir}/{pattern}")


def parquet_scan(spark: SparkSession, path: str, table: InputTable) -> DataFrame:
    """Read `table` from Parquet, casting to its declared types and dropping extra columns."""
    df = spark.read.parquet(path)
    _require_columns(path, df, table.columns)
    return df.selectExpr(
        *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in table.columns.items())
    )


def csv_scan(spark: SparkSession, path: str, table: InputTable) -> DataFrame:
    """Read `table` from CSV, resolving columns by name in each file and dropping extra columns.

    The job fails on a record with the wrong number of fields, a non-integer count, or a quoted
    line break (unless `CSV_LINE_BREAKS_KEY` is enabled). A missing `loaded_at` column defaults to
    the file modification time, and a missing `line_no` column is generated in file order.
    """
    multiline = spark.conf.get(CSV_LINE_BREAKS_KEY, "false").lower() == "true"
    records = read_typed_records(spark, path, table, multiline, strict=True)
    if "loaded_at" not in records.columns:
        records = with_exprs(records, loaded_at="CAST(modified_at AS timestamp_ntz)")
    return records.select(*table.columns)


def read_typed_records(
    spark: SparkSession, path: str, table: InputTable, multiline: bool, strict: bool
) -> DataFrame:
    """Read CSV records, cast them to the schema of `table`, and generate `line_no` if needed.

    Malformed records fail the job in `strict` mode. Otherwise they are returned with an error in
    `reason` and their full text in `record`.
    """
    required = [column for column in table.columns if column not in table.optional]
    optional = [column for column in table.columns if column in table.optional]
    records = read_csv_records(spark, path, required, optional, multiline)
    cast_exprs = {
        c: _cast_expr(c, dtype)
        for c, dtype in table.columns.items()
        if c in records.columns
    }
    if "line_no" in optional and "line_no" not in cast_exprs:
        records = _add_line_numbers(records)
    if strict:
        error_expr = "raise_error(concat(file, ': ', reason, ': ', record))"
        records = records.filter(f"if(reason IS NULL, true, {error_expr})")
    return with_exprs(records, **cast_exprs).drop("start")


def validate_primary_keys(tables: Sequence[tuple[InputTable, DataFrame]]) -> None:
    """Raise `InputError` on null or duplicate keys, which would drop or duplicate rows in a join."""
    key_dfs = [
        df.selectExpr(f"'{t.name}.{t.key}' AS name", f"{t.key} AS id")
        for t, df in tables
    ]
    key_counts = reduce(DataFrame.union, key_dfs).groupBy("name", "id").count()
    violation = key_counts.filter("id IS NULL OR count > 1").first()
    if violation is not None:
        problem = (
            "is null" if violation.id is None else f"repeats the value {violation.id!r}"
        )
        raise InputError(f"{violation.name} {problem} in {violation['count']} rows")


def fingerprint(
    spark: SparkSession, data_dir: str, tables: Iterable[InputTable]
) -> str:
    """Hash the paths, sizes and modification times of the tables' files without reading them."""
    paths = [locate(spark, data_dir, table) for table in tables]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    digest_expr = "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return files.selectExpr(digest_expr).first()[0]


def _require_columns(path: str, df: DataFrame, required: Iterable[str]) -> None:
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise InputError(f"{path} lacks the columns {', '.join(missing)}")


def _cast_expr(column: str, dtype: str) -> str:
    if dtype == "string":
        return column
    value = f"try_cast({column} AS {dtype})"
    return value_or_raise(
        value, f"reason IS NULL AND {column} IS NOT NULL AND {value} IS NULL", column
    )


def _add_line_numbers(records: DataFrame) -> DataFrame:
    """Add an increasing, non-consecutive `line_no`, ordered by file name and position in the file.

    Tasks read each file block in order, so only the blocks need ranking and the records need no
    sort. The ranked blocks are materialized to give Spark size statistics for planning the join.
    """
    blocks = records.select("file", "start").distinct()
    ranked_blocks = materialize_as_parquet(
        with_exprs(blocks, block_no="rank() OVER (ORDER BY file, start)"), "blocks"
    )
    numbered_df = with_exprs(
        records, row_no=f"monotonically_increasing_id() & {2**_ROW_BITS - 1}"
    )
    line_no_expr = f"shiftleft(CAST(block_no AS bigint), {_ROW_BITS}) + row_no"
    joined_df = numbered_df.join(ranked_blocks, ["file", "start"])
    return with_exprs(joined_df, line_no=line_no_expr).drop("block_no", "row_no")
