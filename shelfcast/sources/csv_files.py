"""Read CSV directories with per-file headers, without silently repairing malformed records."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, struct, to_csv, when

from shelfcast.errors import InputError
from shelfcast.functions import csv_text
from shelfcast.operators.columns import with_expr_once
from shelfcast.session import run_concurrently
from shelfcast.sources.files import HadoopPath

FIELD_COUNT_ERROR = "wrong number of fields"
UNCLOSED_QUOTE_ERROR = "unclosed quote or quoted line break"

_FILE_METADATA_COLUMNS = (
    "_metadata.file_path AS file",
    "_metadata.file_modification_time AS modified_at",
    "_metadata.file_block_start AS start",
)
_CSV_READ_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_records(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read CSV records as string columns, plus `file`, `modified_at` and the block offset `start`.

    Each header must contain every `required` column exactly once. An `optional` column must appear
    in all headers or in none. Empty fields are read as null. Malformed records have an error in
    `reason` and their full text in `record`.

    With `multiline`, quoted fields may span lines, but each file is then read by a single task.
    If a file has an odd number of quotes, its multiline records also get a `reason`, because an
    unclosed quote may have merged several records into one.
    """
    files_by_header = _group_files_by_header(spark, path)
    headers = {header: next(csv.reader([header])) for header in files_by_header}
    columns = [
        *required,
        *(c for c in optional if any(c in names for names in headers.values())),
    ]
    for header, names in headers.items():
        if missing := [column for column in columns if column not in names]:
            raise InputError(
                f"{files_by_header[header][0]} lacks the columns {', '.join(missing)}"
            )
        if duplicates := [column for column in columns if names.count(column) > 1]:
            raise InputError(
                f"{files_by_header[header][0]} repeats the columns {', '.join(duplicates)}"
            )
    all_files = [
        _escape_glob(file) for files in files_by_header.values() for file in files
    ]
    unbalanced_files = (
        _find_files_with_unbalanced_quotes(spark, all_files) if multiline else []
    )

    def read_file_group(header: str) -> DataFrame:
        names = headers[header]
        files = list(map(_escape_glob, files_by_header[header]))
        if multiline:
            records = _read_multiline_records(
                spark, files, len(names), unbalanced_files
            )
        else:
            records = _read_single_line_records(spark, files, len(names), header)
        field_exprs = (f"field_{names.index(column)} AS {column}" for column in columns)
        return records.selectExpr(
            *field_exprs, "file", "modified_at", "start", "reason", "record"
        )

    return reduce(DataFrame.union, map(read_file_group, files_by_header))


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group files by header, reading only the first non-empty line. Empty files are skipped."""
    files = sorted(
        map(unquote, spark.read.text(path, recursiveFileLookup=True).inputFiles())
    )
    files_by_header = defaultdict(list)
    headers = run_concurrently(
        spark, lambda file: HadoopPath(spark, file).first_line(), files
    )
    for file, header in zip(files, headers, strict=True):
        if header:
            files_by_header[header.removeprefix("\N{BYTE ORDER MARK}")].append(file)
    if not files_by_header:
        raise InputError(f"{path} has no file with a header")
    return files_by_header


def _read_single_line_records(
    spark: SparkSession, files: list[str], num_fields: int, header: str
) -> DataFrame:
    lines = spark.read.text(files).selectExpr("value", *_FILE_METADATA_COLUMNS)
    lines = lines.filter(~col("value").isin("", header))
    reason = f"if(fields IS NULL, '{UNCLOSED_QUOTE_ERROR}', if(size(fields) != {num_fields}, '{FIELD_COUNT_ERROR}', NULL))"
    return with_expr_once(
        lines, "fields", csv_text.split_raw_fields("value")
    ).selectExpr(
        "*",
        *(
            f"{csv_text.unquote_field(f'get(fields, {n})')} AS field_{n}"
            for n in range(num_fields)
        ),
        f"{reason} AS reason",
        "if(reason IS NOT NULL, value, NULL) AS record",
    )


def _read_multiline_records(
    spark: SparkSession, files: list[str], num_fields: int, unbalanced_files: list[str]
) -> DataFrame:
    fields = [f"field_{n}" for n in range(num_fields)]
    schema = ", ".join(f"{name} string" for name in (*fields, "record"))
    # Disable column pruning: Spark only validates the field count when it parses every field.
    reader = spark.read.options(
        multiLine=True, columnPruning=False, escape='"', header=True
    )
    records = reader.csv(files, schema, columnNameOfCorruptRecord="record")
    # The inline generator blocks predicate pushdown, which could silently drop malformed records.
    records = records.selectExpr(
        f"inline(array(struct({', '.join(fields)})))", *_FILE_METADATA_COLUMNS, "record"
    )
    spans_lines = concat_ws("", *fields).rlike(r"[\r\n]")
    maybe_unclosed = col("file").isin(unbalanced_files) & spans_lines
    reason = when(col("record").isNotNull(), FIELD_COUNT_ERROR).when(
        maybe_unclosed, UNCLOSED_QUOTE_ERROR
    )
    record = coalesce(
        "record", when(maybe_unclosed, to_csv(struct(*fields), _CSV_READ_OPTIONS))
    )
    return records.withColumns({"reason": reason, "record": record})


def _find_files_with_unbalanced_quotes(
    spark: SparkSession, files: list[str]
) -> list[str]:
    """Return the files with an odd number of quotes, which Spark's parser does not report."""
    quote_count = F.sum(expr(csv_text.quote_count("value"))).alias("quotes")
    counts = (
        spark.read.text(files)
        .selectExpr("value", *_FILE_METADATA_COLUMNS)
        .groupBy("file")
        .agg(quote_count)
    )
    return [row.file for row in counts.filter("quotes % 2 = 1").collect()]


def _escape_glob(file: str) -> str:
    """Escape glob characters in a file path so that Spark treats it literally."""
    return "".join(f"\\{c}" if c in "*?[]{}\\" else c for c in file)
