"""Parse and version sales CSV files delivered by secondary channels, one file per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions import csv_text
from shelfcast.functions.parsing import price, parse_integer
from shelfcast.operators.cleaning import parse_dates
from shelfcast.operators.columns import aggregate, with_exprs, with_expr_once
from shelfcast.sources.schemas import PRICES

DELIVERY_COLUMNS = ("file_name", "file_id", "loaded_at")
SALE_COLUMNS = ("data_date", "sku_id", "goods_num", *PRICES)

# Possible parsing outcomes for a record, and the output columns for each.
GOOD_LINES = "sales"
BAD_LINES = "bad_lines"
ACCEPTED_FILES = "accepted_files"
REJECTED_FILES = "rejected_files"
COLUMNS_BY_OUTCOME = {
    GOOD_LINES: ("file_id", *SALE_COLUMNS),
    BAD_LINES: ("file_id", "line_no", "line", "reason"),
    ACCEPTED_FILES: DELIVERY_COLUMNS,
    REJECTED_FILES: (*DELIVERY_COLUMNS, "reason"),
}

# Lines are repartitioned in chunks of this size so that large files are parsed in parallel.
LINES_PER_CHUNK = 256


def validate_headers(deliveries: DataFrame) -> DataFrame:
    """Add the parsed `header`, and a rejection `reason` unless each sale column appears once."""
    files = with_expr_once(deliveries, "header", csv_text.header_line("body"))
    names = f"transform({csv_text.split_raw_fields('header')}, f -> {csv_text.unquote_field('f')})"
    files = with_expr_once(files, "header", names)

    def list_columns(count_condition: str) -> str:
        required = f"array({', '.join(map(repr, SALE_COLUMNS))})"
        matches = f"filter({required}, c -> size(filter(header, name -> name = c)) {count_condition})"
        return f"nullif(array_join({matches}, ', '), '')"

    reason = f"""CASE
        WHEN body IS NULL THEN 'no body'
        WHEN body = '' THEN 'empty body'
        WHEN header IS NULL THEN 'unclosed quote in header'
        ELSE coalesce('header lacks ' || {list_columns("= 0")}, 'header repeats ' || {list_columns("> 1")})
    END"""
    return with_expr_once(files, "reason", reason)


def parse_delivery_records(files: DataFrame) -> DataFrame:
    """Return one record per file, plus one per non-empty data line if its header is valid.

    `outcome` is a key of `COLUMNS_BY_OUTCOME`. Line numbers start at 1 with the header.
    """
    fields_expr = f"if(position > 0, {csv_text.split_raw_fields('line')}, NULL)"
    lines = with_expr_once(_explode_lines(files), "fields", fields_expr)
    fields = with_exprs(lines, **{c: f"get(fields, {c}_at)" for c in SALE_COLUMNS})
    parsed = parse_dates(
        with_exprs(fields, **{c: csv_text.unquote_field(c) for c in SALE_COLUMNS})
    )
    reason = """CASE
        WHEN position = 0 THEN reason
        WHEN fields IS NULL THEN 'unclosed quote'
        WHEN size(fields) != width THEN 'wrong number of fields'
        WHEN data_date IS NULL THEN 'no valid date'
    END"""
    return with_exprs(parsed, reason=reason).selectExpr(
        f"""CASE
            WHEN position = 0 THEN if(reason IS NULL, '{ACCEPTED_FILES}', '{REJECTED_FILES}')
            ELSE if(reason IS NULL, '{GOOD_LINES}', '{BAD_LINES}')
        END AS outcome""",
        *DELIVERY_COLUMNS,
        "data_date",
        "sku_id",
        f"{parse_integer('goods_num')} AS goods_num",
        *(f"{price(column)} AS {column}" for column in PRICES),
        "if(reason IS NOT NULL, position + 1, NULL) AS line_no",
        "if(reason IS NOT NULL, line, NULL) AS line",
        "reason",
    )


def get_latest_versions(files: DataFrame) -> DataFrame:
    """Return the latest delivery per file name by `loaded_at`; ties go to the highest `file_id`."""
    latest = aggregate(files, ["file_name"], version="max(struct(loaded_at, file_id))")
    return latest.select("file_name", "version.file_id", "version.loaded_at")


def filter_newer_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep new or updated `incoming` files, adding the stored `loaded_at` as `replaces_at`."""
    stored_versions = stored.selectExpr(
        "file_name", "struct(loaded_at, file_id) AS stored"
    )
    return (
        incoming.join(stored_versions, "file_name", "left")
        .filter("stored IS NULL OR struct(loaded_at, file_id) > stored")
        .selectExpr(*DELIVERY_COLUMNS, "stored.loaded_at AS replaces_at")
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode files into lines, each with the header's field count and column positions.

    A rejected file yields a single null line.
    """
    with_lines = files.selectExpr(
        *DELIVERY_COLUMNS,
        "reason",
        "size(header) AS width",
        *(f"int(array_position(header, '{c}') - 1) AS {c}_at" for c in SALE_COLUMNS),
        f"if(reason IS NULL, {csv_text.split_lines('body')}, array(string(NULL))) AS lines",
    )
    chunk_starts = f"sequence(1, size(lines), {LINES_PER_CHUNK})"
    slices = (
        f"transform({chunk_starts}, start -> slice(lines, start, {LINES_PER_CHUNK}))"
    )
    chunks = with_lines.selectExpr(
        "* EXCEPT (lines)", f"posexplode_outer({slices}) AS (chunk, lines)"
    )
    lines = chunks.repartition("file_id", "chunk").selectExpr(
        "* EXCEPT (lines)", "posexplode_outer(lines) AS (position, line)"
    )
    numbered = with_exprs(lines, position=f"chunk * {LINES_PER_CHUNK} + position")
    return numbered.filter("position = 0 OR line != ''")
