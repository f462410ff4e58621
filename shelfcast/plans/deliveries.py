"""CSV ingestion jobs for sales files from secondary channels and for export directories."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.errors import InputError
from shelfcast.functions.dates import time_literal
from shelfcast.operators.cleaning import week_bucket
from shelfcast.operators.deliveries import (
    GOOD_LINES,
    COLUMNS_BY_OUTCOME,
    validate_headers,
    parse_delivery_records,
)
from shelfcast.operators.loads import merge_deliveries
from shelfcast.operators.staging import QUARANTINE
from shelfcast.sources.inputs import read_table, read_typed_records
from shelfcast.sources.schemas import FORECAST_INPUTS, PRICES, SALE_FILES, TRAFFIC
from shelfcast.sources.store import TableStore


def ingest_sale_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and store valid records from all deliveries, quarantining invalid lines and files."""
    records = parse_delivery_records(
        validate_headers(read_table(spark, data_dir, SALE_FILES))
    )
    store = TableStore(spark, output_dir)
    with store.update() as txn:
        txn.split(records, "outcome", COLUMNS_BY_OUTCOME)
    return store.read(GOOD_LINES)


def replace_resent_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ForecastConfig = DEFAULT_CONFIG,
    initial_load_before: datetime = datetime(2017, 12, 2),
) -> DataFrame:
    """Keep the sales from the latest accepted delivery per file name, replacing earlier versions.

    Deliveries before `initial_load_before` form the initial load; the rest are merged incrementally.
    """
    deliveries = read_table(spark, data_dir, SALE_FILES)
    store = TableStore(spark, output_dir)
    cutoff = time_literal(initial_load_before)
    for batch_filter in (f"loaded_at < {cutoff}", f"loaded_at >= {cutoff}"):
        merge_deliveries(store, deliveries.filter(batch_filter))
    return week_bucket(store.read(GOOD_LINES), config.anchor).select(
        "file_name", "file_id", "data_date", "own_week", "sku_id", "goods_num", *PRICES
    )


def load_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = TRAFFIC.name,
    strict: bool = False,
) -> DataFrame:
    """Load the CSV files in `<table>.csv` into one typed table, quarantining malformed records.

    Column order may vary between files, and quoted fields may span lines. A record with the wrong
    number of fields is quarantined intact, tagged with its file; with `strict`, it fails the job.
    """
    if table not in FORECAST_INPUTS:
        raise InputError(
            f"unknown table {table!r}; choose from {list(FORECAST_INPUTS)}"
        )
    schema = FORECAST_INPUTS[table]
    records = read_typed_records(spark, f"{data_dir}/{table}.csv", schema, True, strict)
    columns = [column for column in schema.columns if column in records.columns]
    columns_by_table = {table: columns, QUARANTINE: ["file", "reason", "record"]}
    store = TableStore(spark, output_dir)
    with store.update() as txn:
        txn.split(
            records, f"if(reason IS NULL, '{table}', '{QUARANTINE}')", columns_by_table
        )
    return store.read(table)
