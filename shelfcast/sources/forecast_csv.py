"""Read and write the published forecast: CSV files with a header and one row per SKU.

Every run writes the same file names under the fixed path `<output>/forecast`, replacing each file
atomically. A SKU is always partitioned into the same file, so concurrent readers see it exactly once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig
from shelfcast.sources.store import TableStore

FORECAST = "forecast"

# Use standard CSV quoting, and disable trimming because whitespace in IDs is significant.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_forecast(
    store: TableStore, forecast: DataFrame, config: ForecastConfig = DEFAULT_CONFIG
) -> None:
    """Write `sku_id` and the weekly forecast columns, overwriting the previous forecast.

    If the previous forecast has more files than `config` specifies, its file count is reused so
    that no stale files remain.
    """
    output_dir = store.root / FORECAST
    columns = ["sku_id", *config.forecast_columns]
    existing_files = _index_files_by_number(
        output_dir.names(), rf"{FORECAST}-(\d{{5}})\.csv"
    )
    num_files = max(config.forecast_files, max(existing_files, default=0) + 1)
    staging_dir = store.root.new_subfolder("_draft")
    try:
        writer = forecast.select(*columns).repartition(num_files, "sku_id").write
        writer.options(maxRecordsPerFile=0, **_CSV_OPTIONS).csv(staging_dir.path)
        staged_files = _index_files_by_number(
            staging_dir.names(), r"part-(\d+)-.*\.csv"
        )
        for partition_id in range(num_files):
            part_file = staging_dir / staged_files.get(
                partition_id, f"empty-{partition_id}"
            )
            if partition_id not in staged_files:
                part_file.write_text(",".join(columns) + "\n")
            part_file.publish_as(output_dir / f"{FORECAST}-{partition_id:05d}.csv")
    finally:
        staging_dir.remove()


def read_forecast(
    store: TableStore, config: ForecastConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Read all CSV files under the forecast path, as a downstream consumer would."""
    week_columns = config.forecast_columns
    schema = ", ".join(
        ["sku_id string", *(f"{column} double" for column in week_columns)]
    )
    reader = store.spark.read.options(
        pathGlobFilter="*.csv", recursiveFileLookup=True, **_CSV_OPTIONS
    )
    path = (store.root / FORECAST).path
    df = reader.csv(path, schema, enforceSchema=False, multiLine=True, lineSep="\n")
    # CSV cannot distinguish an empty ID from null, and target IDs are never null.
    return df.selectExpr("coalesce(sku_id, '') AS sku_id", *week_columns)


def _index_files_by_number(file_names: list[str], pattern: str) -> dict[int, str]:
    matches = (re.fullmatch(pattern, name) for name in file_names)
    return {int(match[1]): match[0] for match in matches if match}
