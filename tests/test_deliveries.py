"""Tests for CSV ingestion: quarantining invalid input and replacing files that are resent."""

from collections import Counter
from datetime import datetime

import pytest

from shelfcast.operators.deliveries import (
    BAD_LINES,
    GOOD_LINES,
    REJECTED_FILES,
    validate_headers,
    parse_delivery_records,
)
from shelfcast.operators.loads import merge_deliveries
from shelfcast.plans import deliveries
from shelfcast.sources.inputs import read_table
from shelfcast.sources.schemas import SALE_FILES
from shelfcast.sources.store import TableStore
from tests.odd_shop import HEADER
from tests.support import (
    LOADED_AT,
    SimulatedCrash,
    assert_same_rows,
    settings,
    stop_at_publish,
    write_input_tables,
)


def test_invalid_files_and_lines_are_quarantined_with_reasons(spark, odd_dir, tmp_path):
    sales_df = deliveries.ingest_sale_files(spark, odd_dir, tmp_path)
    quoted_row = sales_df.where("data_date = '2018-03-02'").first()
    assert quoted_row[2:] == (' s,"1" ', -3, 1234.5, 12)

    store = TableStore(spark, tmp_path)
    assert {row.line_no: row.reason for row in store.read(BAD_LINES).collect()} == {
        10: "unclosed quote",
        11: "wrong number of fields",
        12: "wrong number of fields",
        13: "no valid date",
        14: "no valid date",
        15: "wrong number of fields",
        16: "no valid date",
    }
    assert Counter(row.reason for row in store.read(REJECTED_FILES).collect()) == {
        "no body": 1,
        "empty body": 1,
        f"header lacks {HEADER.replace(',', ', ')}": 3,
        "header repeats sku_id": 1,
        "unclosed quote in header": 1,
    }


def test_large_file_is_fully_parsed_across_partitions(spark, tmp_path):
    line = "20180301,sku,1,2.50,3.00\n"
    line_count = 42_000
    long_id = 'a""b,' * 50_000
    body = f'{HEADER}\n{line * line_count}20180302,"{long_id}",1,1,1'
    files = read_table(
        spark,
        write_input_tables(tmp_path, sale_files=[(1, "f", LOADED_AT, body)]),
        SALE_FILES,
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        valid_df = parse_delivery_records(validate_headers(files)).where(
            f"outcome = '{GOOD_LINES}'"
        )
        rows = (
            valid_df.selectExpr("spark_partition_id() AS task", "sku_id")
            .toArrow()
            .to_pandas()
        )
    assert Counter(rows.sku_id) == {"sku": line_count, long_id.replace('""', '"'): 1}
    assert rows.task.value_counts().max() < line_count / 3


def test_merge_is_order_independent_idempotent_and_atomic(spark, odd_dir, tmp_path):
    files = read_table(spark, odd_dir, SALE_FILES)
    full_load_store = TableStore(spark, tmp_path / "at once")
    merge_deliveries(full_load_store, files)

    incremental_dir = tmp_path / "in pieces"
    merge_deliveries(TableStore(spark, incremental_dir), files.where("file_id % 2 = 1"))
    rows_before_crash = TableStore(spark, incremental_dir).read(GOOD_LINES).collect()
    with stop_at_publish(1), pytest.raises(SimulatedCrash):
        merge_deliveries(TableStore(spark, incremental_dir), files)
    assert_same_rows(
        TableStore(spark, incremental_dir).read(GOOD_LINES).collect(), rows_before_crash
    )

    for load_filter in ("file_id % 2 = 0", "true"):
        merge_deliveries(TableStore(spark, incremental_dir), files.where(load_filter))
    for table in (GOOD_LINES, BAD_LINES, REJECTED_FILES):
        merged_df = TableStore(spark, incremental_dir).read(table)
        assert_same_rows(merged_df.collect(), full_load_store.read(table).collect())


def test_resent_file_does_not_rewrite_other_month_partitions(spark, tmp_path):
    body = f"{HEADER}\n20170101,s,1,1,1"
    files = [(1, "a", datetime(2017, 1, 5), body), (2, "b", datetime(2017, 9, 5), body)]
    files += [(3, "b", datetime(2018, 1, 5), body)]
    files = read_table(
        spark, write_input_tables(tmp_path / "in", sale_files=files), SALE_FILES
    )
    store = TableStore(spark, tmp_path / "out")
    merge_deliveries(store, files.where("file_id < 3"))
    original_paths = set(store.paths(GOOD_LINES))
    merge_deliveries(store, files.where("file_id = 3"))
    assert len(original_paths & set(store.paths(GOOD_LINES))) == 1
    assert sorted(row.file_id for row in store.read(GOOD_LINES).collect()) == [1, 3]


@pytest.mark.parametrize(
    "loads", [["true"], ["file_id = 1", "true"], ["file_id = 2", "true"]]
)
def test_replacing_file_removes_its_quarantined_lines(spark, tmp_path, loads):
    files = [
        (1, "f", datetime(2017, 1, 5), f"{HEADER}\nold"),
        (2, "f", LOADED_AT, f"{HEADER}\nnew"),
    ]
    files = read_table(
        spark, write_input_tables(tmp_path / "in", sale_files=files), SALE_FILES
    )
    store = TableStore(spark, tmp_path / "out")
    for load_filter in loads:
        merge_deliveries(store, files.where(load_filter))
    assert [row.line for row in store.read(BAD_LINES).collect()] == ["new"]
