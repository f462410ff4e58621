"""Tests for reading input tables from Parquet and CSV."""

import gzip
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelfcast.errors import InputError
from shelfcast.operators.staging import QUARANTINE
from shelfcast.plans.deliveries import load_csv_folder
from shelfcast.plans.shop import ShopDataset
from shelfcast.sources.inputs import (
    CSV_LINE_BREAKS_KEY,
    fingerprint,
    read_stream,
    read_table,
)
from shelfcast.sources.schemas import SALES, SKU_MAP, TRAFFIC
from shelfcast.sources.store import TableStore
from tests.odd_shop import HEADER
from tests.support import sale_row, settings, stages_run, write_rows, write_input_tables

TRAFFIC_HEADER = (
    "data_date,goods_id,goods_click,cart_click,favorites_click,sales_uv,onsale_days"
)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "goods_sale.csv").write_text(
        "\ufeffgoods_price,note,sku_id,orginal_shop_price,goods_num,data_date\r\n"
        '"1,234.50","say ""hi"", twice", s1 ,,-2,20180301\r\n'
    )
    sales_df = read_table(spark, tmp_path, SALES)
    assert sales_df.dtypes == list(SALES.columns.items())
    (row,) = sales_df.collect()
    assert row[:5] == ("20180301", " s1 ", -2, "1,234.50", None)
    assert row.loaded_at is not None


def test_csv_line_numbers_preserve_order_across_splits_and_files(spark, tmp_path):
    csv_dir = tmp_path / "goods_daily.csv"
    csv_dir.mkdir()
    for name, clicks in {
        "a": range(300),
        "b": range(300, 310),
        "c": range(310, 1500),
    }.items():
        lines = [TRAFFIC_HEADER, *(f"20180301,g,{n},0,0,0,1" for n in clicks)]
        (csv_dir / f"{name}.csv").write_text("\n".join(lines))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf):
        rows = sorted(read_table(spark, tmp_path, TRAFFIC).collect())
    assert [row.goods_click for row in rows] == list(range(1500))
    assert len({row.line_no for row in rows}) == 1500


@pytest.fixture(params=["false", "true"], ids=["single lines", "line breaks"])
def either_reading(request, spark):
    with settings(spark, {CSV_LINE_BREAKS_KEY: request.param}):
        yield


def test_csv_files_with_different_headers_load_together(
    spark, tmp_path, either_reading
):
    csv_dir = tmp_path / "sku_map.csv"
    csv_dir.mkdir()
    (csv_dir / "a [1].csv").write_text("sku_id,goods_id\ns1,g1\n\n")
    (csv_dir / "b 100%.csv").write_text('"goods_id",note,sku_id\r\ng2,,s2\r\n')
    (csv_dir / "c.csv.gz").write_bytes(gzip.compress(b"sku_id,goods_id\ns3,\n"))
    (csv_dir / "d.csv").write_text("")
    rows = read_table(spark, tmp_path, SKU_MAP).collect()
    assert sorted(rows) == [("s1", "g1"), ("s2", "g2"), ("s3", None)]

    (csv_dir / "e.csv").write_text("sku_id,good\ns4,g4\n")
    with pytest.raises(InputError, match="e.csv lacks the columns goods_id"):
        read_table(spark, tmp_path, SKU_MAP)


@pytest.mark.parametrize("line", ["20180301,a,1,1,146.99,1200", "20180301,a,1"])
def test_wrong_field_count_raises_in_pruned_filtered_scan(
    spark, tmp_path, line, either_reading
):
    (tmp_path / "goods_sale.csv").write_text(f"{HEADER}\n20180301,b,1,2,3\n{line}\n")
    with pytest.raises(
        PySparkException, match=f"goods_sale.csv: wrong number of fields: {line}"
    ):
        read_table(spark, tmp_path, SALES).select("sku_id").filter(
            "sku_id = 'b'"
        ).collect()


def test_quoted_line_break_raises_unless_multiline_is_enabled(spark, tmp_path):
    (tmp_path / "sku_map.csv").write_text('sku_id,goods_id\ns,"g\nh,i"\n')
    with pytest.raises(PySparkException, match="quoted line break"):
        read_table(spark, tmp_path, SKU_MAP).collect()
    with settings(spark, {CSV_LINE_BREAKS_KEY: "true"}):
        assert read_table(spark, tmp_path, SKU_MAP).collect() == [("s", "g\nh,i")]


def test_load_csv_folder_quarantines_records_with_wrong_field_count(spark, tmp_path):
    csv_dir = tmp_path / "goods_daily.csv"
    csv_dir.mkdir()
    malformed = ['20180301,"two\nlines",many,0,0,0,1,9', "20180301,g"]
    lines = [
        TRAFFIC_HEADER,
        malformed[0],
        '2018-3-1," say ""hi"",\nthen go",5,,0,0,1',
        malformed[1],
    ]
    (csv_dir / "a.csv").write_text("\n".join(lines))
    (row,) = load_csv_folder(spark, tmp_path, tmp_path / "out").collect()
    assert row[1:] == ("2018-3-1", ' say "hi",\nthen go', 5, None, 0, 0, 1)
    quarantined = TableStore(spark, tmp_path / "out").read(QUARANTINE).collect()
    expected = [
        (f"file:{csv_dir}/a.csv", "wrong number of fields", record)
        for record in malformed
    ]
    assert sorted(quarantined) == expected
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="wrong number of fields"
    ):
        load_csv_folder(spark, tmp_path, tmp_path / "out", strict=True)


def test_unclosed_quote_raises(spark, tmp_path, either_reading):
    (tmp_path / "sku_map.csv").write_text('sku_id,goods_id\ns1,g1\ns2,"g2\ns3,g3\n')
    with pytest.raises(PySparkException, match='sku_map.csv: unclosed quote.*s2,"g2'):
        read_table(spark, tmp_path, SKU_MAP).select("sku_id").collect()


def test_load_csv_folder_quarantines_lines_inside_unclosed_quote(spark, tmp_path):
    csv_dir = tmp_path / "goods_daily.csv"
    csv_dir.mkdir()
    file_notes = {
        "a": ["plain", '"never closed', "lost"],
        "b": ['"two\nlines"'],
        "c": ['5" wide'],
    }
    for name, notes in file_notes.items():
        lines = (f"20180301,{name}{n},1,0,0,0,1,{note}" for n, note in enumerate(notes))
        (csv_dir / f"{name}.csv").write_text(
            "\n".join([f"{TRAFFIC_HEADER},note", *lines])
        )
    loaded_rows = load_csv_folder(spark, tmp_path, tmp_path / "out").collect()
    assert sorted(row.goods_id for row in loaded_rows) == ["a0", "b0", "c0"]
    (quarantined,) = TableStore(spark, tmp_path / "out").read(QUARANTINE).collect()
    assert quarantined.reason.startswith("unclosed quote")
    assert (
        quarantined.record
        == '20180301,a1,1,0,0,0,1,"never closed\n20180301,a2,1,0,0,0,1,lost"'
    )


def test_quotes_are_counted_in_one_scan_for_all_headers(spark, tmp_path):
    csv_dir = tmp_path / "sku_map.csv"
    csv_dir.mkdir()
    # Synthetic data: the last quote in the second file is intentionally unclosed.
    (csv_dir / "a [1].csv").write_text('sku_id,goods_id\ns1,"two\nlines"\ns1,\n,\n')
    (csv_dir / "b.csv").write_text('goods_id,sku_id\ng,s1\ng,"open\ng,lost')
    (csv_dir / "c.csv").write_text("note,sku_id,goods_id\n")
    with stages_run(spark) as stages:
        loaded_df = load_csv_folder(spark, tmp_path, tmp_path / "out", SKU_MAP.name)
    # One stage counts the quotes, and one loads the records.
    assert sum(stage.inputRecords() > 0 for stage in stages) == 2
    expected = [("s1", "g"), ("s1", "two\nlines"), ("s1", None), (None, None)]
    assert sorted(map(tuple, loaded_df.collect()), key=repr) == expected
    (quarantined,) = TableStore(spark, tmp_path / "out").read(QUARANTINE).collect()
    assert (quarantined.file, quarantined.record) == (
        f"file:{csv_dir}/b.csv",
        'g,"open\ng,lost"',
    )


def test_non_numeric_count_raises(spark, tmp_path):
    (tmp_path / "goods_daily.csv").write_text(
        f"{TRAFFIC_HEADER}\n20180301,g,many,0,0,0,1"
    )
    with pytest.raises(PySparkException, match="malformed goods_click: many"):
        read_table(spark, tmp_path, TRAFFIC).collect()


def test_missing_table_or_column_raises(spark, tmp_path):
    with pytest.raises(InputError, match="neither sku_map.parquet nor sku_map.csv"):
        read_table(spark, tmp_path, SKU_MAP)
    (tmp_path / "sku_map.csv").write_text("SKU_ID,goods_id\ns,g\n")
    with pytest.raises(InputError, match="csv lacks the columns sku_id"):
        read_table(spark, tmp_path, SKU_MAP)
    write_rows(tmp_path / "sku_map.parquet", "forecast_targets", [("s",)])
    for read in (read_table, read_stream):
        with pytest.raises(InputError, match="parquet lacks the columns goods_id"):
            read(spark, tmp_path, SKU_MAP)


@pytest.mark.parametrize(
    ("tables", "message"),
    [
        (
            {"targets": ["a", "b", "a"]},
            "forecast_targets.sku_id repeats the value 'a' in 2 rows",
        ),
        ({"sku_map": [(None, "g")]}, "sku_map.sku_id is null"),
        ({"goods_info": [("g", *[None] * 7)] * 2}, "goods_info.goods_id repeats"),
    ],
)
def test_null_or_duplicate_keys_raise(spark, tmp_path, tables, message):
    with pytest.raises(InputError, match=message):
        ShopDataset(spark, write_input_tables(tmp_path, **tables)).check_keys()


def test_fingerprint_depends_only_on_specified_tables(spark, tmp_path):
    data_dir = write_input_tables(tmp_path)
    before = [fingerprint(spark, data_dir, [table]) for table in (SALES, SKU_MAP)]
    write_rows(Path(data_dir, "goods_sale.parquet"), "goods_sale", [sale_row("s", 0)])
    assert fingerprint(spark, data_dir, [SALES]) != before[0]
    assert fingerprint(spark, data_dir, [SKU_MAP]) == before[1]
