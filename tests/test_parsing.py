"""Tests for date parsing, week bucketing and price parsing."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.errors import PySparkException

from shelfcast.functions.parsing import parse_price_ticks
from shelfcast.operators.cleaning import clean_prices, parse_dates, week_bucket
from shelfcast.operators.columns import with_exprs
from tests.odd_shop import BAD_DATES, PRICES
from tests.support import ANCHOR_DATE, settings


def texts(spark, values, column):
    return spark.createDataFrame(
        [(v, v) for v in values], f"text string, {column} string"
    )


def reference_parse_date(text):
    if text is None or not re.fullmatch("[0-9]{8}", text):
        return None
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def reference_parse_price(text):
    normalized = (text or "").replace(",", "").strip(" ")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", normalized):
        return None
    value = Decimal(normalized).quantize(
        Decimal("0.0001"), ROUND_HALF_UP, Context(prec=500)
    )
    return value if abs(value) < 10**14 else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_parsing_matches_reference(spark, ansi):
    years = (0, 1, 4, 100, 999, 1582, 1900, 2000, 2016, 2018, 9999)
    values = [
        f"{y:04}{m:02}{d:02}" for y in years for m in range(14) for d in range(33)
    ]
    values += BAD_DATES
    valid_date = "20180301"
    values += [
        valid_date[:i] + char + valid_date[i + 1 :]
        for i in range(8)
        for char in " +-.\t\x7fe"
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = dict(parse_dates(texts(spark, values, "data_date")).collect())
    assert parsed == {text: reference_parse_date(text) for text in values}


def test_date_parsing_supports_custom_pattern(spark):
    df = texts(spark, ["2018-03-01", "20180301"], "data_date")
    parsed = dict(parse_dates(df, pattern="yyyy-MM-dd").collect())
    assert parsed == {"2018-03-01": date(2018, 3, 1), "20180301": None}


def test_strict_date_parsing_rejects_malformed_values_but_allows_nulls(spark):
    valid_df = parse_dates(texts(spark, ["20180301", None], "data_date"), strict=True)
    assert [row.data_date for row in valid_df.collect()] == [date(2018, 3, 1), None]
    with pytest.raises(PySparkException, match="malformed data_date: 20180230"):
        parse_dates(texts(spark, ["20180230"], "data_date"), strict=True).collect()


def test_week_bucket_counts_back_from_anchor_and_rounds_down(spark):
    weeks = {
        "20180324": -2,
        "20180317": -1,
        "20180316": 0,
        "20180310": 0,
        "20180309": 1,
    }
    weeks |= {"20180126": 7, "20171202": 14, "20171201": 15}
    df = week_bucket(parse_dates(texts(spark, weeks, "data_date")), ANCHOR_DATE)
    assert dict(df.select("text", "own_week").collect()) == weeks


def test_price_parsing_matches_reference(spark):
    rng = random.Random(1)
    values = [
        "".join(rng.choices("0123456789955..,, -", k=rng.randint(1, 9)))
        for _ in range(3000)
    ]
    values += [
        *PRICES,
        "0" * 60 + "1",
        "0.00004" + "9" * 60,
        "9" * 60,
        "99999999999999.99994",
    ]
    values += [f"{rng.randrange(10**9)}.{rng.randrange(10**4):04}" for _ in range(1000)]
    df = with_exprs(texts(spark, values, "price"), ticks=parse_price_ticks("price"))
    for text, price, ticks, is_malformed in clean_prices(df, ["price"]).collect():
        assert price == reference_parse_price(text), text
        assert ticks == (None if price is None else float(price * 10_000)), text
        assert is_malformed == (
            price is None and bool((text or "").replace(",", "").strip(" "))
        ), text


def test_strict_price_parsing_rejects_malformed_values_but_allows_blanks(spark):
    valid_df = clean_prices(
        texts(spark, ["1,234.50", "", None], "price"), ["price"], strict=True
    )
    assert [row.price for row in valid_df.collect()] == [Decimal("1234.5"), None, None]
    with pytest.raises(PySparkException, match="malformed price: abc"):
        clean_prices(texts(spark, ["abc"], "price"), ["price"], strict=True).collect()
