"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.session import create_small_dataframe

SYLLABLES = {
    "en": "th er an re on ing ly wh sh ble the".split(),
    "de": "sch ein keit ü ö pf tz ung ber ach".split(),
    "fr": "eau é è oi aux elle ier ç tre eux".split(),
}

# Names of the operators' output and intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "spans digest shard part slot bucket record key host page row score ids n_words item_ids "
    "fingerprint template licenses passages count _key _salt _pieces a.b"
).split() + ["two words"]


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate `num_words` random pseudo-words from the syllables for `lang`."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Build a multi-partition (`doc_id`, `text`) DataFrame, optionally with conflicting columns."""
    docs = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )
    return add_conflicting_columns(docs) if clashing else docs


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add every column in `CONFLICTING_COLUMNS` to `df`, set to the literal "mine"."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_preserves_other_columns(result: DataFrame, *added_columns: str) -> None:
    """Assert each conflicting column appears once and keeps its type unless in `added_columns`."""
    assert len(set(result.columns)) == len(result.columns)
    assert {
        name for name in CONFLICTING_COLUMNS if dict(result.dtypes)[name] != "string"
    } <= set(added_columns)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Build rows with null, empty, blank, very long or duplicate text and null or duplicate IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "?!",
        "x",
        "Ünï CÖDE 語 🙂",
        "a" * 70_000,
        generate_text(1, 30_000),
    ]
    rows = list(
        enumerate([*texts, generate_text(2, 40), generate_text(2, 40)], first_id)
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(3, 40)),
        (None, generate_text(2, 40)),
    ]


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample Parquet table as a list of tuples."""
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))
