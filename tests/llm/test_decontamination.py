"""Test FM-index benchmark decontamination against a brute-force n-gram scan."""

import hashlib
import re
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs
from shelfcast.llm.decontamination import (
    find_contamination,
    remove_contamination,
    contaminated_word_count,
)
from shelfcast.llm.fm_index import FmIndex
from shelfcast.session import create_small_dataframe
from tests.llm.corpus import (
    assert_preserves_other_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, get_physical_plan

ITEMS_SCHEMA = "item_id long, text string"


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination_scan(rows, items):
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(words(text)) - 9, bool(words(text)))):
            items_by_ngram[words(text)[start : start + 10]].add(item_id)
    for doc_id, text in rows:
        tokens = words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, items_by_ngram)):
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in items_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= items_by_ngram[tokens[start : start + length]]
        yield doc_id, len(tokens), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200), st.lists(st.integers(1, 4), min_size=1)
)
def test_fm_index_locates_all_occurrences(text, pattern):
    index = FmIndex(np.array(text), alphabet=5, sample_rate=4)
    (low,), (count,) = index.search(np.array(pattern), *[np.array([len(pattern)])] * 2)
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(low, low + count))) == expected


def test_report_matches_reference_scan(spark, medium_dir):
    rows = read_rows(medium_dir, "documents", "doc_id", "text")
    items = read_rows(medium_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            counts[2] > 0,
        )
        for *counts, item_ids in reference_contamination_scan(rows, items)
    ]
    report = jobs.benchmark_decontamination(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(report)
    assert any(row[-1] for row in expected)
    assert_same_rows(report.collect(), expected)


def test_edge_case_rows_across_shards_and_benchmark_blocks(spark):
    long_item = generate_text(7, 25).split()
    items = [
        (9, " ".join(long_item)),
        (10, "X"),
        (10, "ünï cÖde"),
        (11, None),
        (12, "..."),
    ]
    items += [
        (None, generate_text(3, 40)),
        (100, " ".join(long_item[3:14])),
        (10, "X"),
        (13, "語 🙂"),
    ]
    rows = make_edge_case_rows() + [
        (1, " ".join(long_item[:9])),
        (2, " ".join(long_item[9:18])),
        (3, "Before: " + ", ".join(long_item).upper() + " x after"),
    ]
    contamination_df = find_contamination(
        make_documents(spark, rows),
        create_small_dataframe(spark, items, ITEMS_SCHEMA),
        10,
        500,
        benchmark_block_bytes=300,
    )
    assert_preserves_other_columns(contamination_df, "n_words", "spans", "item_ids")
    actual = contamination_df.select(
        "doc_id", "n_words", contaminated_word_count(), "item_ids"
    ).collect()
    assert_same_rows(actual, reference_contamination_scan(rows, items))


def test_merges_and_removes_contaminated_spans(spark):
    benchmark = create_small_dataframe(
        spark, [(1, "red fox"), (2, "fox café"), (3, "jumps")], ITEMS_SCHEMA
    )
    docs = make_documents(
        spark, [(1, "Thé RED, fox-café jumps. Red hen"), (2, None), (3, "red")]
    )
    cleaned_df = remove_contamination(docs, benchmark).select("doc_id", "text")
    assert_same_rows(
        cleaned_df.collect(), [(1, "Thé . Red hen"), (2, None), (3, "red")]
    )


def test_empty_tables(spark):
    no_items = create_small_dataframe(spark, [], ITEMS_SCHEMA)
    one_item = create_small_dataframe(spark, [(1, "a")], ITEMS_SCHEMA)
    assert find_contamination(make_documents(spark, []), one_item).collect() == []
    (row,) = find_contamination(make_documents(spark, [(1, "a b")]), no_items).collect()
    assert (row.n_words, row.spans, row.item_ids) == (2, [], [])
