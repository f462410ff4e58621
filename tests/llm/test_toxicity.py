"""Test maximal segments against brute force, and toxicity scores against held-out labels."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs
from shelfcast.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from shelfcast.session import create_small_dataframe
from tests.llm.corpus import (
    assert_preserves_other_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import collect_by_key

LABELS_SCHEMA = "doc_id long, toxic int"
# Nonsense words used as a placeholder for toxic language.
TOXIC_PHRASE = "zork blarg grue"


def reference_maximal_segments(scores, start, end):
    spans = ((a, b) for a in range(start, end) for b in range(a + 1, end + 1))
    best = max(((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,))
    if best[0] <= 0:
        return []
    total, _, a, b = best
    return [
        *reference_maximal_segments(scores, start, a),
        (a, b, total),
        *reference_maximal_segments(scores, b, end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 60)} {TOXIC_PHRASE * (n % 5 == 0)} {generate_text(n + 500, 9)}",
        )
        for n in range(300)
    ]
    # Add many near-duplicates of one toxic document. Its benign words must not be learned as toxic.
    rows += [
        (1000 + n, f"harmless {generate_text(7, 200)} {TOXIC_PHRASE} {n % 10}")
        for n in range(0, 1000, 5)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (1, None),
        (None, 1),
        (5, 0),
        (9999, 1),
    ]
    return fit_toxicity(
        make_documents(spark, rows + [(9999, None)]),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=24), st.integers(0, 24))
def test_maximal_segments_match_brute_force(scores, split):
    split = min(split, len(scores))
    actual = maximal_segments(np.array(scores), np.arange(len(scores)) >= split)
    expected = reference_maximal_segments(
        scores, 0, split
    ) + reference_maximal_segments(scores, split, len(scores))
    assert list(zip(*actual)) == expected


def test_precision_and_recall_on_held_out_labels(spark, large_dir):
    report = collect_by_key(jobs.toxicity(spark, large_dir), "doc_id")
    labels = read_rows(large_dir, "labels", "doc_id", "toxic")
    pairs = [
        (report[doc_id].predicted, toxic)
        for doc_id, toxic in labels
        if report[doc_id].held_out
    ]
    predicted, toxic = np.array(pairs).T
    assert (predicted & toxic).sum() > 0.9 * max(predicted.sum(), toxic.sum())
    assert all(0 <= row.score <= 1 for row in report.values())


def test_locates_all_toxic_passages_in_long_text(spark, model):
    text = f"é {generate_text(1, 20_000)} {TOXIC_PHRASE} {generate_text(2, 20_000)} «{TOXIC_PHRASE.upper()}"
    docs = make_documents(spark, [(1, text), (2, f"harmless {generate_text(7, 200)}")])
    scored = collect_by_key(score_toxicity(docs, model), "doc_id")
    passage_texts = [
        text.encode()[passage.start : passage.end].decode()
        for passage in scored[1].passages
    ]
    assert passage_texts == [TOXIC_PHRASE, f"«{TOXIC_PHRASE.upper()}"]
    assert scored[1].score > 0.5 and scored[2].score < 0.1


def test_stem_is_learned_only_from_multiple_toxic_word_forms(spark):
    suffixes = "a ed ing er ish est ly s".split()
    toxic_phrases = (f"zork snarg{suffixes[n % 8]}" * (n % 3 == 0) for n in range(600))
    docs = make_documents(
        spark,
        [
            (n, f"{generate_text(n, 40)} {phrase}")
            for n, phrase in enumerate(toxic_phrases)
        ],
    )
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 3 = 0 AS toxic"))
    test_docs = make_documents(
        spark,
        [
            (1, f"{generate_text(1, 40)} snargful"),
            (2, f"{generate_text(1, 40)} zorkmid"),
        ],
    )
    scored = collect_by_key(score_toxicity(test_docs, model), "doc_id")
    assert len(scored[1].passages) == 1 and scored[2].passages == []


def test_learns_rare_term_from_large_sample(spark):
    # Synthetic documents with millions of numeric tokens in total; "zork" occurs only six times.
    rng = np.random.default_rng(0)
    fillers = (" ".join(map(str, rng.permutation(2000))) for _ in range(2000))
    docs = make_documents(
        spark, [(n, filler + " zork" * (n < 6)) for n, filler in enumerate(fillers)]
    )
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "doc_id < 40 AS toxic"))
    assert model.words.to_pylist() == ["zork"]
    passages = (
        score_toxicity(make_documents(spark, [(1, "7 zork 8")]), model).first().passages
    )
    assert [(passage.start, passage.end) for passage in passages] == [(2, 6)]


def test_edge_case_rows(spark, model):
    scored_df = score_toxicity(make_documents(spark, make_edge_case_rows()), model)
    assert_preserves_other_columns(scored_df, "n_words", "passages", "score")
    rows = scored_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(0 < row.score < 0.1 if row.n_words else row.score == 0 for row in rows)


def test_empty_tables(spark, model):
    assert score_toxicity(make_documents(spark, []), model).collect() == []
    empty_model = fit_toxicity(
        make_documents(spark, []), create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(make_documents(spark, [(1, TOXIC_PHRASE)]), empty_model)
        .first()
        .score
        < 0.1
    )
