"""Detect toxic passages as maximal-scoring segments of per-word log-odds.

Each word is scored by its log-odds of coming from a toxic document, under a Dirichlet prior
(Monroe, Colaresi and Quinn 2008) centred on the odds of its stem, so that rare forms of a known
word are recognised. One linear scan finds all maximal segments of a text (Ruzzo and Tompa 1999).
In n clean words, the number of segments reaching a high score S is Poisson distributed with mean
K n exp(-lambda S) (Karlin and Altschul 1990, 1993). A document's evidence measures how far its
segments exceed that expectation, and logistic calibration converts it to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import find_equal_runs, splitmix64
from shelfcast.llm.suffix_sort import PrefixHashes
from shelfcast.llm.tables import with_struct_fields
from shelfcast.llm.texts import (
    TokenizedTexts,
    blocks,
    to_list_array,
    records,
    make_text_udf,
    utf8_bytes,
)
from shelfcast.operators.ranking import get_top_n_per_group
from shelfcast.sources.scratch import materialize_as_parquet

MAX_EXAMPLES = 200_000
SIGNIFICANCE_LEVEL = 0.05

_FOLDS = 4
# Dirichlet prior pseudocount per word, split between the two classes.
_PRIOR_COUNT = 2.0
# Log-odds are shrunk towards their prior by this many standard errors.
_STANDARD_ERRORS = 2.0
# Per-word penalty that gives scores a negative drift so that passages terminate.
_DRIFT = 0.25
# Segments follow the exponential tail only above this score; lower scores are noise.
_FLOOR = 1.0
# A word seen in only one example falls back to the prior, since no other example can confirm it.
_MIN_EXAMPLES = 2
# Stems are word prefixes of these lengths, stored in the vocabulary with a trailing marker.
_STEM_LENGTHS = range(3, 8)
_STEM_MARKER = "-"
_SIGNATURE_BYTES = 24
_SEGMENT_SCHEMA = (
    "n_words long, passages array<struct<start: long, end: long, log_odds: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, rates of high-scoring segments in clean text, and calibration coefficients.

    Row 0 of `scores` is fitted on all examples; row f + 1 is fitted with fold f held out.
    """

    words: pa.Array
    scores: np.ndarray
    segments_per_word: float = 1.0
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0

    def segments(self, texts: pa.Array, score_rows: pa.Array) -> pa.Array:
        """Return each text's word count and high-scoring segments, in descending score order.

        `score_rows` selects the row of `scores` to use for each text.
        """
        tokenized = TokenizedTexts(texts)
        normalized = tokenized.spellings()
        vocab_indices = pc.index_in(normalized, self.words).fill_null(
            _longest_stems(normalized, self.words)
        )
        scores = self.scores[
            score_rows.to_numpy()[tokenized.owners],
            vocab_indices.to_numpy()[tokenized.symbols],
        ]
        starts, ends, log_odds = maximal_segments(scores, tokenized.owners)
        selected = np.flatnonzero(log_odds > _FLOOR)
        selected = selected[
            np.lexsort((-log_odds[selected], tokenized.owners[starts[selected]]))
        ]
        spans = records(
            **tokenized.byte_spans(starts[selected], ends[selected]),
            log_odds=log_odds[selected],
        )
        passages = to_list_array(tokenized.owners[starts[selected]], spans, len(texts))
        return records(n_words=tokenized.counts, passages=passages)

    def significant(self) -> Column:
        """Return the largest set of top `passages` with a low false discovery rate, in text order."""

        def rank_if_significant(passage: Column, index: Column) -> Column:
            is_significant = self._log_expected(passage) <= log(
                (index + 1) * SIGNIFICANCE_LEVEL
            )
            return when(is_significant, index + 1)

        count = coalesce(array_max(transform("passages", rank_if_significant)), lit(0))
        return sort_array(F.slice("passages", 1, count))

    def evidence(self) -> Column:
        """Return the log-scaled Poisson surprisal of the top r `passages`, maximised over r."""

        def compute_surprisal(passage: Column, index: Column) -> Column:
            rank = index + 1
            log_expected = self._log_expected(passage)
            log_ratio = log(rank) - log_expected
            return when(log_ratio > 0, rank * (log_ratio - 1) + exp(log_expected))

        return log1p(
            coalesce(array_max(transform("passages", compute_surprisal)), lit(0.0))
        )

    def _log_expected(self, passage: Column) -> Column:
        """Return the log expected count of segments scoring at least as high in `n_words` clean words."""
        excess_score = passage["log_odds"] - _FLOOR
        return log(col("n_words") * self.segments_per_word) - excess_score * self.decay


def fit_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the full text of at most `max_examples` documents with a `toxic` label.

    Near-duplicates are reduced to one example so that their shared wording is not learned as toxic.
    Calibration uses out-of-fold scores. Null labels are ignored and conflicting labels count as
    toxic. With no examples, every text gets a low score.
    """
    examples_df = _sample_examples(docs_df, labels_df, max_examples)
    model = _fit_word_scores(examples_df)
    segment_udf = make_text_udf(model.segments, _SEGMENT_SCHEMA)
    segments_df = with_struct_fields(
        examples_df, segment_udf(col("text"), col("fold") + 1)
    ).drop("text")
    segments_df = materialize_as_parquet(segments_df, "calibration")

    excess_score = aggregate(
        col("passages.log_odds"), lit(0.0), lambda acc, x: acc + x - _FLOOR
    )
    totals_df = segments_df.filter("toxic = 0").agg(
        *map(F.sum, ("n_words", size("passages"), excess_score))
    )
    num_words, num_segments, total_excess = (
        1 + (total or 0) for total in totals_df.first()
    )
    model = replace(
        model,
        segments_per_word=num_segments / num_words,
        decay=num_segments / total_excess,
    )

    evidence, labels = segments_df.select(model.evidence(), "toxic").toArrow().columns
    intercept, slope = _fit_logistic(evidence.to_numpy(), labels.to_numpy())
    return replace(model, scores=model.scores[:1], intercept=intercept, slope=slope)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `n_words`, the significant `passages` and the toxicity probability `score`.

    Each passage has byte offsets (`start`, `end`) and its summed `log_odds`. Scoring uses the full
    `text` and no other column. Null, empty and wordless texts score 0, and identical texts get the
    same score. Duplicate rows are preserved, empty input gives empty output, and existing columns
    with these three names are overwritten.
    """
    segments_df = with_struct_fields(
        docs_df, make_text_udf(model.segments, _SEGMENT_SCHEMA)(utf8_bytes(), lit(0))
    )
    probability = 1 / (1 + exp(-(model.evidence() * model.slope + model.intercept)))
    score = when(col("n_words") > 0, probability).otherwise(0.0)
    return segments_df.withColumns({"passages": model.significant(), "score": score})


def maximal_segments(
    scores: np.ndarray, parent_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and sum of all maximal-scoring segments in each parent's run of `scores`.

    Each positive score starts a segment, which is merged back through the latest segment that
    starts at a lower cumulative sum, provided the new one ends at a higher cumulative sum.
    Backpointers to those earlier segments keep the scan linear.
    """
    prefix_sums = np.concatenate(([0.0], np.cumsum(scores, dtype=np.float64)))
    positive = np.flatnonzero(scores > 0)
    steps = (
        positive,
        parent_indices[positive],
        prefix_sums[positive],
        prefix_sums[positive + 1],
    )
    segments: list[tuple[int, int, float, float, int]] = []
    current_parent = None
    for position, parent, start_sum, end_sum in zip(
        *(column.tolist() for column in steps)
    ):
        start = position
        prev_index = len(segments) - 1 if parent == current_parent else -1
        current_parent = parent
        while prev_index >= 0:
            prev_start, _, prev_start_sum, prev_end_sum, backpointer = segments[
                prev_index
            ]
            if prev_start_sum < start_sum:
                if prev_end_sum >= end_sum:
                    break
                start, start_sum = prev_start, prev_start_sum
                del segments[prev_index:]
            prev_index = backpointer
        segments.append((start, position + 1, start_sum, end_sum, prev_index))
    starts, ends, start_sums, end_sums, _ = np.array(segments).reshape(-1, 5).T
    return starts.astype(np.int64), ends.astype(np.int64), end_sums - start_sums


def _sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deduplicated training sample with `text`, `toxic` and `fold` columns.

    The sampled ids are capped at `max_examples`, so they can be broadcast.
    """
    binary_labels_df = labels_df.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("toxic")
    )
    binary_labels_df = (
        binary_labels_df.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sample_df = binary_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts_df = docs_df.select("doc_id", utf8_bytes().alias("text")).join(
        broadcast(sample_df), "doc_id"
    )
    signatures_df = texts_df.withColumn(
        "signature", make_text_udf(_signatures, "long")(col("text"))
    )
    deduplicated_df = get_top_n_per_group(signatures_df, "signature", "doc_id, text", 1)
    fold = pmod("signature", _FOLDS).alias("fold")
    return materialize_as_parquet(
        deduplicated_df.select("text", "toxic", fold), "examples"
    )


def _signatures(texts: pa.Array) -> pa.Array:
    """Fingerprint each text by its min and max shingle hashes, which near-duplicates usually share."""

    def compute_signature(text: bytes) -> int:
        data = np.frombuffer(text.ljust(_SIGNATURE_BYTES), np.uint8)
        hashes = PrefixHashes(data).of_all(_SIGNATURE_BYTES)
        return hashes.min() ^ hashes.max()

    signatures = np.fromiter(map(compute_signature, texts.to_pylist()), np.uint64)
    return pa.array(splitmix64(signatures).view(np.int64))


def _fit_word_scores(examples_df: DataFrame) -> ToxicityModel:
    cells_df = examples_df.selectExpr("text", "2 * fold + toxic AS cell")
    count_cols = [f"count_{cell}" for cell in range(2 * _FOLDS)]
    count_schema = ", ".join(f"{name} long" for name in count_cols)
    partial_counts_df = cells_df.mapInArrow(
        _count_words, f"word string, {count_schema}"
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    counts_df = materialize_as_parquet(
        partial_counts_df.groupBy("word").agg(*sum_exprs), "words"
    )
    totals = np.array([total or 0 for total in counts_df.agg(*sum_exprs).first()])
    stem_exprs = (
        f"if(length(word) > {n}, left(word, {n}) || '{_STEM_MARKER}', NULL)"
        for n in _STEM_LENGTHS
    )
    entries_df = counts_df.withColumn(
        "word", expr(f"explode(array(word, {', '.join(stem_exprs)}))")
    )
    # Exclude each stem's most frequent word, since one word says nothing about the others.
    is_stem = col("word").endswith(_STEM_MARKER).cast("int")
    adjusted_counts = (
        (F.sum(name) - is_stem * F.max(name)).alias(name) for name in count_cols
    )
    entries_df = entries_df.dropna().groupBy("word").agg(*adjusted_counts)
    entries_df = entries_df.filter(sum(map(col, count_cols)) >= _MIN_EXAMPLES)
    length = greatest(F.length("word") - is_stem, lit(_STEM_LENGTHS.start))
    entries_df = materialize_as_parquet(
        entries_df.withColumn("level", least(length, lit(_STEM_LENGTHS.stop))),
        "entries",
    )

    # The last column scores out-of-vocabulary words that have no known stem.
    vocabulary = pa.array([], pa.string())
    scores = np.zeros((1 + _FOLDS, 1), np.float32)
    # Score short stems first; every other entry uses its longest known stem's odds as the prior.
    for level in range(_STEM_LENGTHS.start, _STEM_LENGTHS.stop + 1):
        level_df = entries_df.filter(col("level") == level).select("word", *count_cols)
        new_words, *new_scores = (
            _select_informative_entries(level_df, totals, vocabulary, scores)
            .toArrow()
            .columns
        )
        vocabulary = pa.concat_arrays(
            [new_words.combine_chunks().cast(pa.string()), vocabulary]
        )
        scores = np.hstack([[row.to_numpy() for row in new_scores], scores])
    return ToxicityModel(vocabulary, scores - _DRIFT)


def _select_informative_entries(
    entries_df: DataFrame, totals: np.ndarray, vocabulary: pa.Array, scores: np.ndarray
) -> DataFrame:
    """Score the entries and keep those that score differently from their stem in `vocabulary`.

    All other entries score exactly as their stem does, so dropping them does not affect results.
    """
    score_cols = [f"score_{row}" for row in range(1 + _FOLDS)]

    def get_training_counts(by_cell: np.ndarray) -> np.ndarray:
        by_fold = by_cell.reshape(_FOLDS, 2, by_cell.shape[1])
        return by_fold.sum(axis=0) - np.concatenate([0 * by_fold[:1], by_fold])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        train_totals = get_training_counts(totals[:, None])
        for batch in batches:
            words, *counts = batch.columns
            train_counts = get_training_counts(
                np.array([cell.to_numpy() for cell in counts], np.float32)
            )
            priors = scores[
                :,
                _longest_stems(
                    pc.utf8_rtrim(words, _STEM_MARKER), vocabulary
                ).to_numpy(),
            ]
            entry_scores = np.array(
                list(map(_log_odds, train_counts, train_totals, priors)), np.float32
            )
            scored_batch = pa.record_batch(
                {"word": words, **dict(zip(score_cols, entry_scores))}
            )
            yield scored_batch.filter((entry_scores != priors).any(axis=0))

    score_schema = ", ".join(f"{name} float" for name in score_cols)
    return entries_df.mapInArrow(score_batches, f"word string, {score_schema}")


def _longest_stems(words: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Return the vocabulary index of each word's longest stem, or `len(vocabulary)` if none exists."""

    def find_stem_indices(length: int) -> pa.Array:
        prefixes = pc.utf8_slice_codeunits(words, 0, length)
        indices = pc.index_in(
            pc.binary_join_element_wise(prefixes, _STEM_MARKER, ""), vocabulary
        )
        return pc.if_else(pc.greater(pc.utf8_length(words), length), indices, None)

    return pc.coalesce(*map(find_stem_indices, reversed(_STEM_LENGTHS))).fill_null(
        len(vocabulary)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency per fold and class. Repeats within a text count once."""
    for batch in batches:
        for row_slice in blocks(batch["text"], 4 * 2**20):
            tokenized = TokenizedTexts(batch["text"][row_slice])
            doc_word_keys = np.sort(tokenized.owners << 32 | tokenized.symbols)
            doc_word_keys = doc_word_keys[find_equal_runs(doc_word_keys)[0]]
            vocab_size = len(tokenized.vocabulary)
            bins = batch["cell"][row_slice].to_numpy()[
                doc_word_keys >> 32
            ] * vocab_size + (doc_word_keys & 0xFFFFFFFF)
            counts = np.bincount(bins, minlength=2 * _FOLDS * vocab_size).reshape(
                2 * _FOLDS, vocab_size
            )
            columns = {f"count_{cell}": column for cell, column in enumerate(counts)}
            yield pa.record_batch({"word": tokenized.spellings(), **columns})


def _log_odds(counts: np.ndarray, totals: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Compute smoothed toxic-vs-clean log-odds. Rows of `counts` and `totals` are clean, then toxic."""
    totals = totals + 1.0
    expected = totals * np.exp([0 * prior, prior])
    smoothed = counts + _PRIOR_COUNT * expected / expected.sum(axis=0)
    log_clean, log_toxic = np.log(smoothed / totals)
    margin = _STANDARD_ERRORS * np.sqrt((1 / smoothed).sum(axis=0))
    return np.clip(
        prior, log_toxic - log_clean - margin, log_toxic - log_clean + margin
    )


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method, weakly regularised towards a positive slope."""
    design = np.column_stack([np.ones(len(evidence)), evidence])
    prior, l2_penalty = np.array([-4.0, 2.0]), 0.5

    def compute_loss(weights: np.ndarray) -> float:
        logits = design @ weights
        log_loss = (np.logaddexp(0, logits) - labels * logits).sum()
        return log_loss + l2_penalty / 2 * np.square(weights - prior).sum()

    weights, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-9:
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (probabilities - labels) + l2_penalty * (weights - prior)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return float(weights[0]), max(float(weights[1]), 0.0)
