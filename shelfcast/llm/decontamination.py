"""Benchmark decontamination: find and remove benchmark n-grams in training documents.

Each task splits its documents into shards, builds a word-level FM-index per shard, and queries it
for all benchmark n-grams. Documents are never shuffled, so duplicates and hot sources cause no
skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import (
    distinct_pairs,
    merge_spans,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from shelfcast.llm.fm_index import FmIndex
from shelfcast.llm.tables import (
    temp_column_name,
    text_digest,
    with_struct_fields,
    join_results,
)
from shelfcast.llm.texts import (
    TokenizedTexts,
    cut,
    to_list_array,
    records,
    make_text_udf,
    utf8_bytes,
)

NGRAM_WORDS = 10
SHARD_BYTES = 4 * 2**20
BENCHMARK_BLOCK_BYTES = 8 * 2**20

# The index reserves symbols for document boundaries and out-of-vocabulary words; word ids follow.
_BOUNDARY, _ABSENT, _FIRST_WORD = 1, 2, 3
_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, words: long>>"
_RESULT_SCHEMA = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_words: int = NGRAM_WORDS,
    shard_bytes: int = SHARD_BYTES,
    benchmark_block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words`, the merged `spans` matching benchmark n-grams, and the matched `item_ids`.

    An n-gram is any `ngram_words` consecutive words of a `benchmark` text, or the entire text if
    it is shorter. Matching ignores ASCII case and ASCII punctuation. Each span has a byte range
    (`start`, `end`) and a word range (`first_word`, `words`). Item ids are deduplicated and sorted
    as strings.

    The benchmark's size is computed first. It is then sent to tasks in blocks of about
    `benchmark_block_bytes`, with one pass over the documents per block.

    Null and empty texts have no words and never match; very long texts are not split across
    shards. Each row is processed independently, regardless of duplicates or its id. Items with a
    null `item_id` are matched but omitted from `item_ids`. An empty benchmark produces no spans,
    empty `docs` produce no rows, and existing columns with the three output names are overwritten.
    """
    *earlier_blocks, last_block = _split_benchmark(benchmark, benchmark_block_bytes)
    search_fn = _BenchmarkNgrams(last_block.toArrow(), ngram_words).search
    return _search_shards(
        _with_matches(docs, earlier_blocks, ngram_words, shard_bytes),
        search_fn,
        shard_bytes,
    )


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_words: int = NGRAM_WORDS
) -> DataFrame:
    """Add the `find_contamination` columns to `docs` and remove the matched spans from `text`."""
    *earlier_blocks, last_block = _split_benchmark(benchmark, BENCHMARK_BLOCK_BYTES)
    ngrams = _BenchmarkNgrams(last_block.toArrow(), ngram_words)
    cleaned_col = temp_column_name()

    # Find and remove spans in the same UDF to avoid a second Python worker per task.
    def search_and_remove(texts: pa.Array, *prev_matches: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(ngrams.search(texts, *prev_matches))
        return batch.append_column(
            cleaned_col, cut(texts, batch["spans"])
        ).to_struct_array()

    annotated = _with_matches(docs, earlier_blocks, ngram_words, SHARD_BYTES)
    result = _search_shards(
        annotated,
        search_and_remove,
        SHARD_BYTES,
        f"{_RESULT_SCHEMA}, {cleaned_col} binary",
    )
    text = when(col("text").isNotNull(), col(cleaned_col).cast("string"))
    return result.withColumn("text", text).drop(cleaned_col)


def contaminated_word_count() -> Column:
    """Return a column with the total number of words in each row's `spans`."""
    return expr("aggregate(spans, 0L, (total, span) -> total + span.words)")


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        col("item_id").cast("string"), utf8_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 32)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    return [
        items.filter(pmod(xxhash64("item_id", "text"), n_blocks) == i)
        for i in range(n_blocks)
    ]


def _with_matches(
    docs: DataFrame, blocks: list[DataFrame], ngram_words: int, shard_bytes: int
) -> DataFrame:
    """Add the `spans` and `item_ids` matched in `blocks`. Each pass stores only its matches."""
    result = docs.withColumns({"spans": lit(None), "item_ids": lit(None)})
    for block in blocks:
        searched = _search_shards(
            result, _BenchmarkNgrams(block.toArrow(), ngram_words).search, shard_bytes
        )
        matches = searched.filter("size(spans) > 0").withColumn("digest", text_digest())
        matches = matches.select("doc_id", "digest", "spans", "item_ids")
        result = join_results(
            docs, matches.dropDuplicates(["doc_id", "digest"]), text_digest()
        )
    return result


def _search_shards(
    docs: DataFrame,
    search_fn: Callable[..., pa.Array],
    shard_bytes: int,
    schema: str = _RESULT_SCHEMA,
) -> DataFrame:
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    item_ids = coalesce("item_ids", array().cast("array<string>"))
    result = with_struct_fields(
        docs,
        make_text_udf(search_fn, schema, shard_bytes)(utf8_bytes(), spans, item_ids),
    )
    return result.withColumn("item_ids", array_sort(array_distinct("item_ids")))


class _BenchmarkNgrams:
    """The word n-grams of one block of benchmark items."""

    def __init__(self, items: pa.Table, ngram_words: int):
        words = TokenizedTexts(items["text"].combine_chunks())
        lengths = np.minimum(words.counts, ngram_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        self._item_ids = items["item_id"].combine_chunks().cast(pa.string())
        self._vocabulary = words.vocabulary
        self._symbols = words.symbols
        self._items = lengths_to_parent_indices(counts).astype(np.int32)
        self._lengths = lengths[self._items].astype(np.int32)
        self._ends = concat_ranges(
            lengths_to_offsets(words.counts)[:-1] + lengths, counts
        ).astype(np.int32)

    def search(self, texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        """Search one shard's texts and merge the matches into their `spans` and `item_ids`."""
        words = TokenizedTexts(texts)
        starts, ends, rows, items = self._occurrences(words)

        offsets = lengths_to_offsets(words.counts)
        prev_spans = spans.flatten()
        prev_starts = (
            prev_spans.field("first_word").to_numpy() + offsets[_parent_indices(spans)]
        )
        prev_ends = prev_starts + prev_spans.field("words").to_numpy()
        starts, ends = np.append(starts, prev_starts), np.append(ends, prev_ends)
        # Pack the row index into the high bits so spans from adjacent texts are not merged.
        row_bits = words.owners[starts] << 32
        starts, ends = (
            x & 0xFFFFFFFF for x in merge_spans(row_bits | starts, row_bits | ends)
        )
        span_rows = words.owners[starts]
        merged = records(
            **words.byte_spans(starts, ends),
            first_word=starts - offsets[span_rows],
            words=ends - starts,
        )

        all_ids = pa.concat_arrays(
            [self._item_ids.take(items), item_ids.flatten().cast(pa.string())]
        )
        row_items = pa.record_batch(
            {"row": np.append(rows, _parent_indices(item_ids)), "item_id": all_ids}
        )
        row_items = row_items.drop_null().sort_by("row")
        return records(
            n_words=words.counts,
            spans=to_list_array(span_rows, merged, len(texts)),
            item_ids=to_list_array(
                row_items["row"].to_numpy(), row_items["item_id"], len(texts)
            ),
        )

    def _occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, ...]:
        """Return each match's start and end word offsets, and the distinct (row, item) pairs."""
        word_positions = np.arange(len(words.symbols)) + words.owners
        text = np.full(len(word_positions) + len(words.counts), _BOUNDARY)
        text[word_positions] = words.symbols + _FIRST_WORD
        index = FmIndex(text, len(words.vocabulary) + _FIRST_WORD)

        vocab_map = pc.index_in(self._vocabulary, words.vocabulary).fill_null(
            _ABSENT - _FIRST_WORD
        )
        symbols = vocab_map.to_numpy()[self._symbols] + _FIRST_WORD
        low, counts = index.search(symbols, self._ends, self._lengths)

        # Deduplicate n-grams shared by several items so each is located only once.
        matched = np.flatnonzero(counts)
        ngram_keys = low[matched] << 32 | self._lengths[matched]
        _, first_idx, ngram_ids = np.unique(
            ngram_keys, return_index=True, return_inverse=True
        )
        distinct = matched[first_idx]
        positions = index.locate(concat_ranges(low[distinct], counts[distinct]))
        match_ngrams = lengths_to_parent_indices(counts[distinct])
        starts = np.searchsorted(word_positions, positions)
        ends = starts + self._lengths[distinct][match_ngrams]

        rows, row_ngrams = distinct_pairs(words.owners[starts], match_ngrams)
        item_ngrams, items = distinct_pairs(ngram_ids, self._items[matched])
        item_counts = np.bincount(item_ngrams)
        items = items[
            concat_ranges(
                lengths_to_offsets(item_counts)[row_ngrams], item_counts[row_ngrams]
            )
        ]
        return (
            starts,
            ends,
            *distinct_pairs(np.repeat(rows, item_counts[row_ngrams]), items),
        )


def _parent_indices(values: pa.ListArray) -> np.ndarray:
    return lengths_to_parent_indices(values.value_lengths().to_numpy())
