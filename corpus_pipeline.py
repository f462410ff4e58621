"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the full output of the previous stage. All but the last preserve the input
columns and their order, regardless of column names. Empty input produces empty output, and texts
are never truncated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from shelfcast.llm.decontamination import remove_contamination
from shelfcast.llm.language import fit_text_model, filter_identified
from shelfcast.llm.pieces import encode_pieces, read_piece_model
from shelfcast.llm.repeats import remove_repeats
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.tables import read_table
from shelfcast.sources.scratch import materialize_as_parquet


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the `lang` column.

    Null texts, empty texts and texts with no words are dropped. A null `lang` or `source` does not
    exclude a row, and duplicate rows get the same result. If every `lang` is null, all rows are
    kept.
    """
    return filter_identified(docs, fit_text_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest document id.

    Null and blank texts form one cluster. A row with a null id is kept only if all ids in its
    cluster are null.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in a document with a smaller id.

    Documents left blank by the removal are dropped. Null texts, short texts and rows with a null
    id are unchanged. Rows with the same id are not deduplicated against each other.
    """
    return _apply_span_removal(docs, remove_repeats)


def cut_benchmark_phrases(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove text matching a word 10-gram, or an entire shorter item, of the `benchmark` table.

    Documents left blank by the removal are dropped. Null texts stay null, and each row is
    processed independently, regardless of its id.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_span_removal(docs, lambda df: remove_contamination(df, benchmark))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning `doc_id`, token `ids`, `n_ids` and a `lossless` flag.

    Null and empty texts produce no tokens. Duplicate rows are preserved.
    """
    encoded = encode_pieces(docs, read_piece_model())
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_ids"), "lossless"
    )


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", cut_benchmark_phrases),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _apply_span_removal(
    docs: DataFrame, remove_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Remove `spans` from `text` using `remove_fn`, update `n_chars` and drop rows left blank."""
    cleaned_df = remove_fn(docs.select("doc_id", "text", struct("*").alias("row")))
    is_unchanged = size("spans") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(is_unchanged, col("row.n_chars")).otherwise(F.length("text"))
        row = row.withField("n_chars", length)
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")
