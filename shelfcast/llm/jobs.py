"""Jobs that each run one operator over an input directory and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
)

from shelfcast.llm.decontamination import find_contamination, contaminated_word_count
from shelfcast.llm.extraction import extract_main_text, page_text
from shelfcast.llm.language import declared_language, fit_text_model, identify_languages
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.pieces import encode_pieces, read_piece_model
from shelfcast.llm.pivot_search import quantize, top_inner_products
from shelfcast.llm.repeats import find_duplicate_spans
from shelfcast.llm.sharding import record_size, jump_consistent_hash, write_shards
from shelfcast.llm.simhash import near_duplicate_groups
from shelfcast.llm.tables import read_table
from shelfcast.llm.texts import remove_byte_spans, utf8_bytes
from shelfcast.llm.toxicity import fit_toxicity, score_toxicity
from shelfcast.sources.scratch import create_scratch_dir

TOXICITY_THRESHOLD = 0.3


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it overlaps."""
    contamination = find_contamination(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        contaminated_word_count().alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 40
) -> DataFrame:
    """Write the documents as shuffled shards and return each one's location in the output files.

    `grown_shard` is the shard a document would be assigned to if one more shard were added.
    """
    path = output_dir or f"{create_scratch_dir(spark, 'shards')}/documents"
    sharded_docs = write_shards(read_table(spark, data_dir, "documents"), path, shards)
    return sharded_docs.select(
        "doc_id",
        record_size().alias("size"),
        crc32(utf8_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        jump_consistent_hash(col("doc_id").cast("string"), shards + 1).alias(
            "grown_shard"
        ),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(_texts(spark, data_dir))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th embedding, quantized to 1/64 steps."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document (`doc_id`) and web page (`page_id`).

    The text model is trained on the documents' `lang` labels, excluding `held_out` documents.
    """
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    null_id = lit(None).cast("long")
    doc_inputs = docs.select(
        "doc_id", null_id.alias("page_id"), "text", col("source").alias("url")
    )
    page_inputs = pages.select(
        "page_id",
        "url",
        page_text(utf8_bytes("html")).alias("text"),
        declared_language(col("html")).alias("declared"),
    )
    predictions = identify_languages(
        doc_inputs.unionByName(page_inputs, allowMissingColumns=True),
        fit_text_model(docs.filter(~_is_held_out())),
        key=struct("doc_id", "page_id"),
        address=col("url"),
        declared=col("declared"),
    )
    return (
        predictions.select("key.*", "*")
        .drop("key")
        .withColumn("held_out", _is_held_out())
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages.

    Labels in the 25% `held_out` split are excluded from training so they can be used for evaluation.
    """
    docs = _texts(spark, data_dir)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and hash the remaining bytes."""
    with_spans = find_duplicate_spans(_texts(spark, data_dir))
    return with_spans.select(
        "doc_id",
        octet_length(utf8_bytes()).cast("long").alias("n_bytes"),
        expr("aggregate(spans, 0L, (total, s) -> total + s.end - s.start)").alias(
            "n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2(remove_byte_spans(col("spans")), 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching `license`, if any, and all detected `licenses`."""
    best_match = get("licenses", 0)
    return scan_licenses(_texts(spark, data_dir)).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        "licenses",
    )


def sentencepiece_encoding(
    spark: SparkSession, data_dir: str, model_file: str = ""
) -> DataFrame:
    """Encode each document as SentencePiece IDs and report whether the round trip is lossless.

    If `model_file` is not given, the default model in `TOKENIZER_DIR` is used.
    """
    encoded = encode_pieces(_texts(spark, data_dir), read_piece_model(model_file))
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_ids"), "lossless"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
