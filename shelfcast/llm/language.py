"""Language identification that combines a text model with markup and URL signals.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The text term is a byte-trigram model trained on labelled documents. The other two are estimated
from the input rows by summing their text-only posteriors per group. Priors are smoothed
hierarchically: host towards domain, domain towards suffix, and suffix towards the whole corpus.
Group estimates are leave-one-out, so a row does not count as evidence for itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    create_map,
    element_at,
    exp,
    get,
    greatest,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.errors import ModelError
from shelfcast.llm.arrays import lengths_to_parent_indices, concat_ranges, splitmix64
from shelfcast.llm.tables import (
    extract_host,
    text_digest,
    with_struct_fields,
    exclude_docs,
)
from shelfcast.llm.texts import (
    TokenizedTexts,
    blocks,
    limit_arrow_batch_size,
    records,
    make_text_udf,
    unpack,
    utf8_bytes,
)
from shelfcast.operators.joins import LookupTable
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize_as_parquet

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 5_000
MIN_CONFIDENCE = 0.65

# The majority language of sites under each country-code TLD.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "id": "id",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "sa": "ar",
    "se": "sv",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_MAX_LANGUAGES = 256
_TRIGRAM_BUCKETS = 2**16
# Smoothing weight: the fraction of a language's trigrams that may come from outside it.
_FOREIGN_SHARE = 0.01
# Pseudo-count of the parent level's prior; a group with more rows than this outweighs it.
_PRIOR_ROWS = 10.0
# Prior weight of a declared language or country-code TLD before any of its rows are observed.
_HINT_TRUST = 0.8
_ADDRESS_LEVELS = ("suffix", "domain", "host")
_DOMAIN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*?=\s*["']?(?:content-language|og:locale)(?![\w:-]))"""
    r"""[^<>]*?\bcontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class TextModel:
    """Per-language log-likelihood ratios of hashed trigrams against a uniform baseline.

    The first language, `UNDETERMINED`, is the baseline itself and is predicted when no other fits.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return each text's trigram count and its log-likelihood ratio for every language."""
        tokenized = TokenizedTexts(texts)
        buckets, word_indices = _hash_trigrams(tokenized)

        def sum_by_text(weights: np.ndarray | None) -> np.ndarray:
            word_totals = np.bincount(word_indices, weights, len(tokenized.vocabulary))
            return np.bincount(
                tokenized.owners, word_totals[tokenized.symbols], len(texts)
            )

        # Each byte appears in three trigrams, so divide by 3 to avoid triple counting.
        ratios = np.column_stack(
            [sum_by_text(row[buckets]) / 3 for row in self.log_ratios]
        )
        ratio_lists = pa.FixedSizeListArray.from_arrays(
            ratios.ravel(), len(self.languages)
        )
        return records(
            n_trigrams=sum_by_text(None).astype(np.int64), log_ratios=ratio_lists
        )


def fit_text_model(
    labelled_docs: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> TextModel:
    """Fit a trigram model on the full `text` of about `examples_per_language` rows per `lang`.

    Rows are sampled by a hash of `doc_id`. Rows without a `lang` are excluded.
    """
    limit_arrow_batch_size(labelled_docs.sparkSession)
    docs = labelled_docs.select(
        "doc_id", col("lang").cast("string"), utf8_bytes().alias("text")
    )
    docs = docs.filter(col("lang") != UNDETERMINED)
    doc_counts = dict(
        docs.groupBy("lang").count().orderBy("lang").limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ModelError(f"lang names more than {_MAX_LANGUAGES} languages")
    languages = (UNDETERMINED, *doc_counts)
    lang_index = array_position(lit(list(languages)), col("lang")) - 1
    indexed = docs.withColumn("number", lang_index.cast("int"))
    doc_count = get(lit([1, *doc_counts.values()]), col("number"))
    sample = indexed.filter(pmod(xxhash64("doc_id"), doc_count) < examples_per_language)
    partial_counts = sample.select("number", "text").mapInArrow(
        _count_trigrams, "cell long, count double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()

    counts = np.zeros((len(languages), _TRIGRAM_BUCKETS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_ratios = np.log(
        (1 - _FOREIGN_SHARE) * frequencies * _TRIGRAM_BUCKETS + _FOREIGN_SHARE
    )
    log_ratios[0] = 0
    return TextModel(languages, log_ratios)


def declared_language(html: Column) -> Column:
    """Extract the primary language tag declared in a page's markup, or null if there is none."""
    markup = html.cast("string")
    tags = (
        nullif(regexp_extract(markup, pattern, 1), lit("")) for pattern in _DECLARATIONS
    )
    return lower(coalesce(*tags))


def identify_languages(
    df: DataFrame,
    model: TextModel,
    key: Column,
    address: Column,
    declared: Column | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each row's `key`, `language`, `confidence`, `text_language` and `accepted` flag.

    `address` is a URL or any source name. `text_language` is the prediction from `text` alone.
    A row is accepted if it has words and a known language reaches `min_confidence`.

    Null, empty and wordless texts are classified by their priors and are not accepted; long texts
    are processed in full. A null address or declaration contributes no evidence. Ties resolve to
    `und` first, then alphabetically. Duplicate rows each get a result, empty input yields empty
    output, and other columns are ignored.
    """
    host = extract_host(address)
    keyed = df.select(
        key.alias("key"),
        utf8_bytes().alias("text"),
        (lit(None) if declared is None else declared).cast("string").alias("declared"),
        nullif(regexp_extract(host, r"\.([a-z][^.]*)$", 1), lit("")).alias("suffix"),
        nullif(regexp_extract(host, _DOMAIN, 1), lit("")).alias("domain"),
        host.alias("host"),
    )
    score_udf = make_text_udf(
        model.evidence, "n_trigrams long, log_ratios array<double>"
    )
    scored = materialize_as_parquet(
        with_struct_fields(keyed, score_udf(col("text"))).drop("text"), "languages"
    )
    scored = scored.withColumn(
        "likelihood", _normalize(_exp_relative_to_max(col("log_ratios")))
    )
    has_words = col("n_trigrams") > 0
    scored = scored.withColumn("vote", when(has_words, col("likelihood")))

    posteriors = _with_posterior(scored, model.languages)
    language = _likeliest("posterior", model.languages)
    confidence = array_max("posterior")
    return posteriors.select(
        "key",
        language.alias("language"),
        confidence.alias("confidence"),
        _likeliest("likelihood", model.languages).alias("text_language"),
        (has_words & (language != UNDETERMINED) & (confidence >= min_confidence)).alias(
            "accepted"
        ),
    )


def filter_identified(
    docs: DataFrame, model: TextModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the documents accepted by `identify_languages` unchanged, with `source` as the address.

    If the model was trained without any labels it cannot classify, so all documents are kept.
    """
    if model.languages == (UNDETERMINED,):
        return docs
    key = struct("doc_id", text_digest().alias("digest"))
    predictions = identify_languages(
        docs, model, key, col("source"), None, min_confidence
    )
    return exclude_docs(
        docs, predictions.filter("NOT accepted").select("key.*"), text_digest()
    )


def _with_posterior(scored: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """Add `posterior`, summing group votes before any shuffle and salting skewed join keys."""
    with_votes = scored.filter("vote IS NOT NULL")
    sums = (coalesce(F.sum(col("vote")[i]), lit(0.0)) for i in range(len(languages)))
    vote_totals = array(*sums)

    def aggregate_votes(level: str) -> LookupTable:
        groups = with_votes.filter(col(level).isNotNull()).groupBy(level)
        return LookupTable(groups.agg(vote_totals.alias(f"{level}_votes")), [level])

    corpus_votes = np.array(with_votes.agg(vote_totals).first()[0]) + 1
    corpus_prior = lit((corpus_votes / corpus_votes.sum()).tolist())
    joined = scored
    for lookup in run_concurrently(
        scored.sparkSession, aggregate_votes, (*_ADDRESS_LEVELS, "declared")
    ):
        joined = lookup.join(joined, spread_by="key", count_in=scored)

    def apply_hint(prior: Column, hint: Column) -> Column:
        hint_weight = when(hint.isin(*languages[1:]), _HINT_TRUST).otherwise(0.0)
        hint_vector = array(
            *(when(hint == lang, hint_weight).otherwise(0.0) for lang in languages)
        )
        return zip_with(
            prior, hint_vector, lambda prob, weight: prob * (1 - _HINT_TRUST) + weight
        )

    def update_prior(prior: Column, level: str) -> Column:
        zeros = lit([0.0] * len(languages))
        group_votes = coalesce(f"{level}_votes", zeros)
        row_vote = coalesce("vote", zeros)
        other_votes = zip_with(
            group_votes, row_vote, lambda total, vote: greatest(total - vote, lit(0.0))
        )
        return zip_with(
            other_votes,
            _normalize(prior),
            lambda votes, prob: votes + _PRIOR_ROWS * prob,
        )

    suffix_to_lang = create_map(
        *(lit(code) for pair in SUFFIX_LANGUAGES.items() for code in pair)
    )
    prior = apply_hint(corpus_prior, try_element_at(suffix_to_lang, "suffix"))
    for level in _ADDRESS_LEVELS:
        prior = update_prior(prior, level)
    # P(declared | language) is proportional to P(language | declared) / P(language).
    given_declared = update_prior(apply_hint(corpus_prior, col("declared")), "declared")
    posterior = zip_with(
        given_declared,
        corpus_prior,
        lambda conditional, marginal: conditional / marginal,
    )
    for factor in (prior, col("likelihood")):
        posterior = zip_with(posterior, factor, lambda acc, x: acc * x)
    return joined.withColumn("posterior", _normalize(posterior))


def _exp_relative_to_max(log_values: Column) -> Column:
    max_values = array_repeat(array_max(log_values), size(log_values))
    return zip_with(
        log_values, max_values, lambda value, max_value: exp(value - max_value)
    )


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        totals = array_repeat(
            aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values)
        )
        return zip_with(values, totals, lambda value, total: value / total)

    # Bind the weights to a lambda variable so the expression is evaluated only once.
    return transform(array(weights), divide_by_sum)[0]


def _likeliest(probs_col: str, languages: tuple[str, ...]) -> Column:
    argmax = array_position(probs_col, array_max(probs_col)).cast("int")
    return element_at(lit(list(languages)), argmax)


def _hash_trigrams(tokenized: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and word index of each byte trigram in digit-free vocabulary words."""
    words = tokenized.spellings()
    data, offsets = unpack(pc.binary_join_element_wise(" ", words, " ", ""))
    has_digits = pc.match_substring_regex(words, r"\pN").to_numpy(zero_copy_only=False)
    counts = np.where(has_digits, 0, np.diff(offsets) - 2)
    starts = concat_ranges(offsets[:-1], counts)
    data = data.astype(np.int32)
    codes = data[starts] << 16 | data[starts + 1] << 8 | data[starts + 2]
    return (splitmix64(codes) % _TRIGRAM_BUCKETS).astype(
        np.int64
    ), lengths_to_parent_indices(counts)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_TRIGRAM_BUCKETS))
    for batch in batches:
        for lang_index in pc.unique(batch["number"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["number"], lang_index))
            for block in blocks(texts):
                tokenized = TokenizedTexts(texts[block])
                buckets, word_indices = _hash_trigrams(tokenized)
                occurrences = np.bincount(tokenized.symbols)[word_indices]
                totals[lang_index] += np.bincount(
                    buckets, occurrences, _TRIGRAM_BUCKETS
                )
    for lang_index, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts)
        flat_indices = lang_index * _TRIGRAM_BUCKETS + nonzero_buckets
        yield pa.record_batch({"cell": flat_indices, "count": counts[nonzero_buckets]})
