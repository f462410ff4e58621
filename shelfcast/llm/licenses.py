"""License detection using the Dice coefficient of word bigrams against templates, in pure Spark SQL.

For bigram sets A and B, Dice = 2 |A & B| / (|A| + |B|). To reach the threshold t, a passage needs
between t / (2 - t) and (2 - t) / t times as many bigrams as the template, and their intersection
must also meet the lower bound. These bounds prune most documents, and most templates for the
remaining documents, before passages are scored. Pruning has no false negatives. The scan is a
single projection and requires no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.llm.license_texts import TEMPLATES
from shelfcast.session import create_small_dataframe

THRESHOLD = 0.8

_SENTENCE_BOUNDARY = r"[\n\r]|(?<=[.!?])\s"
# Two matches are duplicates if they overlap by more than this fraction of the longer one's words.
_OVERLAP_THRESHOLD = 1 / 3
_TEMPLATES_TYPE = (
    "array<struct<license: string, fewest: int, most: int, bigrams: array<long>>>"
)
_MATCHES_TYPE = "array<struct<license: string, dice: double>>"
_RUNS_TYPE = "array<struct<start: int, bigrams: array<long>>>"
_MATCH_SPANS_TYPE = "array<struct<minus_dice: double, minus_size: int, license: string, start: int, end: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a `licenses` column with each detected `license` and its best `dice`, highest first.

    `templates` are (license name, license text) pairs. Every run of consecutive lines or sentences,
    up to the whole text, is compared with them, ignoring case and punctuation. Each passage matches
    only its best template, with ties broken by longer template and then by name. Overlapping
    matches are deduplicated by score, so an excerpt of one license is not reported as another.

    Null, empty and one-word texts have no matches, and long texts are not truncated. Duplicate rows
    are preserved, empty input gives empty output, and an existing `licenses` column is replaced.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    prepared = _prepare_templates(docs.sparkSession, templates, threshold)
    templates_col = from_json(lit(json.dumps(prepared)), _TEMPLATES_TYPE)
    vocabulary = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )
    text = coalesce(col("text").cast("string"), lit(""))

    def find_candidate_templates(doc_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            overlap = F.size(array_intersect(template["bigrams"], doc_bigrams))
            return (F.size(doc_bigrams) >= template["fewest"]) & (
                overlap >= template["fewest"]
            )

        return when(F.size(doc_bigrams) > 0, F.filter(templates_col, has_min_overlap))

    def match_licenses(candidates: Column) -> Column:
        matches = _drop_overlapping_matches(
            _find_matching_runs(text, candidates, threshold)
        )
        return when(F.size(candidates) > 0, _let(matches, _first_match_per_license))

    doc_bigrams = array_distinct(
        F.filter(bigrams(text), lambda bigram: bigram.isin(vocabulary))
    )
    licenses = _let(_let(doc_bigrams, find_candidate_templates), match_licenses)
    return docs.withColumn("licenses", coalesce(licenses, array().cast(_MATCHES_TYPE)))


def bigrams(text: Column) -> Column:
    """Return hashed word bigrams, after lowercasing and normalizing "licence" to "license"."""
    return _let(_words(text), _hash_word_pairs)


def _words(text: Column) -> Column:
    normalized = replace(lower(text), lit("licence"), lit("license"))
    return array_remove(split(normalized, r"[^\p{L}\p{N}]++"), "")


def _hash_word_pairs(words: Column) -> Column:
    num_pairs = greatest(F.size(words) - 1, lit(0))
    left_words = F.slice(words, 1, num_pairs)
    right_words = F.slice(words, 2, num_pairs)
    return zip_with(left_words, right_words, lambda left, right: xxhash64(left, right))


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float
) -> list[dict]:
    """Return each template's bigrams and the bigram count bounds (`fewest`, `most`) for a match."""
    templates_df = create_small_dataframe(
        spark, templates, "license string, text string"
    )
    rows = templates_df.select(
        "license", array_distinct(bigrams(col("text")))
    ).collect()
    ratio = threshold / (2 - threshold) - 1e-9
    return [
        {
            "license": name,
            "fewest": math.ceil(len(hashes) * ratio),
            "most": math.floor(len(hashes) / ratio),
            "bigrams": hashes,
        }
        for name, hashes in rows
        if hashes
    ]


def _pieces(text: Column, vocab: Column) -> Column:
    """Split text into segments at line and sentence boundaries, each with its `length` in words.

    `own` holds a segment's bigrams, and `added` also includes the bigram that links it to the
    previous segment. A segment `opens` or `closes` a run only if it contributes a bigram in
    `vocab`, because the run would otherwise score higher without it.
    """

    def annotate_segments(segments: Column) -> Column:
        def annotate_segment(words: Column, index: Column) -> Column:
            before = array_compact(array(element_at(get(segments, index - 1), -1)))
            after = array_compact(array(element_at(get(segments, index + 1), 1)))
            added_bigrams = _let(concat(before, words), _hash_word_pairs)
            return struct(
                F.size(words).alias("length"),
                array_distinct(_hash_word_pairs(words)).alias("own"),
                added_bigrams.alias("added"),
                arrays_overlap(
                    _let(concat(words, after), _hash_word_pairs), vocab
                ).alias("opens"),
                arrays_overlap(added_bigrams, vocab).alias("closes"),
            )

        return transform(segments, annotate_segment)

    segments = transform(split(text, _SENTENCE_BOUNDARY), _words)
    return _let(F.filter(segments, lambda words: F.size(words) > 0), annotate_segments)


def _find_matching_runs(text: Column, templates: Column, threshold: float) -> Column:
    """Return the best template and word span for each run of segments that meets the threshold.

    Makes a single pass, tracking only the runs that are still small enough to match a template.
    """

    def process_segment(state: Column, segment: Column) -> Column:
        end = state["end"] + segment["length"]

        def match_run(run: Column) -> Column:
            best = _best_template_match(run["bigrams"], templates)
            return _let(
                best, lambda m: m.withField("start", run["start"]).withField("end", end)
            )

        def update_state(runs: Column) -> Column:
            hits = F.filter(
                transform(runs, match_run), lambda m: -m["minus_dice"] >= threshold
            )
            matches = when(segment["closes"], concat(state["found"], hits))
            return make_state(end, runs, matches.otherwise(state["found"]))

        runs = _extend_runs(
            state["runs"], segment, state["end"], array_max(templates["most"])
        )
        return _let(runs, update_state)

    def make_state(end: Column, runs: Column, matches: Column) -> Column:
        return struct(end.alias("end"), runs.alias("runs"), matches.alias("found"))

    vocab = array_distinct(flatten(templates["bigrams"]))
    segments = _let(vocab, lambda vocab: _pieces(text, vocab))
    initial = make_state(
        lit(0), array().cast(_RUNS_TYPE), array().cast(_MATCH_SPANS_TYPE)
    )
    return aggregate(segments, initial, process_segment, lambda state: state["found"])


def _extend_runs(
    runs: Column, segment: Column, start: Column, max_size: Column
) -> Column:
    """Extend runs with `segment` at word offset `start`, dropping those over `max_size` bigrams.

    Each run is a superset of the next, so runs of equal size have identical bigrams and only the
    shorter is kept. This leaves at most one run per size, even for highly repetitive text.
    """

    def make_run(start: Column, run_bigrams: Column) -> Column:
        return struct(start.alias("start"), run_bigrams.alias("bigrams"))

    def prune_runs(runs: Column) -> Column:
        def should_keep(run: Column, index: Column) -> Column:
            size = F.size(run["bigrams"])
            next_run = get(runs, index + 1)
            return (size <= max_size) & (
                next_run.isNull() | (size > F.size(next_run["bigrams"]))
            )

        return F.filter(runs, should_keep)

    def extend_run(run: Column) -> Column:
        return make_run(run["start"], array_union(run["bigrams"], segment["added"]))

    new_runs = F.filter(
        array(make_run(start, segment["own"])), lambda _: segment["opens"]
    )
    return _let(concat(transform(runs, extend_run), new_runs), prune_runs)


def _drop_overlapping_matches(matches: Column) -> Column:
    """Sort matches best first and drop those that substantially overlap a better match."""

    def append_if_distinct(acc: Column, match: Column) -> Column:
        def overlaps_match(other: Column) -> Column:
            start = greatest(match["start"], other["start"])
            max_length = greatest(
                match["end"] - match["start"], other["end"] - other["start"]
            )
            return (
                least(match["end"], other["end"]) - start
                > max_length * _OVERLAP_THRESHOLD
            )

        is_duplicate = exists(acc, overlaps_match)
        return when(is_duplicate, acc).otherwise(concat(acc, array(match)))

    return aggregate(
        sort_array(matches), array().cast(_MATCH_SPANS_TYPE), append_if_distinct
    )


def _best_template_match(hashes: Column, templates: Column) -> Column:
    """Return the most similar template within the size bounds as a struct that sorts best first."""

    def score_template(template: Column) -> Column:
        size = F.size(template["bigrams"])
        dice = (
            2
            * F.size(array_intersect(hashes, template["bigrams"]))
            / (F.size(hashes) + size)
        )
        name = template["license"].alias("license")
        return struct((-dice).alias("minus_dice"), (-size).alias("minus_size"), name)

    candidates = F.filter(
        templates, lambda t: F.size(hashes).between(t["fewest"], t["most"])
    )
    return array_min(transform(candidates, score_template))


def _first_match_per_license(matches: Column) -> Column:
    def get_first_match(name: Column) -> Column:
        position = array_position(matches["license"], name).cast("int")
        dice = -element_at(matches["minus_dice"], position)
        return struct(name.alias("license"), dice.alias("dice"))

    return transform(array_distinct(matches["license"]), get_first_match)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), body)[0]
