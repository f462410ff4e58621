"""Suffix-array deduplication: remove substrings that already occur in an earlier document.

The corpus suffix array is built per bucket. Suffixes that start with the same window share an
anchor (see `stretches`) and therefore a bucket, where `suffix_sort` makes them adjacent. One
shuffle partitions the segments by bucket, and a much smaller one groups the spans by document.

Both sources of skew are handled before the shuffle: duplicate segments are resolved map-side, and
hot anchors (those shared by many distinct segments) are split into individually hashed windows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from shelfcast.llm.arrays import (
    find_equal_runs,
    merge_spans,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_by_size,
    concat_ranges,
    splitmix64,
)
from shelfcast.llm.stretches import AnchoredSegments
from shelfcast.llm.suffix_sort import sort_suffixes
from shelfcast.llm.tables import has_duplicate_ids, text_digest, join_results
from shelfcast.llm.texts import (
    blocks,
    limit_arrow_batch_size,
    to_list_array,
    remove_text_spans,
    utf8_bytes,
)

WINDOW_BYTES = 50
BUCKET_BYTES = 16 * 2**20
FAN_OUT = 2**14

_BLOCK_BYTES = 4 * 2**20
_SORT_BYTES = 2**18
# Number of anchor bits needed to distinguish most anchors within a bucket.
_TAG_BITS = 22
_LEADING_BYTES = 4
# Sample one in N documents to detect hot anchors. This affects load balance, not results.
_SAMPLING_INTERVAL = 64
_HOT_ANCHOR_SHARE = 1 / 64
_MAX_HOT_ANCHORS = 2**20

# Each span is packed into a single long as `start << 32 | end`.
_SPAN_SCHEMA = "doc_id long, digest long, span long"
_PAYLOAD_SCHEMA = f"bucket long, parcel binary, {_SPAN_SCHEMA}"
_SPAN_TYPES = dict.fromkeys(("doc_id", "digest", "span"), pa.int64())
_PAYLOAD_TYPES = {"bucket": pa.int64(), "parcel": pa.binary(), **_SPAN_TYPES}


def find_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add a `spans` column of sorted, maximal byte ranges duplicated from an earlier document.

    A byte is a duplicate if it lies in a `window`-byte substring that also occurs in a document
    with a smaller `doc_id`. Matches never cross document boundaries, and repetition within a
    single document is ignored.

    Texts that are null, empty or shorter than `window` have no spans; long texts are not truncated.
    Rows that share a `doc_id` are evaluated independently and not compared with each other. Rows
    with a null `doc_id` cannot be ordered, so they are excluded from matching. Empty input returns
    an empty result, and an existing `spans` column is replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)
    digest = text_digest() if has_duplicate_ids(docs) else lit(0).cast("long")
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), digest.alias("digest"), utf8_bytes().alias("text")
    )
    bucketed = _build_partitioner(texts, window, bucket_bytes, fan_out).deliver(texts)

    def search(payloads: pa.Table) -> pa.Table:
        return _search_bucket(payloads, window)

    partial_spans = bucketed.groupBy("bucket").applyInArrow(search, _SPAN_SCHEMA)
    spans_by_doc = partial_spans.repartition("doc_id", "digest").groupBy(
        "doc_id", "digest"
    )
    merged = arrow_udf(_merge_packed_spans, "array<long>")(collect_list("span"))
    with_spans = join_results(docs, spans_by_doc.agg(merged.alias("spans")), digest)
    unpack_expr = (
        "span -> named_struct('start', shiftright(span, 32), 'end', span & 4294967295)"
    )
    return with_spans.withColumn(
        "spans", expr(f"transform(coalesce(spans, array()), {unpack_expr})")
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Add `spans` using `find_duplicate_spans` and remove those byte ranges from `text`.

    Characters only partially covered by a span are kept so that the text remains valid UTF-8.
    """
    return find_duplicate_spans(docs, window).withColumn(
        "text", remove_text_spans(col("spans"))
    )


@dataclass(frozen=True)
class _Partitioner:
    """Partitions windows into buckets by anchor.

    Tiny payloads compress poorly, so each stage writes to at most `fan_out` destinations. With
    more buckets than that, `bucket` first identifies a bucket range, which later stages subdivide.
    """

    window: int
    anchor_bytes: int
    buckets: int
    fan_out: int
    crowded: np.ndarray

    def deliver(self, texts: DataFrame) -> DataFrame:
        """Return segment payloads and already resolved duplicate spans, keyed by bucket."""
        num_stages = next(
            n for n in itertools.count(1) if self.fan_out**n >= self.buckets
        )
        widths = [
            math.ceil(self.buckets ** (1 / num_stages)) ** n
            for n in reversed(range(num_stages))
        ]
        payloads = texts.mapInArrow(
            lambda batches: self._scatter(batches, widths[0]), _PAYLOAD_SCHEMA
        )
        for width, next_width in itertools.pairwise(widths):
            payloads = self._relay(payloads, width, next_width)
        return payloads

    def _scatter(
        self, batches: Iterator[pa.RecordBatch], width: int
    ) -> Iterator[pa.RecordBatch]:
        for segments in _iter_segments(batches, self.window, self.anchor_bytes):
            is_duplicate = segments.are_copies()
            is_hot = np.isin(segments.anchor, self.crowded) & ~is_duplicate
            yield self._settle(_to_span_batch(*segments.places[:, is_duplicate]), width)
            yield self._send(segments, ~is_duplicate & ~is_hot, width)
            hot_segments = segments[is_hot]
            for rows in slice_by_size(hot_segments.length, _SORT_BYTES):
                windows = hot_segments[rows].singly(self.window)
                is_duplicate = windows.are_copies()
                yield self._settle(
                    _to_span_batch(*windows.places[:, is_duplicate]), width
                )
                yield self._send(windows, ~is_duplicate, width)

    def _relay(self, payloads: DataFrame, width: int, next_width: int) -> DataFrame:
        def split_range(group: pa.Table) -> pa.Table:
            segments = AnchoredSegments.from_parcels(group["parcel"])
            segments.anchor += group["bucket"][0].as_py() * (width << _TAG_BITS)
            is_duplicate = segments.are_copies()
            spans = [
                _to_span_batch(*segments.places[:, is_duplicate]),
                *_extract_resolved_spans(group).to_batches(),
            ]
            forwarded = self._send(segments, ~is_duplicate, next_width)
            return pa.Table.from_batches(
                [forwarded, *(self._settle(s, next_width) for s in spans)]
            )

        # Salt each range into one group per bucket so that each group is about one bucket in size.
        salted = payloads.withColumn("salt", pmod(xxhash64("parcel", "doc_id"), width))
        return salted.groupBy("bucket", "salt").applyInArrow(
            split_range, _PAYLOAD_SCHEMA
        )

    def _send(
        self, segments: AnchoredSegments, mask: np.ndarray, width: int
    ) -> pa.RecordBatch:
        rows = np.flatnonzero(mask)
        routing_keys = segments.anchor[rows] % (self.buckets << _TAG_BITS)
        order = np.argsort(routing_keys)
        outgoing = segments[rows[order]]
        buckets, outgoing.anchor[:] = np.divmod(routing_keys[order], width << _TAG_BITS)
        starts, sizes = find_equal_runs(buckets)
        return _to_payload_batch(
            bucket=buckets[starts], parcel=list(outgoing.parcels(sizes))
        )

    def _settle(self, spans: pa.RecordBatch, width: int) -> pa.RecordBatch:
        buckets = (
            splitmix64(spans["doc_id"].to_numpy()) % self.buckets // width
        ).astype(np.int64)
        return _to_payload_batch(
            bucket=buckets, **dict(zip(spans.column_names, spans.columns))
        )


def _build_partitioner(
    texts: DataFrame, window: int, bucket_bytes: int, fan_out: int
) -> _Partitioner:
    """Build a partitioner sized for the corpus, sampling to detect hot anchors."""
    anchor_bytes = max(1, window // 3)
    windows_per_segment = (window - anchor_bytes + 2) / 2
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    segment_bytes = text_bytes * (1 + (window - 1) / windows_per_segment)

    def iter_anchor_loads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segments in _iter_segments(batches, window, anchor_bytes):
            distinct = segments[segments.originals() == np.arange(len(segments))]
            yield pa.record_batch({"anchor": distinct.anchor, "load": distinct.length})

    hot_anchors = (
        texts.filter(pmod(xxhash64("doc_id"), _SAMPLING_INTERVAL) == 0)
        .mapInArrow(iter_anchor_loads, "anchor long, load long")
        .groupBy("anchor")
        .agg((F.sum("load") * _SAMPLING_INTERVAL).alias("load"))
        .filter(col("load") > bucket_bytes * _HOT_ANCHOR_SHARE)
    )
    top_anchors = hot_anchors.orderBy(desc("load"), "anchor").limit(_MAX_HOT_ANCHORS)
    anchors = top_anchors.toArrow()["anchor"].to_numpy()
    return _Partitioner(
        window, anchor_bytes, int(segment_bytes // bucket_bytes) + 1, fan_out, anchors
    )


def _iter_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[AnchoredSegments]:
    for batch in batches:
        for rows in blocks(batch["text"], _BLOCK_BYTES):
            yield AnchoredSegments.of(batch[rows], window, anchor_bytes)


def _search_bucket(payloads: pa.Table, window: int) -> pa.Table:
    """Return the spans of all windows in a bucket that also occur in an earlier document."""
    segments = AnchoredSegments.from_parcels(payloads["parcel"])
    segments = segments[_shared_key_indices(segments.anchor, segments.doc_id)]
    canonical = segments.originals()
    is_duplicate = segments.doc_id > segments.doc_id[canonical]

    rows = np.flatnonzero(canonical == np.arange(len(segments)))
    rows = rows[_shared_key_indices(segments.anchor[rows], segments.doc_id[rows])]
    starts, _ = find_equal_runs(segments.anchor[rows])
    bounds = np.append(starts, len(rows))
    runs = [np.zeros((3, 0), np.int64)]
    for anchor_slice in slice_by_size(
        np.add.reduceat(segments.length[rows], starts), _SORT_BYTES
    ):
        batch_rows = rows[bounds[anchor_slice.start] : bounds[anchor_slice.stop]]
        local_indices, offsets, lengths = _find_duplicate_windows(
            segments[batch_rows], window
        )
        runs.append([batch_rows[local_indices], offsets, lengths])
    segment_ids, offsets, lengths = np.concatenate(runs, axis=1)

    # Only canonical segments were sorted. Copy their matches to equal segments in the same document.
    by_segment = np.argsort(segment_ids)
    counts = np.bincount(segment_ids, minlength=len(segments))
    match_counts = np.where(is_duplicate, 0, counts[canonical])
    match_indices = by_segment[
        concat_ranges(lengths_to_offsets(counts)[canonical], match_counts)
    ]
    doc_ids, digests, segment_starts, _ = segments.places[
        :, lengths_to_parent_indices(match_counts)
    ]
    partial_matches = [
        doc_ids,
        digests,
        segment_starts + offsets[match_indices],
        lengths[match_indices],
    ]
    spans = _to_span_batch(
        *np.concatenate([partial_matches, segments.places[:, is_duplicate]], axis=1)
    )
    return pa.concat_tables([pa.table(spans), _extract_resolved_spans(payloads)])


def _find_duplicate_windows(segments: AnchoredSegments, window: int) -> np.ndarray:
    """Return the segment index, byte offset and byte length of each run of duplicate windows.

    Suffixes are grouped by anchor and leading bytes and then sorted, so equal windows form a
    contiguous interval of the suffix array. Those from the earliest document are not duplicates.
    """
    data, suffixes, rows, offsets = segments.windows(window)
    group_keys = segments.anchor[rows]
    doc_ids = segments.doc_id[rows]
    for offset in range(min(window, _LEADING_BYTES)):
        group_keys = group_keys << 8 | data[suffixes + offset]
    candidates = _shared_key_indices(group_keys, doc_ids)
    if not len(candidates):
        return np.zeros((3, 0), np.int64)
    order, equals_previous = sort_suffixes(
        data, suffixes[candidates], group_keys[candidates], window
    )
    candidates = candidates[order]
    interval_starts, sizes = find_equal_runs(np.cumsum(~equals_previous))
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids[candidates], interval_starts), sizes
    )
    duplicates = np.sort(candidates[doc_ids[candidates] > min_doc_ids])
    run_starts, counts = find_equal_runs(
        duplicates - np.arange(len(duplicates)), rows[duplicates]
    )
    return np.array(
        [
            rows[duplicates[run_starts]],
            offsets[duplicates[run_starts]],
            counts + window - 1,
        ]
    )


def _shared_key_indices(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the indices of entries whose key occurs in multiple documents, sorted by key."""
    order = np.argsort(keys)
    starts, sizes = find_equal_runs(keys[order])
    doc_ids = doc_ids[order]
    is_shared = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
        doc_ids, starts
    )
    return order[np.repeat(is_shared, sizes)]


def _to_payload_batch(**columns: object) -> pa.RecordBatch:
    null_columns = {
        name: pa.nulls(len(columns["bucket"]), dtype)
        for name, dtype in _PAYLOAD_TYPES.items()
    }
    return pa.record_batch(null_columns | columns, schema=pa.schema(_PAYLOAD_TYPES))


def _extract_resolved_spans(payloads: pa.Table) -> pa.Table:
    return payloads.select(list(_SPAN_TYPES)).drop_null().cast(pa.schema(_SPAN_TYPES))


def _to_span_batch(
    doc_ids: np.ndarray, digests: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    """Merge each document's spans and return a batch with one row per merged span."""
    order = np.lexsort((digests, doc_ids))
    group_starts, sizes = find_equal_runs(doc_ids[order], digests[order])
    group_indices, spans = _merge_spans_by_row(
        sizes, starts[order], (starts + lengths)[order]
    )
    rows = order[group_starts][group_indices]
    return pa.record_batch(
        {"doc_id": doc_ids[rows], "digest": digests[rows], "span": spans}
    )


def _merge_packed_spans(spans: pa.Array) -> pa.Array:
    packed = spans.flatten().to_numpy()
    sizes = spans.value_lengths().to_numpy()
    return to_list_array(
        *_merge_spans_by_row(sizes, packed >> 32, packed & 0xFFFFFFFF), len(spans)
    )


def _merge_spans_by_row(
    sizes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    row_prefixes = lengths_to_parent_indices(sizes) << 32
    starts, ends = merge_spans(row_prefixes | starts, row_prefixes | ends)
    return starts >> 32, starts << 32 | ends & 0xFFFFFFFF
