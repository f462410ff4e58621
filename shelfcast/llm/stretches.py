"""Split texts into segments to co-locate equal windows without shuffling each window separately.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the smallest hash of its
shorter substrings (a minimizer; Roberts et al. 2004), so equal windows have equal anchors.
Adjacent windows usually share an anchor and are shuffled together as one *segment* of text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    splitmix64,
)
from shelfcast.llm.suffix_sort import PrefixHashes
from shelfcast.llm.texts import pack, unpack

# Bytes hashed per chunk. Small enough to fit in the CPU cache regardless of text length.
_CHUNK_BYTES = 2**16
# Periodic text has a constant anchor. Splitting it at this interval gives few distinct segments.
_PERIODIC_STEP = 64
_NUMERIC_FIELD_COUNT = 5


class AnchoredSegments:
    """Text segments with their `anchor` and location (`places`: `doc_id`, `digest`, `start`, `length`)."""

    def __init__(self, metadata: np.ndarray, texts: pa.Array):
        self.numbers, self.texts = metadata, texts
        self.doc_id, self.digest, self.start, self.length, self.anchor = metadata
        self.places = metadata[:-1]

    def __len__(self) -> int:
        return len(self.texts)

    def __getitem__(self, rows: slice | np.ndarray) -> AnchoredSegments:
        if isinstance(rows, slice):
            return AnchoredSegments(self.numbers[:, rows], self.texts[rows])
        rows = np.flatnonzero(rows) if rows.dtype == bool else rows
        return AnchoredSegments(self.numbers.take(rows, axis=1), self.texts.take(rows))

    @staticmethod
    def concat(parts: Iterable[AnchoredSegments]) -> AnchoredSegments:
        """Concatenate the segments of `parts`, preserving order."""
        empty = AnchoredSegments(
            np.zeros((_NUMERIC_FIELD_COUNT, 0), np.int64),
            pa.array([], pa.large_binary()),
        )
        parts = [empty, *parts]
        metadata = np.concatenate([part.numbers for part in parts], axis=1)
        return AnchoredSegments(
            metadata, pa.concat_arrays([part.texts for part in parts])
        )

    @staticmethod
    def of(docs: pa.RecordBatch, window: int, anchor_bytes: int) -> AnchoredSegments:
        """Split `docs` into segments that contain every window of every text exactly once."""
        data, offsets = unpack(docs["text"])
        doc_ids = docs["doc_id"].to_numpy()
        digests = docs["digest"].to_numpy()

        def segment_chunk(chunk_start: int) -> AnchoredSegments:
            chunk = data[chunk_start : chunk_start + _CHUNK_BYTES + window - 1]
            hashes = PrefixHashes(chunk).of_all(anchor_bytes)
            anchors = _sliding_minimum(hashes, window - anchor_bytes + 1)
            is_start = np.concatenate(([True], anchors[1:] != anchors[:-1]))
            sampled_anchors = anchors[::_PERIODIC_STEP]
            is_start[_PERIODIC_STEP::_PERIODIC_STEP] |= (
                sampled_anchors[1:] == sampled_anchors[:-1]
            )
            low, high = np.searchsorted(
                offsets, [chunk_start, chunk_start + len(anchors)]
            )
            is_start[offsets[low:high] - chunk_start] = True
            starts = chunk_start + np.flatnonzero(is_start)
            rows = np.searchsorted(offsets, starts, "right") - 1
            ends = np.append(starts[1:], chunk_start + len(anchors)) + window - 1
            lengths = np.minimum(ends, offsets[rows + 1]) - starts
            starts, rows, lengths = (
                x[lengths >= window] for x in (starts, rows, lengths)
            )
            anchors = _non_negative_hash(anchors[starts - chunk_start])
            metadata = [
                doc_ids[rows],
                digests[rows],
                starts - offsets[rows],
                lengths,
                anchors,
            ]
            return AnchoredSegments(
                np.array(metadata), pack(data[concat_ranges(starts, lengths)], lengths)
            )

        return AnchoredSegments.concat(
            map(segment_chunk, range(0, len(data) - window + 1, _CHUNK_BYTES))
        )

    def windows(
        self, window: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte buffer and each window's buffer position, segment index and segment offset."""
        data, offsets = unpack(self.texts)
        counts = self.length - window + 1
        positions = concat_ranges(offsets[:-1], counts)
        rows = lengths_to_parent_indices(counts)
        return data, positions, rows, positions - offsets[rows]

    def singly(self, window: int) -> AnchoredSegments:
        """Explode into one segment per window, using the hash of the full window as its anchor."""
        data, positions, rows, offsets = self.windows(window)
        starts = self.start[rows] + offsets
        lengths = np.full(len(rows), window)
        anchors = _non_negative_hash(PrefixHashes(data).of(positions, window))
        metadata = np.array(
            [self.doc_id[rows], self.digest[rows], starts, lengths, anchors]
        )
        return AnchoredSegments(
            metadata, pack(data[concat_ranges(positions, lengths)], lengths)
        )

    def originals(self) -> np.ndarray:
        """Return the index of each segment's canonical copy (same text, smallest `doc_id`)."""
        text_codes = pc.dictionary_encode(self.texts).indices.to_numpy()
        min_doc_ids, canonical = np.full((2, len(self)), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, text_codes, self.doc_id)
        candidates = np.flatnonzero(self.doc_id == min_doc_ids[text_codes])
        canonical[text_codes[candidates]] = candidates
        return canonical[text_codes]

    def are_copies(self) -> np.ndarray:
        """Return a mask of segments that duplicate a segment with a smaller `doc_id`."""
        return self.doc_id > self.doc_id[self.originals()]

    def parcels(self, sizes: np.ndarray) -> Iterator[bytes]:
        """Yield compressed payloads of `sizes` segments each. Metadata compresses best as byte planes."""
        compress = zstandard.ZstdCompressor(level=3).compress
        raw_bytes = (
            np.ascontiguousarray(self.numbers)
            .view(np.uint8)
            .reshape(_NUMERIC_FIELD_COUNT, len(self), 8)
        )
        planes = raw_bytes.transpose(0, 2, 1).reshape(
            _NUMERIC_FIELD_COUNT * 8, len(self)
        )
        data, offsets = unpack(self.texts)
        for start, end in pairwise(lengths_to_offsets(sizes).tolist()):
            metadata = compress(planes[:, start:end].tobytes())
            yield len(metadata).to_bytes(4) + metadata + compress(
                data[offsets[start] : offsets[end]]
            )

    @staticmethod
    def from_parcels(payloads: pa.ChunkedArray) -> AnchoredSegments:
        """Deserialize segments from compressed payloads, skipping nulls."""
        decompress = zstandard.ZstdDecompressor().decompress
        planes = [np.zeros((_NUMERIC_FIELD_COUNT, 8, 0), np.uint8)]
        data = bytearray()
        for payload in payloads.drop_null().to_pylist():
            text_offset = 4 + int.from_bytes(payload[:4])
            raw_bytes = np.frombuffer(decompress(payload[4:text_offset]), np.uint8)
            planes.append(raw_bytes.reshape(_NUMERIC_FIELD_COUNT, 8, -1))
            data += decompress(payload[text_offset:])
        metadata = (
            np.concatenate(planes, axis=2)
            .transpose(0, 2, 1)
            .copy()
            .view(np.int64)[:, :, 0]
        )
        return AnchoredSegments(
            metadata, pack(np.frombuffer(data, np.uint8), metadata[3])
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _non_negative_hash(hashes: np.ndarray) -> np.ndarray:
    return (splitmix64(hashes) >> 1).astype(np.int64)
