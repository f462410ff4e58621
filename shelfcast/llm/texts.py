"""Arrow text utilities for Spark tasks: size-bounded blocks, tokenization and span removal."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_by_size,
)

BLOCK_BYTES = 2 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20
_ROW_BYTES = 32
# Translation table: lowercase A-Z, keep digits, a-z and non-ASCII bytes, and map the rest to 0.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 0 for b in range(256)).lower()
_PUNCTUATION_BEYOND_ASCII = r"[^\x00-\x7F\pL\pM\pN]"


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Text batches otherwise grow to 64 MB, and each task holds several copies in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def make_text_udf(
    kernel: Callable[..., pa.Array], ddl: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `kernel` to blocks of whole rows.

    The UDF's first argument must be a text column; each block holds about `block_bytes` of it.
    """
    limit_arrow_batch_size(SparkSession.active())
    return_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(return_type)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in blocks(batch.field(0), block_bytes):
                yield kernel(*batch[row_slice].flatten()).cast(arrow_type)

    # Mark as nondeterministic so Spark doesn't run the kernel for a filter and again for the result.
    udf = arrow_udf(apply_kernel, return_type).asNondeterministic()
    return lambda *columns: udf(
        struct(*(c.alias(f"_{i}") for i, c in enumerate(columns)))
    )


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield evenly sized slices of about `block_bytes`, releasing unused Arrow memory after each."""
    sizes = pc.binary_length(texts).to_numpy() + _ROW_BYTES
    num_blocks = max(1, round(sizes.sum() / block_bytes))
    for row_slice in slice_by_size(sizes, sizes.sum() // num_blocks + 1):
        yield row_slice
        pa.default_memory_pool().release_unused()


def unpack(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets into that buffer."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` into values of the given lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    parent_indices: np.ndarray, values: np.ndarray | pa.Array, num_rows: int
) -> pa.ListArray:
    """Group `values` into `num_rows` lists by `parent_indices`, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_rows + 1)), values
    )


class TokenizedTexts:
    """A block of texts tokenized into dictionary-encoded words.

    A word is a run of ASCII letters, digits and non-ASCII bytes, with A-Z lowercased.
    Word `i` is `vocabulary[symbols[i]]` and belongs to text `owners[i]`.
    """

    def __init__(self, texts: pa.Array):
        data, self._offsets = unpack(texts)
        normalized = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
        is_word_byte = normalized != 0
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self._offsets] = True
        self._starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        self._ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
        encoded = pack(
            normalized[is_word_byte], self._ends - self._starts
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.symbols = encoded.indices.to_numpy()
        self.counts = np.diff(np.searchsorted(self._starts, self._offsets))
        self.owners = lengths_to_parent_indices(self.counts)

    def byte_spans(self, start: np.ndarray, end: np.ndarray) -> dict[str, np.ndarray]:
        """Convert word ranges [`start`, `end`) to byte offsets relative to their texts."""
        text_offsets = self._offsets[self.owners[start]]
        return {
            "start": self._starts[start] - text_offsets,
            "end": self._ends[end - 1] - text_offsets,
        }

    def spellings(self) -> pa.Array:
        """Return the vocabulary with Unicode-aware lowercasing and punctuation removal."""
        try:
            words = self.vocabulary.cast(pa.large_string())
        except pa.ArrowInvalid:
            words = pa.array(
                [word.decode(errors="ignore") for word in self.vocabulary.to_pylist()]
            )
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words), _PUNCTUATION_BEYOND_ASCII, ""
        )
        return normalized.cast(pa.string())


def remove_byte_spans(spans: Column) -> Column:
    """Return the bytes of `text` with `spans` removed. Spans must be sorted and non-overlapping."""
    return make_text_udf(partial(cut, whole_characters=False), "binary")(
        utf8_bytes(), spans
    )


def remove_text_spans(spans: Column) -> Column:
    """Remove the characters fully contained in `spans` from `text`, preserving nulls."""
    remaining_bytes = make_text_udf(cut, "binary")(utf8_bytes(), spans)
    return when(col("text").isNotNull(), remaining_bytes.cast("string"))


def cut(texts: pa.Array, spans: pa.Array, whole_characters: bool = True) -> pa.Array:
    """Remove each text's byte `spans`, keeping partially covered UTF-8 characters by default."""

    def remove_spans(text: bytes, text_spans: list[dict]) -> bytes:
        chunks, position = [], 0
        for span in text_spans:
            start, end = span["start"], span["end"]
            while whole_characters and start < end and text[start] & 0xC0 == 0x80:
                start += 1
            while (
                whole_characters
                and start < end < len(text)
                and text[end] & 0xC0 == 0x80
            ):
                end -= 1
            chunks.append(text[position:start])
            position = end
        return b"".join([*chunks, text[position:]])

    return pa.array(
        map(remove_spans, texts.to_pylist(), spans.to_pylist()), pa.binary()
    )
