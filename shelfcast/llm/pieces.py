"""SentencePiece encoding and decoding of documents, using the streaming encoder in `viterbi`.

The model file supplies the pieces, their scores and the normalization rules. It is read on the
driver and serialized to executors in the UDF closure. No shuffle is required.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shelfcast.errors import ModelError
from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.tables import with_struct_fields
from shelfcast.llm.texts import pack, records, make_text_udf, unpack, utf8_bytes
from shelfcast.llm.viterbi import UNKNOWN, ViterbiEncoder

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE = "▁"
_BLOCK_BYTES = 2**19
_WORD_CACHE_SIZE = 2**19
_MAX_CACHED_WORD_LENGTH = 48
# A log-probability high enough that a unigram model almost always selects a user-defined piece.
_USER_DEFINED_SCORE = -0.1

_Segmenter = Callable[[str], Iterator[list[tuple[int, int]]]]


@dataclass
class PieceModel:
    """A SentencePiece model: the piece-to-id mapping, plus each id's score and decoded bytes.

    `ids` also includes the `user_defined` pieces, such as separators and chat markers.
    """

    source: bytes
    is_bpe: bool
    adds_space: bool
    ids: dict[str, int]
    scores: list[float]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int
    user_defined: list[str]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids.

        All Viterbi paths converge at character boundaries that no piece spans. The words between
        these boundaries are independent, so each distinct word is segmented only once.
        """
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        normalized = [
            self._normalizer.normalize(text).replace(_SPACE, " ") for text in decoded
        ]
        data, offsets = unpack(pa.array(normalized, pa.string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack(data, np.diff(boundaries)).dictionary_encode()

        segmented = map(
            self._encoded_words.__getitem__, words.dictionary.to_numpy(False)
        )
        packed, ends = unpack(
            pa.array(list(segmented), pa.large_binary()).take(words.indices)
        )
        ids = packed.view(np.int32)
        offsets = ends[np.searchsorted(boundaries, offsets)] // ids.itemsize
        if not self.byte_ids:
            offsets, ids = _collapse_runs(offsets, ids, self.unknown_id)
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode id lists to text. Null lists stay null; unknown and null ids decode as `<unk>`."""
        flat_ids = ids.flatten().fill_null(self.unknown_id).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.surfaces))
        flat_ids = np.where(in_vocab, flat_ids, self.unknown_id)
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if self.adds_space:
            # Strip the dummy prefix: each text's first non-empty piece uses the table's second half.
            nonempty = np.flatnonzero(
                pc.binary_length(self._table).to_numpy()[flat_ids]
            )
            starts = np.append(nonempty, len(flat_ids))[
                np.searchsorted(nonempty, offsets[:-1])
            ]
            flat_ids[starts[starts < offsets[1:]]] += len(self.surfaces)
        surfaces = pa.ListArray.from_arrays(
            offsets, self._table.take(flat_ids), mask=ids.is_null()
        )
        joined = pc.binary_join(surfaces, pa.scalar(b"")).to_pylist()
        return pa.array(
            [text and text.decode(errors="replace") for text in joined], pa.string()
        )

    @cached_property
    def _table(self) -> pa.Array:
        """Id-to-bytes lookup table, followed by a copy with the dummy prefix space stripped."""
        stripped = list(self.surfaces)
        for piece_id in self.ids.values():
            stripped[piece_id] = stripped[piece_id].removeprefix(b" ")
        return pa.array(self.surfaces + stripped, pa.binary())

    @cached_property
    def _normalizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.source)

    @cached_property
    def _separable(self) -> np.ndarray:
        """Boolean mask of the byte pairs that never occur inside a piece or a UTF-8 character."""
        table = np.ones((256, 256), bool)
        table[:, 0x80:0xC0] = False
        for pair in {pair for piece in self.ids for pair in pairwise(piece.encode())}:
            table[pair] = False
        return table.ravel()

    @cached_property
    def _encoded_words(self) -> _WordEncodingCache:
        segment = ViterbiEncoder(self.ids, self.scores, self.is_bpe).segment
        if self.is_bpe and self.user_defined:
            segment = self._around_user_pieces(segment)
        return _WordEncodingCache(segment, self.byte_ids, self.unknown_id)

    def _around_user_pieces(self, segment: _Segmenter) -> _Segmenter:
        """Wrap `segment` to split out user-defined pieces (leftmost-longest) before BPE merges."""
        longest_first = sorted(self.user_defined, key=len, reverse=True)
        pattern = re.compile(f"({'|'.join(map(re.escape, longest_first))})")

        def segment_parts(text: str) -> Iterator[list[tuple[int, int]]]:
            for index, part in enumerate(pattern.split(text)):
                if index % 2:
                    yield [(self.ids[part], len(part))]
                else:
                    yield from segment(part)

        return segment_parts


class _WordEncodingCache(dict):
    """Bounded cache that maps words to their packed token ids, encoding them on a miss."""

    def __init__(self, segment: _Segmenter, byte_ids: dict[int, int], unknown_id: int):
        super().__init__()
        self._segment = segment
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id

    def __missing__(self, word: bytes) -> bytes:
        ids, text, position = array("i"), word.decode(), 0
        for pieces in self._segment(text):
            for piece_id, length in pieces:
                if piece_id != UNKNOWN:
                    ids.append(piece_id)
                elif self._byte_ids:
                    ids.extend(map(self._byte_ids.get, text[position].encode()))
                else:
                    ids.append(self._unknown_id)
                position += length
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids.tobytes()
        return ids.tobytes()


def read_piece_model(path: str | Path | None = None) -> PieceModel:
    """Load a unigram or BPE model from `path`, by default `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
    model_bytes = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    model = ModelProto.FromString(model_bytes)
    kind = ModelProto.SentencePiece
    trainer = model.trainer_spec
    if trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ModelError("only unigram and BPE models are supported")
    if (
        trainer.treat_whitespace_as_suffix
        or model.denormalizer_spec.precompiled_charsmap
    ):
        raise ModelError(
            "trailing space marks and denormalization rules are not supported"
        )
    if any(piece.type == kind.UNUSED for piece in model.pieces):
        raise ModelError("unused pieces are not supported")
    text_types = (kind.NORMAL, kind.USER_DEFINED)

    def get_surface(piece: ModelProto.SentencePiece) -> bytes:
        if piece.type == kind.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        text_by_type = dict.fromkeys(text_types, piece.piece) | {
            kind.UNKNOWN: trainer.unk_surface
        }
        return text_by_type.get(piece.type, "").replace(_SPACE, " ").encode()

    def get_score(piece: ModelProto.SentencePiece) -> float:
        return _USER_DEFINED_SCORE if piece.type == kind.USER_DEFINED else piece.score

    pieces = list(enumerate(model.pieces))
    return PieceModel(
        model_bytes,
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        adds_space=model.normalizer_spec.add_dummy_prefix,
        ids={
            get_surface(piece).decode(): i
            for i, piece in pieces
            if piece.type in text_types
        },
        scores=[get_score(piece) for piece in model.pieces],
        surfaces=[get_surface(piece) for piece in model.pieces],
        byte_ids={
            get_surface(piece)[0]: i for i, piece in pieces if piece.type == kind.BYTE
        },
        unknown_id=trainer.unk_id,
        user_defined=[
            get_surface(p).decode() for p in model.pieces if p.type == kind.USER_DEFINED
        ],
    )


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each text, adding its token `ids` and a `lossless` flag for an exact round trip.

    The round trip is lossy if normalization changes the text, a character is out of vocabulary, or
    the text contains U+2581, which SentencePiece treats as a space. Null and empty texts have no
    ids, and long texts are not truncated. Ties between equally likely paths are broken by the
    longer last piece. Duplicate rows are preserved, empty input gives empty output, and existing
    `ids` and `lossless` columns are replaced.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return records(
            ids=ids, lossless=pc.equal(model.decode(ids).cast(texts.type), texts)
        )

    encode_udf = make_text_udf(encode, "ids array<int>, lossless boolean", _BLOCK_BYTES)
    return with_struct_fields(docs, encode_udf(utf8_bytes()))


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `ids` into a `text` column, replacing any existing column of that name.

    Null `ids` decode to null, control ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return df.withColumn(
        "text", arrow_udf(decode, "string")(col("ids").cast("array<long>"))
    )


def _collapse_runs(
    offsets: np.ndarray, ids: np.ndarray, target: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate consecutive `target` ids within each list and return the new offsets and ids."""
    is_duplicate = np.zeros(len(ids) + 1, bool)
    is_duplicate[1:-1] = (ids[1:] == target) & (ids[:-1] == target)
    is_duplicate[offsets] = False
    drop_indices = np.flatnonzero(is_duplicate)
    return offsets - np.searchsorted(drop_indices, offsets), np.delete(
        ids, drop_indices
    )
