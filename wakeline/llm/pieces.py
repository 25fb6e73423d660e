"""Encode text to token IDs and decode it back using a SentencePiece model.

The ``sentencepiece`` package loads the model and applies its normalisation rules. Segmentation is handled by
:mod:`wakeline.llm.piece_viterbi`, which reproduces a BPE model's IDs and finds a unigram model's best path.
User-defined symbols are never split; overlapping symbols are resolved by leftmost-longest matching.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wakeline.llm.arrays import from_lists, list_sums, lengths_to_offsets, to_lists
from wakeline.llm.piece_viterbi import StreamingViterbi
from wakeline.llm.words import (
    split_at_offsets,
    split_text_batches,
    to_utf8_bytes,
    sanitize_text,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_SEGMENT_CACHE_SIZE = 1 << 18
_SLICE_BYTES = 1024 * 1024

# Field numbers and enum values from the model's protobuf schema.
_TRAINER_SPEC = 2
_MODEL_TYPE = 3
_UNIGRAM = 1
_BPE = 2
_PIECES = 1
_SPELLING = 1
_PIECE_TYPE = 3
_NORMAL = 1
_USER_DEFINED = 4


def read_model(path: str | None = None) -> bytes:
    """Read a model file as bytes. Defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as file:
        return file.read()


def encode(
    documents: DataFrame,
    model: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each row and return its ID, ``ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    Null or empty text has no tokens. The round trip fails only when the model itself is lossy: through normalisation,
    an out-of-vocabulary character, or a literal U+2581 treated as a space. Rows are processed independently, so null
    and duplicate row IDs pass through. No shuffle is required.
    """
    texts = documents.select(F.col(id_column).alias("id"), sanitize_text(text_column))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>, n_tokens long, round_trip boolean"
    return texts.mapInArrow(partial(_encode_rows, model), schema).withColumnRenamed(
        "id", id_column
    )


def decode(
    encoded: DataFrame, model: bytes, id_column: str = "doc_id", ids_column: str = "ids"
) -> DataFrame:
    """Decode each row and return its ID and ``text``.

    A null list is treated as empty. Control tokens produce no output, null and out-of-range token IDs decode as the
    unknown token, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(PieceCodec(model).decode, batches)

    ids = F.transform(
        F.col(ids_column),
        lambda token_id: F.coalesce(token_id.try_cast("int"), F.lit(-1)),
    )
    return encoded.select(
        id_column,
        F.make_valid_utf8(
            F.arrow_udf(decode_batches, "binary")(ids).cast("string")
        ).alias("text"),
    )


def _encode_rows(
    model: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = PieceCodec(model)
    for batch in split_text_batches(batches, _SLICE_BYTES):
        ids = codec.encode(batch["text"])
        round_trip = pc.equal(codec.decode(ids), batch["text"].cast(pa.binary()))
        lengths = pc.list_value_length(ids).cast(pa.int64())
        yield pa.record_batch(
            {
                "id": batch["id"],
                "ids": ids,
                "n_tokens": lengths,
                "round_trip": round_trip,
            }
        )


class PieceCodec:
    """Per-task encoder and decoder holding the lookup tables for a unigram or BPE model."""

    def __init__(self, model: bytes):
        model_type = _read_field(
            _read_field(model, _TRAINER_SPEC, b""), _MODEL_TYPE, _UNIGRAM
        )
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.ids, self.byte_ids, surfaces = {}, {}, []
        for token_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                self.byte_ids[int(piece[1:-1], 16)] = token_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE_MARKER, " ").encode())
                if not processor.is_unused(token_id):
                    self.ids[piece] = token_id
        self.viterbi = StreamingViterbi(
            {
                piece: processor.get_score(token_id)
                for piece, token_id in self.ids.items()
            },
            model_type == _BPE,
        )
        self.symbols = _compile_user_symbol_pattern(model)
        self.recent = pa.array([], pa.string())
        self.recent_ids = pa.array([], pa.binary())

        # The table's second half holds each piece's start-of-text form, without the space that normalisation prepends.
        prefix = b" " if processor.normalize("a").startswith(_SPACE_MARKER) else b""
        regular_ids = set(self.ids.values())
        initial_surfaces = [
            text.removeprefix(prefix) if token_id in regular_ids else text
            for token_id, text in enumerate(surfaces)
        ]
        self.surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self.is_silent = np.array([not text for text in surfaces])

        # A byte pair cannot be split if it occurs in any piece or if its second byte is a UTF-8 continuation byte.
        self.holds_together = np.zeros((256, 256), bool)
        self.holds_together[:, 0x80:0xC0] = True
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.ids), np.uint8
        )
        self.holds_together[vocab_bytes[:-1], vocab_bytes[1:]] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split at boundaries no piece can span, where all paths converge, and encode each distinct segment once."""
        text_bytes, text_offsets = to_utf8_bytes(
            pa.array(map(self.processor.normalize, texts.to_pylist()), pa.string())
        )
        data = np.frombuffer(text_bytes, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.holds_together.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1])
        segments = split_at_offsets(data, starts).dictionary_encode()
        packed_ids, offsets = to_utf8_bytes(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        ids = np.frombuffer(packed_ids, np.int32)
        lengths = np.diff(offsets[np.searchsorted(starts, text_offsets)]) // 4
        return to_lists(
            *(
                (ids, lengths)
                if self.byte_ids
                else self._without_repeated_unknowns(ids, lengths)
            )
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, lengths = from_lists(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self.is_silent)), ids, self.processor.unk_id()
        )
        ids, lengths = ids[~self.is_silent[ids]], list_sums(
            ~self.is_silent[ids], lengths
        )
        ids[lengths_to_offsets(lengths)[:-1][lengths > 0]] += len(self.is_silent)
        return pc.binary_join(to_lists(self.surfaces.take(ids), lengths), b"")

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return packed IDs for distinct segments. The LRU cache uses Arrow arrays, far smaller than Python objects."""
        positions = pc.index_in(self.recent, segments)
        hits = positions.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(segments)), hits, assume_unique=True)
        new_ids = pa.array(
            [self._stretch_ids(text) for text in segments.take(misses).to_numpy(False)],
            pa.binary(),
        )
        packed_ids = pa.concat_arrays(
            [self.recent_ids.filter(positions.is_valid()), new_ids]
        )
        packed_ids = packed_ids.take(np.argsort(np.concatenate([hits, misses])))
        self.recent = pa.concat_arrays(
            [segments, self.recent.filter(positions.is_null())]
        )[:_SEGMENT_CACHE_SIZE]
        self.recent_ids = pa.concat_arrays(
            [packed_ids, self.recent_ids.filter(positions.is_null())]
        )[:_SEGMENT_CACHE_SIZE]
        return packed_ids

    def _pieces(self, text: str) -> Iterator[str]:
        for index, part in enumerate(
            self.symbols.split(text) if self.symbols else [text]
        ):
            yield from [part] if index % 2 else self.viterbi.pieces(part)

    def _stretch_ids(self, text: str) -> bytes:
        ids = array("i")
        for piece in self._pieces(text):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(
                    map(self.byte_ids.get, piece.encode())
                    if self.byte_ids
                    else [self.processor.unk_id()]
                )
        return ids.tobytes()

    def _without_repeated_unknowns(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keep_mask = (ids != self.processor.unk_id()) | (ids != np.roll(ids, 1))
        keep_mask[lengths_to_offsets(lengths)[:-1][lengths > 0]] = True
        return ids[keep_mask], list_sums(keep_mask, lengths)


def _compile_user_symbol_pattern(model: bytes) -> re.Pattern | None:
    """Compile a regex capturing the model's user-defined symbols, longest first. Return None if there are none."""
    user_pieces = (
        piece
        for piece in _iter_field_values(model, _PIECES)
        if _read_field(piece, _PIECE_TYPE, _NORMAL) == _USER_DEFINED
    )
    symbols = sorted(
        (_read_field(piece, _SPELLING, b"").decode() for piece in user_pieces),
        key=len,
        reverse=True,
    )
    return re.compile(f"({'|'.join(map(re.escape, symbols))})") if symbols else None


def _read_field(message: bytes, field_number: int, default: int | bytes) -> int | bytes:
    return next(_iter_field_values(message, field_number), default)


def _iter_field_values(message: bytes, field_number: int) -> Iterator[int | bytes]:
    """Yield a protobuf field's values. ``sentencepiece`` has no API for the model type or user-defined symbols."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        if tag >> 3 == field_number:
            yield value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
        if message[offset - 1] < 0x80:
            return value, offset
