"""Vectorized word tokenization of text batches within a Spark task."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    bounded_slices,
    splitmix64_mix,
    lengths_to_offsets,
    ranges,
)

# Tasks process this much text at a time, which bounds their memory use. A single longer text is not split.
SLICE_BYTES = 2 * 1024 * 1024

# Per-row overhead added to the text size, so that a slice of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 64
_SPACE = ord(" ")
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _build_translation_table(word_bytes: Iterable[int]) -> bytes:
    """Build a translation table that lowercases A-Z and maps every byte outside ``word_bytes`` to a space."""
    allowed_bytes = set(word_bytes)
    return bytes(
        byte if byte in allowed_bytes else _SPACE for byte in range(256)
    ).lower()


# Translation tables that define word characters. Every non-ASCII character counts as a letter.
LETTERS = _build_translation_table([*string.ascii_letters.encode(), *range(128, 256)])
LETTERS_AND_DIGITS = _build_translation_table(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)
NON_WHITESPACE = _build_translation_table(
    set(range(256)) - set(string.whitespace.encode())
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, each token's vocabulary index, and each text's token count."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    lengths: np.ndarray


def sanitize_text(column: str) -> Column:
    """Return the column aliased as ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about two slices for the rest of the session, unless a limit is already configured.

    By default a batch holds up to 64 MB, which the JVM and the Python worker each buffer more than once.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(2 * SLICE_BYTES))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return bounded_slices(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``max_bytes`` bytes of ``text``."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], max_bytes):
            yield batch[rows]
            # Workers are reused, and Arrow's allocator would otherwise retain the memory freed by this slice.
            pa.default_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets. Texts must not be null."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = pa.concat_arrays([texts]).buffers()[2]
    return (data[: offsets[-1]].to_pybytes() if offsets[-1] else b""), offsets


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts, and each text's length."""
    utf32_bytes = to_utf8_bytes(texts)[0].decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy().astype(
        np.int64
    )


def split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.StringArray:
    """Split UTF-8 bytes into strings that begin at the offsets in ``starts``."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(texts: pa.Array, alphabet: bytes) -> TokenizedTexts:
    """Tokenize each text into maximal runs of ``alphabet`` characters, lowercasing A-Z."""
    data, offsets = to_utf8_bytes(texts)
    normalized = np.frombuffer(data.translate(alphabet) + b" ", np.uint8)
    in_word = normalized != _SPACE
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    is_word_start[offsets] = in_word[offsets]
    encoded = split_at_offsets(
        normalized[in_word], np.flatnonzero(is_word_start[in_word])
    ).dictionary_encode()
    lengths = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def hash_char_ngrams(
    vocabulary: pa.Array, orders: range, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's character n-grams, hashed to ``bits`` bits, and the n-gram count per word.

    Words are lowercased and padded with a space on each side, so that prefixes and suffixes get distinct n-grams.
    """
    code_points, lengths = to_code_points(
        pc.binary_join_element_wise(" ", pc.utf8_lower(vocabulary), " ", "")
    )
    remaining = np.repeat(lengths, lengths) - ranges(0, lengths)
    code_points = np.append(code_points, np.zeros(orders.stop, code_points.dtype))
    hashes = np.empty((len(remaining), len(orders)), np.int32)
    hash_state = np.ones(len(remaining), np.uint64)
    for order in range(1, orders.stop):
        hash_state = splitmix64_mix(
            hash_state + code_points[order - 1 : order - 1 + len(remaining)]
        )
        if order in orders:
            hashes[:, order - orders.start] = hash_state >> (64 - bits)
    counts = np.maximum(lengths[:, None] + 1 - np.array(orders), 0).sum(axis=1)
    return hashes[remaining[:, None] >= np.array(orders)], counts
