"""Test the vectorized helpers against plain Python equivalents."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wakeline.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    compress_integers,
    decompress_integers,
)
from wakeline.llm.words import (
    NON_WHITESPACE,
    LETTERS_AND_DIGITS,
    hash_char_ngrams,
    split_words,
)

TEXTS = st.lists(st.text("aZ9_ \t\n\x00\x1fÉß. 語😀", max_size=12), max_size=6)
PATTERNS = {
    LETTERS_AND_DIGITS: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    NON_WHITESPACE: r"[^\x20\x09-\x0D]+",
}


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_split_words_matches_regex(texts, alphabet):
    vocabulary, ids, lengths = split_words(pa.array(["skipped", *texts])[1:], alphabet)
    expected = [
        re.findall(PATTERNS[alphabet], text.encode().lower().decode()) for text in texts
    ]
    assert vocabulary.take(ids).to_pylist() == [
        word for words in expected for word in words
    ]
    assert lengths.tolist() == [len(words) for words in expected]


def test_ngram_hashes_are_case_insensitive():
    hashes, counts = hash_char_ngrams(
        pa.array(["Öl", "öl", "a", "öle"]), range(3, 5), 30
    )
    upper, lower, short, longer = np.split(hashes, lengths_to_offsets(counts)[1:-1])
    assert counts.tolist() == [3, 3, 1, 5]
    assert (
        set(upper) == set(lower)
        and len(set(lower) & set(longer)) == 1
        and not set(short) & set(longer)
    )


@settings(deadline=None)
@given(st.lists(st.integers(-(2**62), 2**62)))
def test_integer_compression_round_trips(values):
    assert (
        decompress_integers(compress_integers(np.array(values, np.int64))).tolist()
        == values
    )


def test_slices_respect_limit_unless_single_item_exceeds_it():
    assert list(bounded_slices(np.array([2, 2, 9, 0, 4, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
