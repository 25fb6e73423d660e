"""Test that streaming Viterbi token IDs match SentencePiece and decode back to the original text."""

from __future__ import annotations

from itertools import cycle, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    collect_by_id,
    generate_text,
    sample_dir,
    read_sample_rows,
    table,
)
from wakeline.llm import pieces
from wakeline.llm.piece_viterbi import StreamingViterbi
from wakeline.llm.queries import piece_ids


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


@pytest.fixture(scope="module")
def package(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model):
    return pieces.PieceCodec(model)


def test_sample_matches_sentencepiece_and_round_trips(spark, model, package):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    encoded_df = piece_ids(spark, sample_dir()).cache()
    rows = collect_by_id(encoded_df)
    assert {doc_id: row.ids for doc_id, row in rows.items()} == {
        n: package.encode(text) for n, text in texts.items()
    }
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows.values())
    assert dict(pieces.decode(encoded_df, model).collect()) == texts


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("aeinrst  =-.*\n\x00é語😀▁", max_size=80) | st.text(max_size=20),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_text_matches_sentencepiece(codec, package, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == package.encode(texts)
    assert [text.decode() for text in codec.decode(ids).to_pylist()] == list(
        map(package.decode, ids.to_pylist())
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("ab", max_size=60),
)
def test_unigram_segmentation_is_optimal(multichar_scores, text):
    scores = {"a": -3, "b": -4, **multichar_scores}
    best_scores = [0]
    for end in range(1, len(text) + 1):
        best_scores.append(
            max(
                best_scores[start] + scores.get(text[start:end], -999)
                for start in range(end)
            )
        )
    path = list(StreamingViterbi(scores, merging=False).pieces(text))
    assert "".join(path) == text and sum(map(scores.get, path)) == best_scores[-1]


def test_unigram_mode_scores_at_least_as_high_as_sentencepiece(model, package):
    # Deliberately patch the model type field to unigram; the bytes after it encode the vocabulary size (32,000).
    unigram_model = model.replace(
        b"\x18\x02\x20\x80\xfa\x01", b"\x18\x01\x20\x80\xfa\x01"
    )
    texts = [
        "Internationalization is unbelievable 😀𓀀!",
        *(generate_text(seed, 8) for seed in range(50)),
    ]
    ids = pieces.PieceCodec(unigram_model).encode(pa.array(texts)).to_pylist()
    assert package.decode(ids) == texts and ids != package.encode(texts)
    for actual_ids, reference_ids in zip(
        ids, SentencePieceProcessor(model_proto=unigram_model).encode(texts)
    ):
        assert sum(map(package.get_score, actual_ids)) >= sum(
            map(package.get_score, reference_ids)
        )


def test_user_defined_symbols_are_not_split_and_match_sentencepiece(model):
    def serialize_symbol(symbol):
        piece = b"\x0a%c%s\x18\x04" % (len(symbol), symbol)
        return b"\x0a%c%s" % (len(piece), piece)

    # These synthetic symbols overlap each other and cross the boundaries of the model's existing pieces.
    extended_model = model + b"".join(
        map(serialize_symbol, [b"<turn>", b"<turn>>", b"n><tu", b"ernatio"])
    )
    reference = SentencePieceProcessor(model_proto=extended_model)
    codec = pieces.PieceCodec(extended_model)
    texts = [
        "<turn>hello<turn>><turn> there",
        "in><turn>",
        "international relations",
        "<turn",
        "",
    ]
    ids = codec.encode(pa.array(texts))
    assert (
        ids.to_pylist() == reference.encode(texts)
        and reference.piece_to_id("ernatio") in ids[2].as_py()
    )
    assert [text.decode() for text in codec.decode(ids).to_pylist()] == texts


def test_tokenizes_infinite_stream_with_bounded_lookahead(codec):
    chars_read = 0

    def generate_chars():
        nonlocal chars_read
        for character in cycle("internationalization"):
            chars_read += 1
            yield character

    chars_emitted = sum(map(len, islice(codec.viterbi.pieces(generate_chars()), 1000)))
    assert 0 <= chars_read - chars_emitted <= 4 * codec.viterbi.longest


def test_handles_nulls_duplicates_long_texts_and_empty_input(spark, model, package):
    rows = [
        (1, None),
        (2, ""),
        (3, "a" * 100_001),
        (4, " " * 999),
        (5, generate_text(0, 250_000, "etan")),
        (6, "x▁y"),
    ]
    rows += [(None, "<s>"), (7, "same"), (7, "same")]
    actual = pieces.encode(table(spark, rows), model).collect()
    expected = [
        (doc_id or 0, package.encode(text or ""), doc_id != 6) for doc_id, text in rows
    ]
    assert sorted(
        (row.doc_id or 0, row.ids, row.round_trip) for row in actual
    ) == sorted(expected)
    assert pieces.encode(table(spark, []), model).isEmpty()


def test_decodes_null_special_and_invalid_ids_as_documented(spark, model, package):
    hello_ids = package.encode("hello")
    unk_text = package.decode([package.unk_id()])
    id_lists = [
        None,
        [],
        [package.bos_id(), *hello_ids, package.eos_id()],
        [None, -5, 10**12],
        [package.piece_to_id("<0xFF>")],
    ]
    decoded_df = pieces.decode(
        table(spark, list(enumerate(id_lists)), "doc_id long, ids array<long>"), model
    )
    assert [text for _, text in sorted(decoded_df.collect())] == [
        "",
        "",
        "hello",
        unk_text * 3,
        "�",
    ]
