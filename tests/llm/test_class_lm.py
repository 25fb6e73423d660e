"""Test the class bigram model against direct counts and the exchange step against recomputed likelihoods."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_by_id,
    generate_text,
    sample_dir,
    read_sample_rows,
    table,
)
from wakeline.llm.class_lm import END_TOKEN, train_class_model
from wakeline.llm.queries import class_model_scores
from wakeline.llm.word_classes import log_likelihood, compute_move_gains


def tokens(text):
    return [
        *(word.decode() for word in (text or "").encode().lower().split()),
        END_TOKEN,
    ]


def test_move_gain_equals_log_likelihood_change():
    rng = np.random.default_rng(0)
    bigrams = rng.integers(0, 9, (7, 7))
    bigrams = (bigrams + bigrams.T + 5 * np.roll(np.eye(7), 1, axis=1)).astype(float)
    classes = rng.integers(0, 3, 7)

    def count_class_bigrams(assignments):
        return np.eye(3)[assignments].T @ bigrams @ np.eye(3)[assignments]

    membership = np.eye(3)[classes]
    gains = compute_move_gains(
        count_class_bigrams(classes),
        classes,
        bigrams @ membership,
        bigrams.T @ membership,
        bigrams.diagonal(),
    )
    for unit, target in np.ndindex(7, 3):
        new_classes = np.where(np.arange(7) == unit, target, classes)
        assert gains[unit, target] == pytest.approx(
            log_likelihood(count_class_bigrams(new_classes))
            - log_likelihood(count_class_bigrams(classes))
        )


def test_clustering_separates_parts_of_speech_and_scores_match_formula(spark):
    rng = random.Random(0)
    word_groups = [
        ("the", "a", "this"),
        ("cat", "dog", "owl", "fox"),
        ("runs", "sleeps", "eats"),
    ]
    texts = [
        " ".join(rng.choice(group) for group in word_groups * 3) for _ in range(200)
    ] + ["the rare cat", None]
    model = train_class_model(
        table(spark, list(enumerate(texts))), class_count=6, held_words=10
    )
    classes = {row.word: row.word_class for row in model.word_classes().collect()}
    assert not any(
        {classes[word] for word in a} & {classes[word] for word in b}
        for a, b in pairwise(word_groups * 2)
    )

    counts = Counter(token for text in texts for token in tokens(text))
    bigram_counts = Counter(
        (classes[a], classes[b])
        for text in texts
        for a, b in pairwise([END_TOKEN, *tokens(text)])
    )
    assert model.class_bigrams.tolist() == [
        [bigram_counts[a, b] for b in range(6)] for a in range(6)
    ]
    class_totals = [
        0.5 * (c > 0) + sum(n + 0.5 for word, n in counts.items() if classes[word] == c)
        for c in range(6)
    ]
    assert model.transitions().sum(axis=1) == pytest.approx(1)

    eval_texts = ["the cat runs", "runs cat the", "THE rare unseen rare"]
    classes["unseen"] = model.classes[
        model.frequent.look_up(pa.array(["unseen"]))[1][0]
    ]
    scores = collect_by_id(model.score(table(spark, list(enumerate(eval_texts)))))
    for doc_id, text in enumerate(eval_texts):
        token_probs = [
            model.transitions()[classes[a], classes[b]]
            * (counts[b] + 0.5)
            / class_totals[classes[b]]
            for a, b in pairwise([END_TOKEN, *tokens(text)])
        ]
        assert scores[doc_id].score == pytest.approx(math.log10(math.prod(token_probs)))
    assert scores[0].perplexity < 5 < 50 < scores[1].perplexity


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(spark):
    texts = {
        row["doc_id"]: tokens(row["text"]) for row in read_sample_rows("documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in texts[doc_id]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scores = collect_by_id(class_model_scores(spark, sample_dir()))
    assert scores.keys() == texts.keys() and {
        row.train_tokens for row in scores.values()
    } == {counts.total()}
    for doc_id, words in texts.items():
        baseline = pytest.approx(
            sum(math.log10((counts[word] + 0.5) / smoothed_total) for word in words),
            rel=1e-10,
        )
        row, n_known = scores[doc_id], sum(word in counts for word in words)
        assert (row.held_out, row.n_tokens, row.n_known, row.base_score) == (
            doc_id in held_out,
            len(words),
            n_known,
            baseline,
        )
    assert sum(
        scores[doc_id].score > scores[doc_id].base_score for doc_id in held_out
    ) > 0.9 * len(held_out)


def test_handles_nulls_duplicates_long_texts_and_empty_input(spark):
    rows = [
        (1, None),
        (2, " \n"),
        (3, "a b"),
        (3, "a b"),
        (None, "a"),
        (4, generate_text(0, 900_000, "abc")),
    ]
    for train_rows in (rows, []):
        model = train_class_model(table(spark, train_rows), sweeps=1)
        scores = model.score(table(spark, rows)).collect()
        token_counts = sorted((row.doc_id or 0, row.n_tokens) for row in scores)
        assert token_counts == [(0, 2), (1, 1), (2, 1), (3, 3), (3, 3), (4, 900_001)]
        assert all(
            -math.inf < row.score < 0 and row.n_known == row.n_tokens * bool(train_rows)
            for row in scores
        )
    assert model.score(table(spark, [])).isEmpty()
