"""Test the toxicity classifier on held-out labels and edge cases."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    generate_text,
    sample_dir,
    read_sample_rows,
    table,
)
from wakeline.llm.logistic import SparseRows, fit_logistic, sigmoid
from wakeline.llm.queries import toxicity_scores
from wakeline.llm.toxicity import train_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"

# "Zurtwix" is an insult made up for the test.
EXAMPLES = [
    (n, generate_text(n, 30) + (f" zurtwix{generate_text(n, 1)}" if n % 4 == 0 else ""))
    for n in range(200)
]


def scores(spark, model, texts):
    rows = (
        table(spark, list(enumerate(texts))).select("doc_id", model.score()).collect()
    )
    return [score for _, score in sorted(rows)]


def test_classifies_held_out_documents(spark):
    predictions = collect_by_id(toxicity_scores(spark, sample_dir("sf0.1")))
    labels = [
        row
        for row in read_sample_rows("labels", "sf0.1")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]].predicted for row in labels if row["toxic"]]
        )
        > 0.9
    )
    assert (
        np.mean(
            [predictions[row["doc_id"]].predicted for row in labels if not row["toxic"]]
        )
        < 0.01
    )


def test_detects_unseen_word_forms_at_any_position_and_tolerates_dirty_rows(spark):
    documents_df = table(
        spark,
        [*EXAMPLES, *EXAMPLES[:9], (None, "x"), (200, None), (201, ""), (202, "y")],
    )
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (None, 1),
        (200, 0),
        (201, 0),
        (202, None),
        (999, 1),
    ]
    model = train_toxicity(documents_df, table(spark, labels, LABEL_SCHEMA))
    long_text = generate_text(7, 500_000)
    actual = scores(
        spark,
        model,
        ["you ZURTWIXING fool", f"{long_text} zurtwix", long_text, "", None],
    )
    assert [score >= 0.5 for score in actual] == [True, True, False, False, False]
    assert actual[3] == actual[4] == pytest.approx(sigmoid(np.array(model.bias)))
    assert scores(spark, model, []) == []


@pytest.mark.parametrize(
    ("labels", "is_toxic"),
    [([], False), ([(1, 0), (2, 0)], False), ([(1, 1), (2, 1)], True)],
)
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, is_toxic):
    model = train_toxicity(table(spark, EXAMPLES), table(spark, labels, LABEL_SCHEMA))
    text_score, null_score = scores(spark, model, ["anything", None])
    assert text_score == null_score and (text_score >= 0.5) == is_toxic


def test_logistic_regression_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 4))
    labels = (rng.random(300) < sigmoid(features @ [2, -1, 0, 0] + 1)).astype(float)
    weights, bias = fit_logistic(
        SparseRows(np.full(300, 4), np.tile(np.arange(4), 300), features.ravel()),
        labels,
        4,
        1.0,
    )
    assert features.T @ (
        sigmoid(features @ weights + bias) - labels
    ) + weights == pytest.approx(0, abs=0.1)
