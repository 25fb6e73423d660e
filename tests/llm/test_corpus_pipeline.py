"""Test that each pipeline stage removes exactly the expected documents."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.support import generate_text, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(seed, word_count=60):
    return generate_text(seed, word_count, "abcdefgh")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write clean documents plus at least one for each stage to remove. "Zurtwix" is a synthetic toxic word."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: text(n) + " zurtwix" * (n >= 60) for n in range(80)}
    texts |= {
        100: None,
        101: "",
        102: "1234 ###",
        103: f"zurtwixes {text(103)}",
        104: text(1),
        105: f"{text(2)} abc",
    }
    texts |= {106: f"{text(106, 300_000)} {text(500, 10)}", 107: text(107, 300_000)}
    rows = [(n, body, "en", "site", len(body or "")) for n, body in texts.items()]
    rows += [
        rows[3],
        (108, text(108), None, None, None),
        (None, text(109), "en", "site", 1),
    ]
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = [(n, int(n >= 60)) for n in range(80)]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    items = [(1, text(500, 20)), (None, None)]
    table(spark, items, "item_id long, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(spark, corpus, tmp_path):
    encoded = corpus_pipeline.run(spark, corpus, str(tmp_path)).collect()
    input_df, removed_ids = spark.read.parquet(f"{corpus}/documents.parquet"), {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        output_df = spark.read.parquet(str(tmp_path / name))
        assert (
            output_df.dtypes == input_df.dtypes
            and output_df.exceptAll(input_df).isEmpty()
        )
        input_df, removed_ids[name] = output_df, {
            row.doc_id for row in input_df.exceptAll(output_df).collect()
        }
    assert removed_ids == {
        "language_id": {100, 101, 102, None},
        "toxicity": {*range(60, 80), 103},
        "near_duplicates": {3, 104, 105},
        "decontamination": {106},
    }
    assert sorted(row.doc_id for row in encoded) == [*range(60), 107, 108]
    assert all(row.round_trip and row.ids for row in encoded)


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_input_and_null_rows(spark, corpus, stage):
    assert stage(spark, table(spark, [], DOCUMENT_SCHEMA), corpus).isEmpty()
    output_df = stage(
        spark,
        table(spark, [(1, None, None, None, None), (None,) * 5], DOCUMENT_SCHEMA),
        corpus,
    )
    assert (1 in {row.doc_id for row in output_df.collect()}) == (
        stage is not corpus_pipeline.keep_known_languages
    )
