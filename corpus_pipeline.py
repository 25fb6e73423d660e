"""Turn raw documents into training tokens: filter by language and toxicity, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return complete rows of ``docs``, preserving any extra columns. Empty input produces empty output.
Each stage reduces the session's Arrow batch size unless it is already configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import pieces
from wakeline.llm.decontamination import measure_contamination
from wakeline.llm.jaccard_join import jaccard_join, deduplicate_by_class
from wakeline.llm.language import identify_languages, train_language_model
from wakeline.llm.phrase_index import PhraseIndex
from wakeline.llm.queries import TOXICITY_THRESHOLD, read_corpus
from wakeline.llm.toxicity import train_toxicity
from wakeline.llm.words import limit_arrow_batch_size
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.workspace import resolve_output_location


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently classified as one of the corpus's labelled languages.

    Rows with a null id, null text or text without letters are dropped. A null ``lang`` or ``source`` does not
    exclude a row. If no corpus document has a ``lang`` label, the input is returned unchanged.
    """
    limit_arrow_batch_size(spark)
    model = train_language_model(read_corpus(spark, sf_dir, "documents"))
    if not model.languages:
        return docs
    return _remove_rejected(
        docs,
        identify_languages(docs, model, host=F.col("source")).filter(
            ~F.col("accepted")
        ),
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as empty; without labels, all rows are kept."""
    limit_arrow_batch_size(spark)
    model = train_toxicity(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    )
    return docs.filter(model.score() < TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Texts without words are never treated as duplicates. Rows with a null id are dropped.
    """
    limit_arrow_batch_size(spark)
    return deduplicate_by_class(docs, jaccard_join(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept; null ids are dropped."""
    limit_arrow_batch_size(spark)
    contamination = measure_contamination(
        PhraseIndex.build(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return _remove_rejected(docs, contamination.filter("contaminated"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``ids``, ``n_tokens`` and ``round_trip``. Null text yields no ids."""
    limit_arrow_batch_size(spark)
    return pieces.encode(docs, pieces.read_model())


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, writing each result to ``output/<stage name>``."""
    root = resolve_output_location(spark, output, "corpus-pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet((root / name).path)
        docs = spark.read.parquet((root / name).path)
    return docs


def _remove_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop all rows whose ``doc_id`` is in ``rejected``. Null ids cannot match in the join, so drop those too."""
    return docs.dropna(subset="doc_id").join(
        prepare_lookup_side(rejected.select("doc_id")), "doc_id", "left_anti"
    )
