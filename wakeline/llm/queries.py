"""Queries that run the corpus operators on the tables in a data directory, using production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import pieces, web
from wakeline.llm.capture_index import build_capture_histories
from wakeline.llm.class_lm import train_class_model
from wakeline.llm.decontamination import measure_contamination
from wakeline.llm.jaccard_join import jaccard_join
from wakeline.llm.language import identify_languages, train_language_model
from wakeline.llm.permutation_index import PermutationIndex
from wakeline.llm.phrase_index import PhraseIndex
from wakeline.llm.toxicity import train_toxicity
from wakeline.llm.warc import read_captures, write_archives
from wakeline.sources.tables import table_path

TOXICITY_THRESHOLD = 0.5


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold out of five. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT side, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), onward AS (
    SELECT side, id, n_words, place,
        list(word) OVER (PARTITION BY side, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), windows AS (
    SELECT id AS item_id, len(words) AS width, array_to_string(words, ' ') AS phrase
    FROM onward WHERE side = 'item' AND len(words) = least(n_words, 10)
), phrases AS (
    SELECT id AS doc_id, place, array_to_string(words[1:width], ' ') AS phrase
    FROM onward, (SELECT DISTINCT width FROM windows) AS widths WHERE side = 'document' AND len(words) >= width
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place FROM phrases JOIN windows USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT CAST(item_id AS VARCHAR))), ',') AS items
    FROM hit_words GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id WHERE side = 'document'
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    index = PhraseIndex.build(read_corpus(spark, data_dir, "documents"))
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return measure_contamination(
        index, read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a class-based bigram model trained on four of five folds."""
    documents = read_corpus(spark, data_dir, "documents")
    scores = train_class_model(documents.filter(~in_fold(1))).score(documents)
    return scores.select("doc_id", in_fold(1).alias("held_out"), *scores.columns[1:])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels from four of five folds."""
    documents = read_corpus(spark, data_dir, "documents")
    model = train_toxicity(
        documents, read_corpus(spark, data_dir, "labels").filter(~in_fold(0))
    )
    scores = documents.select(
        "doc_id", in_fold(0).alias("held_out"), model.score().alias("score")
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page. Each row has either a ``doc_id`` or a ``page_id``.

    The text model is trained on the documents' ``lang`` column, so that column is not used as a per-document signal.
    Documents use their source as the host. Pages provide a host, a domain suffix and a declared language.
    """
    documents = read_corpus(spark, data_dir, "documents")
    pages = read_corpus(spark, data_dir, "pages")
    model = train_language_model(documents)
    page_languages = identify_languages(
        pages,
        model,
        id_column="page_id",
        text_column="html",
        is_markup=True,
        declared=web.extract_declared_language(F.col("html")),
        host=web.extract_host(F.col("url")),
    )
    doc_languages = identify_languages(documents, model, host=F.col("source"))
    return doc_languages.unionByName(page_languages, allowMissingColumns=True).select(
        "doc_id", *page_languages.columns
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(read_corpus(spark, data_dir, "documents")).drop("n_rows")


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose ID is divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    index = PermutationIndex.build(vectors)
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return index.search(queries, k, index.share_for_recall(queries, k))


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece IDs and report whether they decode to the original text."""
    return pieces.encode(
        read_corpus(spark, data_dir, "documents"), pieces.read_model(model_path)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each capture's position in the merged index."""
    histories = build_capture_histories(
        read_captures(write_archives(read_corpus(spark, data_dir, "pages"), output))
    )
    return histories.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_no",
        "position",
    )
