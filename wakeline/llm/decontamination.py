"""Detect training documents that contain passages from a benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.phrase_index import PhraseIndex
from wakeline.operators.sizing import prepare_lookup_side


def measure_contamination(
    index: PhraseIndex, benchmark_df: DataFrame, *, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return one row of contamination metrics per indexed document, given a benchmark with ``item_id`` and ``text``.

    A word is a *hit* if it falls within any match of a window (see :meth:`PhraseIndex.search`). Columns: ``doc_id``,
    ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` (distinct and sorted) and ``spans``, each with ``start``,
    ``stop`` and ``item_id``. Items with a null id count toward hits but are excluded from ``item_ids``. With an empty
    benchmark, no document is contaminated.
    """
    spans = F.col("spans")
    matches_df = (
        index.search(benchmark_df, window=window, slop=slop)
        .groupBy("segment", "slot")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "stop", "item_id"))).alias(
                "spans"
            )
        )
    )
    return (
        index.documents()
        .join(prepare_lookup_side(matches_df), ["segment", "slot"], "left")
        .withColumn("spans", F.coalesce(spans, F.array()))
        .select(
            "doc_id",
            "n_words",
            _count_covered_words(spans).alias("n_hit"),
            (F.size(spans) > 0).alias("contaminated"),
            F.sort_array(F.array_distinct(F.array_compact(spans["item_id"]))).alias(
                "item_ids"
            ),
            spans,
        )
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = F.greatest(acc["reach"], span["stop"])
        word_count = acc["words"] + max_stop - F.greatest(acc["reach"], span["start"])
        return F.struct(max_stop.alias("reach"), word_count.alias("words"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("reach"), zero.alias("words")), merge_span
    )["words"]
