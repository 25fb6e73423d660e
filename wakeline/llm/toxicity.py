"""Score texts for toxicity with a linear classifier over character n-grams.

Each n-gram's feature is scaled by its naive Bayes log-count ratio before a logistic regression is fitted (Wang and
Manning, "Baselines and Bigrams", 2012). Regularization then shrinks uninformative n-grams far more than predictive
ones. Counting and scoring run on the executors; only the regression, whose input size is bounded, runs on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    from_lists,
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
    count_by_key,
    to_lists,
)
from wakeline.llm.logistic import SparseRows, fit_logistic, sigmoid
from wakeline.llm.words import (
    LETTERS_AND_DIGITS,
    hash_char_ngrams,
    slice_by_bytes,
    split_words,
    split_text_batches,
    sanitize_text,
)
from wakeline.workspace import materialize

_NGRAM_ORDERS = range(3, 7)
_HASH_BITS = 22
_SLICE_BYTES = 512 * 1024

# Minimum G statistic for selecting an n-gram as a feature, equivalent to a p-value of about 0.0001.
_MIN_EVIDENCE = 15.0
_MIN_FEATURES = 64


class ToxicityModel(NamedTuple):
    """The selected n-gram hashes, their weights (scaled by the log-count ratios), and the bias."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored from the bias alone."""

        def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_index = _build_feature_index(self.ngrams)
            for texts in batches:
                for rows in slice_by_bytes(texts):
                    yield pa.array(
                        sigmoid(
                            _extract_features(texts[rows], feature_index).times(
                                self.weights
                            )
                            + self.bias
                        )
                    )

        return F.arrow_udf(predict_probabilities, "double")(sanitize_text(text_column))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 100_000,
    max_entries: int = 4_000_000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1, ignoring labels with a null id or any other value.

    At most ``max_examples`` labels are sampled by a hash of their id. An id with conflicting labels is toxic, and
    duplicate rows count once. N-grams are selected by descending G statistic until the training matrix would exceed
    ``max_entries`` non-zero entries. If either class is missing, every text is scored as the smoothed fraction of
    toxic examples, which is below 0.5 if there are none.
    """
    label = F.col(label_column).try_cast("int")
    sampled_labels = (
        labels.filter(label.isin(0, 1) & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .agg((F.max(label) == 1).alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = documents.select(F.col(id_column).alias("id"), sanitize_text(text_column))
    labelled = texts.join(F.broadcast(sampled_labels), "id")
    examples = materialize(
        labelled.groupBy("id", "toxic").agg(F.min("text").alias("text"))
    )

    ngrams, ratios = _select_ngrams(examples, max_entries)
    schema = "toxic boolean, columns array<int>, values array<float>"
    table = examples.mapInArrow(partial(_featurize_batches, ngrams), schema).toArrow()
    toxic = table["toxic"].to_numpy().astype(float)
    if not len(ngrams):
        return ToxicityModel(
            ngrams,
            ratios,
            float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 1))),
        )
    (columns, lengths), (values, _) = from_lists(table["columns"]), from_lists(
        table["values"]
    )
    weights, bias = fit_logistic(
        SparseRows(lengths, columns, values * ratios[columns]),
        toxic,
        len(ngrams),
        penalty,
    )
    return ToxicityModel(ngrams, weights * ratios, bias)


def _select_ngrams(
    examples: DataFrame, max_entries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and log-count ratios of the n-grams that best separate toxic from clean examples."""
    toxic, clean = F.col("toxic"), F.col("clean")
    counts = materialize(
        examples.mapInArrow(
            _count_document_frequencies, "ngram int, clean long, toxic long"
        )
        .groupBy("ngram")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
    )
    toxic_total, clean_total = counts.agg(F.sum(toxic), F.sum(clean)).first()
    if not toxic_total or not clean_total:
        return np.zeros(0, np.int32), np.zeros(0)

    toxic_fraction = toxic_total / (toxic_total + clean_total)
    g_statistic = 2 * sum(
        count
        * F.log(F.greatest(count, F.lit(1)) / ((toxic + clean) * expected_fraction))
        for count, expected_fraction in (
            (toxic, toxic_fraction),
            (clean, 1 - toxic_fraction),
        )
    )
    top_ngrams = (
        counts.select(
            "ngram",
            (toxic + clean).alias("entries"),
            g_statistic.alias("evidence"),
            (
                F.log1p(toxic / toxic_fraction) - F.log1p(clean / (1 - toxic_fraction))
            ).alias("ratio"),
        )
        .orderBy(F.desc("evidence"), "ngram")
        .limit(max(_MIN_FEATURES, counts.filter(g_statistic >= _MIN_EVIDENCE).count()))
        .toArrow()
    )
    within_limit = np.cumsum(top_ngrams["entries"].to_numpy()) <= max_entries
    return (
        top_ngrams["ngram"].to_numpy()[within_limit],
        top_ngrams["ratio"].to_numpy()[within_limit],
    )


def _build_feature_index(ngrams: np.ndarray) -> np.ndarray:
    """Build a lookup array from n-gram hash to feature index, with -1 for unselected hashes."""
    feature_index = np.full(1 << _HASH_BITS, -1, np.int32)
    feature_index[ngrams] = np.arange(len(ngrams))
    return feature_index


def _extract_features(
    texts: pa.Array, feature_index: np.ndarray | None = None
) -> SparseRows:
    """Compute log(1 + count) per text for the n-grams in ``feature_index``, or for all n-grams by hash if omitted."""
    words = split_words(texts, LETTERS_AND_DIGITS)
    ngrams, ngrams_per_word = hash_char_ngrams(
        words.vocabulary, _NGRAM_ORDERS, _HASH_BITS
    )
    if feature_index is not None:
        ngrams = feature_index[ngrams]
        ngrams, ngrams_per_word = ngrams[ngrams >= 0], list_sums(
            ngrams >= 0, ngrams_per_word
        )
    sizes = ngrams_per_word[words.ids]
    feature_ids = ngrams[ranges(lengths_to_offsets(ngrams_per_word)[words.ids], sizes)]
    cells, counts = count_by_key(
        np.repeat(list_parent_indices(words.lengths) << _HASH_BITS, sizes) | feature_ids
    )
    lengths = np.bincount(cells >> _HASH_BITS, minlength=len(texts))
    return SparseRows(
        lengths,
        (cells % (1 << _HASH_BITS)).astype(np.int32),
        np.log1p(counts, dtype=np.float32),
    )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic examples in the partition that contain each n-gram."""
    counts = np.zeros(2 << _HASH_BITS, np.int64)
    for batch in split_text_batches(batches, _SLICE_BYTES):
        rows = _extract_features(batch["text"])
        np.add.at(
            counts,
            2 * rows.columns
            + np.repeat(batch["toxic"].to_numpy(zero_copy_only=False), rows.lengths),
            1,
        )
    clean, toxic = counts[0::2], counts[1::2]
    seen = np.flatnonzero(clean | toxic).astype(np.int32)
    yield pa.record_batch({"ngram": seen, "clean": clean[seen], "toxic": toxic[seen]})


def _featurize_batches(
    ngrams: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    feature_index = _build_feature_index(ngrams)
    for batch in split_text_batches(batches, _SLICE_BYTES):
        lengths, feature_ids, values = _extract_features(batch["text"], feature_index)
        yield pa.record_batch(
            {
                "toxic": batch["toxic"],
                "columns": to_lists(feature_ids, lengths),
                "values": to_lists(values, lengths),
            }
        )
