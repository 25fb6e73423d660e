"""Score texts with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) x P(word | its class)

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Exact counts for all training
words are stored in a table that grows with the corpus and stays on the executors. Each task holds a copy of the most
frequent words; all other counts are looked up with a join.

Classes are learned by exchange clustering. Each frequent word is its own clustering unit. Other words have too little
context to cluster individually and are grouped by suffix, which also assigns a class to out-of-vocabulary words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    list_sums,
    splitmix64_mix,
    lengths_to_offsets,
    count_by_key,
    to_lists,
)
from wakeline.llm.word_classes import (
    COUNTS_SCHEMA,
    UNIT_COUNT,
    partition_bigrams,
    exchange_classes,
    compute_shard_count,
)
from wakeline.llm.words import (
    NON_WHITESPACE,
    TokenizedTexts,
    split_words,
    split_text_batches,
    to_utf8_bytes,
    sanitize_text,
)
from wakeline.workspace import materialize

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""

_SMOOTHING_PSEUDOCOUNT = 0.5
_SUFFIX_BYTES = 4
_SUFFIX_BUCKETS = 4096
_SLICE_BYTES = 4 * 1024 * 1024


class FrequentWords(NamedTuple):
    """The end token and the most frequent words, with counts. The first ``clustered`` are clustered individually."""

    words: pa.Array
    counts: np.ndarray
    clustered: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index in this list (-1 if absent) and its clustering unit."""
        indices = (
            pc.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.int64)
        )
        utf8_bytes, offsets = to_utf8_bytes(words)
        data = np.frombuffer(utf8_bytes + b"\0", np.uint8)
        suffixes = np.zeros(len(words), np.uint64)
        for suffix_length in range(1, _SUFFIX_BYTES + 1):
            suffixes = (
                suffixes << 8
                | data[
                    np.where(
                        np.diff(offsets) >= suffix_length,
                        offsets[1:] - suffix_length,
                        -1,
                    )
                ]
            )
        suffix_units = (
            UNIT_COUNT
            - 1
            - (splitmix64_mix(suffixes) % _SUFFIX_BUCKETS).astype(np.int64)
        )
        return indices, np.where(
            (indices >= 0) & (indices < self.clustered), indices, suffix_units
        )


class ClassBigramModel(NamedTuple):
    """A trained model. ``vocabulary`` has ``word`` and ``n``; ``class_words`` counts each class's distinct words."""

    vocabulary: DataFrame
    frequent: FrequentWords
    classes: np.ndarray
    class_bigrams: np.ndarray
    class_words: np.ndarray

    def class_masses(self) -> np.ndarray:
        """Return each mass in P(word | class) = (count + 0.5) / mass. Word classes reserve 0.5 for unseen words."""
        masses = self.class_bigrams.sum(axis=0) + _SMOOTHING_PSEUDOCOUNT * (
            self.class_words + 1
        )
        masses[0] = self.class_bigrams[:, 0].sum() + _SMOOTHING_PSEUDOCOUNT
        return masses

    def transitions(self) -> np.ndarray:
        """Return P(class | previous class), smoothed with the class proportions as a Dirichlet prior."""
        masses = self.class_masses()
        smoothed = self.class_bigrams + len(masses) * masses / masses.sum()
        return smoothed / smoothed.sum(axis=1, keepdims=True)

    def word_classes(self) -> DataFrame:
        """Return each ``word`` in the training vocabulary with its count ``n`` and its ``word_class``."""
        return _with_classes(self.vocabulary, self.frequent, self.classes)

    def score(
        self,
        documents_df: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each id with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``perplexity``.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is its equivalent under a unigram model
        with the same add-0.5 smoothing. A null or empty text consists of only the end token. Every input row produces
        one output row, even with a null or duplicate id.
        """
        texts_df = documents_df.select(
            F.col(id_column).alias("id"), sanitize_text(text_column)
        )
        schema = (
            f"id {texts_df.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, "
            "frequent_logs double, log_classes double, rare_words array<string>"
        )
        log_steps = np.log10(self.transitions() / self.class_masses())
        partial_scores_df = texts_df.mapInArrow(
            partial(_score_frequent, self.frequent, self.classes, log_steps), schema
        )
        partial_scores_df = materialize(
            partial_scores_df.withColumn("row", F.monotonically_increasing_id())
        )
        rare_scores_df = (
            partial_scores_df.select("row", F.explode("rare_words").alias("word"))
            .join(self.vocabulary.hint("merge"), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(1 + F.col("n") / _SMOOTHING_PSEUDOCOUNT)).alias(
                    "rare_logs"
                ),
            )
        )
        token_count = int(self.class_bigrams.sum())
        log_total = math.log10(
            token_count + _SMOOTHING_PSEUDOCOUNT * (self.class_words.sum() + 1)
        )
        # Both sums are relative to an unseen word's pseudocount, so words unmatched by the join need no extra term.
        log_counts = (
            F.col("frequent_logs")
            + F.zeroifnull("rare_logs")
            + F.col("n_tokens") * math.log10(_SMOOTHING_PSEUDOCOUNT)
        )
        score = log_counts + F.col("log_classes")
        return partial_scores_df.join(rare_scores_df, "row", "left").select(
            F.col("id").alias(id_column),
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
            F.lit(token_count).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )


def train_class_model(
    documents_df: DataFrame,
    text_column: str = "text",
    *,
    class_count: int = 32,
    sweeps: int = 12,
    min_count: int = 20,
    held_words: int = 1 << 18,
) -> ClassBigramModel:
    """Count all words and bigrams and cluster the words. Null texts are treated as empty; duplicates are counted.

    Up to 61,439 of the most frequent words seen at least ``min_count`` times are clustered individually, with ties
    broken alphabetically. ``held_words`` caps the word list sent to each task; above 61,439 it only affects the size of
    a join, not the results. With no documents, the model is uniform over its classes.
    """
    texts_df = documents_df.select(sanitize_text(text_column))
    partial_counts_df = texts_df.mapInArrow(_count_words, "word string, n long")
    vocabulary_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    )
    is_end_token = F.col("word") == END_TOKEN
    token_count, end_token_count = (
        x or 0
        for x in vocabulary_df.agg(
            F.sum("n"), F.sum(F.when(is_end_token, F.col("n")))
        ).first()
    )
    top_words = (
        vocabulary_df.filter(~is_end_token)
        .orderBy(F.desc("n"), "word")
        .limit(held_words)
        .toArrow()
    )
    counts = top_words["n"].to_numpy()
    frequent = FrequentWords(
        pa.concat_arrays(
            [pa.array([END_TOKEN]), *top_words["word"].cast(pa.string()).chunks]
        ),
        np.append(end_token_count, counts),
        min(1 + int((counts >= min_count).sum()), UNIT_COUNT - _SUFFIX_BUCKETS),
    )

    bigrams_df = texts_df.mapInArrow(
        partial(_count_bigrams, frequent, compute_shard_count(token_count)),
        COUNTS_SCHEMA,
    )
    classes, class_bigrams = exchange_classes(
        bigrams_df, token_count, class_count, sweeps
    )
    class_sizes = (
        _with_classes(vocabulary_df, frequent, classes)
        .groupBy("word_class")
        .count()
        .toArrow()
    )
    class_words = np.bincount(
        class_sizes["word_class"].to_numpy(),
        class_sizes["count"].to_numpy(),
        class_count,
    )
    return ClassBigramModel(
        vocabulary_df, frequent, classes, class_bigrams, class_words
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    vocabulary, ids, lengths = split_words(texts, NON_WHITESPACE)
    terminated_ids = np.insert(ids, lengths_to_offsets(lengths)[1:], len(vocabulary))
    return TokenizedTexts(
        pa.concat_arrays([vocabulary, pa.array([END_TOKEN])]),
        terminated_ids,
        lengths + 1,
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        yield pa.record_batch({"word": tokens.vocabulary, "n": np.bincount(tokens.ids)})


def _count_bigrams(
    frequent: FrequentWords, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        units = frequent.look_up(tokens.vocabulary)[1][tokens.ids]
        # Every text ends with the end token, so np.roll places one before each text's first word.
        yield partition_bigrams(
            *count_by_key(np.roll(units, 1) * UNIT_COUNT + units), shards
        )


def _with_classes(
    vocabulary_df: DataFrame, frequent: FrequentWords, classes: np.ndarray
) -> DataFrame:
    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "word_class",
                pa.array(classes[clustered_words.look_up(batch["word"])[1]]),
            )

    clustered_words = frequent._replace(words=frequent.words[: frequent.clustered])
    return vocabulary_df.mapInArrow(
        classify, "word string, n long, word_class smallint"
    )


def _score_frequent(
    frequent: FrequentWords,
    classes: np.ndarray,
    log_steps: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores, omitting the count terms of words not in ``frequent`` and listing them as ``rare_words``."""
    for batch in split_text_batches(batches, _SLICE_BYTES):
        vocabulary, ids, lengths = _tokenize(batch["text"])
        indices, units = frequent.look_up(vocabulary)
        counts = frequent.counts[indices]
        is_rare = (indices < 0)[ids]
        token_classes = classes[units][ids]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_tokens": lengths,
                "n_known": list_sums((counts > 0)[ids] & ~is_rare, lengths),
                "frequent_logs": list_sums(
                    np.log10(1 + counts / _SMOOTHING_PSEUDOCOUNT)[ids] * ~is_rare,
                    lengths,
                ),
                "log_classes": list_sums(
                    log_steps[np.roll(token_classes, 1), token_classes], lengths
                ),
                "rare_words": to_lists(
                    vocabulary.take(ids[is_rare]), list_sums(is_rare, lengths)
                ),
            }
        )
