"""Identify languages by combining text content with source metadata.

    P(language | all) is proportional to P(text | language) x P(declared tag | language) x P(language | host)

The first factor comes from a naive Bayes model of character n-grams. The other two are estimated from the input rows
by summing their text-only posteriors per group. Priors are smoothed hierarchically (host, domain, top-level domain,
whole corpus), so a host with few pages backs off to the estimates for related hosts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import list_sums, list_parent_indices, count_by_key, to_lists
from wakeline.llm.web import extract_visible_text
from wakeline.llm.words import (
    LETTERS,
    hash_char_ngrams,
    split_words,
    split_text_batches,
    sanitize_text,
)
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.workspace import materialize

UNDETERMINED = "und"

# Country-code TLDs used as language hints. Other TLDs have no hint, so their priors are learned from the data alone.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_ORDERS = range(2, 5)
_HASH_BITS = 16
_BUCKETS = 1 << _HASH_BITS

# Expected fraction of words that fit no language model, such as names, code or quotations.
_FOREIGN_WORD_RATE = 0.02


class LanguageModel(NamedTuple):
    """Log-likelihood ratios for each language and hashed n-gram, relative to a random-character baseline."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each full text's log-likelihood for each of ``languages``, relative to random characters."""
        words = split_words(texts, LETTERS)
        ngrams, ngrams_per_word = hash_char_ngrams(
            words.vocabulary, _ORDERS, _HASH_BITS
        )
        text_scores = np.zeros((len(texts), len(self.languages)))
        for index, log_ratios in enumerate(self.log_ratios):
            # Each n-gram order covers the whole word, so average over orders to count each character once.
            word_scores = list_sums(log_ratios[ngrams], ngrams_per_word) / len(_ORDERS)
            word_scores = np.logaddexp(
                word_scores + np.log1p(-_FOREIGN_WORD_RATE), np.log(_FOREIGN_WORD_RATE)
            )
            text_scores[:, index] = list_sums(word_scores[words.ids], words.lengths)
        return text_scores


def primary_tag(tag: Column) -> Column:
    """Extract the primary language subtag (``de`` from ``de``, ``DE`` or ``de-AT``), or null for an invalid tag."""
    return F.nullif(
        F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1), F.lit("")
    )


def train_language_model(
    examples: DataFrame, text_column: str = "text", label_column: str = "lang"
) -> LanguageModel:
    """Train a model from n-gram counts, skipping rows whose label is null, ``und`` or not a language tag.

    The model has 65,536 parameters per language, regardless of the number of examples.
    """
    labelled = examples.select(
        primary_tag(F.col(label_column)).alias("language"), sanitize_text(text_column)
    )
    labelled = labelled.filter(F.col("language") != UNDETERMINED)
    languages = tuple(
        sorted(labelled.select("language").distinct().toArrow()["language"].to_pylist())
    )
    sparse_counts = (
        labelled.mapInArrow(partial(_count_ngrams, languages), "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _BUCKETS))
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    # Witten-Bell smoothing: the mass reserved for unseen n-grams is set by the number of distinct observed n-grams.
    distinct_counts = np.count_nonzero(counts, axis=1, keepdims=True) + 1
    ratios = (counts * _BUCKETS + distinct_counts) / (
        counts.sum(axis=1, keepdims=True) + distinct_counts
    )
    return LanguageModel(languages, np.log(ratios).astype(np.float32))


def _count_ngrams(
    languages: tuple[str, ...], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(languages) * _BUCKETS)
    for batch in split_text_batches(batches):
        words = split_words(batch["text"], LETTERS)
        language_ids = (
            pc.index_in(batch["language"], pa.array(languages))
            .to_numpy()
            .astype(np.int64)
        )
        packed_keys, word_counts = count_by_key(
            language_ids[list_parent_indices(words.lengths)] << 32 | words.ids
        )
        ngrams, ngrams_per_word = hash_char_ngrams(
            words.vocabulary.take(packed_keys % (1 << 32)), _ORDERS, _HASH_BITS
        )
        flat_indices = (
            np.repeat((packed_keys >> 32) * _BUCKETS, ngrams_per_word) + ngrams
        )
        counts += np.bincount(
            flat_indices, np.repeat(word_counts, ngrams_per_word), len(counts)
        )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_indices, "n": counts[nonzero_indices]})


def _score_texts(
    model: LanguageModel, is_markup: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        language_scores = model.log_likelihoods(
            extract_visible_text(batch["text"]) if is_markup else batch["text"]
        )
        scores = np.column_stack([np.zeros(len(batch)), language_scores])
        score_lists = to_lists(scores.ravel(), np.full(len(batch), scores.shape[1]))
        yield batch.drop_columns("text").append_column("of_text", score_lists)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    is_markup: bool = False,
    declared: Column | None = None,
    host: Column | None = None,
    prior_strength: float = 10.0,
    hint_trust: float = 0.8,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Return each row's id, ``language``, ``confidence`` (the posterior), ``text_language`` and ``accepted``.

    ``text_language`` is the text-only prediction. The random-character baseline is scored as the ``und`` class, which
    captures gibberish and unknown scripts. A row is accepted if its text contains letters and a known language reaches
    ``min_confidence``. Each level of the prior weights its parent as ``prior_strength`` pseudo-counts. ``hint_trust``
    is the initial assumed accuracy of a declared tag or country-code TLD. Group estimates are leave-one-out. If
    ``is_markup`` is set, texts are treated as HTML and only the visible text is scored.

    A null or empty text has ``text_language`` ``und``; its language is predicted from the metadata, but the row is not
    accepted. Null hosts and tags are ignored. Ties resolve to ``und``, then to the first language alphabetically.
    Every input row produces one output row, even if its id is null or duplicated.
    """
    labels = [UNDETERMINED, *model.languages]
    null_string = F.lit(None).cast("string")
    host = F.nullif(F.lower(null_string if host is None else host), F.lit(""))
    texts = documents.select(
        F.col(id_column).alias("id"),
        primary_tag(null_string if declared is None else declared).alias("declared"),
        host.alias("host"),
        sanitize_text(text_column),
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, declared string, host string, of_text array<double>"
    text_probs = F.when(_has_letters(), _softmax(F.col("of_text"))).otherwise(
        F.lit([0.0] * len(labels))
    )
    scored = texts.mapInArrow(partial(_score_texts, model, is_markup), schema)
    scored = materialize(
        scored.withColumns(
            {
                "own": text_probs,
                "suffix": _extract_tld(),
                "domain": _extract_registered_domain(),
            }
        )
    )

    totals = np.array(scored.agg(_sum_shares(labels)).first()[0])
    base_prior = (totals + 1) / (totals + 1).sum()
    tld_hints = F.create_map(
        *(
            F.lit(x)
            for tag, tlds in COUNTRY_SUFFIXES.items()
            for tld in tlds
            for x in (tld, tag)
        )
    )

    def build_prior(tag: Column) -> Column:
        """Return the corpus-wide prior, shifted towards ``tag`` if it is a known language."""
        weight = F.when(tag.isin(*model.languages), hint_trust).otherwise(0.0)
        probs = [
            (1 - weight) * float(x) + weight * tag.eqNullSafe(label).cast("int")
            for label, x in zip(labels, base_prior)
        ]
        return F.array(*probs)

    enriched = scored.withColumns(
        {
            "by_host": build_prior(tld_hints[F.col("suffix")]),
            "by_tag": build_prior(F.col("declared")),
        }
    )
    for key, column in (
        ("suffix", "by_host"),
        ("domain", "by_host"),
        ("host", "by_host"),
        ("declared", "by_tag"),
    ):
        group_totals = (
            scored.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(_sum_shares(labels).alias("group"))
        )
        enriched = enriched.join(prepare_lookup_side(group_totals), key, "left")
        enriched = enriched.withColumn(
            column, _smooth_shares(F.col(column), prior_strength)
        ).drop("group")

    # By Bayes' rule, P(tag | language) is proportional to P(language | tag) / P(language).
    tag_likelihood = F.zip_with(
        "by_tag", F.lit(base_prior.tolist()), lambda tag_prob, prior: tag_prob / prior
    )
    metadata_scores = F.zip_with(
        "by_host",
        tag_likelihood,
        lambda prior, likelihood: F.log(prior * likelihood + 1e-300),
    )
    posterior = F.col("posterior")
    is_accepted = (
        _has_letters()
        & (F.col("language") != UNDETERMINED)
        & (F.col("confidence") >= min_confidence)
    )
    return (
        enriched.withColumn(
            "posterior",
            _softmax(F.zip_with("of_text", metadata_scores, lambda x, y: x + y)),
        )
        .withColumns(
            {
                "language": _argmax_label(posterior, labels),
                "confidence": F.array_max(posterior),
            }
        )
        .select(
            F.col("id").alias(id_column),
            "language",
            "confidence",
            _argmax_label(F.col("of_text"), labels).alias("text_language"),
            is_accepted.alias("accepted"),
        )
    )


def _has_letters() -> Column:
    return F.exists("of_text", lambda log_likelihood: log_likelihood != 0)


def _extract_tld() -> Column:
    return F.nullif(F.regexp_extract("host", r"\.([a-z][^.]*)$", 1), F.lit(""))


def _extract_registered_domain() -> Column:
    """Extract the host's registered domain, handling second-level suffixes such as ``co.uk``."""
    pattern = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*)$"
    return F.nullif(F.regexp_extract("host", pattern, 0), F.lit(""))


def _sum_shares(labels: list[str]) -> Column:
    return F.array(
        *(
            F.coalesce(F.sum(F.col("own")[index]), F.lit(0.0))
            for index in range(len(labels))
        )
    )


def _smooth_shares(parent_prior: Column, strength: float) -> Column:
    """Return the group's leave-one-out language distribution, with ``parent_prior`` as a Dirichlet prior."""
    counts = F.zip_with(
        F.coalesce("group", "own"),
        "own",
        lambda total, prob: F.greatest(total - prob, F.lit(0.0)),
    )
    return _normalize(
        F.zip_with(counts, parent_prior, lambda count, prior: count + strength * prior)
    )


def _normalize(weights: Column) -> Column:
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda a, b: a + b,
        lambda total: F.transform(weights, lambda x: x / total),
    )


def _softmax(logits: Column) -> Column:
    neg_inf = F.lit(float("-inf"))
    exp_logits = F.aggregate(
        logits,
        neg_inf,
        lambda a, b: F.greatest(a, b),
        lambda max_logit: F.transform(logits, lambda x: F.exp(x - max_logit)),
    )
    return _normalize(exp_logits)


def _argmax_label(scores: Column, labels: list[str]) -> Column:
    return F.element_at(
        F.lit(labels), F.array_position(scores, F.array_max(scores)).cast("int")
    )
