"""Detect the licence of every file in a set of repositories.

Each line, paragraph, comment block and full text is matched against licence templates by cosine similarity of sparse
TF-IDF vectors. A file without its own notice inherits from the licence file in the nearest enclosing directory.

IDF is computed over the templates, treating each licence as one document, and out-of-vocabulary terms get the highest
weight. A file's matches therefore never depend on the other input files.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    find_run_starts,
    count_by_key,
)
from wakeline.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from wakeline.llm.words import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    split_words,
    split_text_batches,
    sanitize_text,
)
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.workspace import materialize

# SPDX value for a licence that is present but could not be identified.
UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)^(?:\w+-)?(?:licen[cs]e|copying|unlicense)(?:-[\w-]+(?:\.\d+)*)?(?:\.(?:lesser|md|rst|txt))?$"


def scan_licenses(
    files: DataFrame,
    *,
    id_column: str = "doc_id",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return the id, ``repo``, ``path`` and applicable licence for each row with ``repo``, ``path`` and ``text``.

    ``origin`` is ``own``, ``inherited`` or ``none``. Unless it is ``none``, ``license`` and its cosine ``similarity``
    come from the passage at ``evidence_line`` (1-based) in ``evidence_path``. If several passages match, or a directory
    has several licence files, licence grants take precedence over "all rights reserved" notices. Ties are broken by
    highest similarity, then alphabetically by licence. A licence file that matches no template is ``NOASSERTION``,
    which is inherited like any other licence.

    Null text is treated as empty. Files with a null repo or path neither inherit nor propagate a licence. Every input
    row produces one output row, even if its id is null or duplicated.
    """
    texts = files.select(
        F.col(id_column).alias("id"),
        F.col("repo").cast("string"),
        "path",
        sanitize_text("text"),
    )
    schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, repo string, path string, "
        "license string, similarity double, line long"
    )
    path_parts = F.filter(F.split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    is_license_file = F.try_element_at(path_parts, F.lit(-1)).rlike(
        _LICENSE_FILE_PATTERN
    )
    scanned = materialize(
        texts.mapInArrow(
            partial(_match_licenses, templates, min_similarity), schema
        ).withColumns(
            {
                "folder": F.slice(
                    path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))
                ),
                "is_license_file": is_license_file,
                "license": F.coalesce("license", F.when(is_license_file, UNRECOGNIZED)),
            }
        )
    ).withColumn(
        "own",
        F.when(
            F.col("license").isNotNull(),
            F.struct("license", "similarity", "path", "line"),
        ),
    )

    sort_key = F.struct(
        F.col("license") == UNRECOGNIZED,
        F.col("license") == ALL_RIGHTS_RESERVED,
        -F.col("similarity"),
        "own",
    )
    folder_licenses = (
        scanned.filter("is_license_file")
        .groupBy("repo", F.col("folder").alias("ancestor"))
        .agg(F.min(sort_key)["own"].alias("terms"))
    )
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size("folder")),
        lambda depth: F.slice("folder", 1, depth),
    )
    inherited_licenses = (
        scanned.select("repo", "folder")
        .dropna()
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
        .join(prepare_lookup_side(folder_licenses), ["repo", "ancestor"])
        .groupBy("repo", "folder")
        .agg(F.max_by("terms", F.size("ancestor")).alias("inherited"))
    )
    resolved = F.coalesce("own", "inherited")
    origin = (
        F.when(F.col("own").isNotNull(), "own")
        .when(resolved.isNotNull(), "inherited")
        .otherwise("none")
    )
    return scanned.join(
        prepare_lookup_side(inherited_licenses), ["repo", "folder"], "left"
    ).select(
        F.col("id").alias(id_column),
        "repo",
        "path",
        origin.alias("origin"),
        resolved["license"].alias("license"),
        resolved["similarity"].alias("similarity"),
        resolved["path"].alias("evidence_path"),
        resolved["line"].alias("evidence_line"),
    )


class _TemplateVectors:
    """L2-normalized TF-IDF vectors over the template vocabulary, sorted by licence identifier."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        licenses, texts = zip(*sorted(templates))
        self.licenses = np.array(licenses)
        self.terms, term_ids, lengths = split_words(pa.array(texts), LETTERS_AND_DIGITS)
        counts = np.zeros((len(templates), len(self.terms)))
        np.add.at(counts, (list_parent_indices(lengths), term_ids), 1)
        per_license = np.add.reduceat(counts, find_run_starts(self.licenses))
        # The last entry is the IDF for out-of-vocabulary terms.
        self.idf = 1 + np.log(
            (1 + len(per_license))
            / (1 + np.append(np.count_nonzero(per_license, axis=0), 0))
        )
        weights = (
            np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * self.idf[:-1]
        )
        self.vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)

    def matches(
        self, lines: TokenizedTexts, start_mask: np.ndarray, minimum: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each match's first line, template index and cosine similarity. ``start_mask`` marks passage starts."""
        first_lines = np.flatnonzero(start_mask)
        packed_keys, counts = count_by_key(
            np.repeat(np.cumsum(start_mask) - 1, lines.lengths) << 32 | lines.ids
        )
        passages = packed_keys >> 32
        term_ids = (
            pc.index_in(lines.vocabulary, self.terms)
            .fill_null(-1)
            .to_numpy()[packed_keys & 0xFFFFFFFF]
        )
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        weights /= np.sqrt(np.bincount(passages, weights**2))[passages]

        # Prune passages early: the norm of a vector's in-vocabulary part is an upper bound on its cosine similarity.
        is_candidate = (
            np.bincount(passages, weights**2 * (term_ids >= 0)) >= minimum**2 - 1e-9
        )
        mask = is_candidate[passages] & (term_ids >= 0)
        (passages, sizes), term_ids, weights = (
            count_by_key(passages[mask]),
            term_ids[mask],
            weights[mask],
        )
        for template_id, vector in enumerate(self.vectors):
            similarities = list_sums(weights * vector[term_ids], sizes).round(9)
            is_match = similarities >= minimum
            yield first_lines[passages[is_match]], np.full(
                is_match.sum(), template_id
            ), similarities[is_match]


def _match_licenses(
    templates: Sequence[tuple[str, str]],
    minimum: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vectors = _TemplateVectors(templates)
    for batch in split_text_batches(batches):
        raw_lines = pc.split_pattern(batch["text"], "\n")
        line_counts = pc.list_value_length(raw_lines).to_numpy()
        lines = split_words(raw_lines.flatten(), LETTERS_AND_DIGITS)
        file_ids = list_parent_indices(line_counts)
        file_offsets = lengths_to_offsets(line_counts)
        is_file_start = np.arange(len(file_ids)) == file_offsets[file_ids]
        # A line without words, such as a bare comment marker, ends a paragraph. Only a blank line ends a block.
        is_blank = (
            pc.binary_length(pc.utf8_trim_whitespace(raw_lines.flatten())).to_numpy()
            == 0
        )
        start_masks = (
            np.ones(len(file_ids), bool),
            np.roll(lines.lengths == 0, 1),
            np.roll(is_blank, 1),
            False,
        )
        matches = (
            match
            for mask in start_masks
            for match in vectors.matches(lines, is_file_start | mask, minimum)
        )
        line_ids, template_ids, similarities = map(np.concatenate, zip(*matches))

        ranked = np.lexsort(
            (
                line_ids,
                template_ids,
                -similarities,
                vectors.licenses[template_ids] == ALL_RIGHTS_RESERVED,
                file_ids[line_ids],
            )
        )
        best = ranked[find_run_starts(file_ids[line_ids[ranked]])]
        match_indices = pc.index_in(
            pa.array(np.arange(len(batch))), pa.array(file_ids[line_ids[best]])
        )
        match_columns = {
            "license": pa.array(vectors.licenses[template_ids[best]], pa.string()),
            "similarity": pa.array(similarities[best]),
            "line": pa.array(
                line_ids[best] - file_offsets[file_ids[line_ids[best]]] + 1
            ),
        }
        key_columns = {name: batch[name] for name in ("id", "repo", "path")}
        yield pa.record_batch(
            key_columns
            | {
                name: values.take(match_indices)
                for name, values in match_columns.items()
            }
        )
