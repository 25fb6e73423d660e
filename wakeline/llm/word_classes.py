"""Exchange clustering: assign units (mostly words) to classes to maximize a class bigram model's likelihood.

This is the distributed form of the exchange algorithm (Kneser and Ney, 1993; Uszkoreit and Brants, 2008). The bigram
counts stay on the executors, partitioned by unit. In each sweep the executors find the best moves for a random sample
of their units, and only the moves and the small class bigram matrix are transferred. Unit 0 marks text boundaries and
is the only member of class 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    splitmix64_mix,
    compress_integers,
    find_run_starts,
    decompress_integers,
)
from wakeline.workspace import materialize

# A bigram is encoded as the integer ``first * UNIT_COUNT + second``.
UNIT_COUNT = 1 << 16
COUNTS_SCHEMA = "shard int, bigrams binary, counts binary"

# There are at most UNIT_COUNT squared distinct bigrams, so with this many shards each one fits in a task's memory.
_MAX_SHARDS = 4096
_TOKENS_PER_SHARD = 3_000_000
_MAX_GAIN_CELLS = 1 << 18


def compute_shard_count(token_count: int) -> int:
    return min(_MAX_SHARDS, max(4, math.ceil(token_count / _TOKENS_PER_SHARD)))


def partition_bigrams(
    bigrams: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Hash-partition sorted bigrams into ``COUNTS_SCHEMA`` rows. Hashing avoids skew from frequent words."""
    return _pack_shards(
        bigrams, counts, splitmix64_mix(bigrams.astype(np.uint64)) % shards
    )


def exchange_classes(
    partial_counts: DataFrame, token_count: int, class_count: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each unit's class and the class bigram count matrix from the output of :func:`partition_bigrams`.

    Moves applied in parallel can conflict. A sweep that lowers the likelihood is discarded and later sweeps sample
    fewer units, so the likelihood never decreases.
    """
    shards, neighbour_counts = compute_shard_count(token_count), partial_counts
    for step in (partial(_partition_by_unit, shards), _compact_shards):
        by_shard = neighbour_counts.repartition(shards, "shard").sortWithinPartitions(
            "shard"
        )
        neighbour_counts = by_shard.mapInArrow(step, COUNTS_SCHEMA)
    neighbour_counts = materialize(neighbour_counts)

    def compute_bigram_matrix(classes: np.ndarray) -> np.ndarray:
        cells = neighbour_counts.mapInArrow(
            partial(_count_class_bigrams, classes, class_count), "cell long, n double"
        )
        totals = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        return np.bincount(
            totals["cell"].to_numpy(), totals["n"].to_numpy(), class_count**2
        ).reshape(class_count, -1)

    rng = np.random.default_rng(0)
    classes = np.append(0, 1 + np.arange(UNIT_COUNT - 1) % (class_count - 1)).astype(
        np.int16
    )
    matrix = compute_bigram_matrix(classes)
    sample_fraction = 0.6
    for _ in range(sweeps):
        tried = np.append(False, rng.random(UNIT_COUNT - 1) < sample_fraction)
        moves = neighbour_counts.mapInArrow(
            partial(_find_best_moves, classes, matrix, tried), "unit long, target long"
        ).toArrow()
        candidate_classes = classes.copy()
        candidate_classes[moves["unit"].to_numpy()] = moves["target"].to_numpy()
        candidate_matrix = (
            compute_bigram_matrix(candidate_classes) if len(moves) else matrix
        )
        if log_likelihood(candidate_matrix) >= log_likelihood(matrix):
            classes, matrix = candidate_classes, candidate_matrix
        else:
            sample_fraction /= 2
    return classes, matrix


def log_likelihood(matrix: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log likelihood."""
    return _x_log_x(matrix).sum() - 2 * _x_log_x(matrix.sum(axis=1)).sum()


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _pack_shards(
    keys: np.ndarray, counts: np.ndarray, shard_ids: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max())), kind="stable"
    )
    indices_by_shard = np.split(order, find_run_starts(shard_ids[order])[1:])
    return pa.record_batch(
        {
            "shard": np.array(
                [shard_ids[indices[0]] for indices in indices_by_shard], np.int32
            ),
            "bigrams": [
                compress_integers(keys[indices]) for indices in indices_by_shard
            ],
            "counts": [
                compress_integers(np.cumsum(counts[indices]))
                for indices in indices_by_shard
            ],
        }
    )


def _unpack_counts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for keys, counts in zip(batch["bigrams"], batch["counts"]):
        yield decompress_integers(keys.as_py()), np.diff(
            decompress_integers(counts.as_py()), prepend=0
        )


def _sum_by_key(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _aggregate_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Incrementally aggregate rows sorted by shard, so that a task buffers little more than the distinct keys."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), _unpack_counts(batch))
    )
    for shard, shard_rows in groupby(rows, lambda row: row[0]):
        buffer, pending_count = [], 0
        for _, (keys, counts) in shard_rows:
            buffer.append((keys, counts))
            pending_count += len(keys)
            if pending_count > _TOKENS_PER_SHARD:
                buffer, pending_count = [_sum_by_key(buffer)], 0
        yield shard, *_sum_by_key(buffer)


def _partition_by_unit(
    shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the bigram counts and emit each for both its units, keyed by ``(2 * unit + side) * UNIT_COUNT + neighbour``."""
    for _, bigrams, counts in _aggregate_shards(batches):
        first, second = np.divmod(bigrams, UNIT_COUNT)
        yield _pack_shards(2 * first * UNIT_COUNT + second, counts, first % shards)
        order = np.argsort(second.astype(np.uint16), kind="stable")
        yield _pack_shards(
            (2 * second[order] + 1) * UNIT_COUNT + first[order],
            counts[order],
            second[order] % shards,
        )


def _compact_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, keys, counts in _aggregate_shards(batches):
        yield _pack_shards(keys, counts, np.full(len(keys), shard))


def _count_class_contexts(
    classes: np.ndarray, class_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each shard's units with their successor class, predecessor class and self-bigram counts."""
    for batch in batches:
        for keys, counts in _unpack_counts(batch):
            unit_side, neighbour = np.divmod(keys, UNIT_COUNT)
            starts = find_run_starts(unit_side >> 1)
            row = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(keys)))
            cells = (2 * row + (unit_side & 1)) * class_count + classes[neighbour]
            contexts = np.bincount(
                cells, counts, 2 * len(starts) * class_count
            ).reshape(-1, 2, class_count)
            is_self = unit_side == 2 * neighbour
            yield unit_side[starts] >> 1, contexts[:, 0], contexts[:, 1], np.bincount(
                row[is_self], counts[is_self], len(starts)
            )


def _count_class_bigrams(
    classes: np.ndarray, class_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matrix = np.zeros((class_count, class_count))
    for units, successors, _, _ in _count_class_contexts(classes, class_count, batches):
        np.add.at(matrix, classes[units], successors)
    cells = np.flatnonzero(matrix)
    yield pa.record_batch({"cell": cells, "n": matrix.flat[cells]})


def _find_best_moves(
    classes: np.ndarray,
    matrix: np.ndarray,
    tried: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for units, successors, predecessors, self_bigrams in _count_class_contexts(
        classes, len(matrix), batches
    ):
        candidates = np.flatnonzero(tried[units])
        for chunk in np.array_split(
            candidates, 1 + len(candidates) * matrix.size // _MAX_GAIN_CELLS
        ):
            current_classes = classes[units[chunk]]
            gains = compute_move_gains(
                matrix,
                current_classes,
                successors[chunk],
                predecessors[chunk],
                self_bigrams[chunk],
            )
            has_gain = gains[:, 1:].max(axis=1) > 1e-6
            yield pa.record_batch(
                {
                    "unit": units[chunk][has_gain],
                    "target": 1 + gains[has_gain, 1:].argmax(axis=1),
                }
            )


def compute_move_gains(
    matrix: np.ndarray,
    current_classes: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_bigrams: np.ndarray,
) -> np.ndarray:
    """Compute the :func:`log_likelihood` gain from moving each unit to each class, holding all other units fixed."""
    unit_indices = np.arange(len(current_classes))
    diagonal = np.arange(len(matrix))
    unit_totals = successors.sum(axis=1, keepdims=True)
    self_bigrams_by_class = self_bigrams[:, None] * (
        diagonal == current_classes[:, None]
    )
    successors = successors - self_bigrams_by_class
    predecessors = predecessors - self_bigrams_by_class

    leave_one_out = np.repeat(matrix[None], len(current_classes), axis=0)
    leave_one_out[unit_indices, current_classes, :] -= (
        successors + self_bigrams_by_class
    )
    leave_one_out[unit_indices, :, current_classes] -= predecessors
    class_totals = matrix.sum(axis=1) - unit_totals * (
        diagonal == current_classes[:, None]
    )

    baseline = _x_log_x(leave_one_out)
    row_gains = _x_log_x(leave_one_out + successors[:, None, :]) - baseline
    col_gains = _x_log_x(leave_one_out + predecessors[:, :, None]) - baseline
    diag_counts = leave_one_out[:, diagonal, diagonal]
    row_gains[:, diagonal, diagonal] = _x_log_x(
        diag_counts + successors + predecessors + self_bigrams[:, None]
    ) - _x_log_x(diag_counts)
    col_gains[:, diagonal, diagonal] = 0
    gains = (
        row_gains.sum(axis=2)
        + col_gains.sum(axis=1)
        - 2 * (_x_log_x(class_totals + unit_totals) - _x_log_x(class_totals))
    )
    return gains - gains[unit_indices, current_classes][:, None]
