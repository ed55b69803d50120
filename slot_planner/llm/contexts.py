"""Distributed bigram counts and parallel exchange clustering (Uszkoreit and Brants, 2008).

Units are assigned to blocks round-robin. Each block is stored as one row containing the packed successor
and predecessor counts of its units. The counts are therefore shuffled only once, and each sweep is a scan
that needs only the class assignments and the class bigram counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slot_planner.llm.exchange import (
    BOUNDARY,
    MIN_GAIN,
    class_bigrams,
    run_exchange_sweeps,
    log_likelihood,
    move_gains,
)
from slot_planner.llm.sums import sum_over_partitions
from slot_planner.tuning import shuffle_partitions

PACKED_SCHEMA = "block long, entries long, counts binary"
BLOCK_UNITS = 2048
BLOCK_TOKENS = 500_000


@dataclass(frozen=True)
class BlockLayout:
    """Maps unit u to block ``u % count``, with one matrix row for its successors and one for its predecessors."""

    n_units: int
    count: int

    @classmethod
    def of(cls, n_units: int, n_tokens: int) -> BlockLayout:
        return cls(
            n_units,
            min(n_units, 1 + max(n_units // BLOCK_UNITS, n_tokens // BLOCK_TOKENS)),
        )

    def units(self, block: int) -> np.ndarray:
        return np.arange(block, self.n_units, self.count)

    def pieces(
        self,
        left_units: np.ndarray,
        right_units: np.ndarray,
        times: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        """Return packed partial counts per block for one or more bigrams, optionally weighted by ``times``."""
        block_stride = 2 * (self.n_units // self.count + 1) * self.n_units

        def encode_keys(
            units: np.ndarray, direction: int, neighbours: np.ndarray
        ) -> np.ndarray:
            offsets, blocks = np.divmod(units.astype(np.int64), self.count)
            return (
                blocks * block_stride
                + (2 * offsets + direction) * self.n_units
                + neighbours
            )

        keys = np.concatenate(
            [
                encode_keys(left_units, 0, right_units),
                encode_keys(right_units, 1, left_units),
            ]
        )
        if times is None:
            keys, counts = np.unique(keys, return_counts=True)
        else:
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, np.tile(times, 2)).astype(np.int64)
        blocks, keys = np.divmod(keys, block_stride)
        bounds = pairwise([0, *(np.flatnonzero(np.diff(blocks)) + 1), len(keys)])
        return pa.RecordBatch.from_pylist(
            [_pack_counts(blocks[a], keys[a:b], counts[a:b]) for a, b in bounds]
        )

    def profiles(
        self, row: dict, classes: np.ndarray, n_classes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-class successor and predecessor counts, and self-loop counts, for each unit in the block."""
        units, (keys, counts) = self.units(row["block"]), _unpack_counts(row)
        row_indices, neighbours = np.divmod(keys, self.n_units)
        by_class = np.bincount(
            row_indices * n_classes + classes[neighbours],
            counts,
            2 * len(units) * n_classes,
        )
        by_class = by_class.reshape(len(units), 2, n_classes)
        is_loop = neighbours == units[row_indices >> 1]
        return (
            by_class[:, 0],
            by_class[:, 1],
            np.bincount(row_indices[is_loop] >> 1, counts[is_loop], len(units)) / 2,
        )


def merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Aggregate packed partial counts into one row per block."""

    def sum_by_key(chunks: list[np.ndarray]) -> np.ndarray:
        keys, counts = np.hstack(chunks)
        keys, inverse = np.unique(keys, return_inverse=True)
        return np.stack([keys, np.bincount(inverse, counts).astype(np.int64)])

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for block, block_rows in groupby(rows, lambda row: row["block"]):
            chunks, n_buffered = [], 0
            for row in block_rows:
                chunks.append(_unpack_counts(row))
                n_buffered += row["entries"]
                if n_buffered > max(BLOCK_TOKENS, chunks[0].shape[1]):
                    chunks, n_buffered = [sum_by_key(chunks)], 0
            yield pa.RecordBatch.from_pylist([_pack_counts(block, *sum_by_key(chunks))])

    partitioned = partial_counts.repartition(
        shuffle_partitions(partial_counts.sparkSession), "block"
    )
    return partitioned.sortWithinPartitions("block").mapInArrow(
        merge_partition, PACKED_SCHEMA
    )


def count_class_pairs(
    contexts: DataFrame, layout: BlockLayout, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the matrix of class bigram counts."""

    def accumulate_pairs(matrix: np.ndarray, batch: pa.RecordBatch) -> None:
        for row in batch.to_pylist():
            keys, counts = _unpack_counts(row)
            row_indices, neighbours = np.divmod(keys, layout.n_units)
            forward = row_indices & 1 == 0
            left_classes = classes[layout.units(row["block"])].astype(np.int64)[
                row_indices[forward] >> 1
            ]
            np.add.at(
                matrix.reshape(-1),
                left_classes * n_classes + classes[neighbours[forward]],
                1.0 * counts[forward],
            )

    return sum_over_partitions(contexts, (n_classes, n_classes), accumulate_pairs)


def refine_classes(
    contexts: DataFrame,
    layout: BlockLayout,
    classes: np.ndarray,
    n_frequent: int,
    n_classes: int,
    max_sweeps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Reassign units until convergence or ``max_sweeps``, and return the classes and class bigram counts.

    The first ``n_frequent`` units are so frequent that simultaneous moves would interfere with each other.
    Each sweep therefore moves the infrequent units in parallel, then the frequent ones sequentially, using
    a matrix with the infrequent units aggregated by class. If the likelihood does not improve, the sweep
    is retried with half of the parallel moves.
    """
    pair_counts = count_class_pairs(contexts, layout, classes, n_classes)
    frequent = np.arange(n_frequent)
    n_groups = n_frequent + n_classes
    for _ in range(max_sweeps):
        moves = _find_best_moves(contexts, layout, classes, pair_counts, n_frequent)
        while True:
            candidate = classes.copy()
            candidate[moves["unit"].to_numpy()] = moves["target"].to_numpy()
            groups = np.append(
                frequent, n_frequent + candidate[n_frequent:].astype(int)
            ).astype(np.min_scalar_type(n_groups))
            bigrams = count_class_pairs(contexts, layout, groups, n_groups)
            initial = np.append(candidate[:n_frequent], np.arange(n_classes))
            updated = run_exchange_sweeps(
                bigrams,
                initial,
                frequent[frequent != BOUNDARY],
                n_classes,
                max_sweeps=1,
            )
            candidate[:n_frequent], candidate_counts = updated[
                :n_frequent
            ], class_bigrams(bigrams, updated, n_classes)
            if log_likelihood(candidate_counts) > log_likelihood(pair_counts):
                break
            if not len(moves):
                return classes, pair_counts
            moves = moves[: len(moves) // 2]
        classes, pair_counts = candidate, candidate_counts
    return classes, pair_counts


def _find_best_moves(
    contexts: DataFrame,
    layout: BlockLayout,
    classes: np.ndarray,
    pair_counts: np.ndarray,
    n_frequent: int,
) -> pa.Table:
    """Return the best ``target`` for each infrequent ``unit`` with an improving move, by descending ``gain``."""

    def propose_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            units = layout.units(row["block"])
            successors, predecessors, self_loops = layout.profiles(
                row, classes, len(pair_counts)
            )
            gains = move_gains(
                pair_counts, classes[units], successors, predecessors, self_loops
            )
            moves = pa.record_batch(
                {
                    "unit": units,
                    "target": gains.argmax(axis=1),
                    "gain": gains.max(axis=1),
                }
            )
            yield moves.filter(
                (units >= n_frequent)
                & (gains.max(axis=1) > MIN_GAIN * successors.sum(axis=1))
            )

    moves = contexts.mapInArrow(
        propose_moves, "unit long, target long, gain double"
    ).toArrow()
    return moves.sort_by([("gain", "descending"), ("unit", "ascending")])


def _pack_counts(block: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    """Pack delta-encoded sorted keys and counts. Both are mostly small, so byte shuffling improves compression."""
    planes = (
        np.concatenate([np.diff(keys, prepend=0), counts])
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    )
    return {
        "block": int(block),
        "entries": len(keys),
        "counts": pa.compress(planes.tobytes(), "zstd", asbytes=True),
    }


def _unpack_counts(row: dict) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(row["counts"], 16 * row["entries"], "zstd"), np.uint8
    ).reshape(8, -1)
    entries = np.stack(list(planes), axis=1).view(np.int64).reshape(2, -1)
    entries[0] = np.cumsum(entries[0])
    return entries
