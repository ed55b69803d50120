"""Sum fixed-size matrices across partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MATRIX_ROW_SCHEMA = "line long, cells binary"
CODEC = "lz4_raw"

Accumulator = Callable[[np.ndarray, pa.RecordBatch], None]


def sum_over_partitions(
    df: DataFrame, shape: tuple[int, int], accumulate: Accumulator
) -> np.ndarray:
    """Aggregate ``df`` into a float64 matrix, calling ``accumulate(matrix, batch)`` to add each batch in place.

    Each task computes a partial matrix. The partials are shuffled by row index and summed in parallel,
    so the driver receives a single matrix regardless of the number of tasks. Rows are compressed for
    transfer because count matrices are mostly zeros.
    """

    def merge_rows(matrix: np.ndarray, batch: pa.RecordBatch) -> None:
        for row_index, cells in zip(
            batch["line"].to_numpy(), batch["cells"].to_pylist()
        ):
            matrix[row_index] += np.frombuffer(
                pa.decompress(cells, matrix[row_index].nbytes, CODEC), np.float64
            )

    def sum_batches(
        batches: Iterable[pa.RecordBatch], add_batch: Accumulator
    ) -> np.ndarray:
        matrix = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                add_batch(matrix, batch)
        return matrix

    def serialize_rows(matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        cells = [
            pa.compress(matrix[row_index].tobytes(), CODEC, asbytes=True)
            for row_index in nonzero_rows
        ]
        yield pa.record_batch(
            {"line": nonzero_rows, "cells": pa.array(cells, pa.binary())}
        )

    partials = df.mapInArrow(
        lambda batches: serialize_rows(sum_batches(batches, accumulate)),
        MATRIX_ROW_SCHEMA,
    )
    totals = partials.repartition("line").mapInArrow(
        lambda batches: serialize_rows(sum_batches(batches, merge_rows)),
        MATRIX_ROW_SCHEMA,
    )
    return sum_batches(totals.toArrow().to_batches(), merge_rows)
