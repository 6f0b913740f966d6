"""Distributed summation of NumPy arrays over all rows of a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, with nulls as NaN."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def sum_over_blocks(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow record batch and sum the resulting arrays.

    Each task computes a partial sum and a shuffle merges them, so the driver collects one array.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        nonzero_idx = np.flatnonzero(partial_sum)
        yield pa.record_batch({"cell": nonzero_idx, "value": partial_sum[nonzero_idx]})

    sums = (
        df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
