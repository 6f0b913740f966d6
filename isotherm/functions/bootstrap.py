"""Bootstrap confidence intervals for the mean.

Resampling uses value frequencies, so the cost depends on the number of distinct values rather than
the number of observations.
"""

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def bootstrap_confidence_interval(
    values: Column, counts: Column, num_resamples: int = 1000, confidence: float = 0.95
) -> Column:
    """Return ``band_low`` and ``band_high`` for the mean, given arrays of values and their counts.

    The random generator is seeded with the counts, so the result is deterministic and all rows with
    the same counts share one resampling matrix.
    """

    @F.pandas_udf("band_low double, band_high double")
    def compute_interval(samples: pd.Series, count_arrays: pd.Series) -> pd.DataFrame:
        indices_by_counts = defaultdict(list)
        for index, row_counts in enumerate(count_arrays):
            indices_by_counts[tuple(row_counts.tolist())].append(index)
        indices_by_counts.pop((), None)
        bounds = np.full((len(samples), 2), np.nan)
        for row_counts, indices in indices_by_counts.items():
            means = _resampled_means(
                np.stack(samples.to_numpy()[indices]), row_counts, num_resamples
            )
            bounds[indices] = np.quantile(
                means, [(1 - confidence) / 2, (1 + confidence) / 2], axis=1
            ).T
        return pd.DataFrame(bounds, columns=["band_low", "band_high"])

    return compute_interval(values, counts)


def _resampled_means(
    samples: np.ndarray, counts: tuple[int, ...], num_resamples: int
) -> np.ndarray:
    """Return one row of bootstrap means for each row of ``samples``."""
    if len(counts) == 1:
        return samples
    sample_size = sum(counts)
    draws = np.random.default_rng(counts).multinomial(
        sample_size, np.divide(counts, sample_size), num_resamples
    )
    # Avoid a BLAS matrix product, whose floating-point rounding would depend on the batch size.
    return np.einsum("pv,rv->pr", samples, draws / sample_size)
