"""Apply pandas functions to a large number of small groups."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from isotherm.operators.skew import spread

GroupFunction = Callable[[pd.DataFrame], pd.DataFrame]

_GROUPS_PER_BATCH = 1000


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    routine: GroupFunction,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``routine`` to each group's rows, sorted by ``order``.

    ``routine`` may return any number of rows matching ``schema``. Every group must be small, and
    keys must not be null. ``applyInPandas`` would serialize each group to Python and back
    separately, which for a dozen rows costs more than running ``routine`` itself.
    """

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        results = filter(len, map(routine, _iter_groups(batches, list(keys))))
        while result_batch := list(islice(results, _GROUPS_PER_BATCH)):
            yield pd.concat(result_batch)

    return (
        spread(rows, *keys)
        .sortWithinPartitions(*keys, order)
        .mapInPandas(process_partition, schema)
    )


def _iter_groups(
    batches: Iterator[pd.DataFrame], keys: list[str]
) -> Iterator[pd.DataFrame]:
    """Yield groups from sorted batches, buffering the last as it may continue in the next batch."""
    buffered = []
    for batch in batches:
        batch = pd.concat([*buffered, batch])
        group_starts = np.flatnonzero(~batch.duplicated(keys))
        for start, end in zip(group_starts, group_starts[1:]):
            yield batch.iloc[start:end].reset_index(drop=True)
        buffered = [batch.iloc[group_starts[-1] :].reset_index(drop=True)]
    yield from buffered
