"""Size-bounded stratified sampling of labelled texts for classifier training."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.frames import nested_literal, uniform

# Oversample to compensate for the rows dropped by deduplication.
_OVERSAMPLING = 1.5

# Fixed per-row overhead, which bounds the sample's row count when texts are very short.
_ROW_BYTES = 64


def sample_by_label(examples: DataFrame, max_bytes: int) -> dict[str, pa.Array]:
    """Sample distinct, untruncated texts per ``label``, splitting ``max_bytes`` evenly across labels.

    Sampling is deterministic and depends only on the texts. Rows with a null label or text are
    dropped, as is any text that exceeds its label's byte budget on its own.
    """
    examples = examples.select(
        F.col("label").cast("string"), F.col("text").cast("string")
    ).dropna()
    row_size = F.octet_length("text") + _ROW_BYTES
    bytes_by_label = dict(examples.groupBy("label").agg(F.sum(row_size)).collect())
    label_budget = max_bytes // max(len(bytes_by_label), 1)
    fractions = {
        label: _OVERSAMPLING * label_budget / total
        for label, total in bytes_by_label.items()
    }
    candidates = (
        examples.withColumn("draw", uniform("text"))
        .filter(
            (
                F.col("draw")
                < nested_literal(fractions, "map<string, double>")[F.col("label")]
            )
        )
        .filter(row_size <= label_budget)
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    sample = {}
    for label in sorted(set(candidates["label"].to_pylist())):
        texts = (
            candidates["text"]
            .filter(pc.equal(candidates["label"], label))
            .combine_chunks()
        )
        cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
        sample[label] = texts[
            : np.searchsorted(cumulative_bytes, label_budget, "right")
        ]
    return sample
