"""Helpers for building small test corpora. All text is synthetic."""

import random
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.frames import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row target result shard key bin size count salt rank ticket score label words id name digest "
    "n_bytes kept kept_text component_id n_shingles fingerprint offset sequence_id payload "
    "source_size"
).split()


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows."""
    return create_local_dataframe(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator column names or have an edge-case name or type."""
    extra_cols = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    edge_case_cols = {
        "a.b `c`": F.lit(1),
        "seen_at": F.lit(datetime(2020, 1, 1, tzinfo=UTC)),
    }
    return df.withColumns(extra_cols | edge_case_cols)


def words(
    rng: random.Random, count: int, syllables: str = "ka lo mi su te ra no vi pe du"
) -> list[str]:
    """Generate `count` random words of two to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def prose(rng: random.Random, count: int, **options: str) -> str:
    """Generate a text of `count` random words."""
    return " ".join(words(rng, count, **options))
