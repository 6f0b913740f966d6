"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from isotherm.llm.arrays import text_batch_slices
from isotherm.sources.tables import create_empty_df, create_local_df

# Bytes of text processed per chunk in Python, sized so that the working arrays fit in CPU cache.
TEXT_BATCH_BYTES = 1 << 18

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 3 << 20


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size.

    Spark's default suits short rows. With full documents, the JVM and Python copies of a batch add
    up to hundreds of megabytes of off-heap memory per task. The batch size does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, keep: Iterable[Column | str] = "*"
) -> DataFrame:
    """Select ``keep`` and expand the struct into columns, overwriting any with the same name."""
    temp_name = temp_column_name()
    df = df.select(*keep, struct.alias(temp_name))
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small, possibly empty DataFrame from local rows, with a size known to Spark."""
    columns = [list(column) for column in zip(*rows)]
    return (
        create_local_df(spark, schema, *columns)
        if columns
        else create_empty_df(spark, schema)
    )


def apply_text_udf(func: Callable[[pa.Array], list], schema: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, returning a struct column.

    ``func`` receives a small batch of complete texts and returns one array for each field of
    ``schema``.
    """
    set_default_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_chunk(texts: pa.Array) -> pa.StructArray:
        columns = [
            pa.array(values, field.type) for values, field in zip(func(texts), fields)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = text_batch_slices(texts, TEXT_BATCH_BYTES)
            yield pa.concat_arrays([process_chunk(texts[chunk]) for chunk in chunks])

    # Mark the UDF as nondeterministic so the optimizer doesn't evaluate it again for a filter.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        F.col("text").cast("string")
    )


def nested_literal(value: object, schema: str) -> Column:
    """Convert nested lists and dictionaries to a single literal column of the given type."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once, even in a higher-order function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def explode_range(count: Column | int) -> Column:
    """Generate one row per integer from 0 to ``count - 1``. ``count`` must be at least 1."""
    return F.explode(F.sequence(F.lit(0), F.lit(count) - 1))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
