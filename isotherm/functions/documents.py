"""Schemaless JSON parsing, for inspecting structure that a fixed schema would hide."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Catalyst inlines a projected expression into each filter that it pushes below the projection,
    which would parse a document once per filtered field. It can't push through a generator.
    """
    return F.explode_outer(F.array(expr))


def with_parsed_json(df: DataFrame, json_text: Column) -> DataFrame:
    """Add a ``document`` variant column, which is null unless the text is exactly one JSON value.

    ``try_parse_json`` ignores trailing content after the first value. To detect it, the text is
    wrapped in an array followed by its checksum, which is the second element only if there is no
    trailing content.
    """
    checksum = F.xxhash64(json_text)
    wrapped_json = F.concat(
        F.lit("["), json_text, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get("framed", "$[1]", "bigint") == checksum
    return (
        df.withColumn("framed", pushdown_barrier(F.try_parse_json(wrapped_json)))
        .withColumn(
            "document",
            F.when(is_single_value, F.try_variant_get("framed", "$[0]", "variant")),
        )
        .drop("framed")
    )


def json_object_as_map(path: str = "$") -> Column:
    """Extract the object at ``path`` in ``document`` as a map of variants, or null if there is none."""
    return F.try_variant_get("document", path, "map<string, variant>")


def json_type(variant_schema: Column) -> Column:
    """Map the output of ``schema_of_variant`` to the corresponding JSON type name."""
    return (
        F.when(variant_schema == "VOID", "null")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema == "STRING", "string")
        .when(variant_schema.startswith("ARRAY"), "array")
        .when(variant_schema.startswith("OBJECT"), "object")
        .otherwise("number")
    )
