"""Mix data sources to target weights using weighted sampling without replacement.

Each source first contributes as many full epochs as fit in its target. The remainder is sampled in
order of exponential keys scaled by document quality (Efraimidis and Spirakis, "Weighted random
sampling with a reservoir", 2006). Only each source's cutoff key has to be computed, so the
documents themselves are never sorted or shuffled.
"""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.frames import (
    create_local_dataframe,
    uniform,
    temp_column_name,
    with_struct_fields,
)
from isotherm.workspace import interim_tables, stored

_MIN_QUALITY, _MAX_QUALITY = 1e-9, 1e9
_PLAN_SCHEMA = "name string, source_size bigint, target double, epochs int, budget double, bins int"


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def prose_quality(text: Column) -> Column:
    """Score text from 0 to 1, penalizing duplicate lines, digits and symbols; null if empty."""
    lines = F.split(text, "\n")
    symbol_ratio = F.try_divide(
        F.regexp_count(text, F.lit(r"[!-@\[-`{-~]")), F.octet_length(text)
    )
    return (1 - symbol_ratio) * F.size(F.array_distinct(lines)) / F.size(lines)


def cyclic_weights(
    sources: Iterable[str | None], pattern: Sequence[float]
) -> dict[str | None, float]:
    """Assign weights from ``pattern`` round-robin to sources in code point order, nulls last."""
    return dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle(pattern))
    )


def capped_targets(
    sizes: Mapping[str | None, int],
    weights: Mapping[str | None, float],
    budget: Fraction,
    max_epochs: int,
) -> dict[str | None, Fraction]:
    """Allocate ``budget`` by weight, capping sources at ``max_epochs`` and redistributing excess."""
    targets = dict.fromkeys(sizes, Fraction(0))
    shares = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name, 0) > 0
    }
    weight_sum = sum(shares.values())
    for name in sorted(shares, key=lambda name: sizes[name] / shares[name]):
        targets[name] = min(
            budget * shares[name] / weight_sum, Fraction(max_epochs * sizes[name])
        )
        budget -= targets[name]
        weight_sum -= shares[name]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    size: Column,
    quality: Column,
    size_ratio: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count in a mixture of ``size_ratio`` times the corpus size.

    Adds ``size``, the ``source_size`` and ``target`` of the document's ``source``, and ``copies``.
    Documents are never split, so a source deviates from its target by at most half a document. The
    result is deterministic for the same rows and seed, regardless of row order or partitioning.

    All rows are returned. A null source is treated as a regular source, and sources without a
    positive weight are not sampled. A null size counts as 0. Documents without a positive quality
    are sampled last. Rows with the same ID (null-safe), size and quality are sampled together as a
    single document.
    """
    spark = docs.sparkSession
    size = F.coalesce(size.cast("long"), F.lit(0))
    quality = F.nanvl(quality.cast("double"), F.lit(0.0))
    quality = F.least(F.greatest(quality, F.lit(_MIN_QUALITY)), F.lit(_MAX_QUALITY))
    draw_name = temp_column_name()
    plan_name = temp_column_name()
    draw, plan = F.col(draw_name), F.col(plan_name)
    metadata = F.struct(
        F.col("source").cast("string").alias("source"), size.alias("size")
    )
    key = -F.log(uniform(F.lit(seed), "doc_id", draw["size"])) / quality
    docs = docs.withColumn(draw_name, metadata).withColumn(
        draw_name, draw.withField("key", key)
    )

    with interim_tables(spark) as materialize:
        draws = materialize(docs.select(f"{draw_name}.*"))
        plans = materialize(_plan_sources(draws, weights, size_ratio, max_epochs))
        cutoffs = _cutoff_keys(draws, plans)
        plans = plans.join(cutoffs, F.col("name").eqNullSafe(F.col("source")), "left")
        plans = stored(plans.select(F.struct("*").alias(plan_name)))

    is_sampled = F.coalesce(draw["key"] <= plan["last_key"], F.lit(False))
    output_fields = F.struct(
        draw["size"].alias("size"),
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        (plan["epochs"] + is_sampled.cast("int")).alias("copies"),
    )
    docs = docs.join(plans, draw["source"].eqNullSafe(plan["name"]), "left")
    return with_struct_fields(docs, output_fields).drop(draw_name, plan_name)


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row returned by :func:`mix_sources` ``copies`` times."""
    tmp_col = temp_column_name()
    return mixed_docs.withColumn(
        tmp_col, F.explode(F.array_repeat(F.lit(0), "copies"))
    ).drop(tmp_col)


def _plan_sources(
    draws: DataFrame,
    weights: Mapping[str | None, float],
    size_ratio: float,
    max_epochs: int,
) -> DataFrame:
    """Return one row per source, with its target split into full epochs and a remaining budget."""
    bins_per_unit = F.ceil(F.sqrt(F.count("*")) / 5)
    source_stats = draws.groupBy("source").agg(F.sum("size"), bins_per_unit).collect()
    sizes = {name: size for name, size, _ in source_stats}
    targets = capped_targets(
        sizes, weights, Fraction(size_ratio) * sum(sizes.values()), max_epochs
    )
    rows = []
    for name, size, bins in source_stats:
        epochs, budget = divmod(targets[name], max(size, 1))
        rows.append((name, size, float(targets[name]), epochs, float(budget), bins))
    return create_local_dataframe(draws.sparkSession, _PLAN_SCHEMA, rows)


def _cutoff_keys(draws: DataFrame, plans: DataFrame) -> DataFrame:
    """Find each source's largest sampling key for which at least half the document fits the budget.

    The cumulative sum runs in two passes: over bins of log(key), then over the keys in the bin
    where the budget is exhausted. The density of log(key) is below 0.37 for any quality
    distribution, so each pass covers about sqrt(n) rows for a source with n documents.
    """
    binned = (
        draws.join(plans, F.col("source").eqNullSafe(F.col("name")))
        .filter(F.col("budget") > 0)
        .withColumn("bin", F.floor(F.log("key") * F.col("bins")))
    )
    bin_window = Window.partitionBy("source").orderBy("bin")
    bins = (
        binned.groupBy("source", "budget", "bin")
        .agg(F.sum("size").alias("size"), F.max("key").alias("key"))
        .withColumn(
            "left", F.col("budget") - F.sum("size").over(bin_window) + F.col("size")
        )
        .withColumn("key_before", F.lag("key").over(bin_window))
    )
    cutoff_bins = bins.filter(
        (F.col("left") > 0) & (F.col("left") <= F.col("size"))
    ).select(F.struct("source", "bin").alias("place"), "left", "key_before")
    midpoint = (
        F.sum("size").over(Window.partitionBy("source").orderBy("key"))
        - F.col("size") / 2
    )
    return (
        binned.withColumn("place", F.struct("source", "bin"))
        .join(stored(cutoff_bins), "place")
        .groupBy("source", "left", "key_before", "key")
        .agg(F.sum("size").alias("size"))
        .withColumn("taken", F.when(midpoint <= F.col("left"), F.col("key")))
        .groupBy("source")
        .agg(F.max(F.coalesce("taken", "key_before")).alias("last_key"))
    )
