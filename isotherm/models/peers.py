"""Find each station's peers: the stations with the most similar weather.

Similarity is the correlation of month-to-month anomaly changes, where a level shift affects only
one month. Comparing all pairs is infeasible for a large network, so this uses an approximate
nearest-neighbour search: random-hyperplane hashing gives similar series similar signatures,
stations adjacent in signature order become candidates, and every candidate is scored exactly.
Neighbours of neighbours are then scored until no new pairs appear (Dong, Charikar and Li,
"Efficient k-nearest neighbor graph construction for generic similarity measures", 2011).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.numbers import floor_div
from isotherm.operators.climate import with_anomalies
from isotherm.operators.skew import without_broadcast
from isotherm.workspace import materialize, stored

MIN_COMMON_MONTHS = 24
MIN_CORRELATION = 0.5

# Each signature covers this many years, so that candidates were in operation at the same time.
_ERA_YEARS = 2
_SIGNATURE_BITS = 20

# Number of a station's neighbours to explore for each requested peer.
_NEIGHBOURS_PER_PEER = 2

_PAIR = ["station_id", "peer_id"]


def find_best_peers(
    monthly: DataFrame, num_peers: int = 7, num_hash_tables: int = 8
) -> DataFrame:
    """Return up to ``num_peers`` rows of ``peer_id``, ``correlation`` and ``place`` per station.

    ``monthly`` has a ``mean`` per ``station_id`` and ``month``. The search targets at least 95%
    recall of the true best peers; a higher ``num_hash_tables`` gives better initial candidates.
    """
    changes = stored(_monthly_changes(monthly))
    series = stored(_collect_change_series(changes))
    scored = stored(_score(_candidate_pairs(changes, num_hash_tables), series))
    while True:
        candidates = _two_hop_neighbours(scored, _NEIGHBOURS_PER_PEER * num_peers)
        unscored = stored(
            candidates.join(without_broadcast(scored), _PAIR, "left_anti")
        )
        if unscored.isEmpty():
            return _top_neighbours(
                scored.filter(F.col("correlation") >= MIN_CORRELATION), num_peers
            )
        scored = stored(scored.unionByName(_score(unscored, series)))


def _collect_change_series(changes: DataFrame) -> DataFrame:
    """Collect each station's ``changes`` into an array from month ``start``, with nulls in gaps."""
    month_number = (F.year("month") * 12 + F.month("month")).alias("number")
    sorted_changes = F.sort_array(
        F.collect_list(F.struct(month_number, "change"))
    ).alias("known")

    def pad_preceding_gap(entry: Column, index: Column) -> Column:
        gap_length = F.coalesce(
            entry["number"] - F.get("known", index - 1)["number"] - 1, F.lit(0)
        )
        return F.concat(
            F.array_repeat(F.lit(None), gap_length), F.array(entry["change"])
        )

    return (
        changes.groupBy("station_id")
        .agg(sorted_changes)
        .select(
            "station_id",
            F.col("known")[0]["number"].alias("start"),
            F.flatten(F.transform("known", pad_preceding_gap)).alias("changes"),
        )
    )


def _score(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Compute each pair's ``common_months`` and, given enough overlap, its ``correlation``.

    Each pair is shuffled as a single row. Its months are exploded and aggregated within one task.
    """
    peer_index = F.col("index") + F.col("start") - F.col("peer_start")
    common_months = F.count("peer_change")
    paired_change = F.when(F.col("peer_change").isNotNull(), F.col("change"))
    stddev_product = F.stddev_pop(paired_change) * F.stddev_pop("peer_change")
    correlation = F.try_divide(F.covar_pop("change", "peer_change"), stddev_product)
    return (
        pairs.join(without_broadcast(series), "station_id")
        .join(
            without_broadcast(series.toDF("peer_id", "peer_start", "peer_changes")),
            "peer_id",
        )
        .select("*", F.posexplode("changes").alias("index", "change"))
        .filter(F.col("change").isNotNull())
        .withColumn("peer_change", F.get("peer_changes", peer_index))
        .groupBy(_PAIR)
        .agg(
            common_months.alias("common_months"),
            F.when(common_months >= MIN_COMMON_MONTHS, correlation).alias(
                "correlation"
            ),
        )
    )


def _top_neighbours(scored: DataFrame, count: int) -> DataFrame:
    """Return each station's ``count`` most correlated neighbours, with their rank as ``place``."""
    both_directions = F.array(
        F.struct("station_id", "peer_id"),
        F.struct(
            F.col("peer_id").alias("station_id"), F.col("station_id").alias("peer_id")
        ),
    )
    valid_pairs = scored.filter(F.col("correlation").isNotNull())
    edges = valid_pairs.select(
        F.inline(both_directions), "common_months", "correlation"
    )
    return _top_n_per_group(edges, "station_id", "peer_id", count)


def _top_n_per_group(
    edges: DataFrame, group_col: str, tiebreak_col: str, count: int
) -> DataFrame:
    # Round so that floating-point summation order can't break ties between equally good peers.
    window = Window.partitionBy(group_col).orderBy(
        -F.round("correlation", 9), tiebreak_col
    )
    ranked = edges.withColumn("place", F.row_number().over(window))
    return ranked.filter(F.col("place") <= count)


def _two_hop_neighbours(scored: DataFrame, count: int) -> DataFrame:
    """Return pairs two hops apart. Each intermediate station links at most ``2 * count`` others."""
    forward = _top_neighbours(scored, count)
    reverse = _top_n_per_group(forward, "peer_id", "station_id", count).select(
        "peer_id", "station_id"
    )
    neighbours = forward.select(_PAIR).union(reverse).toDF("via", "one")
    paths = neighbours.join(
        without_broadcast(forward.select(_PAIR).toDF("via", "other")), "via"
    )
    pairs = paths.filter(F.col("one") != F.col("other"))
    return (
        pairs.select(F.least("one", "other"), F.greatest("one", "other"))
        .toDF(*_PAIR)
        .distinct()
    )


def _monthly_changes(monthly: DataFrame) -> DataFrame:
    """Compute month-to-month anomaly changes, keeping only stations that have enough of them."""
    window = Window.partitionBy("station_id").orderBy("month")
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    return (
        with_anomalies(monthly.repartition("station_id"))
        .withColumn(
            "change",
            F.when(is_consecutive, F.col("anomaly") - F.lag("anomaly").over(window)),
        )
        .withColumn("changes", F.count("change").over(Window.partitionBy("station_id")))
        .filter(F.col("change").isNotNull() & (F.col("changes") >= MIN_COMMON_MONTHS))
        .select("station_id", "month", "change")
    )


def _candidate_pairs(changes: DataFrame, num_hash_tables: int) -> DataFrame:
    """Generate distinct candidate pairs, about one per station, era and hash table.

    Stations with the same signature are paired with the lowest station ID in their bucket, and
    only that station is sorted. This avoids large windows and quadratic output even when many
    series are identical.
    """
    # Subtract the network-wide mean, or shared weather would give every station the same signature.
    # It has only one row per month, so it is safe to broadcast.
    network_means = F.broadcast(
        changes.groupBy("month").agg(F.avg("change").alias("shared"))
    )
    local_change = F.round((F.col("change") - F.col("shared")) * 1000).cast("bigint")
    hyperplane_signs = F.xxhash64("ordering", "month")
    signature_bits = (
        F.when(
            F.sum(F.col("local") * (2 * F.getbit("signs", F.lit(bit)) - 1)) > 0,
            1 << bit,
        )
        for bit in range(_SIGNATURE_BITS)
    )
    signatures = materialize(
        changes.join(network_means, "month")
        .withColumn("ordering", F.explode(F.sequence(F.lit(1), F.lit(num_hash_tables))))
        .withColumns({"local": local_change, "signs": hyperplane_signs})
        .groupBy(
            floor_div(F.year("month"), _ERA_YEARS).alias("era"),
            "ordering",
            "station_id",
        )
        .agg(
            sum(bit_value.otherwise(0) for bit_value in signature_bits).alias(
                "signature"
            )
        )
    )
    bucket_keys = ["era", "ordering", "signature"]
    window = Window.partitionBy("era", "ordering").orderBy("signature")
    bucket_heads = (
        signatures.groupBy(*bucket_keys)
        .agg(F.min("station_id").alias("head"))
        .withColumn("next_head", F.lead("head").over(window))
    )
    candidate_id = F.when(
        F.col("station_id") == F.col("head"), F.col("next_head")
    ).otherwise(F.col("head"))
    return (
        signatures.join(without_broadcast(bucket_heads), bucket_keys)
        .filter(candidate_id.isNotNull())
        .select(
            F.least("station_id", candidate_id), F.greatest("station_id", candidate_id)
        )
        .toDF("station_id", "peer_id")
        .distinct()
    )
