"""Near-duplicate detection using MinHash LSH and connected components.

Banded circulant MinHash signatures hash similar shingle sets into the same buckets, and candidates
are verified with exact Jaccard similarity. A skewed bucket may hold a large share of the corpus, so
its pairs are never enumerated:

1. Identical shingle sets are deduplicated.
2. Sets are grouped by ``home``, the smallest set ID in any of their buckets, and hash-partitioned
   into small blocks. Each block is verified together with a few pivots from its group. This
   connects most of any near-duplicate cluster at a cost linear in its size.
3. A bucket remains *open* (unresolved) until all its members are connected. Members of an oversized
   open bucket are pruned if they share too few shingles with other clusters to match one.
4. Remaining members outside a bucket's largest cluster are verified against the whole bucket, block
   by block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from isotherm.llm import arrays, minhash
from isotherm.llm.frames import apply_text_udf, with_struct_fields
from isotherm.operators.graph import connected_components
from isotherm.operators.skew import spread
from isotherm.workspace import interim_tables, stored

_ROWS_PER_BAND = 5

# Target sets and total shingles per block. Blocks hold fewer sets when the shingle limit applies.
_BLOCK_SETS = 64
_BLOCK_SHINGLES = 1 << 19

_POSTINGS_SCHEMA = "shingle bigint, label bigint, sets array<bigint>"


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    The result has one row per input row. Two documents match if the Jaccard similarity of their
    shingle sets is at least ``threshold``. The number of LSH bands is chosen so that the false
    negative probability at the threshold is at most ``miss_rate``. ``component_id`` is the smallest
    ID in the connected component, and ``kept`` flags the rows with that ID.

    Text that is null or has no words matches nothing. Rows sharing a ``doc_id`` count as one
    document, which matches whatever any of its texts match. Rows with a null ID have no component
    and are kept. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    band_miss_rate = max(1 - threshold**_ROWS_PER_BAND, miss_rate)
    num_bands = math.ceil(math.log(miss_rate) / math.log(band_miss_rate))

    with interim_tables(docs.sparkSession) as materialize:
        search = _Search(
            Fraction(threshold).limit_denominator(), shingle_words, materialize
        )
        sketches = search.sketch(docs, num_bands)
        components = connected_components(search.links(docs, sketches))
        component_id = F.coalesce("component", "doc_id")
        return stored(
            sketches.join(
                materialize(components), F.col("doc_id") == F.col("node"), "left"
            ).select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by :func:`find_near_duplicates`.

    The row with the smallest ID is kept, with ties broken by ascending text.
    """
    duplicate_ids = stored(
        find_near_duplicates(docs, threshold, shingle_words)
        .groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    df = docs.select("doc_id", F.struct("*").alias("row"))
    tied_rows = df.join(stored(duplicate_ids.filter("kept")), "doc_id", "left_semi")
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    deduped = tied_rows.withColumn("place", rank).filter(F.col("place") == 1)
    return (
        df.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(deduped.select("row.*"))
    )


@dataclass(frozen=True)
class _Search:
    """Near-duplicate search stages. ``store`` materializes a DataFrame to truncate its lineage."""

    threshold: Fraction
    width: int
    store: Callable[[DataFrame], DataFrame]

    def sketch(self, docs: DataFrame, num_bands: int) -> DataFrame:
        """Compute the ``size``, 128-bit ``digest`` and LSH ``buckets`` of each row's shingle set."""
        hasher = minhash.CirculantMinHash(num_bands * _ROWS_PER_BAND)
        width = self.width

        def sketch_batch(texts: pa.Array) -> list:
            sets = _shingle_sets(texts, width)
            keys = minhash.band_keys(
                np.array([hasher.signature(s) for s in sets]), num_bands
            )
            buckets = arrays.list_array(
                keys.ravel(), np.arange(len(sets) + 1) * num_bands
            )
            return [list(map(len, sets)), list(map(xxh3_128_digest, sets)), buckets]

        sketch = apply_text_udf(
            sketch_batch, "size bigint, digest binary, buckets array<bigint>"
        )
        return self.store(
            with_struct_fields(docs, sketch, keep=["doc_id", "text_hash"])
        )

    def links(self, docs: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return an edge list with the same connected components as the full similarity graph."""
        sketches = sketches.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0))
        first = F.min(F.struct("doc_id", "text_hash", "size", "buckets")).alias("first")
        set_id = F.monotonically_increasing_id().alias("set_id")
        sets = self.store(
            sketches.groupBy("digest").agg(first).select(set_id, "digest", "first.*")
        )
        canonical = sets.select("digest", F.col("doc_id").alias("label"))
        exact_edges = sketches.join(canonical, "digest").filter(
            F.col("doc_id") != F.col("label")
        )

        members = self._bucket_members(sets)
        groups = members.groupBy("set_id").agg(F.min("least_member").alias("home"))
        blocks = self._in_blocks(
            groups.join(sets.drop("digest", "buckets"), "set_id"), ["home"]
        )
        texts = self.store(docs.join(blocks, ["doc_id", "text_hash"]).distinct())
        labels = self._verify_with_pivots(texts)
        candidates = self._without_loners(self._open_members(members, labels), texts)
        lsh_edges = self._verify_against_buckets(candidates, texts)

        cols = ["doc_id", "label"]
        exact_edges, lsh_edges = (
            self.store(df.select(cols)) for df in (exact_edges, lsh_edges)
        )
        return labels.select(cols).union(exact_edges).union(lsh_edges)

    def _bucket_members(self, sets: DataFrame) -> DataFrame:
        """Return one row per (set, bucket) pair, excluding singleton buckets."""
        entries = sets.select("set_id", F.explode("buckets").alias("bucket"))
        buckets = entries.groupBy("bucket").agg(
            F.min("set_id").alias("least_member"), F.count("*").alias("members")
        )
        return self.store(
            entries.join(self.store(buckets.filter(F.col("members") > 1)), "bucket")
        )

    def _in_blocks(
        self, sets: DataFrame, group_cols: list[str], scale: int = 1
    ) -> DataFrame:
        """Hash-partition each group's sets, adding the count ``blocks`` and the ``block`` ID."""
        sets = self.store(sets)
        load = F.greatest(
            F.col("size") / _BLOCK_SHINGLES, F.lit(1 / (scale * _BLOCK_SETS))
        )
        groups = self.store(
            sets.groupBy(*group_cols).agg(F.ceil(F.sum(load)).alias("blocks"))
        )
        salt = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
        return sets.join(groups, group_cols).withColumn(
            "block", F.xxhash64(*group_cols, salt)
        )

    def _verify_with_pivots(self, texts: DataFrame) -> DataFrame:
        """Assign each set a ``label``: the ID of a document it is known to be connected to.

        In each ``home`` group, about a quarter of the first block's sets are used as pivots and
        replicated to all of the group's blocks.
        """
        is_pivot = F.pmod(F.xxhash64("set_id"), 4 * F.col("blocks")) == 0
        salts = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
        all_blocks = F.transform(salts, lambda salt: F.xxhash64("home", salt))
        tiles = F.when(is_pivot, all_blocks).otherwise(F.array("block"))
        columns = ["set_id", "doc_id", "home", "block", "size", "text"]
        tiled = texts.select(
            *columns, is_pivot.alias("is_pivot"), F.explode(tiles).alias("tile")
        )
        return self.store(self._verify(tiled))

    def _open_members(self, members: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple labels and multiple blocks.

        ``leads`` flags the members that have their bucket's most frequent label.
        """
        primary_labels = labels.filter(F.col("tile") == F.col("block"))
        members = self.store(members.join(primary_labels, "set_id"))
        bounds = [
            F.min("size").alias("size"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        ]
        unresolved_buckets = (
            members.withColumns({"low": F.col("block"), "high": F.col("block")})
            .groupBy("bucket", "label")
            .agg(F.count("*").alias("sets"), *bounds)
            .groupBy("bucket")
            .agg(
                F.count("*").alias("labels"),
                F.max_by("label", "sets").alias("leader"),
                *bounds,
            )
            .filter((F.col("labels") > 1) & (F.col("low") < F.col("high")))
            .select("bucket", "leader", F.col("size").alias("least_size"))
        )
        has_top_label = (F.col("label") == F.col("leader")).alias("leads")
        return self.store(
            members.join(self.store(unresolved_buckets), "bucket").select(
                "bucket",
                "members",
                "least_size",
                "set_id",
                "home",
                "size",
                "label",
                has_top_label,
            )
        )

    def _without_loners(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune sets from oversized buckets if their Jaccard upper bound rules out any new edge.

        A new edge connects two labels, so the intersection cannot include shingles exclusive to one
        label. This filters out documents, and entire clusters, that only share boilerplate.
        """
        is_hot = F.col("members") > _BLOCK_SETS
        hot_sets = texts.join(
            members.filter(is_hot).select("set_id", "label").distinct(), "set_id"
        )
        max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
        min_union = F.col("size") + F.greatest(
            F.col("least_size") - max_overlap, F.lit(0)
        )
        can_match = (
            max_overlap * self.threshold.denominator
            >= min_union * self.threshold.numerator
        )
        members = members.join(self._count_private_shingles(hot_sets), "set_id", "left")
        return self.store(members.filter(~is_hot | can_match))

    def _count_private_shingles(self, crowd: DataFrame) -> DataFrame:
        """Count each set's shingles that are exclusive to its label, omitting sets with none.

        Pre-aggregates by block, so a shingle common to all sets produces only one row per block.
        """
        width = self.width
        postings = self.store(
            crowd.select("block", "set_id", "label", "text")
            .groupBy("block")
            .applyInArrow(
                lambda block: _shingle_postings(block, width), _POSTINGS_SCHEMA
            )
        )
        has_one_label = F.bool_and(F.size("sets") > 0) & (
            F.min("label") == F.max("label")
        )
        shingle_flags = postings.groupBy("shingle").agg(
            has_one_label.alias("is_private")
        )
        return self.store(
            postings.join(self.store(shingle_flags.filter("is_private")), "shingle")
            .select(F.explode("sets").alias("set_id"))
            .groupBy("set_id")
            .agg(F.count("*").alias("private"))
        )

    def _verify_against_buckets(
        self, members: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Compare members outside a bucket's largest cluster with all other members of the bucket.

        Each pair of blocks is verified as one tile.
        """
        sets = members.groupBy("set_id", "home", "size").agg(
            F.bool_and("leads").alias("leads")
        )
        # Each block is replicated for every block it is paired with, so larger blocks shuffle less.
        blocks = self._in_blocks(sets, ["home", "leads"], scale=2).select(
            "set_id", "block"
        )
        bucket_blocks = self.store(
            members.join(blocks, "set_id")
            .groupBy("bucket", "block")
            .agg(
                F.collect_list("set_id").alias("sets"),
                F.bool_and("leads").alias("leads"),
            )
        )
        minority_blocks = bucket_blocks.filter(~F.col("leads")).select(
            "bucket",
            F.col("block").alias("other_block"),
            F.col("sets").alias("other_sets"),
        )
        tile_id = F.xxhash64(
            F.least("block", "other_block"), F.greatest("block", "other_block")
        )
        set_ids = F.array_distinct(
            F.flatten(F.collect_list(F.concat("sets", "other_sets")))
        )
        tiles = (
            bucket_blocks.join(minority_blocks, "bucket")
            .groupBy(tile_id.alias("tile"))
            .agg(set_ids.alias("sets"))
            .select(
                "tile",
                F.explode("sets").alias("set_id"),
                F.lit(False).alias("is_pivot"),
            )
        )
        verified = self._verify(
            tiles.join(texts.select("set_id", "doc_id", "text"), "set_id")
        )
        return verified.filter(F.col("doc_id") != F.col("label"))

    def _verify(self, tiled: DataFrame) -> DataFrame:
        """Find connected components within each tile, replacing ``text`` with a ``label``.

        The label is the component's first ``doc_id``, ordered by pivots first and then by ID.
        """
        threshold, width = self.threshold, self.width

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("is_pivot", "descending"), ("doc_id", "ascending")])
            roots = minhash.first_connected(
                _shingle_sets(tile["text"], width), threshold
            )
            return tile.drop_columns("text").append_column(
                "label", tile["doc_id"].take(roots)
            )

        fields = [f"{name} {dtype}" for name, dtype in tiled.drop("text").dtypes]
        schema = ", ".join([*fields, "label bigint"])
        return spread(tiled, "tile").groupBy("tile").applyInArrow(verify_tile, schema)


def _shingle_postings(block: pa.Table, width: int) -> pa.Table:
    """Build a block's inverted index. ``sets`` is empty for shingles that span multiple labels."""
    sets = _shingle_sets(block["text"], width)
    shingles = np.concatenate(sets).view(np.int64)
    order = np.argsort(shingles)
    set_idx = np.arange(len(sets)).repeat(list(map(len, sets)))[order]
    labels = block["label"].to_numpy()[set_idx]
    offsets = arrays.run_offsets(shingles[order])
    starts, counts = offsets[:-1], np.diff(offsets)
    has_one_label = np.minimum.reduceat(labels, starts) == np.maximum.reduceat(
        labels, starts
    )
    set_ids = block["set_id"].to_numpy()[set_idx[has_one_label.repeat(counts)]]
    set_ids = arrays.list_array(
        set_ids, arrays.lengths_to_offsets(counts * has_one_label)
    )
    return pa.table(
        {"shingle": shingles[order[starts]], "label": labels[starts], "sets": set_ids}
    )


def _shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> list[np.ndarray]:
    return [
        minhash.shingle_set(text, width)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
