"""SimHash fingerprints, and the search for those that differ in only a few bits.

Each term's hash votes on 64 bits with the term's weight (Charikar, "Similarity estimation
techniques from rounding algorithms", 2002). Close fingerprints are found through permuted block
tables (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007). No Python
runs on executors.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.frames import nested_literal, temp_column_name, with_struct_fields
from isotherm.workspace import stored

BITS = 64

# Scripts without blanks between their words are read by the character, other long runs in pieces.
_TOKEN = r"[\u2E80-\u9FFF]|[^\s\u2E80-\u9FFF]{1,16}"

# A table's key has this many blocks. At a radius of 3 that makes 20 tables with keys of 32 bits.
_KEY_BLOCKS = 3

# The fingerprints under one key of a table are compared in pages of about this many.
_PAGE_SIZE = 256


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The ``keys`` of each document, and the 64-bit ``fingerprint`` of its whole text.

    A term is a lower-cased token together with the next. It weighs its frequency times its length,
    since long words are rare; so a fingerprint doesn't depend on the rest of the corpus. A tied
    vote gives a 0 bit, which makes 0 the fingerprint of a null or empty text. Rows that agree in
    keys (null too) and text give one row. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    names = [f"key_{number}" for number in range(len(keys))]
    tokens = docs.select(
        *keys, F.xxhash64(text), F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), 0)
    )
    following = F.slice("token", 2, F.size("token")).alias("following")
    weight = F.octet_length("token") + F.coalesce(F.octet_length("following"), F.lit(0))
    terms = (
        tokens.toDF(*names, "text_hash", "token")
        .select(*names, "text_hash", F.inline_outer(F.arrays_zip("token", following)))
        .withColumn("term", F.xxhash64("token", "following"))
        .withColumn("weight", F.coalesce(weight, F.lit(0)).cast("long"))
    )
    # Every vote is added up within the task that read the text, so one row per text is shuffled.
    ayes = [
        F.sum(F.shiftright("term", bit).bitwiseAND(1) * F.col("weight"))
        for bit in range(BITS)
    ]
    bits = (
        F.shiftleft((2 * aye > F.sum("weight")).cast("long"), n)
        for n, aye in enumerate(ayes)
    )
    voted = terms.groupBy(*names, "text_hash").agg(reduce(Column.bitwiseOR, bits))
    return voted.drop("text_hash").toDF(*keys, "fingerprint")


def distance(one: Column, other: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(one.bitwiseXOR(other))


def hamming_similarity(one: Column, other: Column) -> Column:
    """The share of equal bits: 1 for equal texts, and about a half for unrelated ones."""
    return 1 - distance(one, other) / BITS


def find_near_pairs(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Each pair of different fingerprints within a Hamming radius, the smaller one first.

    Returns ``fingerprint``, ``other`` and their ``distance``. Documents with equal fingerprints are
    not expanded into pairs. Null fingerprints take no part.
    """
    pairs = _find_neighbours(_group_by_fingerprint(prints), radius).select(
        "fingerprint", F.explode("close.fingerprint").alias("other")
    )
    own, other = F.col("fingerprint"), F.col("other")
    return pairs.filter(own < other).withColumn("distance", distance(own, other))


def count_near_duplicates(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Add to rows of ``doc_id`` and ``fingerprint`` what lies within a Hamming radius of each.

    ``n_near`` counts the other rows there, and ``first_near_id`` is the smallest id there, the
    row's own included. Every row is returned; both are null for one without a fingerprint.
    """
    classes = _group_by_fingerprint(prints)
    found = _find_neighbours(classes, radius).select(
        "fingerprint",
        F.aggregate("close.copies", F.lit(0).cast("long"), lambda a, b: a + b).alias(
            "copies"
        ),
        F.array_min("close.first_id").alias("first_id"),
    )
    name = temp_column_name()
    summary = F.struct(
        (F.sum("copies") - 1).alias("n_near"), F.min("first_id").alias("first_near_id")
    )
    summaries = (
        classes.unionByName(found).groupBy("fingerprint").agg(summary.alias(name))
    )
    prints = prints.join(stored(summaries), "fingerprint", "left")
    return with_struct_fields(prints, F.col(name)).drop(name)


def table_masks(radius: int) -> list[int]:
    """The key bits of each table, as signed numbers.

    A fingerprint is cut into blocks, of which differences within the radius can spoil only so many.
    There is a table for each choice of the blocks that remain. Grouping by the masked bits is the
    same as permuting these blocks to the front and sorting.
    """
    if not 0 <= radius <= BITS - _KEY_BLOCKS:
        raise ValueError(f"The radius must be from 0 to {BITS - _KEY_BLOCKS}.")
    count = radius + _KEY_BLOCKS
    borders = [BITS * block // count for block in range(count + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(borders)]
    masks = (sum(chosen) for chosen in combinations(blocks, _KEY_BLOCKS))
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def _group_by_fingerprint(prints: DataFrame) -> DataFrame:
    return stored(
        prints.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    )


def _find_neighbours(classes: DataFrame, radius: int) -> DataFrame:
    """Rows of a ``fingerprint`` and an array of ``close`` classes, each named only once."""
    masks = nested_literal(table_masks(radius), "array<bigint>")
    key = ["table", "key"]
    entries = classes.select("*", F.posexplode(masks).alias("table", "key"))
    entries = entries.withColumn("key", F.col("key").bitwiseAND(F.col("fingerprint")))
    shared_keys = stored(entries.groupBy(key).count().filter(F.col("count") > 1))
    entries = stored(entries.join(shared_keys, key))
    page = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / _PAGE_SIZE)).alias(
        "page"
    )
    pages = entries.groupBy(*key, page).agg(
        F.collect_list(F.struct(*classes.columns)).alias("close")
    )

    def is_reported_here(other: Column) -> Column:
        """A pair may meet in several tables; the first of them reports it."""
        difference = other["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        earlier = F.slice(masks, 1, F.col("table"))
        met_earlier = F.exists(earlier, lambda mask: mask.bitwiseAND(difference) == 0)
        return F.bit_count(difference).between(1, radius) & ~met_earlier

    close = F.filter("close", is_reported_here).alias("close")
    return entries.join(stored(pages), key).select("fingerprint", close)
