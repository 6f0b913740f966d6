"""Order-independent fingerprints of groups of rows.

These are ordinary aggregates with a map-side combine, so two groups of any size can be compared
without sorting them or collecting either into a single task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_DIGITS = 15
_WORDS = 3


def multiset_fingerprint(*columns: str) -> Column:
    """Aggregate string columns into a row count and sums of 180 bits of each row's SHA-256 digest.

    Duplicate rows affect the result, and null is distinct from every string.
    """
    digest = F.sha2(F.to_json(F.array(*columns)), 256)
    digest_words = (
        F.conv(F.substring(digest, 1 + index * _WORD_DIGITS, _WORD_DIGITS), 16, 10)
        for index in range(_WORDS)
    )
    return F.struct(
        F.count("*"), *(F.sum(word.cast("decimal(28, 0)")) for word in digest_words)
    )


def checksum(*columns: str) -> Column:
    """Sum 64-bit row hashes. This is cheaper than SHA-256 and sufficient to detect a corrupt copy."""
    null_flags = (F.col(column).isNull() for column in columns)
    return F.sum(F.xxhash64(*columns, *null_flags).cast("decimal(20, 0)"))


def set_fingerprint(*columns: str) -> Column:
    """Aggregate rows into a 128-bit fingerprint. Rows must be distinct and contain no nulls."""
    return F.struct(*(F.bit_xor(F.xxhash64(F.lit(seed), *columns)) for seed in (1, 2)))
