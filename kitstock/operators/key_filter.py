"""Filter a large table by a large set of keys without shuffling the table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.operators.lineage import materialize, materialize_with_metrics

# Caps the broadcast size regardless of key count. The false positive rate is about 5% at ten million keys.
MAX_WORDS = 2**20

# Each key sets three bits in one word, at positions taken from the high bits of its hash.
_KEY_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (44, 50, 56)
)


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter stored as a table of 64-bit words, with the ``buckets`` that contain its keys.

    Every inserted key matches, including null, and rows with the same key always get the same result.
    False positives are possible, so use it only where they add work without affecting correctness.
    """

    words: DataFrame
    size: int
    buckets: list[int]

    @classmethod
    def of(cls, df: DataFrame, key: Column, num_buckets: int = 1) -> KeyFilter:
        # Use a multiple of the bucket count so that a key's bucket can be derived from its word index.
        size = max(MAX_WORDS // num_buckets, 1) * num_buckets
        hashes = df.select(F.xxhash64(key).alias("_hash"))
        words = hashes.groupBy(F.pmod("_hash", F.lit(size)).alias("_word")).agg(
            F.expr(f"bit_or({_KEY_BITS}) as _bits")
        )
        materialized, metrics = materialize_with_metrics(
            words, buckets=F.collect_set(F.col("_word") % num_buckets)
        )
        return cls(materialized, size, sorted(metrics["buckets"]))

    def union(self, other: KeyFilter) -> KeyFilter:
        """Merge two filters, which must have been built with the same bucket count."""
        words = (
            self.words.union(other.words)
            .groupBy("_word")
            .agg(F.bit_or("_bits").alias("_bits"))
        )
        return KeyFilter(
            materialize(words), self.size, sorted({*self.buckets, *other.buckets})
        )

    def flag(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether the filter might contain the row's key."""
        condition = F.pmod("_hash", F.lit(self.size)) == F.col("_word")
        joined = df.withColumn("_hash", F.xxhash64(key)).join(
            F.broadcast(self.words), condition, "left"
        )
        return joined.withColumn(
            output_col, F.expr(f"(({_KEY_BITS}) & ~_bits) <=> 0")
        ).drop("_hash", "_word", "_bits")

    def keep(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key the filter might contain."""
        return self.flag(df, key, "_passes").filter("_passes").drop("_passes")


def bucket_of(key: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")
