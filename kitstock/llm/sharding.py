"""Assign rows to shards with jump consistent hashing, using only native Spark expressions.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A row's shard depends only on
its key and the shard count, and adding a shard moves an equal share of rows from each existing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitstock.llm.runtime import private_name, quoted
from kitstock.session import shuffle_partitions

# The multiplier of the algorithm's 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757

# A key needs about ln(num_shards) jumps. The probability of exceeding this limit is below 1e-30 for any shard count.
MAX_JUMPS = 96

SLICES_PER_PARTITION = 8
MAX_BROADCAST_SLICES = 1 << 18

_TWO_POW_32 = 1 << 32
# Split into signed halves, so that multiplying by a 32-bit half of the state cannot overflow a signed 64-bit integer.
_MULTIPLIER_HIGH = MULTIPLIER // _TWO_POW_32 + 1
_MULTIPLIER_LOW = MULTIPLIER % _TWO_POW_32 - _TWO_POW_32


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit integer key to a shard from 0 to ``num_shards - 1``."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError(f"Rows cannot be dealt out to {num_shards} shards")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        low = state.low * _MULTIPLIER_LOW + 1
        high = _low_32_bits(
            state.high * _MULTIPLIER_LOW
            + state.low * _MULTIPLIER_HIGH
            + F.shiftright(low, 32)
        )
        target = F.floor(
            (state.target + 1) * (float(1 << 31) / (F.shiftright(high, 1) + 1))
        )
        return F.when(
            state.target < num_shards,
            make_state(high, _low_32_bits(low), state.target, target),
        ).otherwise(state)

    zero = F.lit(0).cast("long")
    initial_state = make_state(
        F.shiftrightunsigned(key, 32), _low_32_bits(key), zero, zero
    )
    jumps = F.sequence(F.lit(1), F.lit(min(num_shards, MAX_JUMPS)))
    return F.aggregate(
        jumps, initial_state, jump, lambda state: state.shard.cast("int")
    )


def shard_of(key: str, num_shards: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings, so widening the type moves no rows."""
    return jump_hash(F.xxhash64(F.col(key).cast("string")), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column that numbers each shard's rows consecutively from 0.

    Null is treated like any other key. Rows with the same key share a shard and get distinct slots. Existing
    ``shard`` or ``slot`` columns are overwritten. Empty input produces empty output.

    To avoid processing a whole shard in one task, each shard is split into slices by a hash of the full row, which
    also spreads skewed keys. Row numbers within a slice are offset by the row count of all preceding slices.
    """
    num_slices = -(
        -SLICES_PER_PARTITION
        * shuffle_partitions(df.sparkSession)
        // max(num_shards, 1)
    )
    hash_col, slice_col, offset_col = map(private_name, ("draw", "slice", "offset"))
    values = [F.col(quoted(name)).cast("string") for name in df.columns]
    sharded = df.withColumns(
        {"shard": shard_of(key, num_shards), hash_col: F.xxhash64(F.lit(1), *values)}
    )
    sliced = sharded.withColumn(slice_col, F.pmod(hash_col, F.lit(num_slices)))

    shard_window = Window.partitionBy("shard").orderBy(slice_col)
    offsets = sliced.groupBy("shard", slice_col).count()
    offsets = offsets.select(
        "shard",
        slice_col,
        (F.sum("count").over(shard_window) - F.col("count")).alias(offset_col),
    )
    if num_shards * num_slices <= MAX_BROADCAST_SLICES:
        offsets = F.broadcast(offsets)
    slice_window = Window.partitionBy("shard", slice_col).orderBy(hash_col, key)
    with_offsets = sliced.join(offsets, ["shard", slice_col], "left").select(
        *map(quoted, sliced.columns), offset_col
    )
    return with_offsets.withColumn(
        "slot", F.col(offset_col) + F.row_number().over(slice_window) - 1
    ).drop(hash_col, slice_col, offset_col)


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their current ``shard`` and their ``new_shard``."""
    sharded = df.withColumns(
        {"shard": shard_of(key, num_shards), "new_shard": shard_of(key, new_num_shards)}
    )
    return sharded.filter("shard != new_shard")


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(_TWO_POW_32 - 1)
