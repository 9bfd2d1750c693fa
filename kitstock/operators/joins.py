"""Equi-joins that stay parallel when join keys are heavily skewed.

These joins use no broadcast hints: Spark broadcasts a side if it is small enough and shuffles otherwise.
Adaptive query execution (AQE) then splits skewed partitions across tasks, subject to two limitations that
these functions work around:

* Both sides must come directly from a shuffle. A side that was just aggregated by the join key does
  not, so :func:`join_on` joins on a copy of the key that the optimizer cannot recognize as equivalent.
* An outer join is split on its left side only, so one that may be skewed on the right is written as the
  union of an inner join and the unmatched rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.functions.text import ColumnOrName, as_column
from kitstock.operators.lineage import materialize, with_row_id
from kitstock.session import shuffle_partitions

SALTS_PER_PARTITION = 4

Keys = ColumnOrName | Sequence[ColumnOrName]


def join_on(
    left: DataFrame,
    right: DataFrame,
    left_keys: Keys,
    right_keys: str | Sequence[str] | None = None,
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join where ``left_keys`` equal ``right_keys``, and drop the right side's key columns.

    ``right_keys`` defaults to ``left_keys``. The first key must be of string type.
    """
    right_key_names = _as_list(right_keys or left_keys)
    left_aliases = _key_aliases("_left_key", _as_list(left_keys))
    right_aliases = _key_aliases("_right_key", right_key_names)
    eq_op = "<=>" if null_safe else "="
    condition = F.expr(
        " and ".join(
            f"{lhs} {eq_op} {rhs}" for lhs, rhs in zip(left_aliases, right_aliases)
        )
    )
    joined = left.withColumns(left_aliases).join(
        right.withColumns(right_aliases).drop(*right_key_names), condition, how
    )
    return joined.drop(*left_aliases, *right_aliases)


def lookup(df: DataFrame, lookup_df: DataFrame, key: ColumnOrName = "key") -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must have one row per ``key``."""
    return join_on(df, lookup_df, key, "key", how="left")


def semi_join(
    left: DataFrame, right: DataFrame, key: ColumnOrName = "key"
) -> DataFrame:
    """Return the rows of ``left`` with a match in the ``key`` column of ``right``, which must be unique."""
    return join_on(left, right.select("key"), key, "key", how="left_semi")


def anti_join(
    left: DataFrame, right: DataFrame, key: ColumnOrName = "key"
) -> DataFrame:
    """Return the rows of ``left`` with no match in the ``key`` column of ``right``, which must be unique."""
    return join_on(left, right.select("key"), key, "key", how="left_anti")


def distinct_keys(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Return the distinct values across the given keys as a single ``key`` column."""
    values = as_column(keys[0]) if len(keys) == 1 else F.explode(F.array(*keys))
    return df.select(values.alias("key")).distinct()


def left_join_many(
    left: DataFrame, right: DataFrame, key: ColumnOrName = "key"
) -> DataFrame:
    """Left join to ``right``, which may have any number of rows per ``key``, returning one row per match."""
    matched = join_on(left, right, key, "key")
    unmatched = anti_join(left, distinct_keys(right, "key"), key)
    return matched.unionByName(unmatched, allowMissingColumns=True)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing rows with matching keys and inserting the rest."""
    unchanged = join_on(
        target, updates.select(*keys), keys, how="left_anti", null_safe=True
    )
    return unchanged.unionByName(updates)


def lookup_roles(
    df: DataFrame, lookup_df: DataFrame, value_col: str, roles: Mapping[str, Column]
) -> DataFrame:
    """Look up several keys per row in one table with a single join. Identical rows are deduplicated.

    ``lookup_df`` must have one row per ``key``. ``roles`` maps each output column to the join key used to
    fetch ``value_col``; the output is null where there is no match.
    """
    exploded = df.select(
        "*", F.posexplode(F.array(*roles.values())).alias("_role", "_role_key")
    )
    # Null keys never match, so skip them. Always keep the first role so that no input row is lost.
    filtered = exploded.filter("_role = 0 or _role_key is not null")
    joined = lookup(
        filtered, lookup_df.select("key", F.col(value_col).alias("_found")), "_role_key"
    )
    pivot_exprs = [
        F.expr(f"first(if(_role = {i}, _found, null), true) as {name}")
        for i, name in enumerate(roles)
    ]
    return joined.groupBy(*df.columns).agg(*pivot_exprs)


def join_roles(
    df: DataFrame,
    lookup_df: DataFrame,
    value_col: str,
    roles: Mapping[str, Column],
    default: float,
) -> DataFrame:
    """Like :func:`lookup_roles`, but allow duplicate lookup keys and return one row per combination of matches.

    These joins have a high fan-out, but Spark splits partitions by input size only. The rows are therefore
    salted, and the lookup table is restricted to the key and salt pairs they use. An unmatched key gets one
    lookup row with the ``default`` value, so every role can use an inner join.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    salted = with_row_id(df, "_salt").withColumn(
        "_salt", F.pmod("_salt", F.lit(SALTS_PER_PARTITION * num_partitions))
    )
    salted_keys = salted.select(
        F.explode(F.array(*roles.values())).alias("key"), "_salt"
    ).distinct()
    matches = materialize(
        left_join_many(salted_keys, lookup_df.select("key", value_col)).fillna(
            {value_col: default}
        )
    )
    # If the matches are small enough to broadcast, this is the only shuffle that distributes the work.
    joined = salted.repartition(num_partitions, "_salt")
    for name, key in roles.items():
        role_matches = matches.withColumnRenamed(value_col, name)
        joined = join_on(
            joined, role_matches, [key, "_salt"], ["key", "_salt"], null_safe=True
        )
    return joined.drop("_salt")


def _as_list(keys: Keys) -> list:
    return [keys] if isinstance(keys, (str, Column)) else list(keys)


def _key_aliases(prefix: str, keys: list[ColumnOrName]) -> dict[str, Column]:
    first_key, *other_keys = keys
    key_exprs = [F.concat(first_key, F.lit("")), *map(as_column, other_keys)]
    return {f"{prefix}_{i}": expr for i, expr in enumerate(key_exprs)}
