"""Allocation of limited resources among claimants that each need several resources at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.operators.joins import join_on
from kitstock.operators.lineage import LoopState, materialize
from kitstock.operators.ordered import OrderedGroups

# Amounts are fixed-point with 12 decimal places, so sums are exact and independent of addition order.
_FIXED_POINT_SCALE = 1e12
_MAX_AMOUNT = 1e18


def allocate(claims: DataFrame) -> DataFrame:
    """Give each ``claimant`` an integer number of units, ``allocated``, without exceeding any resource's supply.

    ``claims`` has one row per ``claimant`` and ``resource``, with the per-unit ``need`` (positive), the
    resource's ``supply`` (non-negative) and the maximum units ``wanted`` by the claimant. Claimants that
    get nothing are omitted. The result is maximal: no claimant with unmet demand could get one more unit.

    Each iteration ranks the claimants of every resource in the same fixed pseudorandom order, and grants each
    what all its resources can cover after higher-priority claims. Supply that was reserved but not used is released
    for the next iteration. The top-priority claimant always gets a grant, and in practice most do.

    The job fails on amounts outside the fixed-point range: a need outside 1e-12 to 1e18, or a resource whose supply
    and total demand both exceed 1e18.
    """
    is_supply_capped = F.col("supply") > _MAX_AMOUNT
    is_in_range = F.col("need").between(1 / _FIXED_POINT_SCALE, _MAX_AMOUNT)
    is_in_range &= ~is_supply_capped | (F.col("wanted") * F.col("need") <= _MAX_AMOUNT)
    fixed_point_claims = claims.select(
        "claimant",
        "resource",
        F.xxhash64("claimant").alias("ticket"),
        _require_countable(is_in_range, _to_fixed_point(F.col("need"))).alias("need"),
        # Capping the supply is safe as long as it still covers all claims, which ``_compute_grants`` checks.
        _to_fixed_point(F.least("supply", F.lit(_MAX_AMOUNT))).alias("supply"),
        is_supply_capped.alias("is_vast"),
        "wanted",
    )
    queues = OrderedGroups.of(
        materialize(fixed_point_claims), ["resource"], ["ticket", "claimant"]
    )
    state = LoopState(_cap_to_feasible(queues.sliced), claims=F.count("*"))
    grants = [queues.rows.selectExpr("claimant", "wanted as granted").limit(0)]
    while state.figures["claims"]:
        grants.append(materialize(_compute_grants(queues.over(state.rows))))
        state.advance(_cap_to_feasible(_apply_grants(state.rows, grants[-1])))
    totals = (
        reduce(DataFrame.union, grants)
        .groupBy("claimant")
        .agg(F.sum("granted").alias("allocated"))
    )
    return totals.filter("allocated > 0")


def _require_countable(is_in_range: Column, value: Column) -> Column:
    error_message = F.concat(
        F.lit("The amounts of "),
        "resource",
        F.lit(" are too small or too large to be counted"),
    )
    return F.when(is_in_range, value).otherwise(F.raise_error(error_message))


def _to_fixed_point(amount: Column) -> Column:
    """Scale the integer and fractional parts separately, since Spark would lose precision on one wide product."""
    decimal = amount.cast("decimal(34, 15)")
    fraction = (decimal % 1).cast("decimal(16, 15)")
    scale = F.lit(int(_FIXED_POINT_SCALE))
    return (F.floor(decimal) * scale + F.floor(fraction * scale)).cast("decimal(38, 0)")


def _max_units_for(amount: str) -> Column:
    """Return the number of units that ``amount`` of the row's resource can cover, capped at ``wanted``."""
    return F.expr(f"least(greatest({amount}, 0), wanted * need) div need")


def _cap_to_feasible(claims: DataFrame) -> DataFrame:
    """Cap ``wanted`` at what each claimant could get without contention, and drop claimants capped to zero."""
    feasible = claims.groupBy("claimant").agg(
        F.min(_max_units_for("supply")).alias("wanted")
    )
    return join_on(claims.drop("wanted"), feasible.filter("wanted > 0"), "claimant")


def _compute_grants(queues: OrderedGroups) -> DataFrame:
    """Compute the units ``granted`` to each claimant, assuming all higher-priority claims are met in full."""
    cumulative_claims = queues.with_running_sum(claimed=F.expr("wanted * need")).rows
    available_units = _max_units_for("supply - claimed + wanted * need")
    granted = F.min(
        _require_countable(F.expr("not is_vast or claimed <= supply"), available_units)
    )
    return cumulative_claims.groupBy("claimant").agg(granted.alias("granted"))


def _apply_grants(claims: DataFrame, grants: DataFrame) -> DataFrame:
    """Subtract the grants from supply and demand, and return the claims that are still unmet."""
    joined = join_on(claims, grants, "claimant")
    usage = joined.groupBy("resource").agg(F.expr("sum(granted * need) as used"))
    remaining = {
        "supply": F.expr("supply - used"),
        "wanted": F.expr("wanted - granted"),
    }
    return (
        join_on(joined.filter("wanted > granted"), usage, "resource")
        .withColumns(remaining)
        .drop("granted", "used")
    )
