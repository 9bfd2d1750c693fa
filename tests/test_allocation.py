"""Allocations are not unique, so these tests check invariants: the result must be feasible and maximal."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException

from kitstock.jobs.kits import kit_stock_allocation
from kitstock.jobs.kits_sql import KIT_CLAIMS_SQL
from kitstock.operators.allocation import allocate
from tests.support import (
    assert_rows_equal,
    get_data_folder,
    make_dataframe,
    collect_rows,
    run_sql,
    settings,
    write_source,
)

CLAIMS_SCHEMA = (
    "claimant string, resource string, need double, supply double, wanted bigint"
)


def assert_feasible_and_maximal(claims, allocated):
    remaining = {}
    needs = defaultdict(Counter)
    requested = {}
    for claimant, resource, need, supply, max_units in claims:
        needs[claimant][resource] += Fraction(str(round(need, 9)))
        remaining[resource], requested[claimant] = Fraction(str(supply)), max_units
    for claimant, units in allocated.items():
        assert 0 <= units <= requested[claimant]
        for resource, need in needs[claimant].items():
            remaining[resource] -= units * need
    assert min(remaining.values()) >= 0
    for claimant, max_units in requested.items():
        is_blocked = any(
            need > remaining[resource] for resource, need in needs[claimant].items()
        )
        assert allocated.get(claimant, 0) == max_units or is_blocked, claimant


def test_contended_allocation_is_valid_and_independent_of_partitioning(spark):
    rng = random.Random(5)
    supplies = {
        f"r{i}": rng.choice([0.0, 0.3, 1.0, 7.5, 30.0, 200.0, 1e30]) for i in range(40)
    } | {"hot": 60.0}
    claims = [
        (
            f"c{i}",
            resource,
            rng.choice([0.1, 0.5, 1.0, 2.0, 4.0]),
            supplies[resource],
            i % 9,
        )
        for i in range(150)
        for resource in sorted({*rng.sample(sorted(supplies), 2), *["hot"][: i % 2]})
    ]
    allocated = dict(
        collect_rows(allocate(make_dataframe(spark, claims, CLAIMS_SCHEMA)))
    )
    assert_feasible_and_maximal(claims, allocated)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            dict(
                collect_rows(
                    allocate(make_dataframe(spark, claims[::-1], CLAIMS_SCHEMA))
                )
            )
            == allocated
        )


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_kit_allocation_is_feasible_and_maximal(spark, odd_source, tables):
    source = odd_source if tables == "odd" else get_data_folder(tables)
    claims = collect_rows(run_sql(source, KIT_CLAIMS_SQL))
    result = kit_stock_allocation(spark, source).toArrow()
    assert_rows_equal(
        result.select(["part", "upper_limit"]),
        {(claim[0], claim[4]) for claim in claims},
    )
    assert_feasible_and_maximal(
        claims, {part: units for part, _, units in collect_rows(result)}
    )


def test_base_stock_is_allocated_evenly_across_kits(spark, tmp_path):
    kits = ["X46-1_a", "X46-1_b", "X46-1_999999999", "X46-1_c"]
    listings = [("S", "6112 Assembled", "", *kits)]
    source = write_source(
        tmp_path,
        products=[("X46-1",)],
        inventory=[("X46-1", "L", 7.5, 1)],
        listings=listings,
    )
    assert_rows_equal(
        kit_stock_allocation(spark, source), list(zip(kits, [7, 7, 0, 7], [3, 2, 0, 2]))
    )


@pytest.mark.parametrize(("need", "supply"), [(1e-13, 1.0), (2e18, 1.0), (6e17, 1e30)])
def test_out_of_range_amounts_raise(spark, need, supply):
    with pytest.raises(SparkRuntimeException, match="too small or too large"):
        allocate(
            make_dataframe(
                spark,
                [(claimant, "bolt", need, supply, 1) for claimant in "ab"],
                CLAIMS_SCHEMA,
            )
        ).collect()
