"""Tests that sliced window operations match plain Python results regardless of the number of slices."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from kitstock.operators.ordered import OrderedGroups, as_of_join
from tests.support import assert_rows_equal, make_dataframe, collect_rows, settings

SCHEMA = "shelf string, tick int, level int"


def generate_groups():
    rng = random.Random(7)
    sizes = {"hot": 300, "warm": 40, "": 2, "single": 1}
    groups = [
        [(shelf, tick, rng.choice([0, 0, 0, 0, 1, 5])) for tick in range(size)]
        for shelf, size in sizes.items()
    ]
    return [*groups, [("steady", tick, 3) for tick in [None, *range(60)]]]


GROUPS = generate_groups()
ROWS = [row for group in GROUPS for row in group]


@pytest.fixture(params=[1, 16, 512], ids=["whole", "sliced", "row by row"])
def groups(spark, request):
    with_duplicates_df = make_dataframe(spark, ROWS[::-1] + ROWS[::3], SCHEMA)
    return OrderedGroups.of(
        with_duplicates_df, ["shelf"], ["tick"], slices=request.param
    ).distinct()


def test_with_previous_lags_by_one_row(groups):
    expected = [
        (*row, prev_row[2])
        for group in GROUPS
        for row, prev_row in zip(group, [(None,) * 3, *group])
    ]
    assert_rows_equal(groups.with_previous(before="level").rows, expected)


@pytest.mark.parametrize("slices", [1, 512])
def test_distinct_removes_only_exact_duplicates(spark, slices):
    rows = [
        ("a", None, None),
        ("a", 1, None),
        ("a", 1, 2),
        ("a", 1, 3),
        ("a", 2, 3),
        ("b", 2, 3),
    ]
    groups = OrderedGroups.of(
        make_dataframe(spark, rows * 3, SCHEMA), ["shelf"], ["tick"], slices=slices
    )
    assert_rows_equal(
        groups.distinct().with_previous(before="level").rows.drop("before"), rows
    )


@pytest.mark.parametrize("size", [8_000, 80_000])
def test_with_previous_keeps_partition_size_bounded_as_input_grows(
    spark, monkeypatch, size
):
    monkeypatch.setattr("kitstock.operators.ordered.ROWS_PER_PARTITION", 1000)
    df = spark.range(size).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) as shelf", "id"
    )
    history_df = (
        OrderedGroups.of(df, ["shelf"], ["id"], slices=512)
        .distinct()
        .with_previous(before="id")
        .rows
    )
    is_correct = F.expr("before <=> if(shelf = 'hot' and id > 0, id - 3, null)")
    # AQE would otherwise coalesce these small partitions into one.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_counts = [
            count
            for _, count in collect_rows(
                history_df.groupBy(F.spark_partition_id()).agg(F.count_if(is_correct))
            )
        ]
    assert sum(row_counts) == size
    assert max(row_counts) < 3000


def test_with_running_sum_accumulates_per_group(groups):
    expected = [
        (*row, total)
        for group in GROUPS
        for row, total in zip(group, accumulate(row[2] for row in group))
    ]
    assert_rows_equal(groups.with_running_sum(total=F.col("level")).rows, expected)


def test_with_latest_forward_fills_nulls(groups):
    expected = []
    for group in GROUPS:
        filled_levels = accumulate(
            (row[2] or None for row in group), lambda acc, level: level or acc
        )
        expected += [(*row, level) for row, level in zip(group, filled_levels)]
    assert_rows_equal(groups.with_latest(latest=F.nullifzero("level")).rows, expected)


def test_runs_collapses_consecutive_equal_values(groups):
    expected = []
    for group in GROUPS:
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[2])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        expected += [(*run[0], len(run), end) for run, end in zip(runs, ends)]
    assert_rows_equal(groups.runs(F.col("level"), "tick"), expected)


def test_ties_share_same_global_rank(spark):
    rows = [("", i // 3, i % 4 + 1) for i in range(90)]
    ranked = OrderedGroups.of(
        make_dataframe(spark, rows, SCHEMA), [], ["tick"], slices=16
    ).with_rank("rank", weight="level")
    assert_rows_equal(
        ranked.rows,
        [
            (*row, 1 + sum(other[2] for other in rows if other[1] < row[1]))
            for row in rows
        ],
    )


def test_hot_key_with_identical_timestamps_is_split_into_small_slices(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) as shelf", "0 as second", "id"
    )
    sliced_df = OrderedGroups.of(df, ["shelf"], ["second", "id"], slices=256).sliced
    (max_slice_size,) = collect_rows(
        sliced_df.groupBy("shelf", "_slice").count().agg(F.max("count"))
    )[0]
    assert max_slice_size < 20_000 / 10


def test_as_of_join_matches_latest_change_at_or_before_event(spark):
    events = [
        ("a", 1, 1),
        ("a", 5, 2),
        ("a", 9, 3),
        ("b", 1, 4),
        ("b", 2, 5),
        ("c", 1, 6),
    ]
    changes = [
        ("a", None, None, 10),
        ("a", 5, 8, 30),
        ("a", 5, 7, 20),
        ("a", 10, 1, 40),
        ("b", 2, 9, 50),
    ]
    events_df = make_dataframe(spark, events, "part string, tick int, id int")
    changes_df = make_dataframe(
        spark, changes, "part string, tick int, id int, cost int"
    )
    joined_df = as_of_join(events_df, changes_df, "part", "tick", "id", "cost")
    assert_rows_equal(
        joined_df.select("id", "cost"),
        [(1, 10), (2, 30), (3, 30), (4, None), (5, 50), (6, None)],
    )
