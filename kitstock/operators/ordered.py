"""Window calculations over ordered groups of any size.

A plain window sends a whole group to one task, and one shelf can hold a third of the update log. Here
groups are cut into slices of about equal size. Each slice is a window of its own, and what passes from one
slice to the next is worked out from a row or two per slice.

The cuts are rows picked by their hash, so they fall where the rows are, whether those are spread over weeks
or crowd into one second, and a task that is run again finds the same ones. Their number has a fixed bound;
that, and not the data, sets the size of everything that is broadcast or gathered per group.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kitstock.operators.lineage import materialize
from kitstock.session import shuffle_partitions

# Slices vary in size, so each partition gets several and they even out.
SLICES_PER_PARTITION = 8
MIN_SLICE_ROWS = 4096
MIN_SLICES, MAX_SLICES = 2**6, 2**17

# Where the session's partitions would hold more rows than this on average, a look back is spread over more.
ROWS_PER_PARTITION = 2**20

_HELPER_COLUMNS = ("_everything", "_slice", "_is_split", "_ends_slice")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``, which are never null, in ascending ``order`` with nulls first."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    partitions: int
    # Straight after ``distinct``, the rows as they were before it.
    with_copies: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slices: int | None = None,
    ) -> OrderedGroups:
        """Cut the rows into about ``slices`` slices. Without keys they are all one group.

        The rows are read more than once, so they should be a scan rather than the end of a long plan.
        """
        if not keys:
            # Always 0. A literal key would turn the joins below into nested loops.
            rows = rows.withColumn(
                "_everything", F.pmod(F.hash(F.isnull(order[0])), F.lit(1))
            )
            keys = ["_everything"]
        row_count = rows.count()
        partitions = max(
            shuffle_partitions(rows.sparkSession),
            math.ceil(row_count / ROWS_PER_PARTITION),
        )
        slices = slices or _default_slice_count(row_count, partitions)
        search_steps = slices.bit_length()
        cuts = _sample_slice_boundaries(
            rows, keys, order, max(row_count // slices, 1), at_most=2**search_steps - 1
        )

        position = f"struct({', '.join(order)})"
        found = rows.join(F.broadcast(cuts), list(keys), "left").withColumn(
            "_slice", F.lit(0)
        )
        # A binary search for the number of cuts before the row, unrolled so that it is compiled.
        for step in (2**power for power in reversed(range(search_steps))):
            ahead = f"if(get(_cuts, _slice + {step - 1}) < {position}, _slice + {step}, _slice)"
            found = found.withColumn("_slice", F.expr(ahead))
        flags = [
            "_cuts is not null as _is_split",
            f"get(_cuts, _slice) <=> {position} as _ends_slice",
        ]
        return cls(
            found.selectExpr(*rows.columns, "_slice", *flags),
            tuple(keys),
            tuple(order),
            partitions,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(*_HELPER_COLUMNS)

    def over(self, sliced: DataFrame) -> OrderedGroups:
        """The same cuts over rows that were derived from :attr:`sliced`."""
        return replace(self, sliced=sliced, with_copies=None)

    def distinct(self) -> OrderedGroups:
        """Keep one of the rows that are equal in every column.

        If :meth:`with_previous` comes next, the copies are dropped in its sort, where they lie side by side.
        That saves a shuffle, and a hash table of all the rows that a task reads.
        """
        return replace(self, sliced=self.sliced.distinct(), with_copies=self.sliced)

    def with_previous(self, **columns: Column | str) -> OrderedGroups:
        """Add, under each new name, a column's value in the row before; null in a group's first row.

        The order must have no ties. The last row of a slice is lent to the next one to be looked back at.
        """
        if self.with_copies is None:
            overlapping, window, is_copy = (
                self._overlapping(self.sliced),
                self._in_slice,
                F.lit(False),
            )
        else:
            overlapping = self._overlapping(self.with_copies)
            values = [
                name
                for name in self.rows.columns
                if name not in (*self.keys, *self.order)
            ]
            window = self._in_slice.orderBy(*self.order, *values)
            # ``_lent`` is never null, so a first row of nulls is not taken for a copy of the nothing before it.
            unchanged = [
                F.lag(name).over(window).eqNullSafe(F.col(name))
                for name in (*self.order, *values, "_lent")
            ]
            is_copy = reduce(operator.and_, unchanged)
        previous = {
            name: F.lag(column).over(window) for name, column in columns.items()
        }
        compared = overlapping.withColumns({**previous, "_is_copy": is_copy})
        return self.over(
            compared.filter("_lent = 0 and not _is_copy").drop("_lent", "_is_copy")
        )

    def with_running_sum(self, **values: Column) -> OrderedGroups:
        """Add the sum of each value, which is never null, up to and including the row and its ties."""
        return self._with_running(
            values, F.sum, lambda own, carried: own + F.coalesce(carried, F.lit(0))
        )

    def with_running_max(self, **values: Column) -> OrderedGroups:
        """Add the greatest of each value up to and including the row and its ties; null while all are null."""
        return self._with_running(values, F.max, F.greatest)

    def with_latest(self, **values: Column) -> OrderedGroups:
        """Add the latest of each value that is not null, up to and including the row."""
        stamped = {
            name: F.when(
                value.isNotNull(), F.struct(*self.order, value.alias("_value"))
            )
            for name, value in values.items()
        }
        latest = self._with_running(stamped, F.max, F.coalesce).sliced
        return self.over(
            latest.withColumns({name: F.col(f"{name}._value") for name in values})
        )

    def with_rank(self, name: str, weight: str) -> OrderedGroups:
        """Add 1 plus the weight of all rows that are strictly earlier, so that ties share a rank."""
        ties = F.sum(weight).over(
            self._in_slice.rangeBetween(Window.currentRow, Window.currentRow)
        )
        summed = self.with_running_sum(**{name: F.col(weight)}).sliced
        return self.over(summed.withColumn(name, F.col(name) - ties + 1))

    def runs(self, value: Column, clock: str) -> DataFrame:
        """The first row of every maximal run of rows with the same ``value``, which is never null.

        ``run_rows`` counts the run's rows, and ``run_end`` is the ``clock`` of the next run, if any.
        """
        columns = [*self.rows.columns, "run_rows", "run_end"]
        pieces = self._runs_in_slices(value, clock)
        at_a_cut = F.expr("_is_split and (_row_no = 1 or _is_last)")
        joined_up = self._join_up(pieces.filter(at_a_cut), clock)
        return (
            pieces.filter(~at_a_cut).select(*columns).union(joined_up.select(*columns))
        )

    def _overlapping(self, sliced: DataFrame) -> DataFrame:
        """The rows, with those that end a slice once more in the next one, where ``_lent`` is 1."""
        lent = F.expr("explode(if(_ends_slice, array(0, 1), array(0)))")
        overlapping = sliced.withColumn("_lent", lent).withColumn(
            "_slice", F.expr("_slice + _lent")
        )
        if self.partitions <= shuffle_partitions(sliced.sparkSession):
            # A fixed number would keep adaptive execution from merging small partitions.
            return overlapping
        return overlapping.repartition(
            self.partitions, *self.keys, "_slice", "_is_split"
        )

    def _runs_in_slices(self, value: Column, clock: str) -> DataFrame:
        window = self._in_slice
        whole_slice = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        numbered = self.sliced.withColumns(
            {
                "_value": value,
                "_row_no": F.row_number().over(window),
                "_slice_rows": F.count("*").over(whole_slice),
                "_continues": F.lag(value).over(window).eqNullSafe(value),
            }
        )
        next_row_no = F.lead("_row_no").over(window)
        return numbered.filter("not _continues").withColumns(
            {
                "run_rows": F.coalesce(next_row_no, F.col("_slice_rows") + 1)
                - F.col("_row_no"),
                "run_end": F.lead(clock).over(window),
                "_is_last": next_row_no.isNull(),
            }
        )

    def _join_up(self, pieces: DataFrame, clock: str) -> DataFrame:
        """Merge runs across cuts, given the first and the last piece of every slice."""
        in_group = Window.partitionBy(*self.keys).orderBy("_slice", "_row_no")
        same_value = F.lag("_value").over(in_group).eqNullSafe(F.col("_value"))
        linked = pieces.withColumns(
            {
                "_continues": (F.col("_row_no") == 1) & same_value,
                "run_end": F.when(
                    F.col("_is_last"), F.lead(clock).over(in_group)
                ).otherwise(F.col("run_end")),
            }
        ).withColumn("_run_no", F.count_if(~F.col("_continues")).over(in_group))
        in_run = (
            Window.partitionBy(*self.keys, "_run_no")
            .orderBy("_slice", "_row_no")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        whole = {
            "run_rows": F.sum("run_rows").over(in_run),
            "run_end": F.last("run_end").over(in_run),
        }
        return linked.withColumns(whole).filter("not _continues")

    def _with_running(
        self, values: dict[str, Column], aggregate, combine
    ) -> OrderedGroups:
        """Aggregate within the slice, and combine that with the aggregate of all earlier slices."""
        slice_id = [*self.keys, "_slice"]
        totals = (
            self.sliced.filter("_is_split")
            .groupBy(*slice_id)
            .agg(*[aggregate(value).alias(name) for name, value in values.items()])
        )
        earlier = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carried = {name: f"_carried_{name}" for name in values}
        carry = totals.select(
            *slice_id,
            *[aggregate(name).over(earlier).alias(carried[name]) for name in values],
        )
        running = {
            name: combine(aggregate(value).over(self._in_slice), F.col(carried[name]))
            for name, value in values.items()
        }
        with_carry = self.sliced.join(F.broadcast(carry), slice_id, "left")
        return self.over(with_carry.withColumns(running).drop(*carried.values()))

    @property
    def _in_slice(self) -> WindowSpec:
        # ``_is_split`` follows from the keys; naming it lets a filter on it pass through to the scan.
        return Window.partitionBy(*self.keys, "_slice", "_is_split").orderBy(
            *self.order
        )


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    time: str,
    sequence: str,
    value: str,
) -> DataFrame:
    """Give each event the ``value`` of its key's last change at or before its time; null if there is none.

    Both sides have ``key``, ``time`` and a ``sequence`` that orders rows of the same time. A change with a
    null time holds from the beginning, and its value is never null. The sides are sorted into one history,
    so no event is ever paired with more than the one change.
    """
    sides = changes.withColumn("_is_event", F.lit(False)), events.withColumn(
        "_is_event", F.lit(True)
    )
    history = materialize(DataFrame.unionByName(*sides, allowMissingColumns=True))
    filled = OrderedGroups.of(
        history, [key], [time, "_is_event", sequence]
    ).with_latest(_found=F.col(value))
    return filled.rows.filter("_is_event").select(
        *events.columns, F.col("_found").alias(value)
    )


def _default_slice_count(row_count: int, partitions: int) -> int:
    """A power of two, so that the bound on the cuts is twice their expected number."""
    useful = min(
        SLICES_PER_PARTITION * partitions, row_count // MIN_SLICE_ROWS, MAX_SLICES
    )
    return 2 ** (max(useful, MIN_SLICES) - 1).bit_length()


def _sample_slice_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    one_in: int,
    at_most: int,
) -> DataFrame:
    """The positions of about one row in ``one_in``, as a sorted array ``_cuts`` per group."""
    draw = F.xxhash64(*keys, *order)
    picked = (
        rows.select(*keys, *order).filter(F.pmod(draw, F.lit(one_in)) == 0).distinct()
    )
    bounded = picked.orderBy(draw, *keys, *order).limit(at_most)
    return bounded.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts")
    )
