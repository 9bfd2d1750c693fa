"""Graph algorithms implemented as iterative joins and aggregations.

Each algorithm runs to convergence and traverses a chain in a number of iterations logarithmic in its length.
Neighbours are aggregated rather than collected into arrays, so nodes can have any degree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.operators.joins import distinct_keys, join_on, semi_join, lookup
from kitstock.operators.lineage import LoopState, materialize

# ``reachable_pairs`` doubles the path length only if the join yields at most this many rows per known pair.
MAX_JOIN_GROWTH = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``source``-``target`` edges with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until every component is a star centred on its smallest node.
    """
    oriented_edges = edges.filter("source != target").selectExpr(
        "greatest(source, target) as source", "least(source, target) as target"
    )
    state = LoopState(oriented_edges.distinct(), checksum=_checksum("source", "target"))
    while state.changed("checksum"):
        state.advance(_small_star(_large_star(state.rows)))
    roots = state.rows.selectExpr("target as node", "target as component").distinct()
    return roots.union(state.rows.select("source", "target"))


def nearest_goals(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the nearest ``goal`` and its distance in ``hops`` for each ``source`` that can reach one.

    ``goals`` has one ``goal`` value per ``key``. Ties in distance are broken by the smallest value.
    No edge may start at a goal.

    Each source tracks its best goal so far and its open routes. An iteration looks up the best goal known
    at each route's endpoint. If the endpoint has exactly one open route, the two routes are concatenated
    (pointer jumping), which doubles the distance covered along a chain without adding rows.
    """
    routes = lookup(edges, goals, "target").withColumn("hops", F.lit(1).cast("bigint"))
    state = LoopState(
        _shortest_routes(routes),
        checksum=_checksum(
            F.expr("if(target is null, struct(source, hops, goal), null)")
        ),
        open_routes=F.count("target"),
    )
    # Any longer route must contain a cycle.
    max_hops = state.figures["open_routes"]
    while state.figures["open_routes"] and state.changed("checksum"):
        extended = _extend_routes(state.rows)
        state.advance(
            _shortest_routes(extended.filter(f"goal is not null or hops <= {max_hops}"))
        )
    return state.rows.filter("target is null").select("source", "hops", "goal")


def reachable_pairs(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of edges with a ``weight``, one row per ``source``-``target`` pair.

    ``depth`` is the shortest path length. ``weight`` is the product of the edge weights, summed over all paths.
    A source that reaches a cycle has infinitely many paths, so its ``weight`` is null and ``circular`` is true.

    The state covers all paths up to a given length. ``tip`` is the weight contributed by paths of exactly that
    length, which form the frontier for the next iteration. Joining the frontier to the state doubles the length
    covered. If that join would produce the same pairs many times, as in a dense graph, the frontier is extended
    by single edges instead, which keeps the join size proportional to the result.
    """
    state = LoopState(
        edges.selectExpr("source", "target", "1 as depth", "weight", "weight as tip"),
        pairs=F.count("*"),
    )
    direct_edges = materialize(state.rows)
    max_depth = 1
    while True:
        flagged = _with_cycle_flag(state.rows)
        # For sources that reach a cycle only shortest paths matter, so extend only the deepest pairs.
        frontier = flagged.filter(
            f"tip is not null and (not circular or depth = {max_depth})"
        )
        out_degrees = state.rows.groupBy(F.col("source").alias("key")).count()
        join_row_count = (
            lookup(frontier, out_degrees, "target").agg(F.sum("count")).first()[0]
        )
        if not join_row_count:
            return flagged.selectExpr(
                "source",
                "target",
                "depth",
                "circular",
                "if(circular, null, weight) as weight",
            )
        can_double = join_row_count <= MAX_JOIN_GROWTH * state.figures["pairs"]
        state.advance(
            _merge_routes(
                state.rows,
                _extend(
                    frontier, state.rows if can_double else direct_edges, max_depth
                ),
            )
        )
        max_depth += max_depth if can_double else 1


def _checksum(*columns: Column | str) -> Column:
    """Build an order-independent checksum of the rows, ignoring those whose first column is null."""
    return F.bit_xor(F.when(F.isnotnull(columns[0]), F.xxhash64(*columns)))


def _smallest_targets(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("source").alias("key")).agg(
        F.min("target").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest one. Edges point from larger to smaller."""
    joined = lookup(edges, _smallest_targets(edges), "target")
    return joined.selectExpr("source", "coalesce(smallest, target) as target")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _smallest_targets(edges), "source")
    return joined.selectExpr(
        "if(target = smallest, source, target) as source", "smallest as target"
    ).distinct()


def _shortest_routes(routes: DataFrame) -> DataFrame:
    """Keep each source's best goal (with a null ``target``) and its shortest route to each non-goal target."""
    return (
        routes.filter("goal is not null or source != target")
        .groupBy("source", F.expr("if(goal is null, target, null) as target"))
        .agg(F.min(F.struct("hops", "goal")).alias("best"))
        .select("source", "target", "best.hops", "best.goal")
    )


def _extend_routes(routes: DataFrame) -> DataFrame:
    """Emit two rows per route: its continuation and its endpoint's best goal. Either may be a null placeholder."""
    endpoints = routes.groupBy(F.col("source").alias("key")).agg(
        F.expr("min(if(target is null, hops, null)) as goal_hops"),
        F.expr("min(goal) as end_goal"),
        F.expr("count(target) as ways_on"),
        F.expr("min(target) as next_target"),
        F.expr("min(if(target is null, null, hops)) as next_hops"),
    )
    route_expr = """struct(
        case when ways_on = 1 then next_target when ways_on > 1 then target end as target,
        if(ways_on = 1, hops + next_hops, hops) as hops,
        goal)"""
    goal_expr = (
        "struct(string(null) as target, hops + goal_hops as hops, end_goal as goal)"
    )
    return lookup(routes, endpoints, "target").selectExpr(
        "source", f"inline(array({route_expr}, {goal_expr}))"
    )


def _with_cycle_flag(pairs: DataFrame) -> DataFrame:
    """Add a ``circular`` flag that is true when the source is known to reach a cycle."""
    cycle_nodes = pairs.filter("source = target").selectExpr("source as key")
    cyclic_sources = distinct_keys(semi_join(pairs, cycle_nodes, "target"), "source")
    return lookup(
        pairs, cyclic_sources.withColumn("circular", F.lit(True)), "source"
    ).fillna({"circular": False})


def _extend(tips: DataFrame, steps: DataFrame, length: int) -> DataFrame:
    """Extend the frontier paths in ``tips``, all of the given ``length``, by each matching path in ``steps``."""
    prefixes = tips.selectExpr("source", "target as midpoint", "tip as lead_in")
    return join_on(
        prefixes, steps.withColumnRenamed("source", "key"), "midpoint", "key"
    ).selectExpr(
        "source",
        "target",
        f"depth + {length} as depth",
        "lead_in * weight as weight",
        "lead_in * tip as tip",
    )


def _merge_routes(pairs: DataFrame, extended_routes: DataFrame) -> DataFrame:
    return (
        extended_routes.unionByName(pairs.drop("tip"), allowMissingColumns=True)
        .groupBy("source", "target")
        .agg(
            F.min("depth").alias("depth"),
            F.sum("weight").alias("weight"),
            F.sum("tip").alias("tip"),
        )
    )
