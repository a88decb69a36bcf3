"""Graph algorithms implemented as iterative joins over an edge list from `node` to `parent`.

There is no depth limit. Each iteration replaces edges with longer shortcuts (pointer jumping)
without adding any, so a chain of n edges takes about log2(n) iterations. Distances advance one
level per iteration only where every node has several unresolved parents. The state is materialized
after each iteration to truncate lineage and survive executor loss; older states are deleted.
High-degree nodes cause no skew: their edges are aggregated map-side and joined with `lookup_join`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.operators.joins import lookup_join
from tamiz.runtime.scratch import IterationScratch, materialize, materialize_counting

# Shortcuts inside a cycle double in length on every iteration; no real path comes near this cap.
_LONGEST_SHORTCUT = 2**60


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` connected to another node, with `root`, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its smallest node.
    """
    state = materialize(
        links.filter(F.col("node") != F.col("parent")).select(
            F.greatest("node", "parent").alias("high"),
            F.least("node", "parent").alias("low"),
        )
    )
    scratch = IterationScratch(links.sparkSession)
    while True:
        with scratch.next():
            state, counts = materialize_counting(
                _small_star(_large_star(state)), moved=F.col("moved")
            )
        if not counts["moved"]:
            members = state.select(
                F.explode(F.array("high", "low")).alias("node"),
                F.col("low").alias("root"),
            )
            return members.distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Replace the low endpoint of each edge with that node's smallest lower neighbour, if it has one."""
    min_neighbours = links.groupBy(F.col("high").alias("via")).agg(
        F.min("low").alias("least")
    )
    return lookup_join(
        links.select("high", F.col("low").alias("via")), min_neighbours, ["via"], "left"
    ).select(
        "high",
        F.coalesce("least", "via").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other lower neighbours to that one."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    is_min_edge = F.col("low") == F.col("least")
    return (
        lookup_join(links, min_neighbours, ["high"])
        .select(
            F.when(is_min_edge, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("least").alias("low"),
            (F.col("moved") | ~is_min_edge).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def longest_path_lengths(links: DataFrame) -> DataFrame:
    """Return each `node` with `steps`, the length of its longest path, or null if it reaches a cycle.

    Only nodes with an outgoing edge are included. Once an iteration resolves no edges, all
    remaining edges lead into cycles.
    """
    seeded_edges = links.select(
        "node", F.explode(F.array("parent", F.lit(None))).alias("parent")
    )
    initial_state = _initial_state(seeded_edges).withColumn(
        "steps", F.lit(1).cast("bigint")
    )
    state, counts = materialize_counting(initial_state, open=_is_edge())
    prev_open_count = None
    scratch = IterationScratch(links.sparkSession)
    while counts["open"] not in (0, prev_open_count):
        prev_open_count = counts["open"]
        with scratch.next():
            state, counts = materialize_counting(
                _merge_candidates(_propagate_distances(state, F.max), F.max),
                open=_is_edge(),
            )
    return state.groupBy("node").agg(
        F.when(F.count("parent") == 0, F.max("steps")).alias("steps")
    )


def find_nearest_sources(
    links: DataFrame, gate_edges: DataFrame | None = None
) -> DataFrame:
    """Return each `node` with its nearest source (`origin`, the smallest on ties) and the distance in `steps`.

    An edge with a null `parent` marks its node as a source. Nodes that reach no source are omitted.
    `gate_edges` define AND gates: a gate node is reached only once all of its parents are, and
    takes the maximum of their distances.
    """
    convergence_metrics = {"open": _is_edge(), "improved": ~_is_edge() & F.col("fresh")}
    state = _initial_state(links)
    if gate_edges is not None:
        gate_edges = materialize(gate_edges)
        # A self-loop keeps each gate unresolved, so its incoming edges are not dropped too early.
        self_loops = _initial_state(
            gate_edges.select("node", F.col("node").alias("parent")).distinct()
        )
        state = state.unionByName(self_loops.withColumn("steps", F.lit(0)))
    state, counts = materialize_counting(state, **convergence_metrics)
    scratch = IterationScratch(links.sparkSession)
    while counts["open"] and counts["improved"]:
        with scratch.next():
            candidates = _propagate_distances(state, F.min)
            if gate_edges is not None:
                candidates = candidates.unionByName(
                    _resolve_gates(gate_edges, state), allowMissingColumns=True
                )
            state, counts = materialize_counting(
                _merge_candidates(candidates, F.min), **convergence_metrics
            )
    return (
        state.filter(~_is_edge())
        .groupBy("node")
        .agg(F.min("steps").alias("steps"), F.min("origin").alias("origin"))
    )


def _is_edge() -> Column:
    """Check whether a state row is an edge of length `steps`; a row with no parent holds the best distance so far."""
    return F.col("parent").isNotNull()


def _initial_state(links: DataFrame) -> DataFrame:
    return links.select(
        "node",
        "parent",
        _is_edge().cast("bigint").alias("steps"),
        F.when(~_is_edge(), F.col("node")).alias("origin"),
        F.lit(True).alias("fresh"),
    )


def _propagate_distances(
    state: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Propagate candidate distances from parents to children, and compress paths by pointer jumping.

    An edge to a parent with no outgoing edges is resolved and dropped. An edge to a parent with
    exactly one outgoing edge skips that parent. All other edges are kept.
    """
    parents = state.groupBy(F.col("node").alias("via")).agg(
        agg_func(F.when(~_is_edge(), F.struct("steps", "origin"))).alias("answer"),
        F.count("parent").alias("links"),
        F.max(F.when(_is_edge(), F.struct("parent", "steps"))).alias("onward"),
    )
    edges = state.filter(_is_edge()).select(
        "node", F.col("parent").alias("via"), "steps"
    )
    steps = F.col("steps")
    parent_distance = F.col("answer")
    next_edge = F.col("onward")

    def build_candidate(
        parent: Column | None, length: Column, origin: Column | None = None
    ) -> Column:
        length = F.least(length, F.lit(_LONGEST_SHORTCUT))
        return F.struct(
            F.lit(parent).alias("parent"),
            length.alias("steps"),
            F.lit(origin).alias("origin"),
        )

    new_distance = F.when(
        parent_distance.isNotNull(),
        build_candidate(None, steps + parent_distance.steps, parent_distance.origin),
    )
    new_edge = F.when(
        F.col("links") == 1, build_candidate(next_edge.parent, steps + next_edge.steps)
    ).when(F.col("links") > 1, build_candidate(F.col("via"), steps))
    candidates = (
        lookup_join(edges, parents, ["via"])
        .select(
            "node",
            F.inline(F.array(new_distance, new_edge)),
            F.lit(True).alias("fresh"),
        )
        .filter(steps.isNotNull())
    )
    return candidates.unionByName(
        state.filter(~_is_edge()).withColumn("fresh", F.lit(False))
    )


def _merge_candidates(
    candidates: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Keep the best candidate per node and parent. With `min`, a distance is `fresh` only if it improves on the old one."""
    best_candidate = agg_func(F.struct("steps", "origin", "fresh")).alias("chosen")
    return (
        candidates.groupBy("node", "parent")
        .agg(best_candidate)
        .select("node", "parent", "chosen.*")
    )


def _resolve_gates(gate_edges: DataFrame, state: DataFrame) -> DataFrame:
    distances = (
        state.filter(~_is_edge())
        .select("node", F.struct("steps", "origin"))
        .toDF("parent", "answer")
    )
    return (
        lookup_join(gate_edges, distances, ["parent"], "left")
        .groupBy("node")
        .agg(F.when(F.count("answer") == F.count("*"), F.max("answer")).alias("answer"))
        .filter(F.col("answer").isNotNull())
        .select("node", "answer.*", F.lit(True).alias("fresh"))
    )
