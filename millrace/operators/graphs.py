"""Connected components and shortest paths. Both need a number of iterations that is logarithmic in the path length."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    struct,
    substr,
    substring,
    when,
)

from millrace.operators.joins import attach, semi_join, hint_sort_merge, union_by_name
from millrace.operators.kernels import MAX_EDGES_PER_BATCH, local_forests
from millrace.sources.scratch import materialize

_SINGLE_HOP_ITERATIONS = 4


def node(node_type: str, key: Column | str) -> Column:
    """Build a node id by prefixing `key` with a one-letter type, so equal keys of different types do not collide."""
    return concat(lit(node_type), key)


def group_by_component(
    edges: DataFrame, node_type: str, member_col: str, **count_columns: str
) -> DataFrame:
    """Return one row per node of `node_type`, keyed by `member_col`, with its component's lowest member as `grupo`.

    Each keyword argument adds a column that counts the component's nodes of the given type.
    """
    nodes = connected_components(edges).select(
        "leader",
        substring("node", 1, 1).alias("kind"),
        substr("node", lit(2)).alias(member_col),
    )
    is_member = col("kind") == node_type
    components = nodes.groupBy("leader").agg(
        F.min(when(is_member, col(member_col))).alias("grupo"),
        *(
            count_if(col("kind") == counted_type).alias(name)
            for name, counted_type in count_columns.items()
        ),
    )
    return attach(nodes.where(is_member), components, "leader").drop("leader", "kind")


def connected_components(
    edges: DataFrame, links_per_forest: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`), string or numeric, with its component's `leader`.

    The edges are split into partitions of bounded size, and each task computes the components of one partition. A
    node's leader is its lowest-ranked root across partitions, and the edges between different leaders form the next,
    smaller graph. Ranks are reseeded on every iteration, as in randomised contraction (Bögeholz, Brand and Todor,
    2020), so long chains contract as fast as other topologies. Task memory is bounded regardless of component size.
    """
    id_type = edges.schema["a"].dataType.simpleString()
    label_mappings = []
    for seed in count():
        edges = materialize(edges)
        n_partitions = edges.count() // links_per_forest + 1
        build_forests = partial(
            local_forests, links_per_forest=links_per_forest, seed=seed
        )
        forests = materialize(
            edges.repartition(n_partitions).mapInPandas(
                build_forests, f"node {id_type}, root {id_type}, rank bigint"
            )
        )
        if n_partitions == 1:
            return resolve_component_labels(
                [*label_mappings, forests.select("node", col("root").alias("leader"))]
            )
        leaders = forests.groupBy("node").agg(
            F.min(struct("rank", "root"))["root"].alias("leader")
        )
        label_mappings.append(leaders)
        edges = (
            forests.transform(attach, leaders.withColumnRenamed("leader", "a"), "node")
            .transform(attach, leaders.withColumnRenamed("leader", "b"), node="root")
            .where(col("a") != col("b"))
            .select("a", "b")
            .distinct()
        )


def resolve_component_labels(label_mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose successive (`node`, `leader`) mappings. A leader missing from a later mapping is left unchanged."""
    resolved = label_mappings[-1]
    for mapping in reversed(label_mappings[:-1]):
        joined = attach(
            mapping, resolved.withColumnRenamed("leader", "_next"), node="leader"
        )
        resolved = joined.withColumn("leader", coalesce("_next", "leader")).drop(
            "_next"
        )
    return resolved


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each `origin` to every other reachable `target` over the directed edges.

    Each iteration extends only the frontier (paths that the previous one found or shortened), so unreachable edges are
    never self-joined. If the search has not converged after a few iterations, pointer jumping adds shortcuts of
    doubling length along nodes with out-degree 1. A node has one shortcut per length, which bounds their number.

    The (`origin`, `target`) edges are shuffled once, up front. The first iteration reads those that can follow another
    edge and finalises all paths of up to two hops. Later iterations read only the edges that can be the third hop or
    later, and compare only against the paths of origins that are still in the frontier.
    """
    one_hop_paths = _build_one_hop_paths(edges, origins)
    initial_paths, next_edges = (
        one_hop_paths.where(flag).select("origin", "target", "hops")
        for flag in ("starts", "follows")
    )
    paths = materialize(
        _merge_shortest_paths(initial_paths, _extend_paths(initial_paths, next_edges))
    )
    short_paths, long_paths = paths.drop("is_new"), []
    for iteration in count(1):
        frontier = paths.where("is_new").drop("is_new")
        if frontier.isEmpty():
            return (
                short_paths.unionByName(_aggregate_min_hops(union_by_name(long_paths)))
                if long_paths
                else short_paths
            )
        if iteration == 1:
            target_nodes = next_edges.select(col("target").alias("origin")).distinct()
            next_edges = materialize(
                semi_join(next_edges, hint_sort_merge(target_nodes), "origin")
            )
            shortcuts = semi_join(
                next_edges,
                next_edges.groupBy("origin").count().where("count = 1").drop("count"),
                "origin",
            )
        else:
            long_paths.append(frontier)
        if iteration >= _SINGLE_HOP_ITERATIONS:
            shortcuts = materialize(_extend_paths(shortcuts, shortcuts))
            next_edges = next_edges.unionByName(shortcuts)
        known_paths = semi_join(paths, frontier.select("origin").distinct(), "origin")
        paths = materialize(
            _merge_shortest_paths(known_paths, _extend_paths(frontier, next_edges))
        )


def _build_one_hop_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Convert edges to one-hop paths, flagging whether each `starts` at an origin and whether it `follows` an edge."""
    non_loop_edges = edges.where(col("origin") != col("target"))
    nodes = origins.select("origin", lit(True).alias("given")).union(
        non_loop_edges.select("target", lit(False))
    )
    is_origin = col("given")
    node_flags = nodes.groupBy("origin").agg(
        bool_or(is_origin).alias("starts"), bool_or(~is_origin).alias("follows")
    )
    return materialize(
        attach(non_loop_edges, hint_sort_merge(node_flags), "origin", how="inner")
    ).withColumn("hops", lit(1).cast("long"))


def _merge_shortest_paths(
    known_paths: DataFrame, candidate_paths: DataFrame
) -> DataFrame:
    """Keep the shortest path per origin and target, setting `is_new` if no known path was as short."""
    min_hops = F.min("hops")
    known_hops = F.min("_known")
    return (
        union_by_name([known_paths.withColumn("_known", col("hops")), candidate_paths])
        .groupBy("origin", "target")
        .agg(min_hops.alias("hops"), (~min_hops.eqNullSafe(known_hops)).alias("is_new"))
    )


def _aggregate_min_hops(paths: DataFrame) -> DataFrame:
    return paths.groupBy("origin", "target").agg(F.min("hops").alias("hops"))


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each path by every edge out of its target. Cycles back to the origin are never shortest, so drop them."""
    outgoing_edges = edges.withColumnsRenamed({"target": "_beyond", "hops": "_more"})
    return (
        attach(paths, outgoing_edges, origin="target", how="inner")
        .select(
            "origin",
            col("_beyond").alias("target"),
            (col("hops") + col("_more")).alias("hops"),
        )
        .where(col("origin") != col("target"))
    )
