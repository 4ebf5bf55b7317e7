"""Connected components and shortest paths implemented as iterative joins.

Values propagate along arcs and each node keeps the minimum it receives. The minimum is aggregated
map-side and the join splits skewed keys, so high-degree nodes are not a bottleneck. Several hops
share one Spark plan, after which the state is materialized to truncate the lineage. Each algorithm
returns one materialized table and drops all intermediate ones.
"""

from collections.abc import Iterator, Sequence
from itertools import count, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from firmscope.functions.columns import ColumnOrName, to_column
from firmscope.operators.joins import lookup, union_all
from firmscope.storage.scratch import (
    Materializer,
    drop_materialized,
    materialize,
    workspace,
)

CLUSTER_RADIUS = 4
HOPS_PER_ITERATION = 6
ITERATIONS_BEFORE_SHORTCUTS = 4

# Without this cap, shortcuts around a cycle would double until their length overflows.
MAX_SHORTCUT_LENGTH = 1 << 32


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge (``src``, ``dst``) into one arc per direction, keeping other columns."""
    arc_pair = array(_make_arc("src", "dst"), _make_arc("dst", "src"))
    return edges.select(inline(arc_pair), *edges.drop("src", "dst").columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph (``src``, ``dst``) with its ``component``.

    A component is identified by one of its nodes. Each iteration assigns every node to the node
    with the minimum hash within a few hops, then contracts those clusters. The graph shrinks by a
    constant factor each time, so the iteration count is logarithmic in the longest chain's length.
    """
    edges = materialize(edges.select("src", "dst"))
    levels = []
    for seed in count():
        levels.append(materialize(_assign_clusters(edges, seed)))
        edges, previous_edges = materialize(_contract_edges(edges, levels[-1])), edges
        drop_materialized(previous_edges)
        if edges.isEmpty():
            break
    drop_materialized(edges)
    components = levels.pop()
    for clusters in reversed(levels):
        merged = lookup(
            clusters, "component", components.toDF("cluster", "merged"), on="cluster"
        )
        component = coalesce("merged", "component").alias("component")
        components, previous_components = (
            materialize(merged.select("node", component)),
            components,
        )
        drop_materialized(clusters, previous_components)
    return components


def shortest_paths(
    arcs: DataFrame, sources: DataFrame, nearest_only: bool = False
) -> DataFrame:
    """Compute the shortest ``distance`` from each ``source`` to every reachable ``node``.

    ``arcs`` has ``src``, ``dst`` and a positive ``length``; ``sources`` has one column of distinct
    nodes. With ``nearest_only`` a node keeps just its nearest source, the smallest on a tie.

    Each iteration expands the frontier (the paths that the previous iteration found but has not
    yet extended) and materializes only the paths that improve on those already known.
    """
    keys = ["node"] if nearest_only else ["node", "source"]
    start = sources.toDF("node").selectExpr(
        "node", "0L AS distance", "node AS source", "true open"
    )
    with workspace() as store:
        graphs = _iter_search_graphs(
            arcs.select("src", "dst", F.col("length").cast("long")), store
        )
        path_dfs = [store(start)]
        while not (frontier := path_dfs[-1].filter("open")).isEmpty():
            graph = next(graphs)
            for _ in range(HOPS_PER_ITERATION):
                frontier = _keep_shortest_paths(_extend_paths(frontier, graph), keys)
            path_dfs.append(
                store(_filter_improved_paths(frontier, union_all(path_dfs), keys))
            )
        return materialize(_keep_shortest_paths(union_all(path_dfs), keys).drop("open"))


def _filter_improved_paths(
    frontier: DataFrame, known: DataFrame, keys: Sequence[str]
) -> DataFrame:
    keys_match = " AND ".join(f"known.{name} = wave.{name}" for name in keys)
    not_improved = "(known.distance, known.source) <= (wave.distance, wave.source)"
    join_condition = expr(f"{keys_match} AND {not_improved}")
    return frontier.alias("wave").join(
        known.alias("known"), join_condition, "left_anti"
    )


def _iter_search_graphs(arcs: DataFrame, store: Materializer) -> Iterator[DataFrame]:
    """Yield each iteration's arcs: the graph with self-loops, plus shortcuts in later ones."""
    graph = store(arcs.union(_build_self_loops(arcs).withColumn("length", lit(0))))
    yield from repeat(graph, ITERATIONS_BEFORE_SHORTCUTS)
    for shortcuts in _iter_shortcuts(graph.filter("src != dst"), store):
        graph = graph.union(shortcuts)
        yield graph
    yield from repeat(graph)


def _iter_shortcuts(arcs: DataFrame, store: Materializer) -> Iterator[DataFrame]:
    """Yield arcs that span 2, 4, 8, ... steps of an unbranched chain, to traverse it in few hops.

    Uses pointer jumping: an arc with a single predecessor references it in ``before``, and
    following these pointers doubles each span. There are never more shortcuts of one size than
    there are arcs.
    """
    unique_arcs = arcs.groupBy("src", "dst").agg(F.min("length").alias("length"))
    in_neighbors = unique_arcs.groupBy(F.col("dst").alias("node")).agg(
        when(F.count("*") <= 2, array(F.min("src"), F.max("src"))).alias("ways")
    )
    prev_nodes = array_except("ways", array("dst"))
    prev_arc = when(size(prev_nodes) == 1, _make_arc(get(prev_nodes, 0), "src")).alias(
        "before"
    )
    shortcuts = lookup(unique_arcs, "src", in_neighbors, on="node").select(
        "src", "dst", "length", _make_arc("src", "dst").alias("last"), prev_arc
    )
    shortcuts = store(shortcuts)
    while not shortcuts.filter("before IS NOT NULL").isEmpty():
        preceding = shortcuts.select(
            "last", struct("src", "length", "before").alias("earlier")
        )
        doubled = lookup(
            shortcuts, "before", preceding, on="last", how="inner"
        ).selectExpr(
            "earlier.src",
            "dst",
            "length + earlier.length AS length",
            "last",
            "earlier.before",
        )
        shortcuts = store(
            doubled.filter(f"src != dst AND length < {MAX_SHORTCUT_LENGTH}")
        )
        yield shortcuts.select("src", "dst", "length")


def _extend_paths(paths: DataFrame, arcs: DataFrame) -> DataFrame:
    """Extend open paths by one arc, and carry all existing paths forward via self-loops."""
    return (
        lookup(arcs, "src", paths, on="node", how="inner")
        .filter("open OR length = 0")
        .selectExpr(
            "dst AS node",
            "distance + length AS distance",
            "source",
            "length > 0 AS open",
        )
    )


def _keep_shortest_paths(paths: DataFrame, keys: Sequence[str]) -> DataFrame:
    shortest = paths.groupBy(*keys).agg(
        expr("min(struct(distance, source, open)) AS path")
    )
    return shortest.select("node", "path.*")


def _assign_clusters(edges: DataFrame, seed: int) -> DataFrame:
    arcs = symmetrize_edges(edges).union(_build_self_loops(edges))
    label = struct(
        xxhash64("src", lit(seed)).alias("hash"), F.col("src").alias("holder")
    )
    messages = arcs.withColumn("ticket", label)
    for _ in range(CLUSTER_RADIUS):
        labels = messages.groupBy(F.col("dst").alias("node")).agg(
            F.min("ticket").alias("ticket")
        )
        messages = lookup(arcs, "src", labels, on="node", how="inner")
    return labels.select("node", F.col("ticket.holder").alias("component"))


def _contract_edges(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    for col in ("src", "dst"):
        edges = lookup(
            edges, col, clusters.toDF("node", f"{col}_cluster"), on="node", how="inner"
        )
    endpoints = "src_cluster", "dst_cluster"
    canonical = edges.select(
        least(*endpoints).alias("src"), greatest(*endpoints).alias("dst")
    )
    return canonical.filter("src != dst").distinct()


def _build_self_loops(arcs: DataFrame) -> DataFrame:
    """Build a self-loop for every node, so it retains its current value during propagation."""
    nodes = arcs.select(explode(array("src", "dst")).alias("src")).distinct()
    return nodes.withColumn("dst", F.col("src"))


def _make_arc(src: ColumnOrName, dst: str) -> Column:
    return struct(to_column(src).alias("src"), F.col(dst).alias("dst"))
