"""Multi-source shortest paths in each run's link graph, using DataFrame joins with no limit on path length.

The state is a single table of paths. A row with a null ``src`` is a *route*: the best path to ``dst`` found so
far from any source. Any other row is an edge from ``src`` to ``dst`` that spans ``hops`` links. Each iteration
extends the routes by one edge. It also bypasses nodes with low in-degree by joining their incoming and outgoing
edges into shortcuts. The shortcuts keep growing, so a chain takes a logarithmic number of iterations.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, isnull, lit, struct, xxhash64

from shelfledger.operators.skew import hint_sort_merge_join
from shelfledger.sources.schemas import RUN_COL
from shelfledger.workspace import WorkTable, materialize, materialized

# Maximum in-degree for bypassing a node, which copies its outgoing edges once per incoming edge.
# Routes pass through nodes with a higher in-degree one edge per iteration.
MAX_BYPASSED_WAYS = 16
PATH_COLUMNS = [RUN_COL, "src", "dst", "hops", "origin", "is_new"]


def shortest_paths(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``hops`` from any source and that source as ``origin``.

    Ties are broken by the smallest source id. ``links`` has rows of (run, ``src``, ``dst``) and ``sources``
    has distinct rows of (run, ``node``).
    """
    null_node = lit(None).cast("string")
    source_routes = sources.select(
        RUN_COL, null_node, "node", lit(0), "node", lit(True)
    )
    initial_paths = source_routes.union(
        links.select(RUN_COL, "src", "dst", lit(1), null_node, lit(False))
    ).toDF(*PATH_COLUMNS)
    with WorkTable(initial_paths, "ways") as paths:
        for iteration in count():
            # Only a new route can produce another, so routes no longer than the shortest new one are final.
            (frontier_hops,) = paths.rows.filter("is_new").agg(F.min("hops")).first()
            if frontier_hops is None:
                routes = paths.rows.filter(isnull("src")).select(
                    RUN_COL, col("dst").alias("node"), "hops", "origin"
                )
                return materialize(routes, "routes")
            with materialized(
                _classify_nodes(paths.rows, frontier_hops, iteration), "nodes"
            ) as nodes:
                paths.replace(_extend_paths(paths.rows, nodes))


def _classify_nodes(paths: DataFrame, frontier_hops: int, seed: int) -> DataFrame:
    """Flag whether each destination node has its final route and whether it is bypassed in this iteration.

    Among mutually linked nodes, only the one with the smallest hash is bypassed, which removes it permanently.
    """
    is_settled = bool_or(isnull("src") & (col("hops") <= frontier_hops))
    in_degree = F.count("src")
    has_min_hash = bool_and(
        isnull("src") | (xxhash64(lit(seed), "dst") < xxhash64(lit(seed), "src"))
    )
    is_bypassed = (
        is_settled
        | (in_degree <= 1)
        | (has_min_hash & (in_degree <= MAX_BYPASSED_WAYS))
    )
    return paths.groupBy("dst", RUN_COL).agg(
        is_settled.alias("is_settled"), is_bypassed.alias("is_bypassed")
    )


def _extend_paths(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the best paths after one iteration. Both inputs are materialized, so Spark can split skewed joins."""
    is_route = isnull("src")
    active_paths = paths.join(hint_sort_merge_join(nodes), ["dst", RUN_COL]).filter(
        is_route | ~col("is_settled")
    )
    incoming = active_paths.filter(is_route | col("is_bypassed")).select(
        RUN_COL, "src", "dst", "hops", "origin"
    )
    self_loops = nodes.filter(~col("is_bypassed")).select(
        RUN_COL, "dst", "dst", lit(0), lit(None)
    )
    outgoing = (
        active_paths.filter(~is_route)
        .select(RUN_COL, "src", "dst", "hops")
        .toDF(RUN_COL, "via", "dst", "more")
    )
    joined_df = outgoing.join(
        hint_sort_merge_join(
            incoming.union(self_loops).withColumnRenamed("dst", "via")
        ),
        ["via", RUN_COL],
    )
    extended_paths = joined_df.select(
        RUN_COL, "src", "dst", col("hops") + col("more"), "origin", is_route
    )

    # Ties keep the existing route, so only a strictly better route is marked as new.
    candidates = (
        paths.filter(is_route).withColumn("is_new", lit(False)).union(extended_paths)
    )
    by_endpoints = candidates.filter(~col("src").eqNullSafe(col("dst"))).groupBy(
        "dst", "src", RUN_COL
    )
    return by_endpoints.agg(
        F.min(struct("hops", "origin", "is_new")).alias("best")
    ).select(RUN_COL, "src", "dst", "best.*")
