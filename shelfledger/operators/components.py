"""Connected components for graphs of any size, implemented with DataFrame joins."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfledger.operators.skew import hint_lookup_join
from shelfledger.workspace import WorkTable, materialize, materialized


def connected_components(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` of the ``src``-``dst`` links with its ``component``, the id of one of its members.

    Edges are undirected, and each value of the ``scope`` columns defines a separate graph. Each iteration merges
    every node into the lowest-ranked node of its neighbourhood, under a varying ranking, until no edges remain.
    Cliques collapse in one iteration and chains shrink by a constant factor, so the number of iterations is
    logarithmic in the graph size (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    with ExitStack() as stack:
        edges = stack.enter_context(
            WorkTable(_to_undirected_edges(links, scope, "src", "dst"), "edges")
        )
        contractions = []
        while not contractions or not edges.rows.isEmpty():
            leaders = stack.enter_context(
                materialized(
                    _choose_leaders(edges.rows, scope, len(contractions)), "leaders"
                )
            )
            contractions.append((leaders, n_nodes := leaders.count()))
            edges.replace(
                _contract_edges(edges.rows, hint_lookup_join(leaders, n_nodes), scope)
            )

        labels, n_labels = contractions.pop()
        for leaders, n_nodes in reversed(contractions):
            label_lookup = hint_lookup_join(
                labels.toDF("leader", *scope, "later_leader"), n_labels
            )
            joined_df = leaders.join(label_lookup, ["leader", *scope], "left")
            labels = joined_df.select(
                "node", *scope, coalesce("later_leader", "leader").alias("leader")
            )
            n_labels = n_nodes
        return materialize(
            labels.withColumnRenamed("leader", "component"), "components"
        )


def _to_undirected_edges(
    links: DataFrame, scope: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    return links.select(
        *scope,
        least(src_col, dst_col).alias("src"),
        greatest(src_col, dst_col).alias("dst"),
    ).distinct()


def _choose_leaders(
    edges: DataFrame, scope: Sequence[str], iteration: int
) -> DataFrame:
    """Choose the lowest-ranked node in each node's neighbourhood as its leader.

    Each ranking is used for two consecutive iterations, which collapses any star. The first ranking is by node id.
    """
    endpoints = (
        struct(
            (xxhash64(lit(iteration // 2), col) if iteration >= 2 else lit(0)).alias(
                "rank"
            ),
            F.col(col).alias("id"),
        )
        for col in ("src", "dst")
    )
    candidates = edges.select(
        *scope,
        least(*endpoints).alias("offer"),
        explode(array("src", "dst")).alias("node"),
    )
    return candidates.groupBy("node", *scope).agg(F.min("offer")["id"].alias("leader"))


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the edges between distinct leaders. Both inputs are materialized, so Spark can split skewed joins."""
    for endpoint in ("src", "dst"):
        endpoint_leaders = leaders.withColumnsRenamed(
            {"node": endpoint, "leader": f"{endpoint}_leader"}
        )
        edges = edges.join(endpoint_leaders, [endpoint, *scope])
    return _to_undirected_edges(
        edges.filter(F.col("src_leader") != F.col("dst_leader")),
        scope,
        "src_leader",
        "dst_leader",
    )
