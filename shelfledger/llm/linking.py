"""Shared near-duplicate search utilities: split buckets into bounded tiles and group edges into components."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfledger.llm.batches import group_bounds, rebatch_by_group
from shelfledger.operators.components import connected_components
from shelfledger.operators.skew import (
    hint_lookup_join,
    hint_sort_merge_join,
    repartition_by_keys,
)
from shelfledger.workspace import materialize

TileSearch = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]
]


def assign_tiles(
    members: DataFrame,
    bucket_cols: Sequence[str],
    rows_per_part: int,
    group_key: Column | None = None,
) -> DataFrame:
    """Replicate ``members`` into tiles of bounded size so that each pair in a bucket is compared exactly once.

    Each bucket is hash-partitioned on the unique ``node`` column into parts of about ``rows_per_part`` rows. A
    tile is either a single part or two parts to compare with each other.

    Members with the same non-null ``group_key`` need not be compared. In a large bucket, the largest such group
    gets dedicated parts that are paired only with the other parts, so the number of tiles grows linearly rather
    than quadratically with the group's size.
    """
    group_key = lit(None).cast("long") if group_key is None else group_key
    large_buckets = hint_lookup_join(
        materialize(
            _split_large_buckets(members, bucket_cols, rows_per_part, group_key),
            "large-buckets",
        )
    )
    n_parts, n_mixed = (coalesce(name, lit(1)) for name in ("n_parts", "n_mixed_parts"))
    in_largest_group = group_key == col("largest_crowd")
    node_hash = xxhash64("node")
    with_parts = members.join(large_buckets, list(bucket_cols), "left").select(
        *members.columns,
        when(in_largest_group, n_mixed + pmod(node_hash, n_parts - n_mixed))
        .otherwise(pmod(node_hash, n_mixed))
        .alias("part"),
        when(in_largest_group, n_mixed).otherwise(n_parts).alias("n_partners"),
    )
    partners = explode(sequence(lit(0), col("n_partners") - 1))
    replicated = with_parts.filter(col("n_partners") > 0).withColumn(
        "partner", partners
    )
    return replicated.select(
        *members.columns,
        least("part", "partner").cast("int").alias("first_part"),
        greatest("part", "partner").cast("int").alias("last_part"),
        (col("part") >= col("partner")).alias("in_last_part"),
    )


def search_tiles(
    tiles: DataFrame, bucket_cols: Sequence[str], search_fn: TileSearch, schema: str
) -> DataFrame:
    """Apply ``search_fn`` to the tiles produced by :func:`assign_tiles`.

    The function receives a batch of complete tiles, the tile boundaries, and the start offset of each tile's
    last part. For a single-part tile, that offset is the start of the tile.
    """
    tile_cols = [*bucket_cols, "first_part", "last_part"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, tile_cols):
            bounds = group_bounds(batch, tile_cols)
            in_last_part = batch["in_last_part"].to_numpy(zero_copy_only=False)
            yield from search_fn(
                batch,
                bounds,
                bounds[1:] - np.add.reduceat(in_last_part, bounds[:-1], dtype=np.int64),
            )

    return (
        repartition_by_keys(tiles, tile_cols)
        .sortWithinPartitions(*tile_cols, "in_last_part", "node")
        .mapInArrow(search_partition, schema)
    )


class UnionFind:
    """Union-find over integer node IDs. Lets a task emit fewer edges than nodes, however many matches it finds."""

    def __init__(self, n_nodes: int):
        self._roots = np.arange(n_nodes)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    @property
    def roots(self) -> np.ndarray:
        """The smallest node ID in each node's connected component."""
        return self._roots


def with_component_min_rank(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``first``, the minimum ``rank`` among members whose ``node`` is in the same connected component.

    The lookup table holds only nodes that have edges or multiple members. It is materialized so that Spark can
    split the skewed partition of a very large component.
    """
    nodes = (
        members.dropna(subset=["node"])
        .groupBy("node")
        .agg(F.min("rank").alias("rank"), count("*").alias("n"))
    )
    with_components = nodes.join(
        hint_lookup_join(connected_components(edges)), "node", "left"
    )
    non_singletons = with_components.filter(isnotnull("component") | (col("n") > 1))
    node_components = materialize(
        non_singletons.withColumn("component", coalesce("component", "node")), "nodes"
    )
    min_ranks = materialize(
        node_components.groupBy("component").agg(F.min("rank").alias("first")), "groups"
    )
    rank_lookup = hint_lookup_join(
        node_components.join(hint_lookup_join(min_ranks), "component").select(
            "node", "first"
        ),
        node_components.count(),
    )
    return members.join(rank_lookup, "node", "left").withColumn(
        "first", coalesce("first", "rank")
    )


def _split_large_buckets(
    members: DataFrame,
    bucket_cols: Sequence[str],
    rows_per_part: int,
    group_key: Column,
) -> DataFrame:
    """Compute part counts for each bucket with more than ``rows_per_part`` rows.

    Returns the largest group's key (``largest_crowd``), the total number of parts (``n_parts``) and the number
    of parts for rows outside that group (``n_mixed_parts``).
    """
    bucket_sizes = (
        members.groupBy(*bucket_cols).count().filter(col("count") > rows_per_part)
    )
    group_sizes = (
        members.filter(group_key.isNotNull())
        .groupBy(*bucket_cols, group_key.alias("name"))
        .count()
    )
    largest_groups = group_sizes.groupBy(*bucket_cols).agg(
        F.max(struct("count", "name")).alias("largest")
    )
    largest_group_size = zeroifnull("largest.count")
    n_mixed_parts = ceil((col("count") - largest_group_size) / rows_per_part)
    return bucket_sizes.join(
        hint_sort_merge_join(largest_groups), list(bucket_cols), "left"
    ).select(
        *bucket_cols,
        col("largest.name").alias("largest_crowd"),
        n_mixed_parts.alias("n_mixed_parts"),
        (n_mixed_parts + ceil(largest_group_size / rows_per_part)).alias("n_parts"),
    )
