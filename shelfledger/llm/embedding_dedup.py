"""Near-duplicate embedding detection using binary quantization with error bounds (based on Gao and Long, RaBitQ, 2024).

Each unit vector is randomly rotated. Its binary code is the signs of the result, and its correction factor is the
dot product of the code and the result. The code's dot product with another rotated vector, divided by the factor,
is an unbiased estimate of their cosine similarity with a known error bound. A pair is verified exactly only if the
estimate plus that bound reaches the threshold, and pairs below the threshold are never linked.

Exact duplicates are collapsed first. Vectors with the same label are then compared in tiles of bounded size. When a
label is large enough to make it cheaper, its vectors are first bucketed into cells by random-hyperplane LSH, using
multiple hash tables.

By the triangle inequality, all vectors within half the threshold angle of a centroid are linked to each other. Large
groups of near-duplicates form such cliques, whose internal edges are counted without pairwise comparison.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    exists,
    forall,
    greatest,
    isnotnull,
    lit,
    log1p,
    log2,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from shelfledger.llm.batches import (
    binary_array,
    byte_view,
    group_bounds,
    broadcast_lazy,
)
from shelfledger.llm.linking import (
    UnionFind,
    assign_tiles,
    with_component_min_rank,
    search_tiles,
)
from shelfledger.operators.skew import broadcast_if_small, hint_lookup_join
from shelfledger.workspace import WorkTable, materialize, materialized

ROWS_PER_PART = 1024
QUANTIZED_SCHEMA = "node STRING, space STRING, copies BIGINT, vector {}, code BINARY, factor DOUBLE, cells ARRAY<BIGINT>"
# Embeddings with the same label are correlated, so a random hyperplane separates fewer than half of their pairs.
HYPERPLANE_COLLISION_RATE = 0.6
# Clique detection covers only the most frequent code prefixes. Other near-duplicate groups are compared in tiles.
CODE_PREFIX_BYTES = 4
MAX_CLIQUES = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Cosine similarity threshold for linking vectors. The quantization filter and LSH each miss a pair at the
    threshold with probability at most ``miss_probability``; more similar pairs are missed far less often.
    """

    min_cosine: float = 0.93
    miss_probability: float = 1e-9
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.min_cosine < 1 or not 0 < self.miss_probability < 1:
            raise ValueError(f"Impossible settings: {self}")


def group_similar_vectors(
    embeddings: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    part_rows: int = ROWS_PER_PART,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links`` (degree) and ``component_id`` (minimum id in its connected component).

    Two rows are linked if they have the same non-null ``label`` and their ``embedding`` vectors have the same
    dimension and a double-precision cosine similarity at or above the threshold. Vectors that are null, empty, zero
    or contain a null or non-finite value are never linked. Duplicate rows are treated like any other exact duplicate.
    Rows with a null id can be linked but never supply the ``component_id``. Other columns are ignored.
    """
    get_quantizer = broadcast_lazy(
        embeddings.sparkSession, lambda: Quantizer(similarity)
    )
    with (
        materialized(_with_node_keys(embeddings), "vectors") as rows,
        _with_clique_ids(
            _encode(rows, get_quantizer, similarity, part_rows), similarity, part_rows
        ) as coded,
        materialized(
            _compare_within_cells(coded, get_quantizer, similarity, part_rows).union(
                _build_clique_edges(coded)
            ),
            "links",
        ) as matches,
    ):
        duplicate_counts = coded.filter(col("copies") > 1).select(
            "node", (col("copies") - 1).alias("n_links")
        )
        by_node = matches.drop("root").unionByName(duplicate_counts).groupBy("node")
        degrees = materialize(by_node.agg(F.sum("n_links").alias("n_links")), "counts")
        edges = (
            matches.filter(col("node") != col("root"))
            .select("node", "root")
            .toDF("src", "dst")
        )
        members = materialize(
            with_component_min_rank(
                rows.select(col("vec_id").alias("rank"), "node"), edges
            ),
            "members",
        )
    return members.join(hint_lookup_join(degrees), "node", "left").select(
        col("rank").alias("vec_id"),
        zeroifnull("n_links").alias("n_links"),
        col("first").alias("component_id"),
    )


class Quantizer:
    """Binary quantizer and cosine estimator. The seed and dimension determine the rotation, so all tasks share it."""

    def __init__(self, similarity: SimilarityConfig):
        self._similarity = similarity
        self._rotations = {}

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit-packed code and the correction factor of each unit vector."""
        rotated = self._rotate(unit_vectors)
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(unit_vectors.shape[1])

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, unit_vectors: np.ndarray
    ) -> np.ndarray:
        """Estimate the cosine similarity between each quantized vector and each of ``unit_vectors``."""
        signs = (
            np.unpackbits(codes, axis=1, count=unit_vectors.shape[1]).astype(np.float32)
            * 2
            - 1
        )
        signs /= factors[:, None] * math.sqrt(unit_vectors.shape[1])
        return signs @ self._rotate(unit_vectors).astype(np.float32).T

    def error_bounds(self, factors: np.ndarray, dimension: int) -> np.ndarray:
        """Return how far the estimate may fall below the true cosine for a pair that meets the threshold.

        The error is the product of the tangent between vector and code, the sine between the two vectors, and one
        coordinate of a random direction. Only the last is unknown, and it is concentrated around zero.
        """
        n_sigmas = math.sqrt(-2 * math.log(self._similarity.miss_probability))
        coordinate_bound = min(1.0, n_sigmas / math.sqrt(max(dimension - 1, 1)))
        tangents = np.sqrt(np.maximum(1 - factors**2, 0)) / factors
        tolerance = 1e-4
        return (
            tangents * math.sqrt(1 - self._similarity.min_cosine**2) * coordinate_bound
            + tolerance
        )

    def cells(
        self, unit_vectors: np.ndarray, n_tables: int, n_planes: int
    ) -> np.ndarray:
        """Return each vector's LSH cell in each hash table, as a bitmask with one sign bit per hyperplane."""
        rng = np.random.default_rng(
            [self._similarity.seed, unit_vectors.shape[1], n_planes]
        )
        sign_bits = (
            unit_vectors @ rng.normal(size=(unit_vectors.shape[1], n_planes)) > 0
            for _ in range(n_tables)
        )
        return np.stack(
            [bits @ (1 << np.arange(n_planes)) for bits in sign_bits], axis=1
        )

    def _rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        dimension = unit_vectors.shape[1]
        if dimension not in self._rotations:
            gaussian = np.random.default_rng([self._similarity.seed, dimension]).normal(
                size=(dimension, dimension)
            )
            q, r = np.linalg.qr(gaussian)
            self._rotations[dimension] = q * np.sign(np.diag(r))
        return unit_vectors @ self._rotations[dimension]


def _with_node_keys(embeddings: DataFrame) -> DataFrame:
    """Add ``space``, the blocking key, and ``node``, a 128-bit deduplication key that is null for invalid vectors."""
    vector = col("embedding")
    space = concat(size(vector).cast("string"), lit(":"), col("label").cast("string"))
    rows = embeddings.select("vec_id", space.alias("space"), vector.alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("space").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    digest = concat_ws(
        "-", *(F.hex(xxhash64(lit(salt), "space", "vector")) for salt in range(2))
    )
    return rows.withColumn("node", when(is_valid, digest))


def _encode(
    rows: DataFrame,
    get_quantizer: Callable[[], Quantizer],
    similarity: SimilarityConfig,
    part_rows: int,
) -> DataFrame:
    """Deduplicate and quantize vectors, adding ``copies``, ``code``, ``factor`` and one LSH cell per hash table."""
    valid_rows = rows.filter(col("node").isNotNull())
    distinct_vectors = valid_rows.groupBy("node", "space", "vector").agg(
        count("*").alias("copies")
    )

    # Two linked vectors fall on the same side of a hyperplane with probability 1 - angle / pi.
    n_planes = greatest(ceil(log2(count("*") / part_rows)), lit(1))
    collision_probability = F.pow(
        1 - math.acos(similarity.min_cosine) / math.pi, n_planes
    )
    n_tables = ceil(
        math.log(similarity.miss_probability) / log1p(-collision_probability)
    )
    is_lsh_cheaper = n_tables * F.pow(HYPERPLANE_COLLISION_RATE, n_planes) < 1
    lsh_params = valid_rows.groupBy("space").agg(
        when(is_lsh_cheaper, n_tables).otherwise(1).alias("n_cuts"),
        when(is_lsh_cheaper, n_planes).otherwise(0).alias("n_planes"),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_space(batches):
            unit_vectors = _to_unit_vectors(batch)
            codes, factors = get_quantizer().encode(unit_vectors)
            cells = get_quantizer().cells(
                unit_vectors, batch["n_cuts"][0].as_py(), batch["n_planes"][0].as_py()
            )
            row_offsets = np.arange(len(batch) + 1)
            yield pa.record_batch(
                {name: batch[name] for name in ("node", "space", "copies", "vector")}
                | {
                    "code": binary_array(
                        codes.ravel(), row_offsets * codes.shape[1]
                    ).cast(pa.binary()),
                    "factor": factors,
                    "cells": pa.ListArray.from_arrays(
                        row_offsets * cells.shape[1], cells.ravel()
                    ),
                }
            )

    schema = QUANTIZED_SCHEMA.format(dict(rows.dtypes)["vector"])
    return distinct_vectors.join(broadcast_if_small(lsh_params), "space").mapInArrow(
        encode_batches, schema
    )


@contextmanager
def _with_clique_ids(
    coded: DataFrame, similarity: SimilarityConfig, part_rows: int
) -> Iterator[DataFrame]:
    """Yield the rows with a nullable ``clique`` id, materialized so that task retries cannot round differently."""
    with WorkTable(
        coded.withColumn("clique", lit(None).cast("long")), "codes"
    ) as table:
        if len(centroids := _find_dense_centroids(table.rows, part_rows // 4)):
            table.replace(
                _assign_cliques(
                    table.rows, centroids.combine_chunks().to_batches()[0], similarity
                )
            )
        yield table.rows


def _find_dense_centroids(coded: DataFrame, size_threshold: int) -> pa.Table:
    """Return the ``space`` and mean ``vector`` of code prefixes with over ``size_threshold`` distinct vectors, largest first."""
    with_prefix = coded.select(
        "space", substring("code", 1, CODE_PREFIX_BYTES).alias("spot"), "vector"
    )
    prefix_counts = (
        with_prefix.groupBy("space", "spot")
        .count()
        .filter(col("count") > size_threshold)
    )
    top_prefixes = broadcast(
        prefix_counts.orderBy(desc("count"), "space", "spot").limit(MAX_CLIQUES)
    )
    values = with_prefix.join(top_prefixes, ["space", "spot"]).select(
        *prefix_counts.columns, posexplode("vector")
    )
    means = values.groupBy(*prefix_counts.columns, "pos").agg(avg("col").alias("mean"))
    centroid = sort_array(collect_list(struct("pos", "mean")))["mean"]
    return (
        means.groupBy(*prefix_counts.columns)
        .agg(centroid.alias("vector"))
        .toArrow()
        .sort_by([("count", "descending")])
    )


def _assign_cliques(
    coded: DataFrame, centroids: pa.RecordBatch, similarity: SimilarityConfig
) -> DataFrame:
    """Set ``clique`` to the index of the first centroid within half the threshold angle."""
    get_centroids = broadcast_lazy(coded.sparkSession, lambda: centroids)
    tolerance = 1e-9
    min_centroid_cosine = math.cos(math.acos(similarity.min_cosine) / 2) + tolerance

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spaces = get_centroids()["space"].to_numpy(zero_copy_only=False)
        for batch in _split_by_space(batches):
            cliques = batch["clique"]
            if len(centroid_ids := np.flatnonzero(spaces == batch["space"][0].as_py())):
                is_near = (
                    _to_unit_vectors(batch)
                    @ _to_unit_vectors(get_centroids().take(centroid_ids)).T
                    >= min_centroid_cosine
                )
                cliques = pa.array(
                    centroid_ids[is_near.argmax(axis=1)], mask=~is_near.any(axis=1)
                )
            yield batch.drop_columns("clique").append_column("clique", cliques)

    return coded.mapInArrow(assign_batches, coded.schema)


def _build_clique_edges(coded: DataFrame) -> DataFrame:
    """Return each clique member's ``node``, the clique's ``root``, and the total row count of the other members."""
    members = coded.filter(isnotnull("clique"))
    totals = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n_rows")
    )
    n_links = (col("n_rows") - col("copies")).alias("n_links")
    # Safe to broadcast: totals has at most MAX_CLIQUES rows.
    return members.join(broadcast(totals), "clique").select("node", "root", n_links)


def _compare_within_cells(
    coded: DataFrame,
    get_quantizer: Callable[[], Quantizer],
    similarity: SimilarityConfig,
    part_rows: int,
) -> DataFrame:
    """Run :func:`_compare_tile` over every cell of every LSH hash table."""

    def compare_tiles(
        tiles: pa.RecordBatch, bounds: np.ndarray, right_starts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for (start, end), right_start in zip(pairwise(bounds), right_starts):
            yield _compare_tile(
                tiles[start:end],
                right_start - start,
                get_quantizer(),
                similarity.min_cosine,
            )

    exploded = coded.select("*", posexplode("cells").alias("cut", "cell"))
    members = exploded.withColumn("cells", F.slice("cells", 1, col("cut")))
    bucket_cols = ["space", "cut", "cell"]
    schema = "node STRING, root STRING, n_links BIGINT"
    return search_tiles(
        assign_tiles(members, bucket_cols, part_rows, col("clique")),
        bucket_cols,
        compare_tiles,
        schema,
    )


def _split_by_space(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (batch.sort_by("space") for batch in batches):
        yield from (
            batch[start:end] for start, end in pairwise(group_bounds(batch, ["space"]))
        )


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    vectors = _to_matrix(batch["vector"]).astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare_tile(
    tile: pa.RecordBatch, right_start: int, quantizer: Quantizer, min_cosine: float
) -> pa.RecordBatch:
    """Return each linked ``node`` with its linked row count and component ``root``, both local to this tile."""
    left = slice(0, right_start or len(tile))
    right = slice(right_start, None)
    unit_vectors = _to_unit_vectors(tile)
    factors = tile["factor"].to_numpy()[left]
    codes = byte_view(tile["code"])[0].reshape(len(tile), -1)[left]
    min_estimates = min_cosine - quantizer.error_bounds(factors, unit_vectors.shape[1])
    is_candidate = (
        quantizer.estimate(codes, factors, unit_vectors[right])
        >= min_estimates[:, None]
    )
    if not right_start:
        is_candidate = np.triu(is_candidate, 1)
    if tile["clique"].null_count < len(tile):
        cliques = tile["clique"].fill_null(-1).to_numpy()
        is_candidate &= (cliques[left, None] != cliques[right]) | (cliques[right] < 0)

    left_candidates = np.flatnonzero(is_candidate.any(axis=1))
    right_candidates = np.flatnonzero(is_candidate.any(axis=0))
    cosines = (
        unit_vectors[left][left_candidates] @ unit_vectors[right][right_candidates].T
    )
    src, dst = np.nonzero(
        is_candidate[np.ix_(left_candidates, right_candidates)]
        & (cosines >= min_cosine)
    )
    src = left_candidates[src]
    dst = right_candidates[dst] + right_start
    # Skip pairs that also collide in an earlier hash table, since they are counted there.
    for earlier_cells in _to_matrix(tile["cells"]).T:
        is_new = earlier_cells[src] != earlier_cells[dst]
        src, dst = src[is_new], dst[is_new]

    copies = tile["copies"].to_numpy()
    union_find = UnionFind(len(tile))
    n_links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    union_find.link(src, dst)
    columns = {
        "node": tile["node"],
        "root": tile["node"].take(union_find.roots),
        "n_links": n_links.astype(np.int64),
    }
    return pa.record_batch(columns).filter(n_links > 0)
