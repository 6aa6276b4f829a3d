"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering.

The 64 bits are arranged as a ring of m segments. If two fingerprints differ in at most d bits, the ring has a
start position from which every chain of l consecutive segments differs in at most l * d / m bits (the pigeonring
principle; Qin and Xiao, 2018). These chain budgets determine which segments must be equal, and those
segments form the bucket keys. Within a bucket, the budgets prune candidate pairs one chain length at a time
before the full Hamming distance is computed. The filter has no false negatives.

Near duplicates of one text create hot buckets. Such a cluster is first connected using a few edges per member,
and is then compared only with the bucket's other fingerprints.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    call_function,
    col,
    collect_list,
    explode,
    getbit,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from shelfledger.llm.batches import (
    lengths_to_bounds,
    apply_text_udf,
    expand_ranges,
    text_to_binary,
)
from shelfledger.llm.linking import (
    UnionFind,
    assign_tiles,
    with_component_min_rank,
    search_tiles,
)
from shelfledger.operators.components import connected_components
from shelfledger.operators.skew import hint_lookup_join, hint_sort_merge_join
from shelfledger.workspace import materialize, materialized

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
ROWS_PER_PART = 1024
PAIRS_PER_CHUNK = 1 << 18
SHINGLES_PER_CHUNK = (1 << 16) - 1
MEAN_BUCKET_ROWS = 128
# Up to this many parts, filtering a bucket's pairs is cheaper than pre-clustering the bucket.
HOT_BUCKET_PARTS = 16
ATTEMPTS_PER_MEMBER = 3
BUCKET_KEYS = ["equal_bits", "key"]


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are signed 64-bit integers, linked when their Hamming distance is at most ``max_distance``. Null,
    empty and blank texts have fingerprint 0 and are linked like any other. Duplicate rows are preserved. Rows with
    a null id are linked too, but ``component_id`` is null only if every id in the component is null.
    """
    return _assign_components(documents, shingle_words, max_distance).select(
        "rank.doc_id",
        col("node").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per connected component: the one with the minimum id, breaking ties by text hash.

    Texts are shuffled once if the rows to drop are too many to broadcast, and otherwise not at all.
    """
    components = _assign_components(documents, shingle_words, max_distance)
    is_first = col("rank") == col("first")
    rank_counts = components.groupBy("rank", is_first.alias("is_first")).count()
    duplicates = materialize(
        rank_counts.filter(~col("is_first") | (col("count") > 1)), "surplus"
    )
    rows = documents.select(
        _document_sort_key().alias("rank"), struct("*").alias("row")
    )
    deduplicated = rows.join(hint_lookup_join(duplicates), "rank", "left_anti")
    # The anti join also removes canonical rows that have exact duplicates, so add one copy of each back.
    if not (repeated_canonical := duplicates.filter("is_first")).isEmpty():
        deduplicated = deduplicated.union(
            rows.join(
                hint_lookup_join(repeated_canonical), "rank", "left_semi"
            ).dropDuplicates(["rank"])
        )
    return deduplicated.select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingle hashes, counting repeated shingles."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0), signed=True)


@dataclass(frozen=True)
class Ring:
    """Pigeonring layout that splits 64 bits into ``n_segments`` segments, which must exceed ``max_distance``."""

    n_segments: int
    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < self.n_segments <= 64:
            raise ValueError(
                "A ring needs more segments than differing bits, and has at most 64."
            )

    @classmethod
    def sized_for(cls, n_fingerprints: int, max_distance: int) -> "Ring":
        """Return the ring with the fewest segments whose keys keep the expected bucket size small.

        More segments give longer, more selective keys, but also more keys per fingerprint.
        """
        for n_segments in range(max_distance + 1, 2 * max_distance + 3):
            key_bits = 64 * (n_segments - max_distance) / n_segments
            if n_fingerprints <= MEAN_BUCKET_ROWS * 2**key_bits:
                break
        return cls(n_segments, max_distance)

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.n_segments

    def mask(self, start: int, offsets) -> int:
        """Return the bitmask of the segments at ``offsets`` from ``start``, as a signed integer."""
        segments = ((start + offset) % self.n_segments for offset in offsets)
        bits = sum(
            (1 << 64 * (segment + 1) // self.n_segments)
            - (1 << 64 * segment // self.n_segments)
            for segment in segments
        )
        return bits - (bits >> 63 << 64)

    def keys(self) -> list[tuple[int, int]]:
        """Return ``(start, mask of bits that must match)`` for each start and each mismatch pattern within budget."""
        offsets = range(self.n_segments)
        return [
            (start, self.mask(start, set(offsets) - set(mismatches)))
            for mismatches in combinations(offsets, self.max_distance)
            if all(
                n_mismatches <= self.budget(offset + 1)
                for n_mismatches, offset in enumerate(mismatches, 1)
            )
            for start in offsets
        ]


def link_fingerprints(
    fingerprints: DataFrame, ring: Ring, part_rows: int = ROWS_PER_PART
) -> DataFrame:
    """Return enough edges between the distinct fingerprints in ``node`` to preserve their connected components."""
    starts = [start for start, _ in ring.keys()]
    chains = [
        (
            np.array([ring.mask(start, range(length)) for start in starts]).view(
                np.uint64
            ),
            ring.budget(length),
        )
        for length in range(2, ring.n_segments)
    ]

    def link_tiles(
        batch: pa.RecordBatch, bounds: np.ndarray, last_part_starts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        bits = batch["node"].to_numpy().view(np.uint64)
        keys = batch["key"].to_numpy()
        nodes, node_index = np.unique(batch["node"].to_numpy(), return_inverse=True)
        union_find = UnionFind(len(nodes))
        for left, right in _iter_candidate_pairs(bounds, last_part_starts):
            diff_bits = bits[left] ^ bits[right]
            for chain_masks, budget in chains:
                candidates = np.flatnonzero(
                    np.bitwise_count(diff_bits & chain_masks[keys[left]]) <= budget
                )
                left = left[candidates]
                right = right[candidates]
                diff_bits = diff_bits[candidates]
            is_match = np.bitwise_count(diff_bits) <= ring.max_distance
            union_find.link(node_index[left[is_match]], node_index[right[is_match]])
        roots = nodes[union_find.roots]
        yield pa.record_batch(
            {"src": nodes[nodes != roots], "dst": roots[nodes != roots]}
        )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return search_tiles(tiles, BUCKET_KEYS, link_tiles, "src BIGINT, dst BIGINT")

    hot_clusters = cluster_hot_buckets(fingerprints, ring, HOT_BUCKET_PARTS * part_rows)
    if hot_clusters is None:
        return find_edges(
            assign_tiles(_assign_buckets(fingerprints, ring), BUCKET_KEYS, part_rows)
        )
    members = _assign_buckets(
        fingerprints.join(hint_lookup_join(hot_clusters), "node", "left"), ring
    )
    tiles = assign_tiles(members, BUCKET_KEYS, part_rows, col("component"))
    return find_edges(tiles.drop("component")).union(
        hot_clusters.select("node", "component")
    )


def cluster_hot_buckets(
    fingerprints: DataFrame, ring: Ring, bucket_rows: int
) -> DataFrame | None:
    """Assign a ``component`` to most nodes in buckets larger than ``bucket_rows``, or return None if there are none.

    Near duplicates deviate at random from their bucket's majority value in each bit. Flipping a member's rarest
    deviating bits gives a much more probable fingerprint, which a large cluster almost always contains and which is
    within the distance threshold by construction. Nodes left unconnected go through the usual pairwise comparison.
    """
    members = _assign_buckets(fingerprints, ring)
    with materialized(
        members.groupBy(*BUCKET_KEYS).count().filter(col("count") > bucket_rows),
        "crowded",
    ) as hot_buckets:
        if hot_buckets.isEmpty():
            return None
        centroids = materialize(
            _compute_bucket_centroids(
                members.join(hint_lookup_join(hot_buckets), BUCKET_KEYS)
            ),
            "centres",
        )

    def flip_bit(node: Column, position: Column) -> Column:
        return node.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), position)
        )

    deviating_bits = F.filter(
        "centre", lambda bit: getbit("node", bit["place"]) != bit["majority"]
    )["place"]
    deviations = members.join(
        hint_lookup_join(centroids, 64 * centroids.count()), BUCKET_KEYS
    ).select("node", deviating_bits.alias("strays"))
    flip_sets = (
        F.slice("strays", offset + 1, ring.max_distance)
        for offset in range(ATTEMPTS_PER_MEMBER)
    )
    neighbor = explode(
        array(*(aggregate(positions, "node", flip_bit) for positions in flip_sets))
    )
    candidate_edges = deviations.select(
        col("node").alias("src"), neighbor.alias("dst")
    ).filter(col("src") != col("dst"))
    existing_nodes = hint_sort_merge_join(fingerprints.select(col("node").alias("dst")))
    return connected_components(
        candidate_edges.join(existing_nodes, "dst", "left_semi")
    )


def _assign_buckets(fingerprints: DataFrame, ring: Ring) -> DataFrame:
    keys = array(
        *(col("node").bitwiseAND(lit(mask).cast("long")) for _, mask in ring.keys())
    )
    return fingerprints.select("*", posexplode(keys).alias("key", "equal_bits"))


def _compute_bucket_centroids(members: DataFrame) -> DataFrame:
    """Compute each bucket's ``centre``: every bit's position (``place``) and ``majority`` value, least variable first."""
    member_bits = members.withColumn("place", explode(sequence(lit(0), lit(63))))
    bit_means = member_bits.groupBy(*BUCKET_KEYS, "place").agg(
        avg(getbit("node", "place")).alias("share")
    )
    bit_mean = col("share")
    bit_stats = struct(
        least(bit_mean, 1 - bit_mean).alias("dissent"),
        "place",
        (bit_mean > 0.5).cast("int").alias("majority"),
    )
    return bit_means.groupBy(*BUCKET_KEYS).agg(
        sort_array(collect_list(bit_stats)).alias("centre")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    node = apply_text_udf(documents, compute_fingerprints, "BIGINT").alias("node")
    members = materialize(
        documents.select(_document_sort_key().alias("rank"), node), "fingerprints"
    )
    with materialized(
        members.select("node").distinct(), "distinct-fingerprints"
    ) as distinct_nodes:
        return with_component_min_rank(
            members,
            link_fingerprints(
                distinct_nodes, Ring.sized_for(distinct_nodes.count(), max_distance)
            ),
        )


def _document_sort_key() -> Column:
    """Build a sort key that orders documents by id, nulls last, and breaks ties by text hash."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64(text_to_binary()).alias("text_hash"),
    )


def _iter_candidate_pairs(
    bounds: np.ndarray, last_part_starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare within each tile, in chunks of bounded size."""
    rows = np.arange(bounds[-1])
    start, last_part_start, end = (
        np.repeat(boundary, np.diff(bounds))
        for boundary in (bounds[:-1], last_part_starts, bounds[1:])
    )
    first_candidate = np.select(
        [last_part_start == start, rows < last_part_start],
        [rows + 1, last_part_start],
        end,
    )
    n_candidates = end - first_candidate
    split_points = (
        np.flatnonzero(np.diff(lengths_to_bounds(n_candidates)[:-1] // PAIRS_PER_CHUNK))
        + 1
    )
    for chunk in (slice(*span) for span in pairwise([0, *split_points, len(rows)])):
        yield np.repeat(rows[chunk], n_candidates[chunk]), expand_ranges(
            first_candidate[chunk], n_candidates[chunk]
        )
