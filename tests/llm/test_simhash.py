"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelfledger.llm import queries
from shelfledger.llm.simhash import (
    Ring,
    cluster_hot_buckets,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
    link_fingerprints,
)
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows
from tests.llm.odd_texts import EDGE_CASE_ROWS, documents, generate_random_text


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance: int = 4) -> list[tuple]:
    pairs = combinations(set(fingerprints), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows: list) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components(
        nodes := [bits for _, bits in doc_fingerprints],
        find_near_duplicate_pairs(nodes),
    )
    return [
        (
            doc_id,
            bits,
            min(
                (
                    other_id
                    for other_id, other_bits in doc_fingerprints
                    if other_bits in components[bits] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, bits in doc_fingerprints
    ]


@pytest.mark.parametrize(
    ("n_segments", "max_distance"),
    [(1, 0), (4, 3), (5, 4), (6, 4), (7, 4), (10, 4), (9, 6)],
)
def test_near_duplicates_share_a_blocking_key_with_chains_within_budget(
    n_segments, max_distance
):
    ring = Ring(n_segments, max_distance)
    rng = random.Random(0)
    keys = ring.keys()
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        assert any(
            all(
                (flipped_bits & ring.mask(start, range(n))).bit_count()
                <= ring.budget(n)
                for n in range(n_segments)
            )
            for start, key_mask in keys
            if not flipped_bits & key_mask
        )


def test_segment_count_grows_with_table_size():
    assert [
        Ring.sized_for(n, 4).n_segments for n in (0, 10**5, 10**8, 10**10, 10**11)
    ] == [5, 5, 6, 7, 8]


@pytest.mark.parametrize(("n_segments", "part_rows"), [(5, 1024), (5, 16), (7, 16)])
def test_edges_connect_dense_cluster_and_long_chain(spark, n_segments, part_rows):
    rng = random.Random(4)

    def flip_random_bits(bits: int, distance: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), distance))

    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randrange(5)) for _ in range(400)
    ]
    for _ in range(300):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([4] * 9 + [5]))
        )
    nodes = {to_signed_int64(bits) for bits in fingerprints}
    nodes_df = make_df(spark, [(node,) for node in nodes], "node BIGINT")
    edges = collect_sorted_rows(
        link_fingerprints(nodes_df, Ring(n_segments, 4), part_rows)
    )
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_near_duplicate_pairs(nodes)
    )


def test_preclustering_hot_buckets_preserves_connected_components(spark):
    rng = random.Random(6)
    original = generate_random_text(rng, 200)
    near_duplicates = {
        fingerprint(f"{original} {generate_random_text(rng, 12)}".encode())
        for _ in range(3000)
    }
    outliers = {
        to_signed_int64(
            bits % 2**64 ^ sum(1 << bit for bit in rng.sample(range(64), 5))
        )
        for bits in list(near_duplicates)[:60]
    }
    nodes = (
        near_duplicates
        | outliers
        | {to_signed_int64(rng.getrandbits(64)) for _ in range(100)}
    )
    nodes_df = make_df(spark, [(node,) for node in nodes], "node BIGINT")
    expected = find_connected_components(nodes, find_near_duplicate_pairs(nodes))

    cluster_by_node = dict(
        collect_sorted_rows(cluster_hot_buckets(nodes_df, Ring(5, 4), bucket_rows=128))
    )
    assert max(Counter(cluster_by_node.values()).values()) > 0.9 * len(near_duplicates)
    assert (
        find_connected_components(
            nodes,
            collect_sorted_rows(link_fingerprints(nodes_df, Ring(5, 4), part_rows=8)),
        )
        == expected
    )


def test_fingerprint_covers_text_spanning_multiple_batches():
    text = "the same words again " * 20_000 + generate_random_text(
        random.Random(0), 70_000
    )
    assert fingerprint(text.encode()) == to_signed_int64(reference_fingerprint(text))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_deduplicates_edge_case_rows_to_one_per_group(spark, rows):
    docs_df = documents(spark, rows)
    expected = expected_groups(rows)
    assert_same_rows(
        group_near_duplicates(docs_df),
        [
            (doc_id, to_signed_int64(bits), group_id)
            for doc_id, bits, group_id in expected
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    canonical_rows = {
        row for row, (doc_id, _, group_id) in zip(rows, expected) if doc_id == group_id
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), list(canonical_rows))


def test_sample_groups_match_reference(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, f"{bits:016x}", group_id)
        for doc_id, bits, group_id in expected_groups(sample_rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)
