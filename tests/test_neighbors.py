"""Test that grid-based nearest-neighbor search exactly matches a brute-force pairwise comparison."""

import random
from dataclasses import replace

import numpy as np
import pytest

from shelfledger.operators.neighbors import NeighborSearch
from tests.helpers import assert_same_rows, make_df

ITEMS_SCHEMA = "id INT, shape STRING, style INT, a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"


@pytest.mark.parametrize("points_per_task", [40, 5_000])
def test_neighbors_match_brute_force_across_point_distributions(spark, points_per_task):
    rng = random.Random(5)
    samplers = {
        "scattered": lambda: (
            rng.randrange(60),
            [rng.uniform(0, 100) for _ in range(4)],
        ),
        "ties": lambda: (
            rng.randrange(60),
            [float(rng.randrange(62, 66)) for _ in range(4)],
        ),
        "one point": lambda: (rng.randrange(4), [100.0, 0.0, 0.0, 0.0]),
        "one large style": lambda: (
            max(0, rng.randrange(-150, 3)),
            [float(rng.randrange(9)) for _ in range(4)],
        ),
        "only one style": lambda: (0, [float(rng.randrange(9)) for _ in range(4)]),
        "out of range": lambda: (
            rng.randrange(60),
            [rng.uniform(-1, 1) * 10 ** rng.randrange(7) for _ in range(4)],
        ),
    }
    samples = [
        (group, *sampler()) for group, sampler in samplers.items() for _ in range(150)
    ]
    items = [
        (i, group, style, *point) for i, (group, style, point) in enumerate(samples)
    ]

    expected = []
    for item in items:
        candidates = [
            other for other in items if other[1] == item[1] and other[2] != item[2]
        ]
        ranked = sorted(
            (sum(abs(x - y) for x, y in zip(item[3:], other[3:])), other[0])
            for other in candidates
        )
        expected += [
            (item[0], rank, neighbor_id, distance)
            for rank, (distance, neighbor_id) in enumerate(ranked[:5], 1)
        ]

    search = NeighborSearch(
        "id", ["shape"], "style", ["a", "b", "c", "d"], 5, points_per_task
    )
    result_df = search.find(make_df(spark, items, ITEMS_SCHEMA))
    assert_same_rows(
        result_df.select(
            "id", "neighbor_rank", result_df.neighbor.id.alias("other"), "distance"
        ),
        expected,
    )


def test_prunes_comparisons_between_distant_single_style_clusters(spark):
    points = np.random.default_rng(0).integers(30, size=(6_000, 4)).astype(float)
    styles = np.arange(len(points)) % 2
    points += 70 * styles[:, None]
    items_df = make_df(
        spark,
        [(i, "shape", i % 2, *point) for i, point in enumerate(points.tolist())],
        ITEMS_SCHEMA,
    )
    search = NeighborSearch(
        "id", ["shape"], "style", ["a", "b", "c", "d"], k=1, points_per_task=10_000
    )
    assert search.count_comparisons(items_df) < len(points) ** 2 / 20

    distances = (
        np.where(styles == style, np.inf, abs(points - point).sum(axis=1))
        for point, style in zip(points, styles)
    )
    result_df = search.find(items_df)
    expected = [(i, int(row.argmin())) for i, row in enumerate(distances)]
    assert_same_rows(
        result_df.select("id", result_df.neighbor.id.alias("other")), expected
    )
    assert replace(search, max_distance=100.0).count_comparisons(items_df) == 0


def test_small_groups_match_brute_force_without_grids(spark):
    rng = random.Random(7)
    group_sizes = {"alone": 1, "few": 4, "small": 60, "one point": 30, "large": 120}
    spans = {group: 1 if group == "one point" else 6 for group in group_sizes}
    group_labels = [group for group, size in group_sizes.items() for _ in range(size)]
    items = [
        (
            i,
            group,
            rng.randrange(9),
            *(4.0 * rng.randrange(spans[group]) for _ in range(3)),
            0.0,
        )
        for i, group in enumerate(group_labels)
    ]

    expected = []
    for item in items[::2]:
        candidates = [
            other for other in items if other[1] == item[1] and other[2] != item[2]
        ]
        ranked = sorted(
            (sum(abs(x - y) for x, y in zip(item[3:], other[3:])), other[0])
            for other in candidates
        )
        expected += [
            (item[0], rank, neighbor_id)
            for rank, (distance, neighbor_id) in enumerate(ranked[:3], 1)
            if distance <= 8
        ]

    search = NeighborSearch(
        "id",
        ["shape"],
        "style",
        ["a", "b", "c", "d"],
        k=3,
        max_distance=8.0,
        small_group=60,
    )
    items_df = make_df(spark, items, ITEMS_SCHEMA)
    result_df = search.find(items_df, asking=items_df.id % 2 == 0)
    assert_same_rows(
        result_df.select("id", "neighbor_rank", result_df.neighbor.id.alias("other")),
        expected,
    )


def test_candidate_filter_applies_to_small_groups_and_grids(spark):
    rng = random.Random(9)
    group_sizes = {
        "no offers": (5, 0),
        "no askers": (0, 50),
        "shared": (150, 20),
        "large": (60, 150),
    }
    assignments = [
        (group, side)
        for group, counts in group_sizes.items()
        for side in (0, 1)
        for _ in range(counts[side])
    ]
    items = [
        (
            2 * i + side,
            group,
            rng.randrange(5),
            *(3.0 * rng.randrange(-3, 4) for _ in range(3)),
            0.0,
        )
        for i, (group, side) in enumerate(assignments)
    ]
    items.append((-2, "large", 0, 900.0, -900.0, 0.0, 0.5))

    expected = []
    for item in (item for item in items if item[0] % 2 == 0):
        candidates = [
            other
            for other in items
            if other[0] % 2 and other[1] == item[1] and other[2] != item[2]
        ]
        ranked = sorted(
            (sum(abs(x - y) for x, y in zip(item[3:], other[3:])), other[0])
            for other in candidates
        )
        expected += [
            (item[0], rank, neighbor_id)
            for rank, (_, neighbor_id) in enumerate(ranked[:2], 1)
        ]

    search = NeighborSearch(
        "id",
        ["shape"],
        "style",
        ["a", "b", "c", "d"],
        k=2,
        points_per_task=40,
        small_group=30,
    )
    items_df = make_df(spark, items, ITEMS_SCHEMA)
    result_df = search.find(
        items_df, asking=items_df.id % 2 == 0, offered=items_df.id % 2 == 1
    )
    assert_same_rows(
        result_df.select("id", "neighbor_rank", result_df.neighbor.id.alias("other")),
        expected,
    )


def test_grids_are_searched_only_for_unresolved_query_points(spark, monkeypatch):
    original_search = NeighborSearch._search
    query_point_counts = []

    def spy_search(self, points, grids, cells):
        query_point_counts.append(points.count())
        return original_search(self, points, grids, cells)

    monkeypatch.setattr(NeighborSearch, "_search", spy_search)
    paired_items = [
        (i, "shape", i % 2, float(i // 2), 0.0, 0.0, 0.0) for i in range(24)
    ]
    items_df = make_df(spark, paired_items, ITEMS_SCHEMA)
    search = NeighborSearch(
        "id", ["shape"], "style", ["a", "b", "c", "d"], k=1, points_per_task=10
    )
    result_df = search.find(items_df, asking=items_df.id.isin(0, 2, 4))
    assert_same_rows(
        result_df.select("id", result_df.neighbor.id.alias("other")),
        [(0, 1), (2, 3), (4, 5)],
    )
    assert query_point_counts == [3, 0, 0]
