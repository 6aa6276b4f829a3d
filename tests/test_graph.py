"""Test article families and click depth against a reference breadth-first search from each article."""

import math
import random
from collections import defaultdict

import pytest

from shelfledger.analytics.crawl import find_article_families, compute_click_depth
from shelfledger.operators import graph
from shelfledger.operators.components import connected_components
from shelfledger.operators.skew import ROWS_PER_TASK
from shelfledger.queries.crawl import crawl_reach
from shelfledger.sources.schemas import SWATCHES_SCHEMA, TILES_SCHEMA
from shelfledger.workspace import WorkTable
from tests.helpers import assert_same_rows, make_df, stored_rows


def build_adjacency(swatches: list[dict], both_ways: bool = False) -> dict[tuple, set]:
    adjacency = defaultdict(set)
    for row in swatches:
        source = (row["scrapy_time"], row["from_id"])
        target = (row["scrapy_time"], row["product_id"])
        adjacency[source].add(source if row["product_id"] is None else target)
        if row["product_id"] is not None:
            adjacency[target].add(source if both_ways else target)
    return dict(adjacency)


def compute_hop_distances(
    start: tuple, adjacency: dict[tuple, set]
) -> dict[tuple, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency.get(node, set()) - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def expected_reach(tiles: list[dict], swatches: list[dict]) -> list[tuple]:
    adjacency = build_adjacency(swatches)
    runs = {run for run, _ in adjacency}
    paths_by_node = defaultdict(list, {node: [] for node in adjacency})
    for run, listed_id in {(row["scrapy_time"], row["product_id"]) for row in tiles}:
        if run in runs and listed_id is not None:
            for node, hops in compute_hop_distances(
                (run, listed_id), adjacency
            ).items():
                paths_by_node[node].append((hops, listed_id))
    return [
        (*node, *min(paths, default=(None, None)))
        for node, paths in paths_by_node.items()
    ]


def generate_complex_graph() -> tuple[list[dict], list[dict]]:
    """Generate tiles and swatches for two runs sharing an ID range, each with long chains, a cycle, a hub and random edges."""
    rng = random.Random(3)
    tiles, swatches = [], []
    for run in ("first", "second"):
        ids = [f"{number:03}" for number in rng.sample(range(1_000), 200)]
        chains = [ids[:44], ids[44:80], [*ids[80:90], ids[80]]]
        edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
        edges += [(product_id, ids[90]) for product_id in ids[90:140]]
        edges += [
            (rng.choice(ids[130:]), rng.choice([*ids[130:], None])) for _ in range(90)
        ]
        swatches += [
            {"scrapy_time": run, "from_id": source, "pos": pos, "product_id": target}
            for pos, (source, target) in enumerate(edges)
        ]
        listed_ids = [ids[0], ids[44], *ids[190:], "unlinked", None]
        tiles += [
            {"scrapy_time": run, "product_id": product_id}
            for product_id in listed_ids * 2
        ]
    return tiles, swatches


@pytest.mark.parametrize("rows_per_task", [ROWS_PER_TASK, 20])
def test_families_span_chains_cycles_and_hubs(spark, rows_per_task):
    _, swatches = generate_complex_graph()
    adjacency = build_adjacency(swatches, both_ways=True)
    families = {node: compute_hop_distances(node, adjacency) for node in adjacency}
    expected = [
        (*node, min(family)[1], len(family)) for node, family in families.items()
    ]
    assert_same_rows(
        find_article_families(make_df(spark, swatches, SWATCHES_SCHEMA), rows_per_task),
        expected,
    )


@pytest.mark.parametrize("max_bypassed_ways", [graph.MAX_BYPASSED_WAYS, 1])
def test_click_depth_follows_directed_edges_without_depth_limit(
    spark, monkeypatch, max_bypassed_ways
):
    monkeypatch.setattr(graph, "MAX_BYPASSED_WAYS", max_bypassed_ways)
    tiles, swatches = generate_complex_graph()
    click_depth_df = compute_click_depth(
        make_df(spark, tiles, TILES_SCHEMA), make_df(spark, swatches, SWATCHES_SCHEMA)
    )
    assert_same_rows(click_depth_df, expected_reach(tiles, swatches))


def test_crawl_reach_matches_bfs_on_stored_links(spark, data_dir):
    expected = expected_reach(
        stored_rows(data_dir, "listing_tiles"), stored_rows(data_dir, "swatch_links")
    )
    assert_same_rows(crawl_reach(spark, data_dir), expected)


@pytest.fixture
def steps(scratch, monkeypatch):
    """Count iterations via WorkTable.replace calls, and assert that only the result table is left in scratch space."""
    calls, original_replace = [], WorkTable.replace
    existing_tables = set(scratch.names())
    monkeypatch.setattr(
        WorkTable,
        "replace",
        lambda table, df: (calls.append(1), original_replace(table, df)),
    )
    yield calls
    assert len(set(scratch.names()) - existing_tables) == 1


def make_style_chain(spark, n_styles: int, n_colors: int):
    """Build edges where each style's colors form a clique and its last color links to the next style."""
    ids = range(n_styles * n_colors)
    edges = [
        (node, node - node % n_colors + color)
        for node in ids
        for color in range(n_colors)
    ] + list(zip(ids, ids[1:]))
    rows = [("run", str(src), str(dst)) for src, dst in set(edges) if src != dst]
    return make_df(spark, rows, "scrapy_time STRING, src STRING, dst STRING")


def test_connected_components_converges_in_logarithmic_steps_on_long_chain(
    spark, steps
):
    components_df = connected_components(
        make_style_chain(spark, 5_000, 1), ["scrapy_time"]
    )
    assert_same_rows(
        components_df.groupBy("component").count().select("count"), [(5_000,)]
    )
    assert len(steps) <= 2 * math.log2(5_000)


@pytest.mark.parametrize(
    ("n_styles", "n_colors", "most_steps"), [(5_000, 1, 16), (200, 3, 30)]
)
def test_shortest_paths_converges_within_step_limit_on_long_chain(
    spark, steps, n_styles, n_colors, most_steps
):
    source_df = make_df(spark, [("run", "0")], "scrapy_time STRING, node STRING")
    paths_df = graph.shortest_paths(
        make_style_chain(spark, n_styles, n_colors), source_df
    )
    expected_hops = [
        node // n_colors * min(n_colors, 2) + (node % n_colors > 0)
        for node in range(n_styles * n_colors)
    ]
    assert_same_rows(
        paths_df,
        [("run", str(node), n_hops, "0") for node, n_hops in enumerate(expected_hops)],
    )
    assert len(steps) <= most_steps
