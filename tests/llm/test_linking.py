"""Test that tiling produces exactly the required candidate pairs."""

from collections import Counter, defaultdict
from itertools import combinations, product

from pyspark.sql.functions import col

from shelfledger.llm.linking import assign_tiles
from tests.helpers import make_df, collect_records


def test_tiles_cover_each_pair_once_except_within_largest_cluster_of_hot_bucket(spark):
    clusters_by_bucket = {
        "mixed": [1] * 60 + [2] * 9 + [None] * 12,
        "pure": [1] * 40,
        "plain": [None] * 30,
        "small": [3, 3, None],
    }
    rows = [
        (bucket, node, cluster)
        for bucket, clusters in clusters_by_bucket.items()
        for node, cluster in enumerate(clusters)
    ]
    members_df = make_df(spark, rows, "bucket STRING, node BIGINT, crowd BIGINT")
    tiles = defaultdict(lambda: ([], []))
    for row in collect_records(assign_tiles(members_df, ["bucket"], 8, col("crowd"))):
        tiles[row["bucket"], row["first_part"], row["last_part"]][
            row["in_last_part"]
        ].append(row["node"])

    pair_counts = Counter(
        (bucket, *sorted(pair))
        for (bucket, first_part, last_part), (left, right) in tiles.items()
        for pair in (
            combinations(right, 2) if first_part == last_part else product(left, right)
        )
    )
    assert pair_counts == Counter(
        (bucket, i, j)
        for bucket, clusters in clusters_by_bucket.items()
        for i, j in combinations(range(len(clusters)), 2)
        if (clusters[i], clusters[j]) != (1, 1)
    )
