"""Crawl diagnostics based on the swatch link graph: connected components, reachability and data skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode

from shelfledger.operators.components import connected_components
from shelfledger.operators.graph import shortest_paths
from shelfledger.operators.listings import get_listed_articles
from shelfledger.operators.skew import ROWS_PER_TASK, salted_join
from shelfledger.sources.schemas import RUN_COL
from shelfledger.workspace import materialize


def find_article_families(
    swatches: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Label each article with the lowest id and the size of its connected component in the run's swatch graph."""
    members = connected_components(_build_swatch_edges(swatches), scope=[RUN_COL])
    families = members.groupBy("component", RUN_COL).agg(
        F.min("node").alias("family_id"), count("*").alias("family_size")
    )
    labeled = salted_join(
        members, families, ["component", RUN_COL], ["node"], rows_per_task=rows_per_task
    )
    return labeled.select(
        RUN_COL, col("node").alias("product_id"), "family_id", "family_size"
    )


def compute_click_depth(tiles: DataFrame, swatches: DataFrame) -> DataFrame:
    """Compute the minimum number of swatch clicks from a listed article to each article, or null if unreachable.

    The crawler follows only one hop, so it misses any article at a greater depth.
    """
    edges = materialize(_build_swatch_edges(swatches).distinct(), "links")
    source_nodes = materialize(
        get_listed_articles(tiles, swatches).withColumnRenamed("product_id", "node"),
        "listed",
    )
    distances = shortest_paths(edges.filter(col("src") != col("dst")), source_nodes)
    nodes = edges.select(explode(array("src", "dst")).alias("node"), RUN_COL).distinct()
    return nodes.join(distances, ["node", RUN_COL], "full").select(
        RUN_COL,
        col("node").alias("product_id"),
        "hops",
        col("origin").alias("nearest_listed_id"),
    )


def find_skewed_styles(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the styles that account for at least ``min_share`` of the raw rows.

    Duplicates of a variant are co-located and partially aggregated before the shuffle, so exact counts
    cost no more than a sketch would.
    """
    rows_with_style = raw.dropna(subset=["style_id"])
    counts = rows_with_style.groupBy("style_id").agg(count("*").alias("n_rows"))
    with_total = counts.withColumn(
        "n_total", rows_with_style.select(count("*")).scalar()
    )
    return with_total.filter(col("n_rows") / col("n_total") >= min_share)


def _build_swatch_edges(swatches: DataFrame) -> DataFrame:
    """Build the edge list. A swatch with no target article becomes a self-loop to keep its page in the graph."""
    return swatches.select(
        RUN_COL,
        col("from_id").alias("src"),
        coalesce("product_id", "from_id").alias("dst"),
    )
