"""Per-run price reports: ranges, distributions and comparisons between similar articles."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    grouping,
    isnotnull,
    percentile,
    struct,
    when,
)

from shelfledger.operators.neighbors import NeighborSearch
from shelfledger.operators.observations import (
    get_article_prices,
    aggregate_observations,
)
from shelfledger.operators.runs import filter_latest_run, filter_by_runs
from shelfledger.operators.skew import hint_sort_merge_join
from shelfledger.sources.schemas import MATERIALS, RUN_COL
from shelfledger.workspace import materialize

QUARTILES = {"p25": 0.25, "median_price": 0.5, "p75": 0.75}


def summarize_prices(history: DataFrame) -> DataFrame:
    """Summarize each run's articles, price points and price range. An article with two prices contributes both."""
    return summarize_runs(
        history, {"n_products": "product_id", "n_prices": "product_price"}
    )


def summarize_runs(history: DataFrame, count_cols: Mapping[str, str]) -> DataFrame:
    """Compute distinct counts and price statistics for each run in a single scan.

    ``count_cols`` maps output names to the columns to count. Price statistics use distinct (article, price) pairs.
    """
    columns = list(dict.fromkeys(["product_id", "product_price", *count_cols.values()]))
    grouping_sets = [
        [RUN_COL, "product_id", "product_price"],
        *([RUN_COL, column] for column in count_cols.values()),
    ]
    is_pair = grouping("product_id") + grouping("product_price") == 0
    distinct_values = history.groupingSets(grouping_sets, RUN_COL, *columns).agg(
        is_pair.alias("is_pair")
    )
    price = when(col("is_pair"), col("product_price"))
    return distinct_values.groupBy(RUN_COL).agg(
        *(
            count(when(~col("is_pair"), col(column))).alias(name)
            for name, column in count_cols.items()
        ),
        F.min(price).alias("min_price"),
        avg(price).alias("avg_price"),
        F.max(price).alias("max_price"),
    )


def compute_price_distribution(history: DataFrame) -> DataFrame:
    """Compute the article count, share and cumulative share per run and price.

    Articles are aggregated first, so the windows only process each run's distinct prices.
    """
    price_counts = (
        get_article_prices(history)
        .groupBy(RUN_COL, "product_price")
        .agg(count("*").alias("n_products"))
    )
    run_window = Window.partitionBy(RUN_COL)
    total = F.sum("n_products").over(run_window)
    running_total = F.sum("n_products").over(run_window.orderBy("product_price"))
    return price_counts.withColumns(
        {"share": col("n_products") / total, "cumulative_share": running_total / total}
    )


def compute_category_quartiles(tiles: DataFrame, history: DataFrame) -> DataFrame:
    """Compute article counts and exact price quartiles per stored run and listing category.

    Articles are counted per price first, so the percentile only processes each category's distinct prices.
    """
    listed_articles = tiles.select(RUN_COL, "product_cat", "product_id").dropna(
        subset=["product_id"]
    )
    price_counts = (
        filter_by_runs(listed_articles, history)
        .distinct()
        .join(
            hint_sort_merge_join(get_article_prices(history)),
            ["product_id", RUN_COL],
            "left",
        )
        .groupBy(RUN_COL, "product_cat", "product_price")
        .count()
    )
    quartiles = percentile("product_price", list(QUARTILES.values()), col("count"))
    return price_counts.groupBy(RUN_COL, "product_cat").agg(
        F.sum("count").alias("n_products"),
        F.sum(when(isnotnull("product_price"), col("count")).otherwise(0)).alias(
            "n_priced"
        ),
        *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
    )


def price_spread_by_style(history: DataFrame) -> DataFrame:
    """Find the styles in each run whose colours differ in price, with the cheapest and most expensive article."""
    priced_rows = history.dropna(subset=["product_price"])
    articles = priced_rows.groupBy("style_id", RUN_COL, "product_id").agg(
        F.min("product_price").alias("price")
    )
    styles = articles.groupBy("style_id", RUN_COL).agg(
        count("*").alias("n_products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min(struct("price", "product_id"))["product_id"].alias("cheapest_id"),
        F.min(struct(-col("price"), "product_id"))["product_id"].alias("dearest_id"),
    )
    return styles.filter(col("min_price") < col("max_price")).select(
        RUN_COL, *styles.drop(RUN_COL).columns
    )


def find_price_benchmarks(history: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbours by composition for each article in the latest run.

    Neighbours must have the same fit and belong to a different style.
    """
    articles = aggregate_observations(filter_latest_run(history)).select(
        "product_id", "style_id", "fit", "product_price", *MATERIALS
    )
    search = NeighborSearch(
        key="product_id", within=["fit"], kind="style_id", coordinates=MATERIALS, k=k
    )
    neighbors = search.find(
        materialize(articles.dropna(subset=["fit", "product_price"]), "offer")
    )
    return neighbors.select(
        "product_id",
        "neighbor_rank",
        col("neighbor.product_id").alias("neighbor_id"),
        "distance",
        "product_price",
        col("neighbor.product_price").alias("neighbor_price"),
    )
