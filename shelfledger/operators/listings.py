"""Join extracted listing tiles with the other tables.

A promoted article can account for a large share of all tiles, so every join here aggregates or salts
the tiles to handle skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, last

from shelfledger.functions.articles import color_id, style_id
from shelfledger.functions.prices import full_price
from shelfledger.operators.observations import get_article_prices
from shelfledger.operators.runs import filter_by_runs, with_run_time
from shelfledger.operators.skew import (
    ROWS_PER_TASK,
    SALT_COL,
    add_salt,
    hot_keys,
    hint_sort_merge_join,
    restrict_to,
    salted_join,
)
from shelfledger.sources.schemas import RUN_COL
from shelfledger.workspace import materialize

TILE_KEY = (RUN_COL, "url", "pos")
DETAIL_COLUMNS = ("color", "fit", "composition", "size", "product_safety")
PRICE_TOLERANCE = 0.005


def get_listed_articles(tiles: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the distinct articles listed in each run in ``runs``."""
    return (
        restrict_to(tiles, runs.select(RUN_COL))
        .select("product_id", RUN_COL)
        .dropna()
        .distinct()
    )


def join_style_details(
    tiles: DataFrame, raw: DataFrame, tiles_per_task: int = 5_000
) -> DataFrame:
    """Left join each tile from the runs in ``raw`` to the distinct colour and detail rows of its style."""
    details_df = with_run_time(
        raw.select(RUN_COL, "style_id", *DETAIL_COLUMNS)
    ).distinct()
    product_id = col("product_id")
    listed_df = (
        filter_by_runs(tiles, with_run_time(raw.select(RUN_COL).distinct()))
        .select(*TILE_KEY, "product_name", "product_id", "product_cat", "product_price")
        .distinct()
        .withColumns(
            {"style_id": style_id(product_id), "color_id": color_id(product_id)}
        )
        .transform(materialize, "tiles")
    )
    joined_df = salted_join(
        listed_df, details_df, ["style_id", RUN_COL], TILE_KEY, "left", tiles_per_task
    )
    return joined_df.select(*listed_df.columns, *DETAIL_COLUMNS)


def listing_price_gaps(
    tiles: DataFrame, history: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return tiles whose price differs from the article's latest stored price as of the tile's run.

    The as-of join unions each article's tiles and stored prices, orders them by time and forward-fills
    the stored price, so each tile is compared with at most one price.
    """
    listed_df = tiles.filter(col("product_id").isNotNull()).select(
        *TILE_KEY, "product_id", "product_price"
    )
    stored_df = get_article_prices(history).select(
        "product_id",
        RUN_COL,
        col(RUN_COL).alias("stored_time"),
        col("product_price").alias("stored_price"),
    )
    hot_keys_df = hot_keys(listed_df, ["product_id"], rows_per_task)
    # Duplicates of a tile always get the same salt, so deduplicate first if there are hot keys.
    listed_df, stored_df = add_salt(
        listed_df if hot_keys_df is None else listed_df.distinct(),
        stored_df,
        hot_keys_df,
        TILE_KEY,
    )

    as_of_window = (
        Window.partitionBy("product_id", SALT_COL)
        .orderBy(RUN_COL, asc_nulls_last("stored_time"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_cols = {
        name: last(name, ignorenulls=True).over(as_of_window)
        for name in ("stored_time", "stored_price")
    }
    return (
        with_run_time(listed_df)
        .withColumn("listed_price", full_price(col("product_price")))
        .drop("product_price")
        .unionByName(stored_df, allowMissingColumns=True)
        .withColumns(filled_cols)
        .filter(F.abs(col("listed_price") - col("stored_price")) > PRICE_TOLERANCE)
        .distinct()
        .select(*TILE_KEY, "product_id", "listed_price", "stored_time", "stored_price")
    )


def find_unlisted_variants(tiles: DataFrame, swatches: DataFrame) -> DataFrame:
    """Return, per run, articles that are linked from a listed article's swatches but appear on no listing page."""
    listed_df = hint_sort_merge_join(get_listed_articles(tiles, swatches))
    return (
        swatches.dropna(subset=["product_id"])
        .groupBy("from_id", "product_id", RUN_COL)
        .agg(F.min("color").alias("color"))
        .join(
            listed_df.withColumnRenamed("product_id", "from_id"),
            ["from_id", RUN_COL],
            "left_semi",
        )
        .groupBy("product_id", RUN_COL)
        .agg(count("*").alias("n_listed_sources"), F.min("color").alias("color"))
        .join(listed_df, ["product_id", RUN_COL], "left_anti")
        .select(RUN_COL, "product_id", "n_listed_sources", "color")
    )
