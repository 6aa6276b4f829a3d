"""Price history reports. Runs in which an article is absent or unpriced are skipped and do not end an interval."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    lag,
    lead,
    log,
    max_by,
    row_number,
)

from shelfledger.operators.observations import get_article_prices, article_time_window
from shelfledger.operators.runs import build_run_calendar, run_time_window
from shelfledger.sources.schemas import RUN_COL

PRICE_INDEX_BASE = 100


def find_price_changes(history: DataFrame) -> DataFrame:
    """Find the observations where an article's price differs from its previously observed price."""
    return _with_previous_price(get_article_prices(history)).filter(
        col("old_price") != col("new_price")
    )


def build_price_intervals(history: DataFrame) -> DataFrame:
    """Build contiguous SCD Type 2 price intervals per article. ``valid_to`` is exclusive, and null for the latest."""
    article_window = article_time_window()
    unbounded_window = article_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_prices = get_article_prices(history).withColumns(
        {
            "is_start": ~col("product_price").eqNullSafe(
                lag("product_price").over(article_window)
            ),
            "runs_left": count("*").over(unbounded_window)
            - row_number().over(article_window)
            + 1,
        }
    )
    return flagged_prices.filter("is_start").select(
        "product_id",
        col(RUN_COL).alias("valid_from"),
        lead(RUN_COL).over(article_window).alias("valid_to"),
        "product_price",
        (col("runs_left") - lead("runs_left", default=0).over(article_window)).alias(
            "n_runs"
        ),
    )


def compute_chained_index(history: DataFrame) -> DataFrame:
    """Compute a chained Jevons price index, linking each run to the previous one through articles priced in both."""
    price_pairs = _with_previous_price(get_article_prices(history, positive_only=True))
    links = price_pairs.groupBy(RUN_COL, "previous_time").agg(
        count("*").alias("n_matched"),
        avg(log("new_price") - log("old_price")).alias("log_ratio"),
    )
    runs = (
        build_run_calendar(history)
        .join(links, [RUN_COL, "previous_time"], "left")
        .fillna(0, ["n_matched", "log_ratio"])
    )
    return runs.select(
        RUN_COL,
        "n_matched",
        exp("log_ratio").alias("link_ratio"),
        (PRICE_INDEX_BASE * exp(F.sum("log_ratio").over(run_time_window()))).alias(
            "price_index"
        ),
    )


def find_markdowns(history: DataFrame) -> DataFrame:
    """Find the intervals in which an article was priced below its running maximum price."""
    article_window = article_time_window()
    cumulative_window = article_window.rowsBetween(Window.unboundedPreceding, 0)
    is_full_price = col("product_price") == col("base_price")
    return (
        get_article_prices(history, positive_only=True)
        .withColumns(
            {
                "base_price": F.max("product_price").over(cumulative_window),
                "next_time": lead(RUN_COL).over(article_window),
            }
        )
        .withColumn("episode", count_if(is_full_price).over(cumulative_window))
        .filter(~is_full_price)
        .groupBy("product_id", "episode")
        .agg(
            F.min(RUN_COL).alias("start_time"),
            max_by("next_time", RUN_COL).alias("end_time"),
            count("*").alias("n_runs"),
            F.max("base_price").alias("base_price"),
            F.min("product_price").alias("lowest_price"),
        )
        .withColumn("depth", 1 - col("lowest_price") / col("base_price"))
        .drop("episode")
    )


def _with_previous_price(prices: DataFrame) -> DataFrame:
    article_window = article_time_window()
    return prices.select(
        "product_id",
        RUN_COL,
        lag(RUN_COL).over(article_window).alias("previous_time"),
        lag("product_price").over(article_window).alias("old_price"),
        col("product_price").alias("new_price"),
    )
