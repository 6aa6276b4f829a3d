"""Deduplicate the history table, which has no primary key, into one *observation* per run and article.

Reports build on observations so that duplicate loads and conflicting rows never inflate their results.
Having at most one row per run also bounds the size of downstream windows partitioned by article.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, unix_micros

from shelfledger.sources.schemas import HISTORY_COLUMNS, MATERIALS, RUN_COL


def aggregate_observations(history: DataFrame) -> DataFrame:
    """Aggregate to one row per run and article, taking the max of materials and the min of price and text columns.

    Spark prunes any aggregates that the caller does not use.
    """
    keys = ("product_id", RUN_COL)
    agg_exprs = [
        (F.max(name) if name in MATERIALS else F.min(name)).alias(name)
        for name in HISTORY_COLUMNS
        if name not in keys
    ]
    return history.groupBy(*keys).agg(*agg_exprs).select(*HISTORY_COLUMNS)


def get_latest_observations(history: DataFrame, period: Column) -> DataFrame:
    """Return each article's latest observation in each ``period``.

    Every aggregate compares the run time first, so a single shuffle is enough.
    """

    def get_latest_value(name: str) -> Column:
        if name in MATERIALS:
            return F.max(struct(RUN_COL, name))[name]
        return F.min(struct(-unix_micros(RUN_COL), isnull(name), name))[name]

    agg_exprs = (
        get_latest_value(name).alias(name)
        for name in HISTORY_COLUMNS
        if name not in ("product_id", RUN_COL)
    )
    return history.groupBy("product_id", period).agg(
        F.max(RUN_COL).alias(RUN_COL), *agg_exprs
    )


def get_article_prices(history: DataFrame, positive_only: bool = False) -> DataFrame:
    """Return each article's minimum price per run, omitting runs in which it has no price."""
    price = col("product_price")
    priced_df = history.filter(price > 0 if positive_only else price.isNotNull())
    return priced_df.groupBy("product_id", RUN_COL).agg(
        F.min(price).alias("product_price")
    )


def article_time_window() -> WindowSpec:
    """Return a window partitioned by article and ordered by run time."""
    return Window.partitionBy("product_id").orderBy(RUN_COL)
