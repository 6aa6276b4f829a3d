"""Queries that compare the shop with its competitors."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.analytics.competitors import (
    find_assortment_gaps,
    match_models,
    track_price_gaps,
)
from shelfledger.sources.tables import read_table


def cross_shop_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's best match at each competitor, with the prices and colour ranges of both."""
    return match_models(*_read_histories(spark, data_dir))


def rival_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price gap between the shop's models and their matches, per run and competitor."""
    return track_price_gaps(*_read_histories(spark, data_dir))


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per month, the combinations of colour family, fabric and price that competitors offer more of."""
    return find_assortment_gaps(*_read_histories(spark, data_dir))


def _read_histories(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "catalog_history"), read_table(
        spark, data_dir, "rival_history"
    )
