"""ML models trained on the catalog history. Date parameters define the train/test split."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.models.delisting import predict_delisting_risk
from shelfledger.models.fit import predict_fits
from shelfledger.models.forecast import forecast_fit_prices
from shelfledger.models.pricing import fit_price_coefficients, predict_launch_prices
from shelfledger.models.segments import cluster_articles
from shelfledger.queries.history import ARTICLE_OBSERVATIONS_SQL
from shelfledger.sources.tables import read_table

# Predictions can't be expressed in SQL, so these statements return model inputs and ground truth instead.
PRICED_OBSERVATIONS_SQL = (
    f"FROM ({ARTICLE_OBSERVATIONS_SQL}) WHERE product_price > 0 ORDER BY scrapy_time"
)


def price_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 1)
) -> DataFrame:
    """Predict a launch price from the features of each article launched on or after ``cutoff``."""
    return predict_launch_prices(read_table(spark, data_dir, "catalog_history"), cutoff)


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-price regression coefficient for each material and fit."""
    return fit_price_coefficients(read_table(spark, data_dir, "catalog_history"))


def fit_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's fit from its name and materials, and return it with the known fit."""
    return predict_fits(read_table(spark, data_dir, "catalog_history"))


def delisting_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 4, 22),
    gone_by: date = date(2025, 5, 19),
) -> DataFrame:
    """Predict the risk that each article listed before ``cutoff`` is delisted by ``gone_by``."""
    return predict_delisting_risk(
        read_table(spark, data_dir, "catalog_history"), cutoff, gone_by
    )


WITHDRAWALS_SQL = """
SELECT product_id, max(scrapy_time) < '2025-05-19' AS withdrawn FROM catalog_history GROUP BY product_id
HAVING bool_or(scrapy_time = (SELECT max(scrapy_time) FROM catalog_history WHERE scrapy_time < '2025-04-22'))
"""


def assortment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the current assortment into eight segments by price and material composition."""
    return cluster_articles(read_table(spark, data_dir, "catalog_history"))


def price_forecast(
    spark: SparkSession, data_dir: str, first_monday: date = date(2025, 4, 28)
) -> DataFrame:
    """Return a four-week forecast of the average price per fit, along with the actual values."""
    return forecast_fit_prices(
        read_table(spark, data_dir, "catalog_history"), first_monday
    )


WEEKLY_FIT_PRICES_SQL = """
SELECT fit, date_trunc('week', scrapy_time)::DATE AS week, avg(product_price) AS price
FROM (SELECT DISTINCT scrapy_time, product_id, fit, product_price FROM catalog_history)
WHERE fit IS NOT NULL AND product_price > 0 GROUP BY ALL ORDER BY week
"""
