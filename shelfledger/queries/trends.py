"""Weekly and monthly assortment trends."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.analytics import trends
from shelfledger.queries.offer import COLOR_VARIETY_SQL
from shelfledger.queries.prices import PRICE_SUMMARY_SQL
from shelfledger.sources.tables import read_table


def catalog_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article count, color count and average price for the latest run of each week and month."""
    return trends.trend_by_period(read_table(spark, data_dir, "catalog_history"))


CATALOG_TREND_SQL = f"""
SELECT period, date_trunc(period, scrapy_time)::DATE AS period_start, scrapy_time, n_products, n_colors, avg_price
FROM (SELECT *, unnest(['week', 'month']) AS period FROM ({PRICE_SUMMARY_SQL}))
JOIN ({COLOR_VARIETY_SQL}) USING (scrapy_time)
QUALIFY scrapy_time = max(scrapy_time) OVER (PARTITION BY period, period_start)
"""


def color_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each color's month-over-month assortment share, including colors that drop to zero."""
    return trends.color_shares_by_month(read_table(spark, data_dir, "catalog_history"))


COLOR_TRENDS_SQL = """
WITH monthly AS (SELECT *, date_trunc('month', scrapy_time)::DATE AS month_start FROM catalog_history),
months AS (
    SELECT month_start, count(DISTINCT product_id) AS total, row_number() OVER (ORDER BY month_start) AS month_no
    FROM monthly GROUP BY month_start),
shares AS (
    SELECT month_no, color, count(DISTINCT product_id) AS n, n / total AS share
    FROM monthly JOIN months USING (month_start) WHERE color IS NOT NULL GROUP BY month_no, color, total)
SELECT month_start, color, coalesce(n, 0) AS n_products, coalesce(share, 0) AS share,
       CASE WHEN month_no > 1 THEN coalesce(earlier, 0) END AS previous_share
FROM shares
FULL JOIN (SELECT month_no + 1 AS month_no, color, share AS earlier FROM shares) USING (month_no, color)
JOIN months USING (month_no)
"""


def approx_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of articles, styles and colors, per month and overall."""
    return trends.estimate_distinct_counts(
        read_table(spark, data_dir, "catalog_history")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price percentiles per fit and month."""
    return trends.estimate_price_percentiles(
        read_table(spark, data_dir, "catalog_history")
    )
