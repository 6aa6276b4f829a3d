"""Queries for per-run price statistics and price history."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.analytics import price_history, prices
from shelfledger.plans.price_table import store_price_intervals
from shelfledger.queries.cleaning import RUN_TIME_SQL
from shelfledger.queries.history import ARTICLE_OBSERVATIONS_SQL
from shelfledger.sources.tables import read_table
from shelfledger.workspace import create_scratch_folder

ARTICLE_PRICES_SQL = """
SELECT product_id, scrapy_time, min(product_price) AS price
FROM catalog_history WHERE product_price IS NOT NULL GROUP BY ALL
"""
POSITIVE_PRICES_SQL = """
SELECT product_id, scrapy_time, min(product_price) AS price
FROM catalog_history WHERE product_price > 0 GROUP BY ALL
"""


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, average and maximum price and the distinct price count per run."""
    return prices.summarize_prices(read_table(spark, data_dir, "catalog_history"))


PRICE_SUMMARY_SQL = """
SELECT scrapy_time, count(DISTINCT product_id) AS n_products, count(DISTINCT product_price) AS n_prices,
       min(product_price) AS min_price, avg(product_price) AS avg_price, max(product_price) AS max_price
FROM (SELECT DISTINCT scrapy_time, product_id, product_price FROM catalog_history) GROUP BY ALL
"""


def price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's price distribution: article count, share and cumulative share per price."""
    return prices.compute_price_distribution(
        read_table(spark, data_dir, "catalog_history")
    )


PRICE_POINTS_SQL = f"""
SELECT DISTINCT scrapy_time, price AS product_price,
       count(*) OVER (PARTITION BY scrapy_time, price) AS n_products,
       n_products / count(*) OVER (PARTITION BY scrapy_time) AS share,
       cume_dist() OVER (PARTITION BY scrapy_time ORDER BY price) AS cumulative_share
FROM ({ARTICLE_PRICES_SQL})
"""


def category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article counts and selling-price quartiles per listing category, which the history doesn't store."""
    tiles_df = read_table(spark, data_dir, "listing_tiles")
    return prices.compute_category_quartiles(
        tiles_df, read_table(spark, data_dir, "catalog_history")
    )


CATEGORY_PRICES_SQL = f"""
SELECT scrapy_time, product_cat, count(*) AS n_products, count(price) AS n_priced,
       quantile_cont(price, 0.25) AS p25, median(price) AS median_price, quantile_cont(price, 0.75) AS p75
FROM (SELECT DISTINCT {RUN_TIME_SQL} AS scrapy_time, product_cat, product_id FROM listing_tiles)
LEFT JOIN ({ARTICLE_PRICES_SQL}) USING (scrapy_time, product_id)
WHERE product_id IS NOT NULL AND scrapy_time IN (SELECT scrapy_time FROM catalog_history)
GROUP BY ALL
"""


def color_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return styles whose price varies by color, with their lowest- and highest-priced articles."""
    return prices.price_spread_by_style(read_table(spark, data_dir, "catalog_history"))


COLOR_PRICE_SPREAD_SQL = """
SELECT scrapy_time, style_id, count(*) AS n_products, min(price) AS min_price, max(price) AS max_price,
       first(product_id ORDER BY price, product_id) AS cheapest_id,
       first(product_id ORDER BY price DESC, product_id) AS dearest_id
FROM (SELECT scrapy_time, style_id, product_id, min(product_price) AS price
      FROM catalog_history WHERE product_price IS NOT NULL GROUP BY ALL)
GROUP BY ALL HAVING count(DISTINCT price) > 1
"""


def comparable_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current article's five nearest neighbors from other styles as price benchmarks."""
    return prices.find_price_benchmarks(read_table(spark, data_dir, "catalog_history"))


COMPARABLE_ARTICLES_SQL = f"""
WITH offer AS (
    FROM ({ARTICLE_OBSERVATIONS_SQL})
    WHERE product_price IS NOT NULL AND scrapy_time = (SELECT max(scrapy_time) FROM catalog_history)),
pairs AS (
    SELECT a.product_id, b.product_id AS neighbor_id,
           abs(a.cotton - b.cotton) + abs(a.polyester - b.polyester) + abs(a.spandex - b.spandex)
               + abs(a.elasterell - b.elasterell) AS distance,
           a.product_price, b.product_price AS neighbor_price
    FROM offer a JOIN offer b ON a.fit = b.fit AND a.style_id <> b.style_id)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY distance, neighbor_id)::INT AS neighbor_rank,
       * EXCLUDE (product_id)
FROM pairs QUALIFY neighbor_rank <= 5
"""


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations where an article's price differs from its previous observed price."""
    return price_history.find_price_changes(
        read_table(spark, data_dir, "catalog_history")
    )


PRICE_CHANGES_SQL = f"""
SELECT product_id, scrapy_time, lag(scrapy_time) OVER timeline AS previous_time,
       lag(price) OVER timeline AS old_price, price AS new_price
FROM ({ARTICLE_PRICES_SQL})
WINDOW timeline AS (PARTITION BY product_id ORDER BY scrapy_time) QUALIFY old_price <> new_price
"""


def price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return article prices as validity intervals (SCD Type 2) for point-in-time lookups."""
    output_path = f"{create_scratch_folder(spark, 'prices')}/intervals"
    return store_price_intervals(
        read_table(spark, data_dir, "catalog_history"), output_path
    )


PRICE_INTERVALS_SQL = f"""
SELECT product_id, min(scrapy_time) AS valid_from,
       lead(min(scrapy_time)) OVER (PARTITION BY product_id ORDER BY min(scrapy_time)) AS valid_to,
       price AS product_price, count(*) AS n_runs
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY scrapy_time)
                - row_number() OVER (PARTITION BY product_id, price ORDER BY scrapy_time) AS stretch
      FROM ({ARTICLE_PRICES_SQL}))
GROUP BY product_id, price, stretch
"""


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained like-for-like price index, which assortment changes don't distort."""
    return price_history.compute_chained_index(
        read_table(spark, data_dir, "catalog_history")
    )


RUN_CALENDAR_SQL = """
SELECT scrapy_time, lag(scrapy_time) OVER (ORDER BY scrapy_time) AS previous_time
FROM catalog_history GROUP BY scrapy_time
"""
PRICE_INDEX_SQL = f"""
WITH prices AS ({POSITIVE_PRICES_SQL}),
links AS (
    SELECT runs.scrapy_time, count(earlier.price) AS n_matched,
           coalesce(geomean(later.price / earlier.price), 1) AS link_ratio
    FROM ({RUN_CALENDAR_SQL}) runs
    LEFT JOIN prices later ON later.scrapy_time = runs.scrapy_time
    LEFT JOIN prices earlier ON earlier.scrapy_time = previous_time AND earlier.product_id = later.product_id
    GROUP BY runs.scrapy_time)
SELECT *, 100 * product(link_ratio) OVER (ORDER BY scrapy_time) AS price_index FROM links
"""


def markdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods when an article was priced below its previous peak, with discount depth and end time."""
    return price_history.find_markdowns(read_table(spark, data_dir, "catalog_history"))


MARKDOWN_EPISODES_SQL = f"""
WITH prices AS (
    SELECT *, row_number() OVER timeline AS place,
           max(price) OVER (timeline ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak
    FROM ({POSITIVE_PRICES_SQL}) WINDOW timeline AS (PARTITION BY product_id ORDER BY scrapy_time)),
stretches AS (
    SELECT product_id, min(scrapy_time) AS start_time, max(place) + 1 AS place, count(*) AS n_runs,
           max(peak) AS base_price, min(price) AS lowest_price
    FROM (SELECT *, place - row_number() OVER (PARTITION BY product_id ORDER BY place) AS stretch
          FROM prices WHERE price < peak)
    GROUP BY product_id, stretch)
SELECT product_id, start_time, scrapy_time AS end_time, n_runs, base_price, lowest_price,
       1 - lowest_price / base_price AS depth
FROM stretches LEFT JOIN prices USING (product_id, place)
"""
