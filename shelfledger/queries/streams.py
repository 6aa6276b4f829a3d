"""Streaming jobs, each run from a fresh checkpoint until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.queries.crawl import FOLLOWED_SWATCHES_SQL
from shelfledger.queries.prices import ARTICLE_PRICES_SQL
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.tables import stream_table, table_path
from shelfledger.streaming.clean_table import maintain_clean_table
from shelfledger.streaming.fetch_health import watch_fetches
from shelfledger.streaming.fetch_queue import queue_variant_pages
from shelfledger.streaming.ingest import ingest_finished_runs
from shelfledger.streaming.price_watch import watch_prices
from shelfledger.workspace import create_scratch_folder


def incremental_ingest(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Ingest each finished crawl exactly once as its completion event arrives, and return the history."""
    work_dir = create_scratch_folder(spark, "ingest")
    runs_stream = stream_table(spark, data_dir, "crawl_runs")
    pages_path = table_path(data_dir, "crawl_pages")
    return ingest_finished_runs(
        runs_stream,
        pages_path,
        f"{work_dir}/history",
        f"{work_dir}/quarantine",
        f"{work_dir}/state",
        site,
    )


def stream_clean_products(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Incrementally update the clean table as raw rows arrive. The final result matches the batch output."""
    work_dir = create_scratch_folder(spark, "clean")
    raw_stream = stream_table(spark, data_dir, "raw_details")
    return maintain_clean_table(
        raw_stream, f"{work_dir}/clean", f"{work_dir}/state", site
    )


def stream_price_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each article's current, previous and lowest price as history loads arrive."""
    work_dir = create_scratch_folder(spark, "price-watch")
    return watch_prices(
        stream_table(spark, data_dir, "catalog_history"),
        f"{work_dir}/prices",
        f"{work_dir}/state",
    )


PRICE_WATCH_SQL = f"""
SELECT product_id, max(scrapy_time) AS last_time, arg_max(price, scrapy_time) AS current_price,
       list(price ORDER BY scrapy_time DESC)[2] AS previous_price, min(price) AS lowest_price,
       coalesce(current_price < previous_price, false) AS dropped
FROM ({ARTICLE_PRICES_SQL}) GROUP BY product_id
"""


def stream_fetch_queue(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Build the variant page fetch queue from the tile and swatch streams, deduplicated by run and URL."""
    work_dir = create_scratch_folder(spark, "fetch-queue")
    tiles = stream_table(spark, data_dir, "listing_tiles")
    swatches = stream_table(spark, data_dir, "swatch_links")
    return queue_variant_pages(
        tiles, swatches, f"{work_dir}/queue", f"{work_dir}/state", site
    )


FETCH_QUEUE_SQL = f"""
SELECT DISTINCT scrapy_time, product_id, 'https://shop.example/productpage.' || product_id || '.html' AS url
FROM ({FOLLOWED_SWATCHES_SQL})
"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and blocked fetches in ten-minute tumbling windows to detect outages during crawls."""
    work_dir = create_scratch_folder(spark, "fetch-health")
    return watch_fetches(
        stream_table(spark, data_dir, "crawl_pages"),
        f"{work_dir}/windows",
        f"{work_dir}/state",
    )


FETCH_HEALTH_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, count(DISTINCT fetch_id) AS n_fetches,
       count(DISTINCT fetch_id) FILTER (http_status IS DISTINCT FROM 200 OR html IS NULL) AS n_failed,
       count(DISTINCT fetch_id) FILTER (http_status IN (403, 429)) AS n_blocked,
       n_failed / n_fetches AS failed_share
FROM crawl_pages GROUP BY window_start
"""
