"""Resolve each URL in the crawler's fetch log to a page body and compute fetch statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    xxhash64,
)

from shelfledger.functions.articles import is_product_url
from shelfledger.operators.skew import hint_sort_merge_join
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.schemas import PAGE_KEY, RUN_COL

# Sort order for selecting the latest usable fetch of a URL within a run.
FETCH_ORDER = ("fetched_at", "fetch_id")


def is_usable() -> Column:
    """Return whether a fetch has HTTP status 200 and a body. The result is never null."""
    return col("http_status").eqNullSafe(200) & col("html").isNotNull()


def filter_listing_pages(
    pages: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    return pages.filter(~is_product_url(col("url"), site))


def filter_product_pages(
    pages: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    return pages.filter(is_product_url(col("url"), site))


def look_up_pages(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Left-join distinct (run, URL) requests to the ``fetch_id`` and ``html`` of their latest usable fetch.

    The aggregation and the join use the same keys, so the bodies are shuffled only once. The leading
    hash key avoids comparing URLs, which share a common prefix, during the sort.
    """
    join_keys = ["url_hash", *PAGE_KEY]
    url_hash = xxhash64("url")
    usable_df = fetches.filter(is_usable()).withColumn("url_hash", url_hash)
    latest_df = usable_df.groupBy(*join_keys).agg(
        max_by(struct("fetch_id", "html"), struct(*FETCH_ORDER)).alias("page")
    )
    joined_df = requests.withColumn("url_hash", url_hash).join(
        hint_sort_merge_join(latest_df), join_keys, "left"
    )
    return joined_df.select(*requests.columns, "page.*")


def resolve_pages(fetches: DataFrame) -> DataFrame:
    """Return one row per run and fetched URL, with its latest usable body and fetch count."""
    fetch_counts = fetches.groupBy(*PAGE_KEY).agg(
        count_distinct("fetch_id").alias("n_fetches")
    )
    return look_up_pages(fetch_counts, fetches).select(
        *PAGE_KEY, "fetch_id", "html", "n_fetches"
    )


def count_fetches_by_status(fetches: DataFrame) -> DataFrame:
    """Count distinct fetches per run and HTTP status."""
    return fetches.groupBy(RUN_COL, "http_status").agg(
        count_distinct("fetch_id").alias("n_fetches")
    )


def summarize_fetches(fetches: DataFrame) -> DataFrame:
    """Summarize each run's fetch counts, URLs with no usable fetch, redundant fetches and time range."""
    deduplicated_df = fetches.select(
        *PAGE_KEY, *FETCH_ORDER, is_usable().alias("usable")
    ).distinct()
    url_stats = deduplicated_df.groupBy(*PAGE_KEY).agg(
        count("*").alias("n_fetches"),
        count_if("usable").alias("n_usable"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return url_stats.groupBy(RUN_COL).agg(
        F.sum("n_fetches").alias("n_fetches"),
        F.sum("n_usable").alias("n_usable"),
        count("*").alias("n_urls"),
        count_if(col("n_usable") == 0).alias("n_lost_urls"),
        F.sum(greatest(col("n_usable") - 1, lit(0))).alias("n_redundant"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )
