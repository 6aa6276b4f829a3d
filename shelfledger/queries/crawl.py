"""Queries on swatch link reachability, crawl coverage and crawl skew."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.analytics import crawl
from shelfledger.operators.listings import find_unlisted_variants
from shelfledger.sources.tables import read_table


def unlisted_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return colour variants that are linked from a listed article's swatches but appear on no listing page."""
    tiles = read_table(spark, data_dir, "listing_tiles")
    return find_unlisted_variants(tiles, read_table(spark, data_dir, "swatch_links"))


FOLLOWED_SWATCHES_SQL = """
SELECT * FROM swatch_links s
WHERE product_id IS NOT NULL
  AND EXISTS (FROM listing_tiles t WHERE t.scrapy_time = s.scrapy_time AND t.product_id = s.from_id)
"""
UNLISTED_VARIANTS_SQL = f"""
SELECT scrapy_time, product_id, count(DISTINCT from_id) AS n_listed_sources, min(color) AS color
FROM ({FOLLOWED_SWATCHES_SQL}) ANTI JOIN listing_tiles USING (scrapy_time, product_id) GROUP BY ALL
"""


def variant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles into families, the connected components of the swatch graph, which can span style IDs."""
    return crawl.find_article_families(read_table(spark, data_dir, "swatch_links"))


VARIANT_FAMILIES_SQL = """
WITH RECURSIVE edges(scrapy_time, a, b) AS (
    SELECT scrapy_time, from_id, product_id FROM swatch_links
    UNION SELECT scrapy_time, product_id, from_id FROM swatch_links),
related(scrapy_time, product_id, relative) AS (
    SELECT scrapy_time, a, a FROM edges WHERE a IS NOT NULL
    UNION
    SELECT r.scrapy_time, product_id, b
    FROM related r JOIN edges e ON e.scrapy_time = r.scrapy_time AND a = relative AND b IS NOT NULL)
SELECT scrapy_time, product_id, min(relative) AS family_id, count(*) AS family_size FROM related GROUP BY ALL
"""


def crawl_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's swatch click depth from the listing, to show what a single-hop crawl misses."""
    tiles = read_table(spark, data_dir, "listing_tiles")
    return crawl.compute_click_depth(tiles, read_table(spark, data_dir, "swatch_links"))


def approx_heavy_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return styles whose repeated variants account for at least 1% of the raw rows, and hence of the crawl."""
    return crawl.find_skewed_styles(read_table(spark, data_dir, "raw_details"))


HEAVY_STYLES_SQL = """
SELECT style_id, count(*) AS n_rows, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM raw_details WHERE style_id IS NOT NULL GROUP BY style_id QUALIFY 100 * n_rows >= n_total
"""
