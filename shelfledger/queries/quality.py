"""Data quality checks for crawls, page markup, raw rows and history loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from shelfledger.operators.cleaning import clean_details
from shelfledger.operators.extraction import (
    PRODUCT_PARTS,
    extract_header_rows,
    parse_product_pages,
)
from shelfledger.operators.fetches import summarize_fetches
from shelfledger.operators.listings import listing_price_gaps
from shelfledger.operators.quality import (
    audit_loads,
    find_conflicting_fields,
    compute_field_coverage,
    find_price_outliers,
    profile_block_labels,
    find_misparsed_prices,
    profile_runs,
)
from shelfledger.plans.raw_files import validate_raw
from shelfledger.queries.cleaning import (
    CLEAN_PRODUCTS_SQL,
    DOLLAR_PRICE_SQL,
    MATERIAL_SLOTS_SQL,
    RUN_TIME_SQL,
)
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.tables import read_table
from shelfledger.workspace import create_scratch_folder


def fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize responses, failed URLs, redundant fetches and duration per run."""
    return summarize_fetches(read_table(spark, data_dir, "crawl_pages"))


FETCH_REPORT_SQL = """
SELECT scrapy_time, count(*) AS n_fetches, count(*) FILTER (usable) AS n_usable, count(DISTINCT url) AS n_urls,
       n_urls - count(DISTINCT url) FILTER (usable) AS n_lost_urls,
       n_usable - count(DISTINCT url) FILTER (usable) AS n_redundant,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM (SELECT DISTINCT * EXCLUDE (html), http_status = 200 AND html IS NOT NULL AS usable FROM crawl_pages)
GROUP BY scrapy_time
"""


def selector_health(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Compute each field's coverage across product pages per run, to detect markup changes."""
    return compute_field_coverage(
        parse_product_pages(
            read_table(spark, data_dir, "crawl_pages"), PRODUCT_PARTS, site
        ),
        site,
    )


def price_parse_audit(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return product pages where the price token regex misparses or misses the price, with the full price."""
    pages_df = parse_product_pages(
        read_table(spark, data_dir, "crawl_pages"), ["header"], site
    )
    return find_misparsed_prices(extract_header_rows(pages_df, site))


def schema_drift(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Profile the attribute labels in each run to detect new or unknown labels."""
    return profile_block_labels(read_table(spark, data_dir, "attribute_blocks"), site)


SCHEMA_DRIFT_SQL = """
SELECT scrapy_time, label, count(DISTINCT url) AS n_pages,
       label IN ('Fit', 'Composition', 'Art. No.', 'Product safety', 'Size', 'More sustainable materials')
           AS is_known,
       min(scrapy_time) OVER (PARTITION BY label) AS first_run
FROM attribute_blocks GROUP BY scrapy_time, label
"""


def raw_validation(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Split raw rows into valid and quarantined sets, and return one row per validation failure."""
    output_path = f"{create_scratch_folder(spark, 'validation')}/raw"
    quarantined_df = validate_raw(
        read_table(spark, data_dir, "raw_details"), output_path, site
    )
    return quarantined_df.select(
        "row_id", explode("reasons").alias("reason"), "product_id"
    )


RAW_VALIDATION_SQL = rf"""
SELECT * FROM (
    SELECT row_id, unnest([
        CASE WHEN product_id IS NULL THEN 'no_id' END,
        CASE WHEN {RUN_TIME_SQL} IS NULL THEN 'bad_time' END,
        CASE WHEN product_price IS NOT NULL AND {DOLLAR_PRICE_SQL} IS NULL THEN 'bad_price' END,
        CASE WHEN NOT regexp_matches(size, '\d\d\dcm') THEN 'bad_size' END,
        CASE WHEN list_bool_or([NOT regexp_matches(s, '\d') FOR s IN [cotton, polyester, spandex, elasterell]])
             THEN 'bad_material' END]) AS reason, product_id
    FROM ({MATERIAL_SLOTS_SQL}))
WHERE reason IS NOT NULL
"""


def run_profile(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Count rows, columns and distinct articles per run, before and after cleaning."""
    raw_df = read_table(spark, data_dir, "raw_details")
    return profile_runs(raw_df, clean_details(raw_df, site))


RUN_PROFILE_SQL = f"""
WITH raw AS (SELECT {RUN_TIME_SQL} AS scrapy_time, product_id FROM raw_details)
SELECT scrapy_time, 'raw' AS stage, count(*) AS n_rows, 11 AS n_cols, count(DISTINCT [product_id]) AS n_products
FROM raw GROUP BY scrapy_time
UNION ALL
SELECT scrapy_time, 'clean', count(product_id), 14, count(DISTINCT product_id)
FROM (SELECT DISTINCT scrapy_time FROM raw) LEFT JOIN ({CLEAN_PRODUCTS_SQL}) USING (scrapy_time)
GROUP BY scrapy_time
"""


def article_conflicts(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return the conflicting fields of articles that have multiple cleaned rows in a run."""
    return find_conflicting_fields(
        clean_details(read_table(spark, data_dir, "raw_details"), site)
    )


ARTICLE_CONFLICTS_SQL = f"""
SELECT scrapy_time, product_id, field, count(DISTINCT [cell]) AS n_values, bool_or(cell IS NULL) AS has_null,
       count(*) AS n_rows
FROM (SELECT scrapy_time, product_id,
             unnest(['product_name', 'color', 'fit', 'product_price', 'size_number', 'size_model']) AS field,
             unnest([product_name, color, fit, product_price::VARCHAR, size_number, size_model]) AS cell
      FROM ({CLEAN_PRODUCTS_SQL}))
GROUP BY ALL HAVING n_values > 1
"""


def history_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile finished runs with the history table to find missing loads, duplicate loads and null values."""
    return audit_loads(
        read_table(spark, data_dir, "catalog_history"),
        read_table(spark, data_dir, "crawl_runs"),
    )


FINISHED_RUNS_SQL = f"""
SELECT * FROM (SELECT DISTINCT {RUN_TIME_SQL} AS scrapy_time FROM crawl_runs WHERE outcome = 'finished')
WHERE scrapy_time IS NOT NULL
"""
HISTORY_LOAD_AUDIT_SQL = f"""
WITH finished AS ({FINISHED_RUNS_SQL})
SELECT scrapy_time, count(*) AS n_rows, count(DISTINCT h) AS n_distinct_rows,
       count(DISTINCT product_id) AS n_products, n_rows - count(product_price) AS n_null_price,
       n_rows - count(color) AS n_null_color, n_rows - count(fit) AS n_null_fit,
       CASE WHEN scrapy_time NOT IN (FROM finished) THEN 'unannounced'
            WHEN n_rows > n_distinct_rows THEN 'repeated' ELSE 'stored' END AS verdict
FROM catalog_history h GROUP BY scrapy_time
UNION ALL
SELECT scrapy_time, 0, 0, 0, 0, 0, 0, 'missing' FROM finished ANTI JOIN catalog_history USING (scrapy_time)
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored prices that were probably misparsed, since old runs' pages can no longer be checked."""
    return find_price_outliers(read_table(spark, data_dir, "catalog_history"))


PRICE_OUTLIERS_SQL = """
WITH prices AS (
    SELECT scrapy_time, product_id, product_price, min(fit) AS fit, min(style_id) AS style_id,
           if(product_price >= 1, product_price, NULL) AS sound
    FROM catalog_history GROUP BY scrapy_time, product_id, product_price),
runs AS (SELECT *, median(sound) OVER (PARTITION BY scrapy_time) AS of_run FROM prices),
fits AS (
    SELECT *, coalesce(median(sound) FILTER (sound / of_run >= 0.1)
                           OVER (PARTITION BY scrapy_time, fit), of_run) AS of_fit
    FROM runs),
styles AS (
    SELECT *, coalesce(median(sound) FILTER (sound / of_fit >= 0.1)
                           OVER (PARTITION BY style_id), of_fit) AS usual_price
    FROM fits)
SELECT scrapy_time, product_id, product_price, usual_price,
       CASE WHEN product_price <= 0 THEN 'not_positive' WHEN 4 * product_price < usual_price THEN 'too_low'
            WHEN product_price > 4 * usual_price THEN 'too_high' END AS reason
FROM styles WHERE reason IS NOT NULL
"""


def listing_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing prices that differ from the stored selling price, indicating markdowns or misaligned tiles."""
    tiles_df = read_table(spark, data_dir, "listing_tiles")
    return listing_price_gaps(tiles_df, read_table(spark, data_dir, "catalog_history"))


LISTING_PRICE_CHECK_SQL = rf"""
WITH tiles AS (
    SELECT DISTINCT {RUN_TIME_SQL} AS scrapy_time, url, pos, product_id,
           try_cast(replace(regexp_extract(product_price, '\d[\d,]*(\.\d+)?'), ',', '') AS DOUBLE) AS listed_price
    FROM listing_tiles),
prices AS (
    SELECT product_id, scrapy_time AS stored_time, min(product_price) AS stored_price
    FROM catalog_history WHERE product_price IS NOT NULL GROUP BY ALL)
SELECT tiles.*, stored_time, stored_price
FROM tiles ASOF JOIN prices ON tiles.product_id = prices.product_id AND scrapy_time >= stored_time
WHERE abs(listed_price - stored_price) > 0.005
"""
