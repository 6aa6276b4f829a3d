"""Queries that load, maintain and read the history table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators.cleaning import clean_details
from shelfledger.operators.observations import aggregate_observations
from shelfledger.plans.current_catalog import CurrentCatalog
from shelfledger.plans.etl import run_etl, load_clean_rows
from shelfledger.plans.maintenance import backfill, compact
from shelfledger.queries.cleaning import CLEAN_PRODUCTS_SQL
from shelfledger.queries.quality import FINISHED_RUNS_SQL
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.history import HistoryTable
from shelfledger.sources.tables import read_table, table_path
from shelfledger.workspace import materialized, create_scratch_folder

AS_OF = datetime(2025, 3, 1, tzinfo=UTC)
AS_OF_STATEMENT = """
SELECT DISTINCT * FROM IDENTIFIER(:history)
WHERE scrapy_time = (SELECT max(scrapy_time) FROM IDENTIFIER(:history) WHERE scrapy_time <= :as_of)
"""


def etl_end_to_end(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Run the full ETL job, loading the pages of all finished runs into a new history table."""
    scratch_dir = create_scratch_folder(spark, "etl")
    pages_path = table_path(data_dir, "crawl_pages")
    runs_path = table_path(data_dir, "crawl_runs")
    return run_etl(
        spark,
        pages_path,
        runs_path,
        f"{scratch_dir}/history",
        f"{scratch_dir}/quarantine",
        site,
    )


def history_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the named history table, then call ``create`` again to exercise idempotency."""
    return _copy_history_table(spark, data_dir).create().read()


HISTORY_CREATE_SQL = "SELECT * FROM catalog_history"


def history_append(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Append newly cleaned runs to the history without checking whether they were already loaded."""
    history = _copy_history_table(spark, data_dir)
    return load_clean_rows(
        clean_details(read_table(spark, data_dir, "raw_details"), site),
        history.folder.path,
    )


HISTORY_APPEND_SQL = f"SELECT * FROM catalog_history UNION ALL {CLEAN_PRODUCTS_SQL}"


def history_replace_run(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Overwrite the history partitions of newly cleaned runs, twice to simulate a retry."""
    history = _copy_history_table(spark, data_dir)
    with materialized(
        clean_details(read_table(spark, data_dir, "raw_details"), site), "clean"
    ) as cleaned:
        history.replace(cleaned)
        history.replace(cleaned)
    return history.read()


HISTORY_REPLACE_RUN_SQL = f"""
WITH clean AS ({CLEAN_PRODUCTS_SQL})
SELECT * FROM catalog_history ANTI JOIN clean USING (scrapy_time) UNION ALL SELECT * FROM clean
"""


def history_sql(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Query the history table with SQL for the catalogue snapshot as of a given time."""
    return _copy_history_table(spark, data_dir).sql(AS_OF_STATEMENT, as_of=as_of)


CATALOG_AS_OF_SQL = """
SELECT DISTINCT * FROM catalog_history WHERE scrapy_time <= '2025-03-01'
QUALIFY scrapy_time = max(scrapy_time) OVER ()
"""


def history_backfill(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Backfill finished runs missing from the history and return a per-run summary."""
    raw = read_table(spark, data_dir, "raw_details")
    run_events = read_table(spark, data_dir, "crawl_runs")
    return backfill(_copy_history_table(spark, data_dir), raw, run_events, site)


HISTORY_BACKFILL_SQL = f"""
SELECT scrapy_time, action, count(*) AS n_rows, count(DISTINCT product_id) AS n_products
FROM (SELECT *, 'kept' AS action FROM catalog_history
      UNION ALL
      SELECT *, 'loaded' FROM ({CLEAN_PRODUCTS_SQL}) ANTI JOIN catalog_history USING (scrapy_time)
      WHERE scrapy_time IN ({FINISHED_RUNS_SQL}))
GROUP BY ALL
"""


def history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs that were loaded more than once and return the history."""
    history = _copy_history_table(spark, data_dir)
    compact(history)
    return history.read()


HISTORY_COMPACT_SQL = "SELECT DISTINCT * FROM catalog_history"


def article_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history to one row per run and article, the input to all time-series analyses."""
    return aggregate_observations(read_table(spark, data_dir, "catalog_history"))


OBSERVATION_COLUMNS_SQL = """
    product_id, min(style_id) AS style_id, min(color_id) AS color_id, min(product_name) AS product_name,
    min(color) AS color, min(fit) AS fit, min(product_price) AS product_price,
    min(size_number) AS size_number, min(size_model) AS size_model, max(cotton) AS cotton,
    max(polyester) AS polyester, max(spandex) AS spandex, max(elasterell) AS elasterell, scrapy_time
"""
ARTICLE_OBSERVATIONS_SQL = (
    f"SELECT {OBSERVATION_COLUMNS_SQL} FROM catalog_history GROUP BY ALL"
)


def catalog_upsert(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Build each article's latest state from the history, then upsert new runs twice to simulate a retry."""
    catalog = CurrentCatalog(spark, create_scratch_folder(spark, "catalog"))
    catalog.merge(read_table(spark, data_dir, "catalog_history"))
    with materialized(
        clean_details(read_table(spark, data_dir, "raw_details"), site), "clean"
    ) as cleaned:
        catalog.merge(cleaned)
        catalog.merge(cleaned)
    return catalog.read()


CATALOG_UPSERT_SQL = f"""
SELECT product_id, style_id, product_name, color, fit, product_price, cotton, polyester, spandex, elasterell,
       min(scrapy_time) OVER (PARTITION BY product_id) AS first_seen, scrapy_time AS last_seen
FROM (SELECT {OBSERVATION_COLUMNS_SQL}, false AS is_new FROM catalog_history GROUP BY ALL
      UNION ALL
      SELECT {OBSERVATION_COLUMNS_SQL}, true FROM ({CLEAN_PRODUCTS_SQL}) GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY scrapy_time DESC, is_new DESC) = 1
"""


def _copy_history_table(spark: SparkSession, data_dir: str) -> HistoryTable:
    """Copy the history table to scratch space, since ``data_dir`` is read-only."""
    history = HistoryTable(spark, create_scratch_folder(spark, "history")).create()
    history.append(read_table(spark, data_dir, "catalog_history"))
    return history
