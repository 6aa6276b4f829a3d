"""Queries on the article lifecycle: launches, changes and removals."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.analytics import lifecycle
from shelfledger.queries.history import ARTICLE_OBSERVATIONS_SQL
from shelfledger.queries.prices import RUN_CALENDAR_SQL
from shelfledger.sources.tables import read_table


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full snapshots into a change feed of added, removed and changed articles."""
    return lifecycle.build_change_feed(read_table(spark, data_dir, "catalog_history"))


SNAPSHOT_DIFF_SQL = f"""
WITH observed AS ({ARTICLE_OBSERVATIONS_SQL}),
steps AS (FROM ({RUN_CALENDAR_SQL}) WHERE previous_time IS NOT NULL),
later AS (FROM steps JOIN observed USING (scrapy_time)),
earlier AS (
    SELECT steps.*, observed.* EXCLUDE (scrapy_time)
    FROM steps JOIN observed ON observed.scrapy_time = previous_time)
SELECT scrapy_time, product_id, previous_time,
       CASE WHEN a.style_id IS NULL THEN 'added' WHEN b.style_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       list_where(
           ['product_name', 'color', 'fit', 'product_price', 'cotton', 'polyester', 'spandex', 'elasterell'],
           [differs AND a.style_id IS NOT NULL AND b.style_id IS NOT NULL FOR differs IN [
               a.product_name IS DISTINCT FROM b.product_name, a.color IS DISTINCT FROM b.color,
               a.fit IS DISTINCT FROM b.fit, a.product_price IS DISTINCT FROM b.product_price,
               a.cotton <> b.cotton, a.polyester <> b.polyester, a.spandex <> b.spandex,
               a.elasterell <> b.elasterell]]) AS changed_fields
FROM earlier a FULL JOIN later b USING (scrapy_time, previous_time, product_id)
WHERE change_type <> 'changed' OR len(changed_fields) > 0
"""


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and dropped articles per run."""
    return lifecycle.count_churn(read_table(spark, data_dir, "catalog_history"))


ARTICLE_APPEARANCES_SQL = f"""
SELECT *, lag(scrapy_time) OVER (PARTITION BY product_id ORDER BY scrapy_time) AS seen_before
FROM (SELECT DISTINCT scrapy_time, product_id FROM catalog_history) JOIN ({RUN_CALENDAR_SQL}) USING (scrapy_time)
"""
ASSORTMENT_CHURN_SQL = f"""
SELECT scrapy_time, count(*) AS n_products, count(*) FILTER (seen_before IS NULL) AS n_new,
       count(*) FILTER (seen_before = previous_time) AS n_kept,
       count(*) FILTER (seen_before < previous_time) AS n_returned,
       lag(count(*), 1, 0) OVER (ORDER BY scrapy_time) - n_kept AS n_dropped
FROM ({ARTICLE_APPEARANCES_SQL}) GROUP BY scrapy_time
"""


def availability_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous intervals during which each article was available."""
    return lifecycle.find_availability_intervals(
        read_table(spark, data_dir, "catalog_history")
    )


AVAILABILITY_SPELLS_SQL = f"""
SELECT product_id, spell_no, min(scrapy_time) AS first_seen, max(scrapy_time) AS last_seen, count(*) AS n_runs,
       last_seen = (SELECT max(scrapy_time) FROM catalog_history) AS is_open
FROM (SELECT *, count(*) FILTER (seen_before IS NULL OR seen_before < previous_time)
                    OVER (PARTITION BY product_id ORDER BY scrapy_time)::INT AS spell_no
      FROM ({ARTICLE_APPEARANCES_SQL}))
GROUP BY product_id, spell_no
"""


def launch_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survival rates of newly launched articles by launch month cohort."""
    return lifecycle.survival_by_launch_month(
        read_table(spark, data_dir, "catalog_history")
    )


LAUNCH_SURVIVAL_SQL = """
WITH launches AS (
    SELECT min(scrapy_time)::DATE AS first_day, max(scrapy_time)::DATE AS last_day,
           unnest([4, 8, 12, 26]) AS age_weeks
    FROM catalog_history GROUP BY product_id
    HAVING min(scrapy_time) > (SELECT min(scrapy_time) FROM catalog_history))
SELECT date_trunc('month', first_day)::DATE AS launch_month, age_weeks, count(*) AS n_eligible,
       count(*) FILTER (last_day >= first_day + 7 * age_weeks) AS n_surviving,
       n_surviving / n_eligible AS survival
FROM launches WHERE first_day + 7 * age_weeks <= (SELECT max(scrapy_time)::DATE FROM catalog_history)
GROUP BY launch_month, age_weeks
"""


def material_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes in each article's material percentages over time, an indicator of quality changes."""
    return lifecycle.find_material_changes(
        read_table(spark, data_dir, "catalog_history")
    )


MATERIAL_CHANGES_SQL = f"""
SELECT product_id, scrapy_time, material, lag(scrapy_time) OVER timeline AS previous_time,
       lag(new_pct) OVER timeline AS old_pct, new_pct
FROM (FROM ({ARTICLE_OBSERVATIONS_SQL}) WHERE [cotton, polyester, spandex, elasterell] <> [0, 0, 0, 0])
     UNPIVOT (new_pct FOR material IN (cotton, polyester, spandex, elasterell))
WINDOW timeline AS (PARTITION BY product_id, material ORDER BY scrapy_time) QUALIFY old_pct <> new_pct
"""
