"""Assortment queries covering styles, colors and materials."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.analytics import offer
from shelfledger.queries.history import ARTICLE_OBSERVATIONS_SQL
from shelfledger.sources.tables import read_table


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize style counts, colors, materials and prices per week."""
    return offer.summarize_weekly_market(read_table(spark, data_dir, "catalog_history"))


MARKET_REPORT_SQL = f"""
WITH observed AS (SELECT *, date_trunc('week', scrapy_time)::DATE AS week_start FROM ({ARTICLE_OBSERVATIONS_SQL})),
articles AS (FROM observed QUALIFY scrapy_time = max(scrapy_time) OVER (PARTITION BY week_start, product_id)),
runs AS (SELECT week_start, count(DISTINCT scrapy_time) AS n_runs FROM observed GROUP BY ALL),
colors AS (
    SELECT week_start, list(color ORDER BY n DESC, color)[:3] AS leading_colors
    FROM (SELECT week_start, color, count(*) AS n FROM articles WHERE color IS NOT NULL GROUP BY ALL)
    GROUP BY week_start)
SELECT week_start, n_runs, count(*) AS n_products, count(DISTINCT style_id) AS n_styles,
       count(DISTINCT color) AS n_colors,
       count(DISTINCT (style_id, color)) FILTER (color IS NOT NULL) / n_styles AS avg_colors_per_style,
       coalesce(leading_colors, []) AS main_colors, avg(cotton) AS avg_cotton, avg(polyester) AS avg_polyester,
       avg(spandex) AS avg_spandex, avg(elasterell) AS avg_elasterell,
       min(product_price) AS min_price, avg(product_price) AS avg_price, max(product_price) AS max_price
FROM articles JOIN runs USING (week_start) LEFT JOIN colors USING (week_start)
GROUP BY week_start, n_runs, leading_colors
"""


def model_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct styles and articles per run."""
    return offer.count_models(read_table(spark, data_dir, "catalog_history"))


MODEL_COUNT_SQL = """
SELECT scrapy_time, count(DISTINCT style_id) AS n_styles, count(DISTINCT product_id) AS n_products
FROM catalog_history GROUP BY ALL
"""


def color_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct color count and average number of colors per style for each run."""
    return offer.count_colors(read_table(spark, data_dir, "catalog_history"))


COLOR_VARIETY_SQL = """
SELECT scrapy_time, count(DISTINCT color) AS n_colors,
       count(color) / count(DISTINCT style_id) AS avg_colors_per_style
FROM (SELECT DISTINCT scrapy_time, style_id, color FROM catalog_history) GROUP BY ALL
"""


def top_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five colors by article count for each run."""
    return offer.rank_colors(read_table(spark, data_dir, "catalog_history"))


TOP_COLORS_SQL = """
SELECT scrapy_time,
       row_number() OVER (PARTITION BY scrapy_time ORDER BY n_products DESC, color)::INT AS color_rank,
       color, n_products
FROM (SELECT scrapy_time, color, count(DISTINCT product_id) AS n_products
      FROM catalog_history WHERE color IS NOT NULL GROUP BY ALL)
QUALIFY color_rank <= 5
"""


def color_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per run and primary color family, e.g. blue for ``dark_indigo_rinsed``."""
    return offer.count_color_families(read_table(spark, data_dir, "catalog_history"))


def color_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute color co-occurrence and lift within styles, to help choose colors for a new style."""
    return offer.pair_colors(read_table(spark, data_dir, "catalog_history"))


COLOR_PAIRS_SQL = """
WITH ranges AS (
    SELECT *, count(*) OVER (PARTITION BY color) AS n
    FROM (SELECT DISTINCT style_id, color FROM catalog_history WHERE color IS NOT NULL))
SELECT a.color AS color_a, b.color AS color_b, count(*) AS n_styles,
       count(*) * (SELECT count(DISTINCT style_id) FROM ranges) / (a.n * b.n) AS lift
FROM ranges a JOIN ranges b ON a.style_id = b.style_id AND a.color < b.color
GROUP BY a.color, b.color, a.n, b.n
"""


def material_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of articles containing each material and its average percentage, per run."""
    return offer.summarize_materials(read_table(spark, data_dir, "catalog_history"))


MATERIAL_MIX_SQL = f"""
SELECT scrapy_time, material, count(*) FILTER (pct > 0) AS n_products, avg(pct) AS avg_pct
FROM ({ARTICLE_OBSERVATIONS_SQL}) UNPIVOT (pct FOR material IN (cotton, polyester, spandex, elasterell))
GROUP BY ALL
"""


def material_blends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article count, share and average price of each material blend per run."""
    return offer.summarize_blends(read_table(spark, data_dir, "catalog_history"))


MATERIAL_BLENDS_SQL = f"""
SELECT scrapy_time,
       coalesce(nullif(concat_ws('+', if(cotton > 0, 'cotton', NULL), if(polyester > 0, 'polyester', NULL),
           if(spandex > 0, 'spandex', NULL), if(elasterell > 0, 'elasterell', NULL)), ''), 'none') AS blend,
       count(*) AS n_products, count(*) / sum(count(*)) OVER (PARTITION BY scrapy_time) AS share,
       avg(product_price) AS avg_price
FROM ({ARTICLE_OBSERVATIONS_SQL}) GROUP BY scrapy_time, blend
"""


def assortment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's assortment by fit and color, including all subtotals."""
    return offer.cube_by_fit_and_color(read_table(spark, data_dir, "catalog_history"))


ASSORTMENT_CUBE_SQL = """
SELECT scrapy_time, ['fit_color', 'fit', 'color', 'total'][grouping(fit, color) + 1] AS breakdown, fit, color,
       count(DISTINCT product_id) AS n_products, count(DISTINCT style_id) AS n_styles,
       min(product_price) AS min_price, max(product_price) AS max_price
FROM catalog_history GROUP BY scrapy_time, CUBE (fit, color)
"""
