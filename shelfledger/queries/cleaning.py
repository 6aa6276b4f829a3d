"""Queries that clean and reshape extracted rows."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators.cleaning import (
    get_composition_lines,
    get_max_material_percentages,
    with_materials,
)
from shelfledger.operators.compositions import (
    aggregate_materials_by_section,
    split_compositions,
)
from shelfledger.operators.listings import join_style_details
from shelfledger.operators.reshape import keep_last, stack_batches
from shelfledger.plans.etl import clean_and_report
from shelfledger.plans.raw_files import clean_from_csv
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.csv_files import read_raw_csv, write_raw_csv
from shelfledger.sources.schemas import RUN_COL
from shelfledger.sources.tables import read_table
from shelfledger.workspace import create_scratch_folder

# SQL parsing fragments shared by several reference queries.
RUN_TIME_SQL = r"""
    CASE WHEN regexp_full_match(scrapy_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d(:[0-5]\d)?')
         THEN try_cast(scrapy_time AS TIMESTAMP) END"""
DOLLAR_PRICE_SQL = r"""
    CASE WHEN regexp_full_match(replace(product_price, '$', ''), ' *[+-]?(\d+\.?\d*|\.\d+) *')
         THEN try_cast(replace(product_price, '$', '') AS DOUBLE) END"""
PIECE_SQL = r"""
    nullif(lower(trim(replace(regexp_replace(piece, '\d+(\.\d+)?', ''), '%', ''), ' ')), '') AS material,
    try_cast(regexp_extract(piece, '\d+(\.\d+)?') AS DOUBLE) AS pct"""
MATERIAL_SLOTS_SQL = """
SELECT * EXCLUDE (slots),
       [s FOR s IN slots[1:2] IF s LIKE '%Cotton%'][1] AS cotton,
       [s FOR s IN slots[1:2] IF s LIKE '%Polyester%'][1] AS polyester,
       [s FOR s IN slots[1:3] IF s LIKE '%Spandex%'][1] AS spandex,
       [s FOR s IN slots[2:2] IF s LIKE '%Elasterell%'][1] AS elasterell
FROM (SELECT *, string_split(composition, ',') AS slots FROM raw_details)
"""
LINE_PERCENTAGES_SQL = rf"""
SELECT * EXCLUDE (cotton, polyester, spandex, elasterell),
       coalesce(try_cast(regexp_extract(cotton, '\d+') AS INT), 0) AS cotton,
       coalesce(try_cast(regexp_extract(polyester, '\d+') AS INT), 0) AS polyester,
       coalesce(try_cast(regexp_extract(spandex, '\d+') AS INT), 0) AS spandex,
       coalesce(try_cast(regexp_extract(elasterell, '\d+') AS INT), 0) AS elasterell
FROM ({MATERIAL_SLOTS_SQL})
"""


def material_max(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return the maximum cotton, polyester, spandex and elasterell percentages per run and article."""
    return get_max_material_percentages(
        with_materials(
            get_composition_lines(read_table(spark, data_dir, "raw_details")), site
        )
    )


MATERIAL_MAX_SQL = f"""
SELECT scrapy_time, product_id, max(cotton) AS cotton, max(polyester) AS polyester,
       max(spandex) AS spandex, max(elasterell) AS elasterell
FROM (SELECT * REPLACE ({RUN_TIME_SQL} AS scrapy_time) FROM ({LINE_PERCENTAGES_SQL}))
WHERE product_id IS NOT NULL AND scrapy_time IS NOT NULL
GROUP BY ALL
"""


def clean_products(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Convert raw rows to typed, deduplicated article rows, logging per-run counts before and after."""
    return clean_and_report(read_table(spark, data_dir, "raw_details"), site)


CLEAN_PRODUCTS_SQL = rf"""
SELECT DISTINCT product_id, style_id, color_id,
       lower(translate(product_name, ' ', '_')) AS product_name,
       lower(translate(color, ' /', '__')) AS color,
       lower(translate(fit, ' /', '__')) AS fit,
       {DOLLAR_PRICE_SQL} AS product_price,
       nullif(regexp_extract(size, '(\d\d\d)cm', 1), '') AS size_number,
       nullif(regexp_extract(size, '\d+/\d+'), '') AS size_model,
       cotton, polyester, spandex, elasterell, scrapy_time
FROM (SELECT * REPLACE ({RUN_TIME_SQL} AS scrapy_time) FROM raw_details)
JOIN ({MATERIAL_MAX_SQL}) USING (scrapy_time, product_id)
"""


def raw_csv_roundtrip(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Write raw rows to CSV, run cleaning from those files alone, and return the raw rows read back."""
    scratch_dir = create_scratch_folder(spark, "raw-csv")
    write_raw_csv(read_table(spark, data_dir, "raw_details"), f"{scratch_dir}/raw")
    clean_from_csv(spark, f"{scratch_dir}/raw", f"{scratch_dir}/clean", site)
    return read_raw_csv(spark, f"{scratch_dir}/raw")


RAW_CSV_ROUNDTRIP_SQL = "SELECT * EXCLUDE (row_id) FROM raw_details"


def composition_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode composition lines into one row per material, keeping the decimals and fibres the history omits."""
    return split_compositions(read_table(spark, data_dir, "raw_details"))


COMPOSITION_SPLIT_SQL = f"""
WITH lines AS (SELECT DISTINCT {RUN_TIME_SQL} AS scrapy_time, product_id, composition FROM raw_details),
pieces AS (
    SELECT *, unnest(string_split(composition, ',')) AS piece,
           generate_subscripts(string_split(composition, ','), 1)::INT - 1 AS slot
    FROM lines WHERE scrapy_time IS NOT NULL AND product_id IS NOT NULL)
SELECT scrapy_time, product_id, composition, slot, {PIECE_SQL} FROM pieces
"""


def section_materials(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Aggregate materials by section (shell, lining, etc.), which the history's maximum does not distinguish."""
    return aggregate_materials_by_section(
        read_table(spark, data_dir, "attribute_blocks"), site
    )


SECTION_MATERIALS_SQL = f"""
WITH lines AS (
    SELECT scrapy_time, url, unnest(arg_min(label_values, pos)) AS line
    FROM attribute_blocks WHERE label = 'Composition' GROUP BY scrapy_time, url),
pieces AS (
    SELECT scrapy_time, url,
           CASE WHEN line LIKE '%:%' THEN lower(trim(split_part(line, ':', 1), ' ')) ELSE 'shell' END AS section,
           unnest(string_split(substr(line, strpos(line, ':') + 1), ',')) AS piece
    FROM lines),
by_page AS (
    SELECT scrapy_time, url, section, material, max(pct) AS pct
    FROM (SELECT *, {PIECE_SQL} FROM pieces) WHERE material IS NOT NULL GROUP BY ALL)
SELECT scrapy_time, section, material, count(*) AS n_pages, avg(pct) AS avg_pct FROM by_page GROUP BY ALL
"""


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows by run, article, name, price, colour and fit, keeping the last one extracted."""
    keys = [
        "product_name",
        "product_id",
        "product_price",
        RUN_COL,
        "style_id",
        "color_id",
        "color",
        "fit",
    ]
    return keep_last(read_table(spark, data_dir, "raw_details"), keys, "row_id")


DEDUP_KEEP_LAST_SQL = """
SELECT * FROM raw_details
QUALIFY row_id = max(row_id) OVER (
    PARTITION BY product_name, product_id, product_price, scrapy_time, style_id, color_id, color, fit)
"""


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the listing and detail extracts by column name into one staging table."""
    tiles = read_table(spark, data_dir, "listing_tiles")
    raw = read_table(spark, data_dir, "raw_details")
    staged = stack_batches({"listing": tiles, "detail": raw})
    return staged.select("source", *tiles.drop(*raw.columns).columns, *raw.columns)


UNION_BATCHES_SQL = """
SELECT source, url, pos, product_cat, * EXCLUDE (source, url, pos, product_cat)
FROM (SELECT 'detail' AS source, * FROM raw_details
      UNION ALL BY NAME SELECT 'listing' AS source, * FROM listing_tiles)
"""


def listing_style_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listed article to every colour and detail line of its style."""
    return join_style_details(
        read_table(spark, data_dir, "listing_tiles"),
        read_table(spark, data_dir, "raw_details"),
    )


LISTING_STYLE_JOIN_SQL = f"""
WITH details AS (
    SELECT DISTINCT {RUN_TIME_SQL} AS scrapy_time, style_id, color, fit, composition, size, product_safety
    FROM raw_details),
tiles AS (
    SELECT DISTINCT {RUN_TIME_SQL} AS scrapy_time, url, pos, product_name, product_id, product_cat,
           product_price, left(product_id, -3) AS style_id, right(product_id, 3) AS color_id
    FROM listing_tiles)
SELECT * FROM tiles LEFT JOIN details USING (scrapy_time, style_id)
WHERE scrapy_time IN (SELECT scrapy_time FROM details)
"""
