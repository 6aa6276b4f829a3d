"""Individual pipeline transformations applied to a full table, most returning both input and output columns.

Use these to trace an incorrect stored value to the step that produced it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, posexplode

from shelfledger.functions import articles, materials, prices, text, times
from shelfledger.operators import cleaning, details, reshape
from shelfledger.operators.attributes import align_blocks
from shelfledger.operators.extraction import parse_pages, parse_product_pages
from shelfledger.operators.skew import repeat_rows, salted_join
from shelfledger.queries.cleaning import (
    CLEAN_PRODUCTS_SQL,
    DOLLAR_PRICE_SQL,
    LINE_PERCENTAGES_SQL,
    MATERIAL_MAX_SQL,
    MATERIAL_SLOTS_SQL,
    RUN_TIME_SQL,
)
from shelfledger.queries.extraction import VALUE_LISTS_SQL
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.schemas import (
    HISTORY_SCHEMA,
    MATERIALS,
    PAGE_KEY,
    RAW_COLUMNS,
    RUN_COL,
    conform_to_schema,
)
from shelfledger.sources.tables import read_table
from shelfledger.workspace import materialize


def product_url(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Build the product page URL for each swatch link."""
    swatches_df = read_table(spark, data_dir, "swatch_links").select(
        RUN_COL, "from_id", "pos", "product_id"
    )
    return swatches_df.withColumn("url", articles.product_url(col("product_id"), site))


PRODUCT_URL_SQL = """
SELECT scrapy_time, from_id, pos, product_id, 'https://shop.example/productpage.' || product_id || '.html' AS url
FROM swatch_links
"""


def name_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name token from each listing tile's product name."""
    tiles_df = read_table(spark, data_dir, "listing_tiles").select(
        *PAGE_KEY, "pos", "product_name"
    )
    return tiles_df.withColumn("name_token", text.name_token(col("product_name")))


NAME_TOKEN_SQL = r"""
SELECT scrapy_time, url, pos, product_name,
       nullif(regexp_extract(product_name, '([\pL\pN_]+ ?){2}[\pL\pN_]+'), '') AS name_token
FROM listing_tiles
"""


def price_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price token from each listing tile's price text."""
    tiles_df = read_table(spark, data_dir, "listing_tiles").select(
        *PAGE_KEY, "pos", "product_price"
    )
    return tiles_df.withColumn("price_token", prices.price_token(col("product_price")))


PRICE_TOKEN_SQL = r"""
SELECT scrapy_time, url, pos, product_price,
       nullif(regexp_extract(product_price, '[^\pZ\t-\r\x85]\d+\.?\d+'), '') AS price_token
FROM listing_tiles
"""


def schema_align(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Pivot each page's blocks into the five raw columns. Missing labels become null; unmapped ones are dropped."""
    return align_blocks(read_table(spark, data_dir, "attribute_blocks"), site)


def zip_columns(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Zip each page's five value arrays into rows by position, padding shorter arrays with nulls."""
    array_cols = {col_name: coalesce(col_name, array()) for col_name in site.labels}
    return reshape.zip_columns(
        schema_align(spark, data_dir, site), PAGE_KEY, array_cols
    )


ZIP_COLUMNS_SQL = f"""
SELECT scrapy_time, url,
       generate_subscripts(list_zip(fit, composition, product_id, product_safety, size), 1)::INT - 1 AS pos,
       unnest(fit) AS fit, unnest(composition) AS composition, unnest(product_id) AS product_id,
       unnest(product_safety) AS product_safety, unnest(size) AS size
FROM ({VALUE_LISTS_SQL})
"""


def forward_fill(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Forward-fill nulls in the zipped rows within each page."""
    return reshape.forward_fill(
        zip_columns(spark, data_dir, site), PAGE_KEY, "pos", list(site.labels)
    )


FORWARD_FILL_SQL = f"""
SELECT scrapy_time, url, pos,
       last_value(COLUMNS(* EXCLUDE (scrapy_time, url, pos)) IGNORE NULLS)
           OVER (PARTITION BY scrapy_time, url ORDER BY pos)
FROM ({ZIP_COLUMNS_SQL})
"""


def strip_part_labels(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return each composition line before and after stripping its garment section label."""
    blocks_df = read_table(spark, data_dir, "attribute_blocks")
    lines_df = blocks_df.filter(col("label") == site.labels["composition"]).select(
        *PAGE_KEY, "pos", posexplode("label_values").alias("line", "printed")
    )
    return lines_df.withColumn(
        "composition", materials.strip_section_labels(col("printed"), site)
    )


STRIP_PART_LABELS_SQL = """
SELECT *, printed.replace('Pocket lining: ', '').replace('Shell: ', '').replace('Lining: ', '')
              .replace('Pocket: ', '') AS composition
FROM (SELECT scrapy_time, url, pos, generate_subscripts(label_values, 1)::INT - 1 AS line,
             unnest(label_values) AS printed
      FROM attribute_blocks WHERE label = 'Composition')
"""


def stamp_run(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return the attribute lines of each complete product page with its name, price and run timestamp."""
    pages_df = parse_product_pages(
        read_table(spark, data_dir, "crawl_pages"), ["header", "blocks"], site
    )
    return details.extract_attribute_lines(pages_df, site)


def color_join(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Join each listed article's swatch colors to the attribute lines of its variant pages."""
    pages_df = materialize(
        parse_pages(read_table(spark, data_dir, "crawl_pages"), site=site), "pages"
    )
    columns = [
        RUN_COL,
        "seed_id",
        "variant_id",
        "line",
        "product_id",
        "color",
        "n_repeats",
    ]
    return repeat_rows(
        details.build_variant_lines(pages_df, site).select(*columns), "n_repeats"
    )


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows with a null ``product_id``."""
    return cleaning.drop_null_keys(read_table(spark, data_dir, "raw_details"))


DROP_NULL_KEYS_SQL = "SELECT * FROM raw_details WHERE product_id IS NOT NULL"


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows, which repeat when several variants of a style are listed."""
    return read_table(spark, data_dir, "raw_details").select(*RAW_COLUMNS).distinct()


DEDUP_ROWS_SQL = "SELECT DISTINCT * EXCLUDE (row_id) FROM raw_details"


def article_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw row's ``product_id`` into ``style_id`` and ``color_id``."""
    id_col = col("product_id")
    raw_df = read_table(spark, data_dir, "raw_details").select("row_id", id_col)
    return raw_df.withColumns(
        {"style_id": articles.style_id(id_col), "color_id": articles.color_id(id_col)}
    )


ARTICLE_SPLIT_SQL = """
SELECT row_id, product_id, left(product_id, -3) AS style_id, right(product_id, 3) AS color_id FROM raw_details
"""


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw row's name, color and fit to the format stored in the history."""
    raw_df = read_table(spark, data_dir, "raw_details")
    return cleaning.normalize_labels(
        raw_df.select("row_id", "product_name", "color", "fit")
    )


NORMALIZE_LABELS_SQL = """
SELECT row_id, lower(translate(product_name, ' ', '_')) AS product_name,
       lower(translate(color, ' /', '__')) AS color, lower(translate(fit, ' /', '__')) AS fit
FROM raw_details
"""


def price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's price token into a dollar amount."""
    raw_df = read_table(spark, data_dir, "raw_details").select(
        "row_id", "product_price"
    )
    return raw_df.withColumn("price", prices.parse_price(col("product_price")))


PRICE_PARSE_SQL = (
    f"SELECT row_id, product_price, {DOLLAR_PRICE_SQL} AS price FROM raw_details"
)


def parse_run_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's run time string into a timestamp."""
    raw_df = read_table(spark, data_dir, "raw_details").select("row_id", RUN_COL)
    return raw_df.withColumn("run_time", times.run_time(col(RUN_COL)))


PARSE_RUN_TIME_SQL = (
    f"SELECT row_id, scrapy_time, {RUN_TIME_SQL} AS run_time FROM raw_details"
)


def size_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ``size_number`` and ``size_model`` from each raw row's size text."""
    return cleaning.with_sizes(
        read_table(spark, data_dir, "raw_details").select("row_id", "size")
    )


SIZE_FEATURES_SQL = r"""
SELECT row_id, size, nullif(regexp_extract(size, '(\d\d\d)cm', 1), '') AS size_number,
       nullif(regexp_extract(size, '\d+/\d+'), '') AS size_model
FROM raw_details
"""


def material_pick(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract the component matching each tracked material from each raw row's composition."""
    raw_df = read_table(spark, data_dir, "raw_details")
    return cleaning.with_material_components(
        raw_df.select("row_id", "composition"), site
    )


MATERIAL_PICK_SQL = f"""
SELECT row_id, composition, cotton, polyester, spandex, elasterell FROM ({MATERIAL_SLOTS_SQL})
"""


def material_percent(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Parse the percentage of each tracked material from each raw row's composition."""
    return cleaning.with_materials(
        read_table(spark, data_dir, "raw_details").select("row_id", "composition"), site
    )


MATERIAL_PERCENT_SQL = f"""
SELECT row_id, composition, cotton, polyester, spandex, elasterell FROM ({LINE_PERCENTAGES_SQL})
"""


def material_join(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Join each raw row's composition to the maximum material percentages for its article and run."""
    raw_df = read_table(spark, data_dir, "raw_details")
    max_df = cleaning.get_max_material_percentages(
        cleaning.with_materials(cleaning.get_composition_lines(raw_df), site)
    )
    lines_df = raw_df.select(
        "row_id",
        times.run_time(col(RUN_COL)).alias(RUN_COL),
        "product_id",
        "composition",
    )
    joined_df = salted_join(
        lines_df, max_df, cleaning.ARTICLE_RUN_KEY, ["row_id"], "left"
    )
    return joined_df.select(*lines_df.columns, *MATERIALS)


MATERIAL_JOIN_SQL = f"""
SELECT * FROM (SELECT row_id, {RUN_TIME_SQL} AS scrapy_time, product_id, composition FROM raw_details)
LEFT JOIN ({MATERIAL_MAX_SQL}) USING (scrapy_time, product_id)
"""


def history_project(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return the cleaned rows conformed to the history schema, without writing them."""
    return conform_to_schema(
        cleaning.clean_details(read_table(spark, data_dir, "raw_details"), site),
        HISTORY_SCHEMA,
    )


HISTORY_PROJECT_SQL = f"""
SELECT * REPLACE (cotton::DOUBLE AS cotton, polyester::DOUBLE AS polyester, spandex::DOUBLE AS spandex,
                  elasterell::DOUBLE AS elasterell)
FROM ({CLEAN_PRODUCTS_SQL})
"""
