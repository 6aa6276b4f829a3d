"""Queries that extract listing rows, swatches, attributes and raw detail rows from fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col

from shelfledger.functions.markup import Selection, Selector
from shelfledger.operators.attributes import pivot_blocks
from shelfledger.operators.details import COPIES_COL, counted_details, expand_variants
from shelfledger.operators.elements import (
    explode_elements,
    select_elements,
    select_from_fetches,
)
from shelfledger.operators.extraction import (
    extract_block_rows,
    extract_header_rows,
    extract_listing_rows,
    parse_pages,
    parse_product_pages,
    extract_swatch_rows,
    extract_tile_rows,
)
from shelfledger.operators.fetches import is_usable, filter_listing_pages, resolve_pages
from shelfledger.operators.skew import repeat_rows
from shelfledger.plans.etl import log_listing_statuses, parse_and_quarantine
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.quarantine import Quarantine
from shelfledger.sources.schemas import PAGE_KEY
from shelfledger.sources.tables import read_table
from shelfledger.workspace import materialize, create_scratch_folder


def page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve retries, failures and duplicate fetches to one page body per run and requested URL."""
    return resolve_pages(read_table(spark, data_dir, "crawl_pages"))


PAGE_LOOKUP_SQL = """
WITH urls AS (SELECT scrapy_time, url, count(DISTINCT fetch_id) AS n_fetches FROM crawl_pages GROUP BY ALL),
latest AS (
    SELECT * FROM crawl_pages WHERE http_status = 200 AND html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scrapy_time, url ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT scrapy_time, url, fetch_id, html, n_fetches FROM urls LEFT JOIN latest USING (scrapy_time, url)
"""


def html_select(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract the price and swatch elements of crawled pages, with their text and article code."""
    attributes = {"articlecode": site.article_attribute}
    selectors = (site.price, site.swatch)
    selections = {
        selector.tag: Selection(selector, text=True, attributes=attributes)
        for selector in selectors
    }
    pages = select_from_fetches(
        read_table(spark, data_dir, "crawl_pages").filter(is_usable()), selections
    )
    return explode_elements(
        pages, PAGE_KEY, {tag: col(tag) for tag in selections}
    ).withColumnRenamed("selector", "tag")


def html_select_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first headline, the first menu's links and all ads from another site's malformed HTML."""

    def build_selection(selector: Selector, first: bool = False) -> Selection:
        return Selection(selector, first, text=True, attributes={"href": "href"})

    selections = {
        "headline": build_selection(Selector("h1"), first=True),
        "menu": Selection(
            Selector("ul"), first=True, inside={"links": build_selection(Selector("a"))}
        ),
        "ad": build_selection(Selector("div", "ad")),
    }
    pages = select_elements(
        read_table(spark, data_dir, "pages").select("page_id", "html"), selections
    )
    matches = {
        "headline": array_compact(array("headline")),
        "menu": col("menu.links"),
        "ad": col("ad"),
    }
    return explode_elements(pages, ["page_id"], matches)


def listing_extract(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract articles from listing pages, aligning fields by position, and log HTTP status counts."""
    fetches = read_table(spark, data_dir, "crawl_pages")
    log_listing_statuses(fetches, site)
    return extract_listing_rows(
        parse_pages(filter_listing_pages(fetches, site), ["listing"], site), site
    )


def listing_extract_by_tile(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract articles from listing pages, taking the name, regular price and sale price from each tile."""
    fetches = filter_listing_pages(read_table(spark, data_dir, "crawl_pages"), site)
    return extract_tile_rows(parse_pages(fetches, ["tiles"], site), site)


def variant_extract(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract each product page's colour swatches as links between articles."""
    return extract_swatch_rows(
        parse_product_pages(
            read_table(spark, data_dir, "crawl_pages"), ["swatches"], site
        ),
        site,
    )


def header_extract(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract each product page's headline and price, plus the name and price tokens used by the ETL job."""
    return extract_header_rows(
        parse_product_pages(
            read_table(spark, data_dir, "crawl_pages"), ["header"], site
        ),
        site,
    )


def attribute_extract(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Extract each product page's labelled attribute blocks with their lists of values."""
    return extract_block_rows(
        parse_product_pages(
            read_table(spark, data_dir, "crawl_pages"), ["blocks"], site
        ),
        site,
    )


def attribute_pivot(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Pivot attribute blocks into fixed columns, with one row per value line and gaps forward-filled."""
    return pivot_blocks(read_table(spark, data_dir, "attribute_blocks"), site)


VALUE_LISTS_SQL = """
SELECT scrapy_time, url, max(len(kept))::INT AS n_lines,
       any_value(kept) FILTER (label = 'Fit') AS fit,
       any_value(kept) FILTER (label = 'Composition') AS composition,
       any_value(kept) FILTER (label = 'Art. No.') AS product_id,
       any_value(kept) FILTER (label = 'Product safety') AS product_safety,
       any_value(kept) FILTER (label = 'Size') AS size
FROM (SELECT scrapy_time, url, label, arg_min(label_values, pos) AS kept FROM attribute_blocks GROUP BY ALL)
GROUP BY ALL
"""
ATTRIBUTE_PIVOT_SQL = f"""
SELECT scrapy_time, url, line, fit[:line + 1][-1] AS fit,
       composition[:line + 1][-1].replace('Pocket lining: ', '').replace('Shell: ', '')
           .replace('Lining: ', '').replace('Pocket: ', '') AS composition,
       product_id[:line + 1][-1] AS product_id, product_safety[:line + 1][-1] AS product_safety,
       size[:line + 1][-1] AS size
FROM (SELECT *, unnest(range(n_lines))::INT AS line FROM ({VALUE_LISTS_SQL})
      WHERE composition IS NOT NULL AND product_id IS NOT NULL)
"""


def variant_expand(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Expand each listed article into the variant pages linked from its product page's swatches."""
    pages = parse_pages(
        read_table(spark, data_dir, "crawl_pages"), ["listing", "swatches"], site
    )
    return expand_variants(materialize(pages, "pages"), site)


def page_rejects(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Quarantine required pages that are missing or invalid, and return them with their rejection reasons."""
    quarantine = Quarantine(spark, create_scratch_folder(spark, "quarantine"))
    parse_and_quarantine(read_table(spark, data_dir, "crawl_pages"), quarantine, site)
    return quarantine.read()


def collect_details(
    spark: SparkSession, data_dir: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Build the raw table, one row per listed article, variant and attribute line, quarantining invalid pages."""
    quarantine = Quarantine(spark, create_scratch_folder(spark, "quarantine"))
    pages = parse_and_quarantine(
        read_table(spark, data_dir, "crawl_pages"), quarantine, site
    )
    return repeat_rows(counted_details(pages), COPIES_COL)
