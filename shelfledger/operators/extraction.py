"""Extract listing tiles, colour swatches, headers and description blocks from the shop's pages.

:func:`parse_pages` parses the bodies once into one nested row per page. The other functions flatten
parts of that DataFrame with built-in expressions and need no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    col,
    concat,
    get,
    posexplode,
    size,
    split,
    struct,
    transform,
)

from shelfledger.functions.articles import extract_article_id
from shelfledger.functions.markup import Selection
from shelfledger.functions.prices import full_price_token, price_token
from shelfledger.functions.text import name_token
from shelfledger.operators.elements import select_from_fetches
from shelfledger.operators.fetches import filter_listing_pages, filter_product_pages
from shelfledger.operators.reshape import zip_columns
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.schemas import PAGE_KEY, RUN_COL

PRODUCT_PARTS = ("swatches", "header", "blocks")
CRAWL_PARTS = ("listing", *PRODUCT_PARTS)


def parse_pages(
    fetches: DataFrame,
    parts: Sequence[str] = CRAWL_PARTS,
    site: SiteProfile = DEFAULT_SITE,
    with_fetch: bool = False,
) -> DataFrame:
    """Parse fetches into one row per run and URL, with ``has_body`` and the columns of the requested parts.

    - ``listing``: the container's tiles, names and prices as separate arrays; null if there is no container.
    - ``tiles``: the same container, with each field extracted from within its own tile.
    - ``swatches``: the colour links, with the page's own (active) colour last.
    - ``header``: ``name_text`` and ``price_text``, each null if its element is missing.
    - ``blocks``: each description block's ``label`` (null if the block is blank) and ``label_values``.

    ``with_fetch`` adds the timestamp and id of the fetch that was parsed.
    """
    selections_by_part = _build_selections(site)
    selections = {
        name: selection
        for part in parts
        for name, selection in selections_by_part[part].items()
    }
    pages = select_from_fetches(fetches, selections, with_fetch)
    if "swatches" in parts:
        pages = pages.withColumn("swatches", concat("swatches", "active")).drop(
            "active"
        )
    if "header" in parts:
        pages = pages.withColumns(
            {name: col(f"{name}.text") for name in selections_by_part["header"]}
        )
    if "blocks" in parts:
        pages = pages.withColumn("blocks", _parse_labelled_blocks(col("blocks.text")))
    return pages


def parse_product_pages(
    fetches: DataFrame, parts: Sequence[str], site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Apply :func:`parse_pages` to product pages only."""
    return parse_pages(filter_product_pages(fetches, site), parts, site)


def extract_listing_rows(
    pages: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return the articles on listing pages, with ids, names and prices zipped by position.

    A tile without a regular price misaligns all subsequent prices. The crawl only follows the ids,
    which are unaffected; use :func:`extract_tile_rows` for reliable prices.
    """
    array_cols = {
        "product_name": col("listing.names.text"),
        "product_id": col("listing.tiles.product_id"),
        "product_cat": col("listing.tiles.product_cat"),
        "product_price": col("listing.prices.text"),
    }
    return zip_columns(filter_listing_pages(pages, site), PAGE_KEY, array_cols)


def extract_tile_rows(pages: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Return the articles on listing pages, each with the name and prices from its own tile."""
    tiles = filter_listing_pages(pages, site).select(
        *PAGE_KEY, posexplode("container.tiles").alias("pos", "tile")
    )
    return tiles.select(
        *PAGE_KEY,
        "pos",
        col("tile.name.text").alias("product_name"),
        "tile.product_id",
        "tile.product_cat",
        col("tile.price.text").alias("product_price"),
        col("tile.sale_price.text").alias("sale_price"),
    )


def extract_swatch_rows(
    pages: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return the colour swatches of product pages as links from ``from_id`` to ``product_id``."""
    swatches = filter_product_pages(pages, site).select(
        RUN_COL,
        extract_article_id(col("url"), site).alias("from_id"),
        posexplode("swatches").alias("pos", "swatch"),
    )
    return swatches.select(RUN_COL, "from_id", "pos", "swatch.*")


def extract_header_rows(
    pages: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return each product page's headline and price text, plus the tokens extracted from them for raw rows."""
    headers = (
        filter_product_pages(pages, site)
        .filter("has_body")
        .select(*PAGE_KEY, "name_text", "price_text")
    )
    return headers.withColumns(extract_header_tokens(site))


def extract_header_tokens(site: SiteProfile = DEFAULT_SITE) -> dict[str, Column]:
    """Return column expressions for a parsed page's ``product_name`` and ``product_price``."""
    extract_price = full_price_token if site.read_full_prices else price_token
    return {
        "product_name": name_token(col("name_text")),
        "product_price": extract_price(col("price_text")),
    }


def extract_block_rows(pages: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Return the labelled description blocks of product pages. Blank blocks are dropped but count towards ``pos``."""
    blocks = filter_product_pages(pages, site).select(
        *PAGE_KEY, posexplode("blocks").alias("pos", "block")
    )
    return blocks.select(*PAGE_KEY, "pos", "block.*").filter(col("label").isNotNull())


def build_required_field_checks(site: SiteProfile = DEFAULT_SITE) -> dict[str, Column]:
    """Return a presence check for each field that a parsed product page needs to produce raw rows."""

    def has_block(column: str) -> Column:
        return array_contains("blocks.label", site.labels[column]).eqNullSafe(True)

    return {
        "headline": col("name_text").isNotNull(),
        "price": col("price_text").isNotNull(),
        "composition": has_block("composition"),
        "article_number": has_block("product_id"),
    }


def _parse_labelled_blocks(texts: Column) -> Column:
    """Split each block into a label (the first non-empty line) and values (the remaining non-empty lines)."""
    blocks = transform(texts, lambda text: array_remove(split(text, "\n"), ""))
    return transform(
        blocks,
        lambda lines: struct(
            get(lines, 0).alias("label"),
            F.slice(lines, 2, size(lines)).alias("label_values"),
        ),
    )


def _build_selections(site: SiteProfile) -> dict[str, dict[str, Selection]]:
    tile_attributes = {
        "product_id": site.article_attribute,
        "product_cat": site.category_attribute,
    }
    swatch_attributes = {
        "product_id": site.article_attribute,
        "color": site.color_attribute,
    }
    flat_selections = {
        "tiles": Selection(site.tile, attributes=tile_attributes),
        "names": Selection(site.tile_name, text=True),
        "prices": Selection(site.tile_price, text=True),
    }
    tile_fields = {
        "name": Selection(site.tile_name, first=True, text=True),
        "price": Selection(site.tile_price, first=True, text=True),
        "sale_price": Selection(site.tile_sale_price, first=True, text=True),
    }
    nested_selections = {
        "tiles": Selection(site.tile, attributes=tile_attributes, inside=tile_fields)
    }
    return {
        "listing": {
            "listing": Selection(site.listing, first=True, inside=flat_selections)
        },
        "tiles": {
            "container": Selection(site.listing, first=True, inside=nested_selections)
        },
        "swatches": {
            "swatches": Selection(site.swatch, attributes=swatch_attributes),
            "active": Selection(site.active_swatch, attributes=swatch_attributes),
        },
        "header": {
            "name_text": Selection(site.headline, first=True, text=True),
            "price_text": Selection(site.price, first=True, text=True),
        },
        "blocks": {"blocks": Selection(site.block, text=True)},
    }
