"""Join crawled pages along their links: listing tile -> listed article's page -> swatches -> variant pages.

A listed article is a *seed*. All functions take the output of ``extraction.parse_pages`` and scan it
several times, so pass it materialized. The run is part of every join key, so runs are never mixed.

A heavily linked variant is a skewed key. Links are joined to variant pages with a plain shuffle on each
side, so adaptive query execution can split the skewed partition across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from shelfledger.functions.articles import (
    extract_article_id,
    color_id,
    product_url,
    style_id,
)
from shelfledger.operators.attributes import align_parsed_pages, explode_attribute_lines
from shelfledger.operators.extraction import (
    extract_header_tokens,
    extract_listing_rows,
    build_required_field_checks,
    extract_swatch_rows,
)
from shelfledger.operators.fetches import filter_listing_pages, filter_product_pages
from shelfledger.operators.skew import hint_sort_merge_join, salted_join
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.schemas import PAGE_KEY, RAW_COLUMNS, RUN_COL

COPIES_COL = "copies"
# Each tile fans out to all of its seed's swatches, so this is lower than the usual number of rows per task.
TILES_PER_TASK = 50_000


def expand_variants(pages: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Return one row per listing tile and seed swatch, flagging whether the variant's page was ``found``."""
    variant_pages = _get_variant_pages(pages, site).select(
        RUN_COL, "variant_id", "has_body"
    )
    links = (
        _extract_swatches(pages, site)
        .withColumn("url", product_url(col("variant_id"), site))
        .join(hint_sort_merge_join(variant_pages), ["variant_id", RUN_COL], "left")
        .withColumn("found", col("has_body").eqNullSafe(True))
    )
    tile_key = ["listing_url", "listing_pos"]
    joined_df = salted_join(
        _extract_seeds(pages, site),
        links,
        ["seed_id", RUN_COL],
        tile_key,
        rows_per_task=TILES_PER_TASK,
    )
    return joined_df.select(
        RUN_COL, *tile_key, "seed_id", "swatch_pos", "variant_id", "url", "found"
    )


def extract_attribute_lines(
    pages: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return the attribute lines of every complete product page, with its run, name and price."""
    field_checks = build_required_field_checks(site)
    valid_df = _get_variant_pages(pages, site).filter(
        field_checks["headline"] & field_checks["price"]
    )
    enriched_df = valid_df.withColumns(extract_header_tokens(site))
    keep_cols = [RUN_COL, "variant_id", "product_name", "product_price"]
    return explode_attribute_lines(
        align_parsed_pages(enriched_df, site), keep_cols, site
    )


def build_variant_lines(
    pages: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return the attribute lines per seed, variant and colour, with their multiplicity if every link is followed.

    The colour comes from the seed's swatch for the article number *displayed* on the variant's page, and is null
    if the seed has no such swatch. ``n_tiles`` is the number of tiles listing the seed, and ``n_repeats`` is how
    often its swatches yield the line per tile. Both are pre-aggregated so that duplicates don't inflate the joins.
    """
    swatches = _extract_swatches(pages, site)
    tile_counts = (
        _extract_seeds(pages, site)
        .groupBy("seed_id", RUN_COL)
        .agg(count("*").alias("n_tiles"))
    )
    by_color = swatches.groupBy(
        "seed_id", RUN_COL, col("variant_id").alias("product_id"), "color"
    )
    return (
        swatches.join(hint_sort_merge_join(tile_counts), ["seed_id", RUN_COL])
        .groupBy("seed_id", RUN_COL, "variant_id", "n_tiles")
        .agg(count("*").alias("n_links"))
        .join(
            hint_sort_merge_join(extract_attribute_lines(pages, site)),
            ["variant_id", RUN_COL],
        )
        .join(
            hint_sort_merge_join(by_color.agg(count("*").alias("n_colored"))),
            ["seed_id", RUN_COL, "product_id"],
            "left",
        )
        .withColumn("n_repeats", col("n_links") * coalesce("n_colored", lit(1)))
        .drop("n_links", "n_colored")
    )


def counted_details(pages: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Return the distinct raw rows, each with the number of ``copies`` produced by following every link."""
    derived_cols = {
        "style_id": style_id(col("product_id")),
        "color_id": color_id(col("product_id")),
    }
    group_cols = [name for name in RAW_COLUMNS if name not in derived_cols]
    n_copies = F.sum(col("n_tiles") * col("n_repeats"))
    counts_df = (
        build_variant_lines(pages, site)
        .groupBy(*group_cols)
        .agg(n_copies.alias(COPIES_COL))
    )
    return counts_df.withColumns(derived_cols).select(*RAW_COLUMNS, COPIES_COL)


def find_rejected_pages(
    pages: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Return one row per required page that is missing or invalid, with the first ``reason`` that applies.

    A listing page must have its container, a seed's page only a body, and a variant's page all the
    required fields. Product pages that nothing links to are not validated.
    """
    missing_reason = when(~col("has_body").eqNullSafe(True), "missing_page")
    listings = filter_listing_pages(pages, site).select(
        *PAGE_KEY,
        missing_reason.when(col("listing").isNull(), "no_container").alias("reason"),
    )

    field_errors = [
        when(~is_present, f"no_{name}")
        for name, is_present in build_required_field_checks(site).items()
    ]
    checked_df = _get_variant_pages(pages, site).select(
        RUN_COL, "variant_id", "has_body", coalesce(*field_errors).alias("gap")
    )
    required_df = _get_required_articles(pages, site).join(
        hint_sort_merge_join(checked_df), ["variant_id", RUN_COL], "left"
    )
    products = required_df.select(
        RUN_COL,
        product_url(col("variant_id"), site).alias("url"),
        missing_reason.when(col("is_linked"), col("gap")).alias("reason"),
    )
    return listings.unionByName(products).filter(col("reason").isNotNull())


def _get_required_articles(pages: DataFrame, site: SiteProfile) -> DataFrame:
    """Return each run's distinct seeds and variants, flagging those that a seed's swatch links to."""
    seeds = _extract_seeds(pages, site).select("seed_id", RUN_COL).distinct()
    variants = _extract_swatches(pages, site).join(
        hint_sort_merge_join(seeds), ["seed_id", RUN_COL], "left_semi"
    )
    return (
        variants.select("variant_id", RUN_COL, lit(True).alias("is_linked"))
        .union(seeds.withColumn("is_linked", lit(False)))
        .groupBy("variant_id", RUN_COL)
        .agg(bool_or("is_linked").alias("is_linked"))
    )


def _get_variant_pages(pages: DataFrame, site: SiteProfile) -> DataFrame:
    return filter_product_pages(pages, site).withColumn(
        "variant_id", extract_article_id(col("url"), site)
    )


def _extract_seeds(pages: DataFrame, site: SiteProfile) -> DataFrame:
    tiles = extract_listing_rows(pages, site).filter(col("product_id").isNotNull())
    return tiles.select(*PAGE_KEY, "pos", "product_id").toDF(
        RUN_COL, "listing_url", "listing_pos", "seed_id"
    )


def _extract_swatches(pages: DataFrame, site: SiteProfile) -> DataFrame:
    links = extract_swatch_rows(pages, site).filter(col("product_id").isNotNull())
    return links.withColumnsRenamed(
        {"from_id": "seed_id", "pos": "swatch_pos", "product_id": "variant_id"}
    )
