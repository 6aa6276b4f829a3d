"""Clean raw detail rows into typed, deduplicated articles with material percentages.

A raw table repeats each variant for every listed sibling and every attribute line, so rows are
deduplicated before the text parsing rules are applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from shelfledger.functions.materials import (
    find_material_slot,
    split_slots,
    parse_integer_percent,
)
from shelfledger.functions.prices import parse_price
from shelfledger.functions.text import (
    normalize_label,
    normalize_name,
    size_model,
    size_number,
)
from shelfledger.operators.runs import with_run_time
from shelfledger.operators.skew import hint_sort_merge_join
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.schemas import HISTORY_COLUMNS, MATERIALS, RAW_COLUMNS, RUN_COL

ARTICLE_RUN_KEY = ["product_id", RUN_COL]


def clean_details(raw: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Return the cleaned, deduplicated rows of every run in the history schema.

    There is normally one row per run and article, but an article with multiple prices, colours or fits
    keeps a row for each. All its rows carry its maximum percentage of each material in the run, across
    shell and lining. Rows with a null id or an unparseable run timestamp are dropped.
    """
    return settle_lines(build_typed_rows(raw, site))


def merge_clean(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge two cleaned tables as if their raw rows had been cleaned together. The inputs may overlap."""
    return settle_lines(stored.unionByName(arrived))


def drop_null_keys(raw: DataFrame) -> DataFrame:
    """Drop rows with a null article id. Empty strings are kept."""
    return raw.filter(col("product_id").isNotNull())


def normalize_labels(raw: DataFrame) -> DataFrame:
    """Normalize name, colour and fit to their stored format."""
    return raw.withColumns(
        {
            "product_name": normalize_name(col("product_name")),
            "color": normalize_label(col("color")),
            "fit": normalize_label(col("fit")),
        }
    )


def with_sizes(raw: DataFrame) -> DataFrame:
    """Add ``size_number`` and ``size_model``, parsed from the ``size`` text."""
    return raw.withColumns(
        {"size_number": size_number(col("size")), "size_model": size_model(col("size"))}
    )


def with_material_components(
    raw: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Add a column per stored material containing the matching component of the row's composition."""
    component_cols = {
        name: find_material_slot(col("slots"), name, site) for name in MATERIALS
    }
    return (
        raw.withColumn("slots", split_slots(col("composition")))
        .withColumns(component_cols)
        .drop("slots")
    )


def with_materials(raw: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Add a percentage column per stored material, parsed from the row's composition."""
    return with_material_components(raw, site).withColumns(
        {name: parse_integer_percent(col(name)) for name in MATERIALS}
    )


def build_typed_rows(raw: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Deduplicate raw rows and convert them to the history schema, keeping per-row material percentages."""
    input_cols = [name for name in RAW_COLUMNS if name != "product_safety"]
    return (
        drop_null_keys(raw)
        .select(*input_cols)
        .distinct()
        .transform(with_run_time)
        .transform(normalize_labels)
        .transform(with_sizes)
        .transform(with_materials, site)
        .withColumn("product_price", parse_price(col("product_price")))
        .select(*HISTORY_COLUMNS)
    )


def get_composition_lines(raw: DataFrame) -> DataFrame:
    """Return the composition lines per run and article, deduplicated on the unparsed run timestamp."""
    return with_run_time(
        drop_null_keys(raw).select(RUN_COL, "product_id", "composition").distinct()
    )


def get_max_material_percentages(lines: DataFrame) -> DataFrame:
    """Return the maximum percentage of each material per run and article. The sum may exceed 100."""
    return lines.groupBy(RUN_COL, "product_id").agg(
        *(F.max(name).alias(name) for name in MATERIALS)
    )


def settle_lines(lines: DataFrame) -> DataFrame:
    """Replace each line's material percentages with the maxima for its run and article, and deduplicate.

    The id can be heavily skewed, e.g. towards the empty string after a markup change. The maxima are aggregated
    map-side. Adding a hash to the grouping key gives the join its own shuffle, so Spark can split skewed partitions.
    """
    variants = lines.select(
        *(name for name in HISTORY_COLUMNS if name not in MATERIALS)
    ).distinct()
    by_article = lines.groupBy(xxhash64("product_id"), *ARTICLE_RUN_KEY)
    max_percentages = by_article.agg(*(F.max(name).alias(name) for name in MATERIALS))
    return variants.join(hint_sort_merge_join(max_percentages), ARTICLE_RUN_KEY).select(
        *HISTORY_COLUMNS
    )
