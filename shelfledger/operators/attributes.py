"""Pivot a page's variable-length description blocks into fixed columns with one row per value line.

The alignment step produces one row per page, with ``n_lines`` and an array of values per raw column (null
if the label is absent). For duplicate labels, the first block is used. Unknown labels map to no column,
but their values count towards ``n_lines``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    array_size,
    col,
    explode,
    first,
    get,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from shelfledger.functions.materials import strip_section_labels
from shelfledger.operators.skew import best_per_key
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.schemas import PAGE_KEY


def get_first_blocks(blocks: DataFrame) -> DataFrame:
    """Deduplicate blocks by page and label, keeping the first."""
    return best_per_key(blocks, [*PAGE_KEY, "label"], -col("pos").cast("long"))


def align_blocks(blocks: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Pivot a DataFrame with one row per block into one row of value arrays per page."""
    array_cols = [
        first(when(col("label") == label, col("label_values")), ignorenulls=True).alias(
            column
        )
        for column, label in site.labels.items()
    ]
    by_page = (
        get_first_blocks(blocks)
        .withColumn("page_hash", xxhash64(*PAGE_KEY))
        .groupBy("page_hash", *PAGE_KEY)
    )
    return by_page.agg(F.max(size("label_values")).alias("n_lines"), *array_cols).drop(
        "page_hash"
    )


def align_parsed_pages(pages: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Add the value arrays to parsed pages. The blocks are nested in each row, so no shuffle is needed."""
    labels = col("blocks.label")
    values = col("blocks.label_values")

    def get_label_values(label):
        return get(values, (array_position(labels, label) - 1).cast("int"))

    lengths = transform(
        array_distinct(labels), lambda label: array_size(get_label_values(label))
    )
    array_cols = {
        column: get_label_values(lit(label)) for column, label in site.labels.items()
    }
    return pages.withColumns({"n_lines": array_max(lengths), **array_cols})


def explode_attribute_lines(
    aligned_df: DataFrame, keep_cols: Sequence[str], site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Explode pages that have a composition and an article number into one row per line.

    Shorter arrays repeat their last value, which forward-fills without a window function.
    """
    has_lines = (
        isnotnull("composition") & isnotnull("product_id") & (col("n_lines") > 0)
    )
    lines = aligned_df.withColumn(
        "line", explode(when(has_lines, sequence(lit(0), col("n_lines") - 1)))
    )
    value_cols = {
        column: get(column, least("line", array_size(column) - 1))
        for column in site.labels
    }
    value_cols["composition"] = strip_section_labels(value_cols["composition"], site)
    return lines.select(
        *keep_cols,
        "line",
        *(value.alias(column) for column, value in value_cols.items())
    )


def pivot_blocks(blocks: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Pivot a DataFrame with one row per block into attribute lines."""
    return explode_attribute_lines(align_blocks(blocks, site), PAGE_KEY, site)
