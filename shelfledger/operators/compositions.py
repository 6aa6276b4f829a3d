"""Parse compositions into all materials with decimal percentages. The history stores only four, as integers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    element_at,
    explode,
    lower,
    posexplode,
    size,
    split,
    trim,
    when,
)

from shelfledger.functions.materials import exact_percent, material_name, split_slots
from shelfledger.operators.attributes import get_first_blocks
from shelfledger.operators.cleaning import get_composition_lines
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.schemas import PAGE_KEY, RUN_COL

DEFAULT_SECTION = "shell"


def split_compositions(raw: DataFrame) -> DataFrame:
    """Return one row per run, article, distinct composition line and ``slot``, with ``material`` and ``pct``."""
    return _explode_materials(get_composition_lines(raw).distinct())


def aggregate_materials_by_section(
    blocks: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Compute the page count and mean percentage per run, garment section and material."""
    composition_blocks = get_first_blocks(
        blocks.filter(col("label") == site.labels["composition"])
    )
    lines = composition_blocks.select(*PAGE_KEY, explode("label_values").alias("line"))
    line_parts = split("line", ":", 2)
    sections = lines.select(
        *PAGE_KEY,
        when(size(line_parts) == 2, lower(trim(line_parts[0])))
        .otherwise(DEFAULT_SECTION)
        .alias("section"),
        element_at(line_parts, -1).alias("composition"),
    )
    return (
        _explode_materials(sections)
        .filter(col("material").isNotNull())
        .groupBy(*PAGE_KEY, "section", "material")
        .agg(F.max("pct").alias("pct"))
        .groupBy(RUN_COL, "section", "material")
        .agg(count("*").alias("n_pages"), avg("pct").alias("avg_pct"))
    )


def _explode_materials(lines: DataFrame) -> DataFrame:
    exploded_df = lines.select(
        "*", posexplode(split_slots(col("composition"))).alias("slot", "piece")
    )
    component = col("piece")
    return exploded_df.withColumns(
        {"material": material_name(component), "pct": exact_percent(component)}
    ).drop("piece")
