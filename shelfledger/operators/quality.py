"""Data quality checks for each pipeline stage: pages, raw rows, clean rows and loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    percentile,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfledger.functions.prices import full_price, parse_price
from shelfledger.functions.text import names_where, size_number
from shelfledger.functions.times import run_time
from shelfledger.operators.cleaning import with_material_components
from shelfledger.operators.extraction import build_required_field_checks
from shelfledger.operators.fetches import filter_product_pages
from shelfledger.operators.runs import get_finished_runs, with_run_time
from shelfledger.operators.skew import hint_lookup_join, hint_sort_merge_join
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.schemas import (
    HISTORY_COLUMNS,
    MATERIALS,
    PAGE_KEY,
    RAW_COLUMNS,
    RUN_COL,
)
from shelfledger.workspace import materialize

# Fields expected to have one value per article and run, and fields expected to be non-null after a load.
SINGLE_VALUED_FIELDS = (
    "product_name",
    "color",
    "fit",
    "product_price",
    "size_number",
    "size_model",
)
NULL_COUNT_COLUMNS = {
    "n_null_price": "product_price",
    "n_null_color": "color",
    "n_null_fit": "fit",
}
# The token parser reads ``$ 9.99`` as .99, so prices below 1 are excluded from the baseline.
MIN_TYPICAL_PRICE = 1.0
# Parse errors drop digits but never add them, so only a lower bound is needed: a whole style may be far more
# expensive than its peers, but not this much cheaper.
MIN_PLAUSIBLE_RATIO = 0.1


def compute_field_coverage(
    pages: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Compute the share of parsed product pages containing each field, per run. A drop indicates a markup change."""
    field_checks = {
        **build_required_field_checks(site),
        "swatches": F.size("swatches") > 0,
    }
    counts_df = (
        filter_product_pages(pages, site)
        .filter("has_body")
        .groupBy(RUN_COL)
        .agg(
            count("*").alias("n_pages"),
            *(count_if(check).alias(name) for name, check in field_checks.items()),
        )
    )
    return counts_df.unpivot(
        [RUN_COL, "n_pages"], list(field_checks), "field", "n_found"
    ).select(
        RUN_COL,
        "field",
        "n_pages",
        "n_found",
        (col("n_found") / col("n_pages")).alias("found_share"),
    )


def find_misparsed_prices(headers: DataFrame) -> DataFrame:
    """Return page headers whose parsed price token differs from the full displayed price."""
    parsed_df = headers.select(
        *PAGE_KEY,
        "price_text",
        parse_price(col("product_price")).alias("token_price"),
        full_price(col("price_text")).alias("full_price"),
    )
    return parsed_df.filter(~col("token_price").eqNullSafe(col("full_price")))


def profile_block_labels(
    blocks: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Count pages per run and block label, with the label's first run and whether the site profile defines it."""
    counts_df = blocks.groupBy(RUN_COL, "label").agg(
        count_distinct("url").alias("n_pages")
    )
    return counts_df.withColumns(
        {
            "is_known": col("label").isin(*site.labels.values(), *site.ignored_labels),
            "first_run": F.min(RUN_COL).over(Window.partitionBy("label")),
        }
    )


def with_validation_errors(
    raw: DataFrame, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Add a ``reasons`` column listing every error that would make cleaning drop the row or one of its values."""
    price = col("product_price")
    size = col("size")
    error_conditions = {
        "no_id": col("product_id").isNull(),
        "bad_time": run_time(col(RUN_COL)).isNull(),
        "bad_price": price.isNotNull() & parse_price(price).isNull(),
        "bad_size": size.isNotNull() & size_number(size).isNull(),
        "bad_material": greatest(*(~col(name).rlike(r"\d") for name in MATERIALS)),
    }
    return with_material_components(raw, site).select(
        *raw.columns, names_where(error_conditions).alias("reasons")
    )


def find_conflicting_fields(clean: DataFrame) -> DataFrame:
    """Return the fields with conflicting values per run and article, treating null as a distinct value.

    Only articles with multiple rows can have conflicts, so only those are unpivoted.
    """
    article_hash = xxhash64(RUN_COL, "product_id").alias("article_hash")
    fields_df = materialize(
        clean.select(article_hash, RUN_COL, "product_id", *SINGLE_VALUED_FIELDS),
        "fields",
    )
    # Hash collisions are harmless: a false positive has one value per field and is removed by the final filter.
    duplicate_keys_df = (
        fields_df.groupBy("article_hash").count().filter(col("count") > 1)
    )
    field_structs = (
        struct(lit(name).alias("field"), col(name).cast("string").alias("value"))
        for name in SINGLE_VALUED_FIELDS
    )
    return (
        fields_df.join(
            hint_sort_merge_join(duplicate_keys_df), "article_hash", "left_semi"
        )
        .select(RUN_COL, "product_id", inline(array(*field_structs)))
        .groupBy(RUN_COL, "product_id", "field", "value")
        .count()
        .groupBy(RUN_COL, "product_id", "field")
        .agg(
            count("*").alias("n_values"),
            bool_or(col("value").isNull()).alias("has_null"),
            F.sum("count").alias("n_rows"),
        )
        .filter(col("n_values") > 1)
    )


def profile_runs(
    raw: DataFrame, clean: DataFrame, copies: str | None = None
) -> DataFrame:
    """Count each run's rows, columns and distinct product ids at the ``raw`` and ``clean`` stages.

    Null counts as a distinct id, and unparseable timestamps are grouped into one run with a null time.
    ``copies`` names a column holding the number of source rows that each row of ``raw`` represents.
    """
    weight = col(copies) if copies else lit(1)
    raw_counts_df = _count_rows_and_products(
        raw.withColumn(RUN_COL, run_time(col(RUN_COL))), weight
    ).alias("raw")
    clean_counts_df = _count_rows_and_products(clean, lit(1)).alias("clean")

    def build_stage_stats(name: str, n_cols: int) -> Column:
        return struct(
            lit(name).alias("stage"),
            zeroifnull(f"{name}.n_rows").alias("n_rows"),
            lit(n_cols).alias("n_cols"),
            zeroifnull(f"{name}.n_products").alias("n_products"),
        )

    stage_stats = array(
        build_stage_stats("raw", len(RAW_COLUMNS)),
        build_stage_stats("clean", len(HISTORY_COLUMNS)),
    )
    return raw_counts_df.join(clean_counts_df, RUN_COL, "left").select(
        RUN_COL, inline(stage_stats)
    )


def audit_loads(history: DataFrame, notices: DataFrame) -> DataFrame:
    """Reconcile finished runs with stored runs, returning each run's counts and its load status as ``verdict``."""
    row_count = col("count")
    load_stats_df = (
        history.groupBy(*HISTORY_COLUMNS)
        .count()
        .groupBy(RUN_COL)
        .agg(
            F.sum(row_count).alias("n_rows"),
            count("*").alias("n_distinct_rows"),
            count_distinct("product_id").alias("n_products"),
            *(
                F.sum(when(isnull(column), row_count)).alias(name)
                for name, column in NULL_COUNT_COLUMNS.items()
            ),
        )
    )
    finished_runs_df = (
        with_run_time(get_finished_runs(notices))
        .distinct()
        .withColumn("is_announced", lit(True))
    )
    load_status = (
        when(isnull("n_rows"), "missing")
        .when(isnull("is_announced"), "unannounced")
        .when(col("n_rows") > col("n_distinct_rows"), "repeated")
        .otherwise("stored")
    )
    count_cols = (
        zeroifnull(name).alias(name) for name in load_stats_df.drop(RUN_COL).columns
    )
    return load_stats_df.join(finished_runs_df, RUN_COL, "full").select(
        RUN_COL, *count_cols, load_status.alias("verdict")
    )


def find_price_outliers(history: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return the distinct prices per article and run that were probably misparsed, with a ``reason``.

    A price is an outlier if it is non-positive or differs from the ``usual_price`` baseline by more than a
    factor of ``factor``; real markdowns are much smaller. An article may be misparsed in most of its runs, so
    the baseline is refined from its peers: the median by run, then by fit and run, then by style across all
    runs. Each step excludes prices that are implausible relative to the previous baseline, and falls back
    to that baseline if no prices remain.
    """
    price = col("product_price")
    baseline_price = col("usual_price")
    price_groups = history.filter(price.isNotNull()).groupBy(
        "product_id", RUN_COL, price
    )
    prices_df = price_groups.agg(
        struct(F.min("fit").alias("fit"), RUN_COL).alias("fit_in_run"),
        F.min("style_id").alias("style_id"),
        lit(None).cast("double").alias("usual_price"),
    ).transform(materialize, "prices")

    is_plausible = (price >= MIN_TYPICAL_PRICE) & (
        coalesce(price / baseline_price, lit(1)) >= MIN_PLAUSIBLE_RATIO
    )
    for group_col in (RUN_COL, "fit_in_run", "style_id"):
        # Pre-aggregate to price frequencies so the median only processes each group's distinct prices.
        price_counts_df = (
            prices_df.filter(is_plausible).groupBy(group_col, price).count()
        )
        medians_df = price_counts_df.groupBy(group_col).agg(
            percentile(price, 0.5, col("count")).alias("median")
        )
        joined_df = prices_df.join(
            hint_lookup_join(materialize(medians_df, "medians")), group_col, "left"
        )
        prices_df = joined_df.withColumn(
            "usual_price", coalesce("median", baseline_price)
        ).drop("median")

    reason = (
        when(price <= 0, "not_positive")
        .when(price * factor < baseline_price, "too_low")
        .when(price > baseline_price * factor, "too_high")
    )
    return prices_df.select(
        RUN_COL, "product_id", price, baseline_price, reason.alias("reason")
    ).dropna(subset=["reason"])


def _count_rows_and_products(df: DataFrame, weight: Column) -> DataFrame:
    article_counts_df = df.groupBy("product_id", RUN_COL).agg(
        F.sum(weight).alias("n_rows")
    )
    return article_counts_df.groupBy(RUN_COL).agg(
        F.sum("n_rows").alias("n_rows"), count("*").alias("n_products")
    )
