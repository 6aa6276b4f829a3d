"""Assortment reports: model counts, colours and materials."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping,
    inline,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from shelfledger.functions.colors import color_family
from shelfledger.functions.materials import blend_name
from shelfledger.functions.times import truncate_to_period
from shelfledger.operators.observations import (
    get_latest_observations,
    aggregate_observations,
)
from shelfledger.operators.skew import salted_join
from shelfledger.sources.schemas import MATERIALS, RUN_COL
from shelfledger.workspace import materialize


def count_models(history: DataFrame) -> DataFrame:
    """Count the distinct styles and articles in each run."""
    return history.groupBy(RUN_COL).agg(
        count_distinct("style_id").alias("n_styles"),
        count_distinct("product_id").alias("n_products"),
    )


def count_colors(history: DataFrame) -> DataFrame:
    """Return the number of distinct colours and the average number of colours per style in each run."""
    return history.groupBy(RUN_COL).agg(
        count_distinct("color").alias("n_colors"),
        (count_distinct("style_id", "color") / count_distinct("style_id")).alias(
            "avg_colors_per_style"
        ),
    )


def rank_colors(history: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` colours by article count in each run, breaking ties by name."""
    grouped = history.dropna(subset=["color"]).groupBy(RUN_COL, "color")
    rank = row_number().over(
        Window.partitionBy(RUN_COL).orderBy(desc("n_products"), "color")
    )
    return (
        grouped.agg(count_distinct("product_id").alias("n_products"))
        .select(RUN_COL, rank.alias("color_rank"), "color", "n_products")
        .filter(col("color_rank") <= k)
    )


def count_color_families(history: DataFrame) -> DataFrame:
    """Return the colour count, most common colour, article count and share per run and colour family."""
    color_counts = aggregate_observations(history).groupBy(RUN_COL, "color").count()
    families = color_counts.groupBy(
        RUN_COL, color_family(col("color")).alias("color_family")
    ).agg(
        count("color").alias("n_colors"),
        min_by("color", struct(-col("count"), "color")).alias("main_color"),
        F.sum("count").alias("n_products"),
    )
    return families.withColumn(
        "share",
        col("n_products") / F.sum("n_products").over(Window.partitionBy(RUN_COL)),
    )


def pair_colors(history: DataFrame, colors_per_task: int = 250) -> DataFrame:
    """Count the styles in which each pair of colours co-occurs, and compute the pair's ``lift``.

    Every colour pair within a style appears in the result, so there are no candidates to prune. Pairs are
    partially aggregated as they are generated, and salting splits styles with many colours across tasks.
    """
    style_colors = materialize(
        history.select("style_id", "color").dropna().distinct(), "ranges"
    )
    total_styles = style_colors.select(
        count_distinct("style_id").cast("double")
    ).scalar()
    color_counts = style_colors.groupBy("color").count()
    left = style_colors.toDF("style_id", "color_a")
    right = style_colors.toDF("style_id", "color_b")
    lift = col("n_styles") * total_styles / (col("n_a").cast("double") * col("n_b"))
    return (
        salted_join(
            left, right, ["style_id"], ["color_a"], rows_per_task=colors_per_task
        )
        .filter(col("color_a") < col("color_b"))
        .groupBy("color_a", "color_b")
        .agg(count("*").alias("n_styles"))
        .join(color_counts.toDF("color_a", "n_a"), "color_a")
        .join(color_counts.toDF("color_b", "n_b"), "color_b")
        .select("color_a", "color_b", "n_styles", lift.alias("lift"))
    )


def summarize_materials(history: DataFrame) -> DataFrame:
    """Return, per run and material, the number of articles containing it and its mean percentage over all articles."""
    material_stats = (
        struct(
            lit(name).alias("material"),
            count_if(col(name) > 0).alias("n_products"),
            avg(name).alias("avg_pct"),
        )
        for name in MATERIALS
    )
    run_stats = (
        aggregate_observations(history)
        .groupBy(RUN_COL)
        .agg(array(*material_stats).alias("materials"))
    )
    return run_stats.select(RUN_COL, inline("materials"))


def summarize_blends(history: DataFrame) -> DataFrame:
    """Per run and combination of materials, such as ``cotton+spandex``: its share and mean price."""
    blends = (
        aggregate_observations(history)
        .groupBy(RUN_COL, blend_name().alias("blend"))
        .agg(count("*").alias("n_products"), avg("product_price").alias("avg_price"))
    )
    share = col("n_products") / F.sum("n_products").over(Window.partitionBy(RUN_COL))
    return blends.select(
        RUN_COL, "blend", "n_products", share.alias("share"), "avg_price"
    )


def cube_by_fit_and_color(history: DataFrame) -> DataFrame:
    """Aggregate each run by fit and colour with all subtotals. ``breakdown`` distinguishes subtotals from null values.

    Each level is grouped once by article and once by style, and the resulting groups are counted.
    This expands each row eight times, compared with twelve for a cube with two distinct counts.
    """
    levels = {
        "fit_color": ["fit", "color"],
        "fit": ["fit"],
        "color": ["color"],
        "total": [],
    }
    id_cols = ["product_id", "style_id"]
    grouping_sets = [
        [id_col, RUN_COL, *level] for id_col in id_cols for level in levels.values()
    ]
    id_groups = history.groupingSets(
        grouping_sets, *id_cols, RUN_COL, "fit", "color"
    ).agg(
        get(lit(list(levels)), 2 * grouping("fit") + grouping("color")).alias(
            "breakdown"
        ),
        F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"),
    )
    return id_groups.groupBy(RUN_COL, "breakdown", "fit", "color").agg(
        count("product_id").alias("n_products"),
        count("style_id").alias("n_styles"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def summarize_weekly_market(history: DataFrame, n_main_colors: int = 3) -> DataFrame:
    """Summarize models, colours, materials and prices per week, using each article's latest observation that week."""
    week = truncate_to_period(col(RUN_COL), "week").alias("week_start")
    articles = get_latest_observations(history, week)

    # Grouping sets compute the weekly totals and the per-colour rows in a single pass.
    metrics = {
        "n_products": count("*"),
        "n_styles": count_distinct("style_id"),
        **{f"avg_{name}": avg(name) for name in MATERIALS},
        "min_price": F.min("product_price"),
        "avg_price": avg("product_price"),
        "max_price": F.max("product_price"),
    }
    rollup = articles.groupingSets(
        [["week_start"], ["week_start", "color"]], "week_start", "color"
    ).agg(
        (grouping("color") == 1).alias("is_total"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    # Materialize so that the totals and the top colours can each be reduced before a week is shuffled to one task.
    rollup = materialize(rollup, "weekly-colors")
    has_color = col("color").isNotNull()
    weekly_totals = rollup.groupBy("week_start").agg(
        *(F.max(when(col("is_total"), col(name))).alias(name) for name in metrics),
        count("color").alias("n_colors"),
        F.sum(when(has_color, col("n_styles")).otherwise(0)).alias("n_style_colors"),
    )
    rank = row_number().over(
        Window.partitionBy("week_start").orderBy(desc("n_products"), "color")
    )
    top_colors = (
        rollup.filter(has_color)
        .withColumn("rank", rank)
        .filter(col("rank") <= n_main_colors)
    )
    top_color_lists = top_colors.groupBy("week_start").agg(
        sort_array(collect_list(struct("rank", "color"))).alias("main")
    )
    run_counts = (
        history.select(RUN_COL).distinct().groupBy(week).agg(count("*").alias("n_runs"))
    )
    return (
        weekly_totals.join(run_counts, "week_start")
        .join(top_color_lists, "week_start", "left")
        .select(
            "week_start",
            "n_runs",
            "n_products",
            "n_styles",
            "n_colors",
            (col("n_style_colors") / col("n_styles")).alias("avg_colors_per_style"),
            coalesce("main.color", array()).alias("main_colors"),
            *(f"avg_{name}" for name in MATERIALS),
            "min_price",
            "avg_price",
            "max_price",
        )
    )
