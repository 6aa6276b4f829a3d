"""Compare models, prices and assortments with competitor shops, whose ids are unrelated to ours.

Throughout this module, ``competitors`` holds history rows with an additional ``shop`` column.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    percentile,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from shelfledger.functions.colors import color_family
from shelfledger.functions.materials import blend_name
from shelfledger.functions.times import truncate_to_period
from shelfledger.operators.neighbors import NeighborSearch
from shelfledger.operators.skew import (
    broadcast_if_small,
    hint_sort_merge_join,
    salted_join,
)
from shelfledger.sources.schemas import MATERIALS, RUN_COL
from shelfledger.workspace import materialize

# Generic words that shops include inconsistently in product names.
NAME_STOP_WORDS = ["", "jeans", "jean", "denim", "fit", "cut"]
PRICE_BAND_WIDTH = 10
# Each word doubles the number of subsets, so longer names find shared subsets with a join. Does not affect results.
MAX_SHORT_NAME_WORDS = 6
# Max distinct competitor compositions compared in one task. Larger groups use a grid search. Does not affect results.
COMPOSITIONS_PER_TASK = 20_000
# The columns that determine a match. Models are deduplicated on these before matching, keeping the lowest id.
MATCH_COLUMNS = ["shop", "name_words", "fit", *MATERIALS]


def get_latest_model_attributes(histories: DataFrame) -> DataFrame:
    """Return the latest name, fit, composition and minimum price, plus all colour families, per ``shop`` and style.

    The run is part of each aggregate's sort key, so partial aggregation shuffles one row per model and task,
    regardless of how many runs the task reads.
    """
    price = col("product_price")
    has_composition = greatest(*MATERIALS) > 0
    models = histories.groupBy("style_id", "shop").agg(
        *(_latest_non_null(col(name)).alias(name) for name in ("product_name", "fit")),
        _latest_non_null(when(price > 0, price)).alias("price"),
        *(
            F.max(struct(has_composition, RUN_COL, name)).alias(name)
            for name in MATERIALS
        ),
    )
    empty_composition = when(~has_composition, struct(RUN_COL, *MATERIALS)).alias(
        "blank"
    )
    colors = histories.select("style_id", "shop", "color", empty_composition).distinct()
    families = sort_array(
        collect_set(when(isnotnull("color"), color_family(col("color"))))
    )
    model_colors = colors.groupBy("style_id", "shop").agg(
        families.alias("color_families"), collect_set("blank").alias("blanks")
    )

    def max_pct_in_run(name: str) -> Column:
        """Return the material's maximum percentage in the selected run.

        Rows without a composition do not affect which run is selected, but their zeros take precedence over that
        run's null or negative percentages.
        """
        empty_compositions = F.filter(
            "blanks", lambda row: row[RUN_COL].eqNullSafe(col(name)[RUN_COL])
        )
        return greatest(col(name)[name], array_max(empty_compositions[name])).alias(
            name
        )

    return models.join(hint_sort_merge_join(model_colors), ["style_id", "shop"]).select(
        "style_id",
        "shop",
        "product_name",
        "fit",
        "price",
        "color_families",
        *map(max_pct_in_run, MATERIALS),
    )


def match_models(
    history: DataFrame, competitors: DataFrame, max_distance: float = 20.0
) -> DataFrame:
    """Return each model's best match in each competitor shop, with the price and colour families of both.

    A candidate's composition may differ by at most ``max_distance`` percentage points in total. The match type is
    ``same`` if the names have the same words, ``similar`` if they share a word and one word is added, removed or
    replaced, and otherwise ``equivalent`` if the fit is the same. Candidates are ranked by highest ``name_similarity``
    (Jaccard similarity of the words), then closest composition, then lowest id. A model with no match in a shop keeps
    its row, with nulls in the competitor columns.
    """
    own_models = materialize(
        _with_match_features(
            get_latest_model_attributes(history.withColumn("shop", lit(""))),
            is_own=True,
        ),
        "models",
    )
    competitor_models = materialize(
        _with_match_features(get_latest_model_attributes(competitors), is_own=False),
        "rival-models",
    )
    own_models = own_models.withColumn("shop", explode(_distinct_shops(competitors)))
    models = (
        own_models.unionByName(competitor_models)
        .groupBy(*MATCH_COLUMNS, "is_own")
        .agg(F.min("style_id").alias("style_id"))
    )
    models = materialize(models, "worded")

    blocked_models = _assign_blocking_groups(models)
    search = NeighborSearch(
        "style_id",
        ["group", "shop"],
        "is_own",
        MATERIALS,
        k=1,
        max_distance=max_distance,
        small_group=COMPOSITIONS_PER_TASK,
    )
    neighbors = search.find(
        materialize(blocked_models, "entries"),
        asking=col("is_own"),
        offered=~col("is_own"),
    )

    # A block underestimates the similarity of pairs that share words beyond its key, but the best match also appears
    # in the block keyed on all of its shared words.
    n_shared = col("n_shared")
    n_own_words = col("n_words")
    n_competitor_words = col("neighbor.n_words")
    similarity = try_divide(n_shared, n_own_words + n_competitor_words - n_shared)
    is_similar = _is_similar_name(n_shared, n_own_words, n_competitor_words)
    match_type = (
        when(similarity == 1, "same")
        .when(is_similar, "similar")
        .otherwise("equivalent")
    )
    candidates = neighbors.select(
        "style_id",
        "shop",
        col("neighbor.style_id").alias("rival_style_id"),
        match_type.alias("match_type"),
        zeroifnull(similarity).alias("name_similarity"),
        col("distance").alias("cloth_distance"),
    )
    sort_order = [
        desc("name_similarity"),
        "cloth_distance",
        "rival_style_id",
        desc("match_type"),
    ]
    rank = row_number().over(
        Window.partitionBy("style_id", "shop").orderBy(*sort_order)
    )
    best_matches = (
        candidates.withColumn("place", rank).filter(col("place") == 1).drop("place")
    )
    best_matches = best_matches.join(
        hint_sort_merge_join(models.filter("is_own")), ["style_id", "shop"]
    ).drop("style_id", "is_own")

    detail_cols = ["product_name", "price", "color_families"]
    competitor_details = competitor_models.select(
        "shop",
        *(col(name).alias(f"rival_{name}") for name in ("style_id", *detail_cols)),
    )
    match_details = best_matches.join(
        hint_sort_merge_join(competitor_details), ["rival_style_id", "shop"]
    )
    matched = own_models.join(
        hint_sort_merge_join(match_details), MATCH_COLUMNS, "left"
    )
    matched = matched.select(
        "style_id", "shop", *detail_cols, *match_details.drop(*MATCH_COLUMNS).columns
    )
    return matched.withColumn("price_ratio", col("rival_price") / col("price"))


def track_price_gaps(
    history: DataFrame, competitors: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Compare our prices in each run with each competitor's latest prices as of that run.

    Only matches with a name similarity of at least ``min_similarity`` are used. A model's price in a run is its lowest
    positive price, and a pair is counted only if both models have a price in the runs being compared.
    """
    matches = match_models(history, competitors).filter(
        col("name_similarity") >= min_similarity
    )
    pairs = materialize(matches.select("style_id", "shop", "rival_style_id"), "pairs")
    calendar = materialize(
        _get_latest_competitor_runs(history, competitors), "calendar"
    )

    own_prices = _min_model_prices(history, RUN_COL, "style_id").join(
        hint_sort_merge_join(pairs), "style_id"
    )
    competitor_prices = _min_model_prices(
        competitors, "shop", RUN_COL, "style_id"
    ).toDF("shop", "rival_time", "rival_style_id", "rival_price")
    aligned_prices = materialize(
        own_prices.join(broadcast_if_small(calendar), [RUN_COL, "shop"]), "own-prices"
    )
    # Salt the join: a competitor model with a generic name can match many of ours, which skews the join key.
    price_pairs = salted_join(
        aligned_prices,
        competitor_prices,
        ["rival_style_id", "shop", "rival_time"],
        ["style_id"],
    )

    price = col("price")
    competitor_price = col("rival_price")
    n_pairs = col("count")
    count_conditions = {
        "n_pairs": lit(True),
        "n_rival_cheaper": competitor_price < price,
        "n_rival_dearer": competitor_price > price,
    }
    gaps = (
        price_pairs.groupBy(RUN_COL, "shop", price, competitor_price)
        .count()
        .groupBy(RUN_COL, "shop")
        .agg(
            *(
                F.sum(when(condition, n_pairs)).alias(name)
                for name, condition in count_conditions.items()
            ),
            percentile(competitor_price / price, 0.5, n_pairs).alias("median_ratio"),
        )
    )
    return calendar.join(gaps, [RUN_COL, "shop"], "left").fillna(
        0, list(count_conditions)
    )


def find_assortment_gaps(history: DataFrame, competitors: DataFrame) -> DataFrame:
    """Find the segments (colour family, blend, price band) with a larger monthly assortment share at competitors."""
    price = col("product_price")
    is_competitor = isnotnull("shop")
    articles = (
        history.unionByName(competitors, allowMissingColumns=True)
        .groupBy(
            "product_id",
            "shop",
            truncate_to_period(col(RUN_COL), "month").alias("month_start"),
        )
        .agg(
            F.min("color").alias("color"),
            F.min(when(price > 0, price)).alias("product_price"),
            *(F.max(name).alias(name) for name in MATERIALS),
        )
        .dropna(subset=["color", "product_price"])
    )
    price_band = (price - price % PRICE_BAND_WIDTH).alias("price_band")
    color_counts = articles.groupBy(
        "month_start", "shop", "color", blend_name().alias("blend"), price_band
    ).count()
    family = color_family(col("color")).alias("color_family")
    segments = color_counts.groupBy("month_start", family, "blend", "price_band").agg(
        F.sum(when(is_competitor, 0).otherwise(col("count"))).alias("n_products"),
        F.sum(when(is_competitor, col("count")).otherwise(0)).alias("n_rival_products"),
        count_distinct("shop").alias("n_rival_shops"),
    )

    def monthly_share(count_col: str) -> Column:
        return try_divide(
            col(count_col), F.sum(count_col).over(Window.partitionBy("month_start"))
        )

    shares = segments.withColumns(
        {
            "share": monthly_share("n_products"),
            "rival_share": monthly_share("n_rival_products"),
        }
    )
    return shares.filter(col("rival_share") > col("share"))


def _latest_non_null(value: Column) -> Column:
    """Return the minimum ``value`` from the latest run with a non-null value. A null run is treated as the oldest."""
    latest_first = struct(isnull(RUN_COL), -unix_micros(RUN_COL), value.alias("value"))
    return F.min(when(value.isNotNull(), latest_first))["value"]


def _distinct_shops(competitors: DataFrame) -> Column:
    return competitors.select("shop").distinct().select(collect_list("shop")).scalar()


def _tokenize(column: str) -> Column:
    words = split(lower(coalesce(column, lit(""))), r"[^\p{L}\p{N}]+")
    return sort_array(array_except(words, lit(NAME_STOP_WORDS)))


def _with_match_features(models: DataFrame, is_own: bool) -> DataFrame:
    fit = array_join(_tokenize("fit"), " ")
    return models.withColumns(
        {"name_words": _tokenize("product_name"), "fit": fit, "is_own": lit(is_own)}
    )


def _assign_blocking_groups(models: DataFrame) -> DataFrame:
    """Return one row per model and block (``group``), keeping blocks with both own and competitor models.

    A block is identified by the blocking key and the competitor's word count. In the block keyed on everything a model
    shares with its best match, no candidate has a lower name similarity, so the best match is the one with the closest
    composition. Names that differ by at most one word are blocked together regardless of fit, so they are not searched
    again by fit.
    """
    is_own = col("is_own")
    n_shared = col("n_shared")
    word_count = when(n_shared > 0, col("n_words")).otherwise(0)
    keyed_models = _block_by_similar_name(models).unionByName(
        _block_by_fit_and_words(models.filter(col("fit") != ""))
    )
    keyed_models = materialize(keyed_models, "offers")
    key_stats = keyed_models.groupBy("shop", "shared").agg(
        F.max(when(is_own, word_count)).alias("longest_own"),
        collect_set(when(~is_own, word_count)).alias("rival_sizes"),
    )
    joined = salted_join(
        keyed_models,
        key_stats.filter(isnotnull("longest_own")),
        ["shop", "shared"],
        ["style_id"],
    )
    exploded = joined.withColumn(
        "rival_size",
        explode(when(is_own, col("rival_sizes")).otherwise(array(word_count))),
    )

    own_word_count = when(is_own, word_count).otherwise(col("longest_own"))
    pruned = exploded.filter(
        ~(col("by_fit") & _is_similar_name(n_shared, own_word_count, col("rival_size")))
    )
    block_id = concat_ws("|", "shared", "rival_size")
    return pruned.select(
        *keyed_models.drop("shared", "by_fit").columns, block_id.alias("group")
    )


def _is_similar_name(
    n_shared: Column, n_own_words: Column, n_competitor_words: Column
) -> Column:
    """Check that two names share a word and that each has at most one word the other lacks."""
    return (n_shared > 0) & (greatest(n_own_words, n_competitor_words) <= n_shared + 1)


def _with_blocking_key(models: DataFrame, fit: Column) -> DataFrame:
    """Add the blocking key ``shared``. Each model has many keys, so word arrays are reduced to counts to save space."""
    return models.select(
        "style_id",
        "shop",
        "is_own",
        *MATERIALS,
        size("name_words").alias("n_words"),
        size("subset").alias("n_shared"),
        concat_ws("|", array_join("subset", " "), fit).alias("shared"),
        (fit != "").alias("by_fit"),
    )


def _block_by_similar_name(models: DataFrame) -> DataFrame:
    """Generate blocking keys from each model's full set of name words and each leave-one-out subset, ignoring fit."""
    leave_one_out = transform(
        "name_words", lambda word: array_remove("name_words", word)
    )
    subsets = models.withColumn(
        "subset", explode(concat(array("name_words"), leave_one_out))
    )
    return _with_blocking_key(subsets.filter(size("subset") > 0), fit=lit(""))


def _block_by_fit_and_words(models: DataFrame) -> DataFrame:
    """Generate blocking keys from each model's fit, alone and with each subset of name words a match could share."""

    def extend_subsets(subsets: Column, word: Column) -> Column:
        return concat(
            subsets, transform(subsets, lambda subset: array_append(subset, word))
        )

    is_short = size("name_words") <= MAX_SHORT_NAME_WORDS
    initial_subsets = array(array()).cast("array<array<string>>")
    subsets = when(
        is_short, aggregate("name_words", initial_subsets, extend_subsets)
    ).otherwise(initial_subsets)
    enumerated_subsets = models.withColumn("subset", explode(subsets))

    name_keys = ["shop", "fit", "is_own", "name_words"]
    words = (
        models.select(*name_keys).distinct().withColumn("word", explode("name_words"))
    )
    other_side_words = words.withColumn("is_own", ~col("is_own")).withColumnRenamed(
        "name_words", "other_words"
    )
    pairs = salted_join(
        other_side_words,
        words.filter(~is_short),
        ["shop", "fit", "is_own", "word"],
        ["other_words"],
    )
    overlaps = pairs.select(
        *name_keys,
        sort_array(array_intersect("name_words", "other_words")).alias("subset"),
    )
    long_name_subsets = models.filter(~is_short).join(
        hint_sort_merge_join(overlaps.distinct()), name_keys
    )
    return _with_blocking_key(
        enumerated_subsets.unionByName(long_name_subsets), fit=col("fit")
    )


def _min_model_prices(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.filter(col("product_price") > 0)
        .groupBy(*keys)
        .agg(F.min("product_price").alias("price"))
    )


def _get_latest_competitor_runs(
    history: DataFrame, competitors: DataFrame
) -> DataFrame:
    """As-of join each of our runs to each competitor's latest run at or before it.

    The window covers only distinct run timestamps, so each competitor's partition fits in one task.
    """
    own_runs = (
        history.select(RUN_COL)
        .distinct()
        .withColumn("shop", explode(_distinct_shops(competitors)))
    )
    competitor_runs = (
        competitors.select(RUN_COL, "shop").distinct().withColumn("seen", col(RUN_COL))
    )
    timeline = own_runs.unionByName(competitor_runs, allowMissingColumns=True)
    forward_filled = timeline.withColumn(
        "rival_time", F.max("seen").over(Window.partitionBy("shop").orderBy(RUN_COL))
    )
    return forward_filled.filter(isnull("seen") & isnotnull("rival_time")).drop("seen")
