"""Article lifecycle reports: additions, changes and removals. "Previous run" means the preceding stored run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    equal_null,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    size,
    struct,
    trunc,
    when,
)

from shelfledger.functions.text import names_where
from shelfledger.functions.times import to_utc_date
from shelfledger.operators.observations import (
    article_time_window,
    aggregate_observations,
)
from shelfledger.operators.runs import build_run_calendar, run_time_window
from shelfledger.operators.skew import broadcast_if_small
from shelfledger.sources.schemas import MATERIALS, RUN_COL

TRACKED_FIELDS = ("product_name", "color", "fit", "product_price", *MATERIALS)


def build_change_feed(
    history: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return the articles ``added``, ``removed`` or ``changed`` in each run relative to the previous run.

    A single window pass per article detects all three change types, which avoids joining snapshots.
    """
    article_window = article_time_window()
    change_conditions = {
        name: ~col(name).eqNullSafe(lag(name).over(article_window)) for name in fields
    }
    observations = aggregate_observations(history).select(
        "product_id",
        RUN_COL,
        lag(RUN_COL).over(article_window).alias("seen_before"),
        lead(RUN_COL).over(article_window).alias("seen_next"),
        names_where(change_conditions).alias("differing"),
    )

    def build_event(
        change_type: str,
        condition: Column,
        run_col: str,
        previous_col: str,
        changed_fields: Column,
    ) -> Column:
        record = struct(
            col(run_col).alias(RUN_COL),
            "product_id",
            col(previous_col).alias("previous_time"),
            lit(change_type).alias("change_type"),
            changed_fields.alias("changed_fields"),
        )
        return when(condition & isnotnull(run_col) & isnotnull(previous_col), record)

    in_previous_run = equal_null("seen_before", "previous_time")
    no_fields = array().cast("array<string>")
    events = array(
        build_event("added", ~in_previous_run, RUN_COL, "previous_time", no_fields),
        build_event(
            "changed",
            in_previous_run & (size("differing") > 0),
            RUN_COL,
            "previous_time",
            col("differing"),
        ),
        build_event(
            "removed",
            ~equal_null("seen_next", "next_time"),
            "next_time",
            RUN_COL,
            no_fields,
        ),
    )
    return (
        _join_run_calendar(observations, history)
        .select(inline(events))
        .dropna(subset=["change_type"])
    )


def count_churn(history: DataFrame) -> DataFrame:
    """Count the new, retained, returning and dropped articles in each run."""
    observations = _distinct_article_runs(history).withColumn(
        "seen_before", lag(RUN_COL).over(article_time_window())
    )
    run_counts = (
        observations.groupBy(RUN_COL, "seen_before")
        .count()
        .groupBy(RUN_COL)
        .agg(
            F.sum("count").alias("n_products"),
            F.sum(when(isnull("seen_before"), col("count")).otherwise(0)).alias(
                "n_new"
            ),
            F.max(struct("seen_before", "count")).alias("most_recent"),
        )
    )
    from_previous_run = col("most_recent.seen_before") == lag(RUN_COL).over(
        run_time_window()
    )
    n_retained = when(from_previous_run, col("most_recent.count")).otherwise(0)
    return run_counts.select(
        RUN_COL,
        "n_products",
        "n_new",
        n_retained.alias("n_kept"),
        (col("n_products") - col("n_new") - n_retained).alias("n_returned"),
        (lag("n_products", default=0).over(run_time_window()) - n_retained).alias(
            "n_dropped"
        ),
    )


def find_availability_intervals(history: DataFrame) -> DataFrame:
    """Find each article's intervals of consecutive runs. An interval is open if it includes the latest run."""
    # Gaps and islands: the run number minus the row number is constant within an interval.
    runs_missed = col("run_no") - row_number().over(article_time_window())
    intervals = (
        _join_run_calendar(_distinct_article_runs(history), history)
        .withColumn("runs_missed", runs_missed)
        .groupBy("product_id", "runs_missed")
        .agg(
            F.min(RUN_COL).alias("first_seen"),
            F.max(RUN_COL).alias("last_seen"),
            count("*").alias("n_runs"),
            bool_or(isnull("next_time")).alias("is_open"),
        )
    )
    interval_no = row_number().over(article_time_window().orderBy("first_seen"))
    return intervals.select(
        "product_id",
        interval_no.alias("spell_no"),
        "first_seen",
        "last_seen",
        "n_runs",
        "is_open",
    )


def survival_by_launch_month(
    history: DataFrame, ages_in_weeks: Sequence[int] = (4, 8, 12, 26)
) -> DataFrame:
    """Compute each monthly launch cohort's survival rate at each age, among articles old enough to have reached it.

    Articles present in the first run are excluded because their launch date is unknown.
    """
    first_run, last_run = (
        history.select(agg_func(RUN_COL)).scalar() for agg_func in (F.min, F.max)
    )
    lifespans = history.groupBy("product_id").agg(
        F.min(RUN_COL).alias("first_seen"), F.max(RUN_COL).alias("last_seen")
    )
    launch_day = to_utc_date(col("first_seen"))
    target_day = date_add(launch_day, col("age_weeks") * 7)
    return (
        lifespans.filter(col("first_seen") > first_run)
        .withColumn("age_weeks", explode(lit(list(ages_in_weeks))))
        .filter(target_day <= to_utc_date(last_run))
        .groupBy(trunc(launch_day, "month").alias("launch_month"), "age_weeks")
        .agg(
            count("*").alias("n_eligible"),
            count_if(to_utc_date(col("last_seen")) >= target_day).alias("n_surviving"),
        )
        .withColumn("survival", col("n_surviving") / col("n_eligible"))
    )


def find_material_changes(history: DataFrame) -> DataFrame:
    """Find changes in each article's material percentages. Runs without a composition are skipped."""
    article_window = article_time_window()
    transitions = (
        struct(
            lit(name).alias("material"),
            lag(RUN_COL).over(article_window).alias("previous_time"),
            lag(name).over(article_window).alias("old_pct"),
            col(name).alias("new_pct"),
        )
        for name in MATERIALS
    )
    return (
        aggregate_observations(history)
        .filter(greatest(*(col(name) != 0 for name in MATERIALS)))
        .select("product_id", RUN_COL, array(*transitions).alias("steps"))
        .select("product_id", RUN_COL, inline("steps"))
        .filter(col("old_pct") != col("new_pct"))
    )


def _distinct_article_runs(history: DataFrame) -> DataFrame:
    return history.select("product_id", RUN_COL).distinct()


def _join_run_calendar(df: DataFrame, history: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(build_run_calendar(history)), RUN_COL)
