"""Utilities for handling data skew when one run, article or URL dominates a table.

The thresholds here only select between equivalent query plans. They never drop rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from shelfledger.workspace import materialize

SALT_COL = "_salt"
ROWS_PER_TASK = 500_000
MAX_BROADCAST_ROWS = 100_000
MAX_FILTER_VALUES = 1_000


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow DataFrame of at most ``max_rows`` rows; otherwise leave it for a shuffle join."""
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def hint_sort_merge_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a join input that grows with the catalogue.

    Spark estimates table size from the compressed source files. Crawled data compresses so well that
    Spark would otherwise broadcast tables many times larger than its estimate.
    """
    return rows.hint("merge")


def hint_lookup_join(lookup_df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Broadcast a narrow, materialized table if it is small; otherwise hint a sort-merge join, which Spark can split."""
    n_rows = lookup_df.count() if n_rows is None else n_rows
    return (
        broadcast(lookup_df)
        if n_rows <= MAX_BROADCAST_ROWS
        else hint_sort_merge_join(lookup_df)
    )


def restrict_to(
    rows: DataFrame, values_df: DataFrame, max_values: int = MAX_FILTER_VALUES
) -> DataFrame:
    """Filter ``rows`` to those matching a value in the single-column ``values_df``.

    A small set of values, such as runs, becomes an ``isin`` filter that prunes the scan. Larger sets use a semi join.
    """
    (column,) = values_df.columns
    values_df = values_df.dropna().distinct()
    # Collect timestamps as epoch microseconds, since Spark supports years outside Python's datetime range.
    is_timestamp = values_df.dtypes == [(column, "timestamp")]
    values = (
        values_df.select(unix_micros(column) if is_timestamp else column)
        .limit(max_values + 1)
        .toArrow()[0]
        .to_pylist()
    )
    if len(values) > max_values:
        return rows.join(broadcast_if_small(values_df), column, "left_semi").select(
            *rows.columns
        )
    return rows.filter(
        col(column).isin(
            [timestamp_micros(lit(value)) for value in values]
            if is_timestamp
            else values
        )
    )


def filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi join ``rows`` with ``ids``, a large single-column DataFrame of numeric ids.

    A shuffle hash join builds on the ids and streams the rows, so wide rows are never sorted.
    """
    return rows.join(
        repartition_by_keys(ids, ids.columns).hint("shuffle_hash"),
        ids.columns,
        "left_semi",
    ).select(*rows.columns)


def ensure_min_parallelism(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition a scan ahead of expensive work, but only if it has fewer splits than there are cores."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    # Check the file count first, since counting partitions re-executes every upstream shuffle.
    has_enough_splits = (
        len(rows.inputFiles()) >= n_cores or rows.rdd.getNumPartitions() >= n_cores
    )
    return rows if has_enough_splits else rows.repartition(n_cores, *partition_cols)


def hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame | None:
    """Return the keys exceeding ``rows_per_task`` with their salt bucket count ``_splits``, or None if there are none.

    The result is marked for broadcast if it is small, and materialized otherwise.
    """
    grouped = rows.dropna(subset=list(keys)).groupBy(*keys)
    hot_keys_df = grouped.agg(ceil(count("*") / rows_per_task).alias("_splits")).filter(
        col("_splits") > 1
    )
    head = hot_keys_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return hint_sort_merge_join(materialize(hot_keys_df, "hot-keys"))
    return (
        broadcast(rows.sparkSession.createDataFrame(head, hot_keys_df.schema))
        if head.num_rows
        else None
    )


def add_salt(
    skewed_df: DataFrame,
    few: DataFrame,
    hot_keys_df: DataFrame | None,
    hash_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COL`` to both inputs of a join or union, given the hot keys of ``skewed_df``.

    For each hot key, rows in ``skewed_df`` are assigned to salt buckets by hashing ``hash_cols``, and rows
    in ``few`` are replicated to every bucket. All other keys get salt 0.
    """
    if hot_keys_df is None:
        return skewed_df.withColumn(SALT_COL, lit(0)), few.withColumn(SALT_COL, lit(0))
    keys = hot_keys_df.drop("_splits").columns
    n_splits = coalesce("_splits", lit(1))
    hashed_salt = pmod(xxhash64(*hash_cols), n_splits)
    exploded_salt = explode(sequence(lit(0), n_splits - 1))
    return (
        skewed_df.join(hot_keys_df, keys, "left").select(
            *skewed_df.columns, hashed_salt.alias(SALT_COL)
        ),
        few.join(hot_keys_df, keys, "left").select(
            *few.columns, exploded_salt.alias(SALT_COL)
        ),
    )


def salted_join(
    skewed_df: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    hash_cols: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner or left join two large tables, salting the hot keys of ``skewed_df`` to spread them across tasks.

    Adaptive query execution can't handle skew in a join that multiplies rows or follows an aggregate. The
    keys of ``skewed_df`` are counted first, in a separate job. Neither side is broadcast.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}.")
    hot_keys_df = hot_keys(skewed_df, keys, rows_per_task)
    if hot_keys_df is None:
        return skewed_df.join(hint_sort_merge_join(few), list(keys), how)
    skewed_df, few = add_salt(skewed_df, few, hot_keys_df, hash_cols)
    return (
        repartition_by_keys(skewed_df, [*keys, SALT_COL])
        .join(hint_sort_merge_join(few), [*keys, SALT_COL], how)
        .drop(SALT_COL)
    )


def repeat_rows(
    rows: DataFrame, count_col: str, copies_per_chunk: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times. Counts must be positive; large ones are split into chunks across tasks."""
    columns = [name for name in rows.columns if name != count_col]
    chunk_offsets = sequence(lit(0), col(count_col) - 1, lit(copies_per_chunk))
    chunks_df = repartition_by_keys(
        rows.withColumn("_start", explode(chunk_offsets)), ["_start", *columns]
    )
    chunk_size = least(col(count_col) - col("_start"), lit(copies_per_chunk)).cast(
        "int"
    )
    return chunks_df.select(*columns, explode(array_repeat(lit(0), chunk_size))).select(
        *columns
    )


def best_per_key(rows: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Return the row with the highest ``rank`` for each key, treating null as a regular key value.

    Partial aggregation emits one row per key from each task, so hot keys cause no skew. Spark uses a sort-based
    aggregate here, and grouping by a hash first avoids comparing long keys with a common prefix.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    grouped = rows.withColumn("_hash", xxhash64(*keys)).groupBy("_hash", *keys)
    best_df = grouped.agg(max_by(struct(*value_cols), rank).alias("_best"))
    return best_df.select(*keys, "_best.*").select(*rows.columns)


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` ahead of work that is expensive relative to the input size.

    An explicit partition count prevents adaptive query execution from coalescing the partitions.
    """
    spark = rows.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(n_partitions, *keys)
