"""Generic reshaping operations for extracted rows. Ordering always uses a column, never physical row order."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, last, lit, posexplode, xxhash64

from shelfledger.operators.skew import best_per_key, filter_by_ids


def zip_columns(
    rows: DataFrame, keys: Sequence[str], arrays: Mapping[str, Column]
) -> DataFrame:
    """Zip and explode parallel arrays into one row per position ``pos``, padding shorter arrays with null."""
    zipped = arrays_zip(*(values.alias(name) for name, values in arrays.items()))
    return rows.select(*keys, posexplode(zipped).alias("pos", "item")).select(
        *keys, "pos", "item.*"
    )


def forward_fill(
    rows: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill ``columns`` with the last non-null value. Intended for small groups, such as a page."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in columns}
    )


def keep_last(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order_col``.

    Selecting among full rows requires a sort, so rows are first filtered to those matching their key's maximum.
    """
    max_per_key_df = rows.groupBy(*keys).agg(F.max(order_col).alias("_greatest"))
    # Hash collisions are harmless: a false positive passes this filter but is removed by the final deduplication.
    latest_ids_df = max_per_key_df.select(xxhash64(*keys, "_greatest").alias("_id"))
    candidates_df = filter_by_ids(
        rows.withColumn("_id", xxhash64(*keys, order_col)), latest_ids_df
    ).drop("_id")
    return best_per_key(candidates_df, keys, col(order_col))


def stack_batches(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union the batches by column name, tagging each row with its ``source``."""
    tagged_dfs = (
        df.select(lit(source).alias("source"), "*") for source, df in batches.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
