"""Parquet tables with partition-level writes, so that jobs can be retried safely."""

import secrets
import uuid
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import md5

from shelfledger.operators.skew import (
    broadcast_if_small,
    hint_sort_merge_join,
    restrict_to,
)
from shelfledger.sources.folders import Folder
from shelfledger.sources.schemas import get_column_types, conform_to_schema
from shelfledger.sources.tables import read_parquet


class PartitionedTable:
    """A Parquet table partitioned by the non-null column ``partition``.

    Write cost depends only on the affected partitions. Concurrent writers are not supported. Strings may be too
    long or invalid as directory names, so a string column stays in the data files and its hash is the partition key.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition = partition
        self._is_hashed = get_column_types(schema)[partition] == "STRING"
        self._subfolder = f"{partition}_hash" if self._is_hashed else partition
        self._staging = self.folder.child("_staging")

    def create(self) -> Self:
        """Create the table if it does not exist, and complete any interrupted rewrite."""
        self.folder.create()
        invalid_prefixes = (
            ["part-", f"{self.partition}="] if self._is_hashed else ["part-"]
        )
        if self.folder.is_file() or any(map(self.folder.holds, invalid_prefixes)):
            raise ValueError(
                f"{self.folder.path} holds rows that are not partitioned by {self._subfolder}."
            )
        self._register()
        for staging_dir in map(self._staging.child, self._staging.names()):
            if (
                staging_dir.child("ready").exists()
                and not staging_dir.child("published").exists()
            ):
                self._publish(staging_dir)
        return self

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._scan().select(*get_column_types(self.schema))

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicates."""
        # Without a unique attempt ID, all writes share one temporary directory, and this write would
        # commit the leftover files of a killed write along with its own.
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").parquet(self.folder.path)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows of ``df`` whose keys are not yet in their partition. ``df`` must be materialized.

        If ``df`` is small, the existing rows are scanned but not shuffled.
        """
        existing_df = self.read_partitions(df)
        keys = [*keys, self.partition]
        if existing_df is not None:
            matched_df = existing_df.join(
                broadcast_if_small(df.select(*keys)), keys, "left_semi"
            )
            df = df.join(hint_sort_merge_join(matched_df), keys, "left_anti")
        self.append(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.folder.path)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions with rows derived from those same partitions.

        A failure during the overwrite could lose a partition along with the data needed to recompute it,
        so the rows are staged first, and :meth:`create` publishes any that were left in staging.
        """
        staging_dir = self._staging.child(uuid.uuid4().hex)
        staging_dir.create()
        conform_to_schema(df, self.schema).write.parquet(staging_dir.child("rows").path)
        staging_dir.child("ready").create()
        self._publish(staging_dir)
        staging_dir.remove()

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

        ``changes_df`` must be materialized. If none of its partitions exist yet, it is written as is.
        """
        existing_df = self.read_partitions(changes_df)
        if existing_df is None:
            self.replace(changes_df)
        else:
            self.rewrite(merge_fn(existing_df, changes_df))

    def read_partitions(self, partitions_df: DataFrame) -> DataFrame | None:
        """Return the existing rows of the partitions in ``partitions_df``, or None if there are none."""
        if self._is_empty():
            return None
        existing_df = restrict_to(
            self._scan(), self._with_subfolder(partitions_df).select(self._subfolder)
        )
        return (
            None
            if existing_df.isEmpty()
            else existing_df.select(*get_column_types(self.schema))
        )

    def _scan(self) -> DataFrame:
        schema = (
            f"{self.schema}, {self._subfolder} STRING"
            if self._is_hashed
            else self.schema
        )
        return read_parquet(self.spark, self.folder.path, schema)

    def _with_subfolder(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self._subfolder, md5(self.partition))
            if self._is_hashed
            else df
        )

    def _register(self) -> None:
        """Register the table in the catalog. A no-op unless overridden by a named table."""

    def _is_empty(self) -> bool:
        return not self.folder.holds(f"{self._subfolder}=")

    def _publish(self, staging_dir: Folder) -> None:
        self.replace(
            read_parquet(self.spark, staging_dir.child("rows").path, self.schema)
        )
        staging_dir.child("published").create()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        rebalanced_df = self._with_subfolder(conform_to_schema(df, self.schema)).hint(
            "rebalance", self._subfolder
        )
        return rebalanced_df.write.partitionBy(self._subfolder).option(
            "timeZone", "UTC"
        )
