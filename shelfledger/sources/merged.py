"""Merge-on-read tables, whose write cost depends on the size of the changes rather than the table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shelfledger.sources.partitioned import PartitionedTable

VERSION_COL = "version"
MERGES_PER_COMPACTION = 16
# Auto-compaction rewrites a partition only if its change ratio or version count exceeds these thresholds.
COMPACTION_CHANGE_RATIO = 0.25
MAX_VERSIONS = 128


class MergeOnReadTable:
    """A table that appends each merge as a new ``version`` and combines all versions on read.

    ``combine`` reduces rows with the schema's columns plus ``version`` to the table's rows. Its result must not
    change if rows are duplicated or earlier rows have already been combined. This makes it safe to retry a merge
    after a failure and to compact a partition at any time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._table = PartitionedTable(
            spark, path, f"{schema}, {VERSION_COL} BIGINT", partition
        ).create()
        self._versions = self._table.folder.child("_versions")
        self._version = max(map(int, self._versions.names()), default=0)
        self._combine = combine

    def read(self) -> DataFrame:
        return self._combine(self._table.read())

    def merge(self, changes_df: DataFrame) -> None:
        """Append ``changes_df`` as a new version, and periodically compact partitions that exceed the thresholds."""
        self._version += 1
        self._versions.child(str(self._version)).create()
        self._table.append(changes_df.withColumn(VERSION_COL, lit(self._version)))
        if self._version % MERGES_PER_COMPACTION == 0:
            self.compact(COMPACTION_CHANGE_RATIO)

    def compact(self, change_ratio: float = 0.0) -> None:
        """Compact each partition whose smaller versions total more than ``change_ratio`` of the largest one's rows.

        After a full compaction, any Parquet reader sees only the merged rows.
        """
        partition_col = self._table.partition
        counts_df = self._table.read().groupBy(partition_col, VERSION_COL).count()
        needs_compaction = (F.sum("count") > (1 + change_ratio) * F.max("count")) | (
            count("*") > MAX_VERSIONS
        )
        to_compact_df = self._table.read_partitions(
            counts_df.groupBy(partition_col)
            .agg(needs_compaction.alias("is_due"))
            .filter("is_due")
        )
        if to_compact_df is not None:
            self._table.rewrite(
                self._combine(to_compact_df).withColumn(VERSION_COL, lit(self._version))
            )
