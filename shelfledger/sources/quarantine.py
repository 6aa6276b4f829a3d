"""Quarantine for required pages that are missing or unusable in a run and must be refetched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfledger.sources.partitioned import PartitionedTable
from shelfledger.sources.schemas import REJECTS_SCHEMA, RUN_COL


class Quarantine:
    """Rejected pages (run, ``url``, ``reason``), partitioned by run. The table is created if it does not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._table = PartitionedTable(spark, path, REJECTS_SCHEMA, RUN_COL).create()

    def read(self) -> DataFrame:
        return self._table.read().filter(col("url").isNotNull())

    def record(self, rejects_df: DataFrame, runs: DataFrame) -> None:
        """Overwrite the entries for ``runs`` with ``rejects_df``.

        Each run also gets a placeholder row with a null URL, so its partition is overwritten even with no rejects.
        """
        self._table.replace(
            rejects_df.unionByName(
                runs.select(RUN_COL).distinct(), allowMissingColumns=True
            )
        )
