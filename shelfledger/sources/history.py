"""The catalogue history table: the clean rows of every loaded run, queryable with SQL."""

import hashlib
import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfledger.functions.times import format_utc_timestamp
from shelfledger.sources.folders import Folder
from shelfledger.sources.partitioned import PartitionedTable
from shelfledger.sources.schemas import HISTORY_SCHEMA, HISTORY_COLUMNS, RUN_COL

NULL_PARTITION_LITERAL = "'__HIVE_DEFAULT_PARTITION__'"


class HistoryTable(PartitionedTable):
    """The 14 history columns, partitioned by run so that filters on ``scrapy_time`` prune partitions.

    The table has no primary key: appending a run twice duplicates it, while replacing it is idempotent.
    If ``name`` is omitted, the table is registered under a name derived from its path.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        super().__init__(spark, path, HISTORY_SCHEMA, RUN_COL)
        self.name = (
            name
            or f"history_{hashlib.sha256(self.folder.uri.encode()).hexdigest()[:16]}"
        )
        self._registered = set()

    def drop(self) -> None:
        """Drop the table from the catalog. The data files remain, and :meth:`create` registers them again."""
        self.sql("DROP TABLE IF EXISTS IDENTIFIER(:history)")

    def sql(self, statement: str, **parameters) -> DataFrame:
        """Run SQL with named parameters. Reference the table by name or as ``IDENTIFIER(:history)``."""
        return self.spark.sql(statement, args={"history": self.name, **parameters})

    def append(self, df: DataFrame) -> None:
        super().append(df)
        self._register_runs()

    def replace(self, df: DataFrame) -> None:
        super().replace(df)
        self._register_runs()

    def clear(self, runs_df: DataFrame) -> None:
        """Truncate the partitions of the given runs, which :meth:`replace` cannot do."""
        existing_df = self.read_partitions(runs_df)
        empty_query = f"SELECT {', '.join(f'NULL AS {name}' for name in HISTORY_COLUMNS if name != RUN_COL)} WHERE false"
        if existing_df is not None:
            for (run_ts,) in (
                existing_df.select(format_utc_timestamp(col(RUN_COL)))
                .distinct()
                .collect()
            ):
                self._sql_in_utc(
                    f"INSERT OVERWRITE IDENTIFIER(:history) PARTITION ({RUN_COL} = '{run_ts}') {empty_query}"
                )

    def _scan(self) -> DataFrame:
        return self.sql("SELECT * FROM IDENTIFIER(:history)")

    def _register(self) -> None:
        location = self.folder.uri.replace("\\", "\\\\").replace("'", "\\'")
        self.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:history) ({HISTORY_SCHEMA}) USING parquet "
            f"OPTIONS (timeZone 'UTC') PARTITIONED BY ({RUN_COL}) LOCATION '{location}'"
        )
        metadata = json.loads(
            self.sql("DESCRIBE EXTENDED IDENTIFIER(:history) AS JSON").first()[0]
        )
        if Folder(self.spark, metadata["location"]).uri != self.folder.uri:
            raise ValueError(
                f"The table {self.name} already exists, at {metadata['location']}."
            )
        self._registered = {
            name
            for (name,) in self.sql("SHOW PARTITIONS IDENTIFIER(:history)").collect()
        }
        self._register_runs()

    def _register_runs(self) -> None:
        """Add missing run partitions to the catalog without listing the files of registered ones."""
        new_partitions = {
            name for name in self.folder.names() if name.startswith(f"{RUN_COL}=")
        } - self._registered
        if new_partitions:
            literals = (
                repr(unquote(name.partition("=")[2])).replace(
                    NULL_PARTITION_LITERAL, "NULL"
                )
                for name in sorted(new_partitions)
            )
            partition_specs = " ".join(
                f"PARTITION ({RUN_COL} = {literal})" for literal in literals
            )
            self._sql_in_utc(
                f"ALTER TABLE IDENTIFIER(:history) ADD IF NOT EXISTS {partition_specs}"
            )
            self._registered |= new_partitions
        else:
            self.spark.catalog.refreshTable(self.name)

    def _sql_in_utc(self, statement: str) -> None:
        """Run a statement in a UTC session, since Spark parses partition timestamps in the session time zone."""
        session = self.spark
        if session.conf.get("spark.sql.session.timeZone") != "UTC":
            session = self.spark.newSession()
            session.conf.set("spark.sql.session.timeZone", "UTC")
            session.catalog.setCurrentDatabase(self.spark.catalog.currentDatabase())
        session.sql(statement, args={"history": self.name})
        self.spark.catalog.refreshTable(self.name)
