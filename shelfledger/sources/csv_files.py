"""CSV I/O for raw rows (used to rerun cleaning) and history tables exported from a database.

Files are UTF-8 CSV with a header, and quotes are escaped by doubling. Null is an empty field and the
empty string is ``""``, so all values round-trip unchanged.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfledger.sources.schemas import HISTORY_SCHEMA, RAW_SCHEMA, RAW_COLUMNS

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files can't be split across tasks, so keep them small.
ROWS_PER_FILE = 500_000


def write_raw_csv(raw_df: DataFrame, path: str) -> None:
    """Write the raw columns as CSV to a new directory."""
    raw_df.select(*RAW_COLUMNS).write.options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw rows with all columns as strings."""
    return _read_csv(spark, path, RAW_SCHEMA)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a 14-column history export with UTC timestamps such as ``2025-03-01 06:00:00.000000``."""
    return _read_csv(spark, path, HISTORY_SCHEMA)


def _read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV with the given schema, failing on malformed records or a mismatched header."""
    # Spark also reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, nullValue=null_sentinel, timeZone="UTC"
    )
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
