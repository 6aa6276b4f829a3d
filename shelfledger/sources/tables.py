"""Readers for input tables, each stored in a data directory as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.sources import schemas
from shelfledger.sources.folders import Folder

TABLE_SCHEMAS = {
    "crawl_runs": schemas.RUN_EVENTS_SCHEMA,
    "crawl_pages": schemas.FETCHES_SCHEMA,
    "pages": schemas.WEB_PAGES_SCHEMA,
    "listing_tiles": schemas.TILES_SCHEMA,
    "swatch_links": schemas.SWATCHES_SCHEMA,
    "attribute_blocks": schemas.BLOCKS_SCHEMA,
    "raw_details": schemas.NUMBERED_RAW_SCHEMA,
    "catalog_history": schemas.HISTORY_SCHEMA,
    "rival_history": schemas.COMPETITOR_HISTORY_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory as a file stream."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory, parsing timestamp partition values as UTC."""
    return spark.read.schema(schema).option("timeZone", "UTC").parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path``, reading at most ``files_per_batch`` per micro-batch."""
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    # By default, Spark ignores late files that are more than a week older than the newest file.
    reader = spark.readStream.schema(schema).options(
        timeZone="UTC", maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
