"""SparkSession configuration tuned for these jobs. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Page bodies reach hundreds of kilobytes, so the default 4096 rows per scan batch is too many.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Python workers hold several copies of each Arrow batch of page bodies in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # Crawled text compresses by 10x or more on disk, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Tasks that write to only a few partitions use concurrent writers to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # The full job exceeds the default 100 codegen cache entries, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfledger").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_default_conf(spark: SparkSession, key: str) -> None:
    """Apply a memory-critical ``SPARK_CONF`` default to the session, unless ``key`` is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, SPARK_CONF[key])
