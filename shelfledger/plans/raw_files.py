"""Jobs that validate and reprocess saved raw rows without recrawling."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from shelfledger.operators.cleaning import clean_details
from shelfledger.operators.quality import with_validation_errors
from shelfledger.session import apply_default_conf
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.csv_files import read_raw_csv
from shelfledger.sources.schemas import CLEAN_SCHEMA
from shelfledger.sources.tables import read_parquet

log = logging.getLogger(__name__)


def clean_from_csv(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Clean raw rows from a CSV folder, write them to a new Parquet folder and read them back."""
    clean_details(read_raw_csv(spark, csv_path), site).write.parquet(output_path)
    return read_parquet(spark, output_path, CLEAN_SCHEMA)


def validate_raw(
    raw: DataFrame, output_path: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Divide raw rows between the new folders ``status=sound`` and ``status=quarantined`` of ``target``.

    One pass and one commit write both. Returns the quarantined rows, each with all its ``reasons``.
    """
    status = when(size("reasons") == 0, "sound").otherwise("quarantined")
    validated = with_validation_errors(raw, site).withColumn("status", status)
    # Concurrent writers let each task stream rows to both partitions instead of sorting by status first.
    apply_default_conf(raw.sparkSession, "spark.sql.maxConcurrentOutputFileWriters")
    validated.write.partitionBy("status").parquet(output_path)

    written = raw.sparkSession.read.schema(validated.schema).parquet(output_path)
    counts = dict(written.groupBy("status").count().collect())
    n_input = raw.count()
    if sum(counts.values()) != n_input:
        raise RuntimeError(
            f"{n_input} raw rows were read, but {counts} were written to {output_path}."
        )
    log.info("Validated %d raw rows: %s", n_input, counts)
    return written.filter(col("status") == "quarantined").drop("status")
