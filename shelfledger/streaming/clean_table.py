"""Incrementally update the clean table from a stream of raw rows."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators.cleaning import clean_details, settle_lines
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.merged import MergeOnReadTable
from shelfledger.sources.schemas import CLEAN_SCHEMA, RUN_COL
from shelfledger.streaming.batches import process_available_batches


class CleanTable(MergeOnReadTable):
    """Clean rows partitioned by run. An article's later rows can raise material percentages in its earlier rows."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, CLEAN_SCHEMA, RUN_COL, settle_lines)


def maintain_clean_table(
    raw: DataFrame, target: str, state_path: str, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Merge a stream of raw rows into the clean table at ``target``, and return that table."""
    table = CleanTable(raw.sparkSession, target)

    def merge_batch(batch_df: DataFrame) -> None:
        table.merge(clean_details(batch_df, site))

    process_available_batches(
        raw.drop("row_id", "product_safety"), merge_batch, f"{state_path}/checkpoint"
    )
    return table.read()
