"""The current catalogue: one row per article ever seen, with its latest known state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from shelfledger.functions.articles import article_bucket
from shelfledger.operators.observations import aggregate_observations
from shelfledger.sources.merged import VERSION_COL, MergeOnReadTable
from shelfledger.sources.schemas import MATERIALS, RUN_COL

CATALOG_SCHEMA = (
    "product_id STRING, style_id STRING, product_name STRING, color STRING, fit STRING, "
    "product_price DOUBLE, cotton DOUBLE, polyester DOUBLE, spandex DOUBLE, elasterell DOUBLE, "
    "first_seen TIMESTAMP, last_seen TIMESTAMP, bucket INT"
)
STATE_COLUMNS = (
    "style_id",
    "product_name",
    "color",
    "fit",
    "product_price",
    *MATERIALS,
)


class CurrentCatalog(MergeOnReadTable):
    """A merge-on-read table with idempotent upserts that accepts runs in any order."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            CATALOG_SCHEMA,
            "bucket",
            lambda df: _get_latest_states(df, "last_seen", VERSION_COL),
        )

    def read(self) -> DataFrame:
        return super().read().drop("bucket")

    def merge(self, df: DataFrame) -> None:
        """Upsert articles from clean or history rows.

        An older run can update ``first_seen`` but never overwrites newer values. For the same run, the
        last write wins, so a corrected load takes effect.
        """
        updates_df = aggregate_observations(df).withColumns(
            {"first_seen": col(RUN_COL), "last_seen": col(RUN_COL)}
        )
        super().merge(_get_latest_states(updates_df, "last_seen"))


def _get_latest_states(df: DataFrame, *order_cols: str) -> DataFrame:
    latest_df = df.groupBy("product_id").agg(
        max_by(struct(*STATE_COLUMNS), struct(*order_cols)).alias("state"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    bucket = article_bucket(col("product_id"))
    return latest_df.select(
        "product_id", "state.*", "first_seen", "last_seen", bucket.alias("bucket")
    )
