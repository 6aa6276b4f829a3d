"""Build the crawler's queue of variant pages from streams of listing tiles and swatches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfledger.functions.articles import product_url
from shelfledger.operators.skew import broadcast_if_small, hint_sort_merge_join
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.partitioned import PartitionedTable
from shelfledger.sources.schemas import RUN_COL
from shelfledger.streaming.batches import process_available_batches
from shelfledger.workspace import materialized

QUEUE_SCHEMA = "scrapy_time STRING, product_id STRING, url STRING"
# A tile is stored as a link from its article to itself.
LINKS_SCHEMA = "scrapy_time STRING, is_tile BOOLEAN, from_id STRING, product_id STRING"


def queue_variant_pages(
    tiles: DataFrame,
    swatches: DataFrame,
    target: str,
    state_path: str,
    site: SiteProfile = DEFAULT_SITE,
) -> DataFrame:
    """Append each page linked by a listed article's swatches to the queue at ``target``, once per run.

    A tile and its swatches may arrive in either order with unbounded delay, so both are stored in a state
    table partitioned by run. Returns the queue.
    """
    spark = tiles.sparkSession
    queue_table = PartitionedTable(spark, target, QUEUE_SCHEMA, RUN_COL).create()
    links_table = PartitionedTable(
        spark, f"{state_path}/links", LINKS_SCHEMA, RUN_COL
    ).create()

    def enqueue_batch(batch_df: DataFrame) -> None:
        with materialized(batch_df.distinct(), "links") as incoming_df:
            links_table.append_new(incoming_df, ["from_id", "product_id", "is_tile"])
            links_df = links_table.read_partitions(incoming_df)
            if links_df is not None:
                with materialized(
                    _find_newly_reachable_pages(incoming_df, links_df, site), "due"
                ) as pages_df:
                    queue_table.append_new(pages_df, ["product_id"])

    tile_links_df = tiles.select(
        RUN_COL,
        lit(True).alias("is_tile"),
        col("product_id").alias("from_id"),
        "product_id",
    )
    swatch_links_df = swatches.select(
        RUN_COL, lit(False).alias("is_tile"), "from_id", "product_id"
    )
    process_available_batches(
        tile_links_df.unionByName(swatch_links_df).dropna(),
        enqueue_batch,
        f"{state_path}/checkpoint",
    )
    return queue_table.read()


def _find_newly_reachable_pages(
    incoming_df: DataFrame, links_df: DataFrame, site: SiteProfile
) -> DataFrame:
    """Return the pages linked by the swatches of listed articles that have a tile or swatch in ``incoming_df``."""
    join_keys = ["from_id", RUN_COL]
    affected_df = links_df.join(
        broadcast_if_small(incoming_df.select(*join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    reachable_df = affected_df.filter(~col("is_tile")).join(
        hint_sort_merge_join(affected_df.filter("is_tile")), join_keys, "left_semi"
    )
    return (
        reachable_df.select(RUN_COL, "product_id")
        .distinct()
        .withColumn("url", product_url(col("product_id"), site))
    )
