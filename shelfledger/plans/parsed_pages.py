"""Cache parsed pages so that reprocessing a run only parses its new page bodies."""

import hashlib
import secrets
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64

from shelfledger.operators.extraction import parse_pages
from shelfledger.operators.fetches import FETCH_ORDER, is_usable
from shelfledger.operators.skew import (
    best_per_key,
    filter_by_ids,
    hint_sort_merge_join,
    restrict_to,
)
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources.folders import Folder
from shelfledger.sources.schemas import PAGE_KEY
from shelfledger.workspace import materialized

FETCH_RANK_COLUMNS = ["has_body", *FETCH_ORDER]
FETCH_KEY = ["fetch_hash", "fetch"]


@contextmanager
def parsed_once(
    fetches: DataFrame, runs: DataFrame, path: str, site: SiteProfile = DEFAULT_SITE
) -> Iterator[DataFrame]:
    """Yield the ``parse_pages`` output for all ``fetches`` of ``runs``, valid only inside the ``with`` block.

    Parsed pages are appended to a cache folder under ``path``, and only uncached bodies are parsed. Each site
    profile has its own folder, since different profiles parse the same body differently.
    """
    spark = fetches.sparkSession
    cache_folder = Folder(spark, path).child(
        hashlib.sha256(repr(site).encode()).hexdigest()[:16]
    )
    cache_folder.create()
    schema = parse_pages(fetches.limit(0), site=site, with_fetch=True).schema

    def read_cache() -> DataFrame:
        return restrict_to(spark.read.schema(schema).parquet(cache_folder.path), runs)

    def append_to_cache(pages: DataFrame) -> None:
        # Without a unique attempt ID, this write would also commit files left behind by a killed write.
        writer = pages.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").parquet(cache_folder.path)

    cached_pages = read_cache()
    if cached_pages.isEmpty():
        append_to_cache(parse_pages(fetches, site=site, with_fetch=True))
        yield read_cache().drop(*FETCH_ORDER)
        return

    flagged_fetches = fetches.withColumn("has_body", is_usable())
    with (
        materialized(
            best_per_key(
                flagged_fetches.select(*PAGE_KEY, *FETCH_RANK_COLUMNS),
                PAGE_KEY,
                struct(*FETCH_RANK_COLUMNS),
            ),
            "latest",
        ) as latest,
        materialized(
            _filter_by_fetch_key(latest, cached_pages, "left_anti"), "unread"
        ) as uncached,
    ):
        fetches_to_parse = filter_by_ids(
            _with_fetch_key(flagged_fetches).drop("fetch"),
            _with_fetch_key(uncached).select("fetch_hash"),
        )
        append_to_cache(
            _filter_by_fetch_key(
                parse_pages(fetches_to_parse, site=site, with_fetch=True),
                uncached,
                "left_semi",
            )
        )
        yield _filter_by_fetch_key(read_cache(), latest, "left_semi").drop(*FETCH_ORDER)


def _with_fetch_key(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "fetch_hash": xxhash64(*PAGE_KEY, *FETCH_RANK_COLUMNS),
            "fetch": struct(*PAGE_KEY, *FETCH_RANK_COLUMNS),
        }
    )


def _filter_by_fetch_key(rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join ``rows`` with ``other`` on the fetch key, depending on ``how``."""
    return (
        _with_fetch_key(rows)
        .join(
            hint_sort_merge_join(_with_fetch_key(other).select(*FETCH_KEY)),
            FETCH_KEY,
            how,
        )
        .select(*rows.columns)
    )
