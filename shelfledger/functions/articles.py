"""Column expressions for article ids and product URLs. An article id is a style id followed by a colour id."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    pmod,
    right,
    substring,
    xxhash64,
)

from shelfledger.site import DEFAULT_SITE, SiteProfile

COLOR_ID_LENGTH = 3
# Stored tables are partitioned by bucket, so changing the bucket count requires rebuilding them.
N_BUCKETS = 8


def style_id(product_id: Column) -> Column:
    """Return the id without its colour suffix, or an empty string if nothing remains."""
    return left(product_id, length(product_id) - COLOR_ID_LENGTH)


def color_id(product_id: Column) -> Column:
    """Return the id's colour suffix, or the whole id if it is shorter than ``COLOR_ID_LENGTH``."""
    return right(product_id, lit(COLOR_ID_LENGTH))


def article_bucket(product_id: Column) -> Column:
    """Return the article's hash bucket, used to partition tables with one row per article."""
    return pmod(xxhash64(product_id), N_BUCKETS).cast("int")


def product_url(product_id: Column, site: SiteProfile = DEFAULT_SITE) -> Column:
    """Build the URL of the article's product page."""
    return concat(lit(site.url_prefix), product_id, lit(site.url_suffix))


def is_product_url(url: Column, site: SiteProfile = DEFAULT_SITE) -> Column:
    """Check whether the URL points to a product page rather than a listing page."""
    return (
        url.startswith(site.url_prefix)
        & url.endswith(site.url_suffix)
        & (_id_length(url, site) >= 0)
    )


def extract_article_id(url: Column, site: SiteProfile = DEFAULT_SITE) -> Column:
    """Extract the article id from a product URL."""
    return substring(url, len(site.url_prefix) + 1, _id_length(url, site))


def _id_length(url: Column, site: SiteProfile) -> Column:
    return length(url) - (len(site.url_prefix) + len(site.url_suffix))
