"""Schemas for all tables. Types are never inferred, so IDs keep their leading zeros.

A *run* is one crawl, identified by ``scrapy_time``: a string up to and including the raw rows, and
a timestamp after cleaning. An *article* (``product_id``) is one colour of a *style*, or model.
"""

from pyspark.sql import DataFrame

RUN_COL = "scrapy_time"
PAGE_KEY = (RUN_COL, "url")
MATERIALS = ("cotton", "polyester", "spandex", "elasterell")

RUN_EVENTS_SCHEMA = "scrapy_time STRING, outcome STRING, landed_at TIMESTAMP"
FETCHES_SCHEMA = "fetch_id BIGINT, url STRING, html STRING, scrapy_time STRING, http_status INT, fetched_at TIMESTAMP"
WEB_PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
TILES_SCHEMA = (
    "url STRING, pos INT, product_name STRING, product_id STRING, product_cat STRING, "
    "product_price STRING, scrapy_time STRING"
)
SWATCHES_SCHEMA = (
    "from_id STRING, pos INT, product_id STRING, color STRING, scrapy_time STRING"
)
BLOCKS_SCHEMA = (
    "url STRING, pos INT, label STRING, label_values ARRAY<STRING>, scrapy_time STRING"
)
RAW_SCHEMA = (
    "fit STRING, composition STRING, product_id STRING, product_safety STRING, size STRING, "
    "style_id STRING, color_id STRING, product_name STRING, product_price STRING, color STRING, "
    "scrapy_time STRING"
)
NUMBERED_RAW_SCHEMA = f"row_id BIGINT, {RAW_SCHEMA}"
HISTORY_SCHEMA = (
    "product_id STRING, style_id STRING, color_id STRING, product_name STRING, color STRING, "
    "fit STRING, product_price DOUBLE, size_number STRING, size_model STRING, cotton DOUBLE, "
    "polyester DOUBLE, spandex DOUBLE, elasterell DOUBLE, scrapy_time TIMESTAMP"
)
COMPETITOR_HISTORY_SCHEMA = f"shop STRING, {HISTORY_SCHEMA}"
CLEAN_SCHEMA = (
    "product_id STRING, style_id STRING, color_id STRING, product_name STRING, color STRING, "
    "fit STRING, product_price DOUBLE, size_number STRING, size_model STRING, cotton INT, "
    "polyester INT, spandex INT, elasterell INT, scrapy_time TIMESTAMP"
)
REJECTS_SCHEMA = "scrapy_time STRING, url STRING, reason STRING"


def get_column_types(schema: str) -> dict[str, str]:
    """Parse one of this module's DDL schemas into an ordered mapping of column name to type."""
    return dict(column.split() for column in schema.split(","))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in get_column_types(schema).items()
        )
    )


RAW_COLUMNS = tuple(get_column_types(RAW_SCHEMA))
HISTORY_COLUMNS = tuple(get_column_types(HISTORY_SCHEMA))
