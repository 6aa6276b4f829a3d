"""Extract HTML elements from DataFrames of page bodies.

Bodies are by far the largest data. They are parsed in the scan stage, in one pass for all selections, and
only the small extracted records move downstream. Python workers receive them in batches of a few megabytes.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from shelfledger.functions import markup
from shelfledger.functions.markup import Selection, make_page_parser
from shelfledger.operators.fetches import FETCH_ORDER, is_usable
from shelfledger.operators.skew import best_per_key, ensure_min_parallelism
from shelfledger.session import apply_default_conf
from shelfledger.sources.schemas import PAGE_KEY

# Pickle the module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(markup)


def select_elements(pages: DataFrame, selections: Mapping[str, Selection]) -> DataFrame:
    """Replace the ``html`` column with one column per selection. A null body is parsed as an empty page.

    Filter and project ``pages`` first: Spark can't push predicates or column pruning through this step.
    """
    return _parse_html_bodies(
        ensure_min_parallelism(pages, pages.drop("html").columns), selections
    )


def select_from_fetches(
    fetches: DataFrame, selections: Mapping[str, Selection], with_fetch: bool = False
) -> DataFrame:
    """Return ``has_body`` and the selections from the latest usable fetch of each run and URL.

    Fetches are deduplicated within each Arrow batch before parsing, so a repeatedly fetched URL is
    parsed once per batch. Duplicates across batches are removed after the shuffle.
    ``with_fetch`` keeps the timestamp and id of the selected fetch.
    """
    order_cols = ["has_body", *FETCH_ORDER]
    candidates = fetches.select(
        *PAGE_KEY,
        *FETCH_ORDER,
        is_usable().alias("has_body"),
        when(is_usable(), col("html")).alias("html")
    )

    def deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sorted_indices = pc.sort_indices(
            batch, [(name, "ascending") for name in order_cols]
        )
        page_keys = zip(
            *(batch[name].take(sorted_indices).to_pylist() for name in PAGE_KEY)
        )
        last_index_by_key = dict(zip(page_keys, sorted_indices.to_pylist()))
        return batch.take(pa.array(last_index_by_key.values(), pa.int64()))

    parsed_df = _parse_html_bodies(
        ensure_min_parallelism(candidates, ["fetch_id"]), selections, deduplicate_batch
    )
    pages = best_per_key(parsed_df, PAGE_KEY, struct(*order_cols))
    return pages if with_fetch else pages.drop(*FETCH_ORDER)


def explode_elements(
    pages: DataFrame, keys: Sequence[str], matches: Mapping[str, Column]
) -> DataFrame:
    """Explode match arrays of the same type into one row per element, with its ``selector`` name and ``pos``."""
    structs = [
        struct(lit(name).alias("selector"), elements.alias("found"))
        for name, elements in matches.items()
    ]
    return (
        pages.select(*keys, inline(array(*structs)))
        .select(*keys, "selector", posexplode("found").alias("pos", "element"))
        .select(*keys, "selector", "pos", "element.*")
    )


def _parse_html_bodies(
    pages: DataFrame,
    selections: Mapping[str, Selection],
    preprocess: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    selection_fields = _build_struct_fields(selections)
    schema = StructType([*pages.drop("html").schema, *selection_fields])
    record_type = to_arrow_type(StructType(selection_fields))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_page = make_page_parser(selections)
        for batch in map(preprocess, batches) if preprocess else batches:
            bodies = (
                (body.as_py() or b"").decode(errors="replace") for body in batch["html"]
            )
            records = pa.array(
                [tuple(parse_page(html)) for html in bodies], record_type
            )
            yield pa.record_batch(
                [*batch.drop_columns("html").columns, *records.flatten()],
                names=schema.names,
            )

    apply_default_conf(pages.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch")
    # Cast to binary so a body truncated in the middle of a multi-byte character can still be decoded.
    return pages.withColumn("html", col("html").cast("binary")).mapInArrow(
        parse_batches, schema
    )


def _build_struct_fields(selections: Mapping[str, Selection]) -> list[StructField]:
    return [
        StructField(name, _get_result_type(selection))
        for name, selection in selections.items()
    ]


def _get_result_type(selection: Selection) -> DataType:
    field_names = (
        ["text", *selection.attributes]
        if selection.text
        else list(selection.attributes)
    )
    record_type = StructType(
        [
            *(StructField(name, StringType()) for name in field_names),
            *_build_struct_fields(selection.inside),
        ]
    )
    return record_type if selection.first else ArrayType(record_type)
