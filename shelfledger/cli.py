"""Command-line interface. Each command is a function below, and its options are that function's parameters."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfledger import queries
from shelfledger.analytics.competitors import match_models
from shelfledger.operators.details import COPIES_COL, counted_details
from shelfledger.operators.skew import repeat_rows
from shelfledger.plans import maintenance
from shelfledger.plans.current_catalog import CurrentCatalog
from shelfledger.plans.etl import parse_and_quarantine, run_etl, load_clean_rows
from shelfledger.plans.raw_files import clean_from_csv, validate_raw
from shelfledger.plans.replay import replay_and_compare
from shelfledger.session import build_session
from shelfledger.site import DEFAULT_SITE, SiteProfile
from shelfledger.sources import schemas
from shelfledger.sources.csv_files import read_history_csv, write_raw_csv
from shelfledger.sources.folders import Folder
from shelfledger.sources.history import HistoryTable
from shelfledger.sources.quarantine import Quarantine
from shelfledger.sources.tables import read_parquet, stream_parquet
from shelfledger.streaming import clean_table, fetch_health, fetch_queue, price_watch
from shelfledger.streaming.ingest import ingest_finished_runs

COMMANDS: dict[str, Callable] = {}
OPTION_HELP = {
    "pages": "Parquet table of fetches",
    "runs": "Parquet table of notices that crawls have ended",
    "tiles": "Parquet table of listing tiles",
    "swatches": "Parquet table of swatch links",
    "raw": "Parquet table of raw detail rows",
    "csv": "CSV folder of raw detail rows",
    "rows": "Parquet table of clean rows",
    "source": "Parquet table or .csv export with the history's columns",
    "history": "folder of the history table",
    "catalog": "folder of the current-catalogue table",
    "quarantine": "folder for rejected pages",
    "state": "folder in which the job remembers what it has handled",
    "target": "folder to write",
    "data": "folder that holds the input tables as <name>.parquet",
    "name": "a query from the list command",
    "statement": "SQL text, in which the table is called catalog_history",
    "replace_runs": "replace runs that are already stored instead of adding to them",
    "site": "JSON file with the site profile's fields to change",
    "rivals": "Parquet table of competing shops' history rows, with a shop column",
    "kind": "which kind of table it is",
    "table": "folder of the table",
    "as_of": "time in UTC at which history_sql looks",
    "cutoff": "first day that price_model and delisting_risk don't learn from",
    "gone_by": "day by which delisting_risk counts an article as withdrawn",
    "first_monday": "first week of price_forecast",
}
# Merge-on-read tables: their directories contain more than the current rows.
MERGED_TABLES = {
    "catalog": CurrentCatalog,
    "clean": clean_table.CleanTable,
    "prices": price_watch.PriceTable,
}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def etl(
    spark: SparkSession, pages, runs, history, quarantine, replace_runs, site
) -> None:
    """Extract, clean and load all finished runs."""
    run_etl(spark, pages, runs, history, quarantine, site, replace_runs)


@command
def ingest(spark: SparkSession, pages, runs, history, quarantine, state, site) -> None:
    """Extract, clean and load the runs that have finished since the last invocation."""
    ingest_finished_runs(
        stream_parquet(spark, runs, schemas.RUN_EVENTS_SCHEMA),
        pages,
        history,
        quarantine,
        state,
        site,
    )


@command
def replay(
    spark: SparkSession, pages, runs, history, quarantine, state, site
) -> DataFrame:
    """Reprocess runs that received new fetches and list the changes to the quarantine table."""
    sources = read_parquet(spark, pages, schemas.FETCHES_SCHEMA), read_parquet(
        spark, runs, schemas.RUN_EVENTS_SCHEMA
    )
    targets = HistoryTable(spark, history).create(), Quarantine(spark, quarantine)
    return replay_and_compare(*sources, *targets, state, site)


@command
def rejects(spark: SparkSession, quarantine) -> DataFrame:
    """List the quarantined pages that need to be refetched."""
    return Quarantine(spark, _require_path(spark, quarantine, "quarantine")).read()


@command
def extract(spark: SparkSession, pages, csv, quarantine, site) -> None:
    """Extract raw rows from fetched pages and write them as CSV."""
    parsed_df = parse_and_quarantine(
        read_parquet(spark, pages, schemas.FETCHES_SCHEMA),
        Quarantine(spark, quarantine),
        site,
    )
    write_raw_csv(repeat_rows(counted_details(parsed_df, site), COPIES_COL), csv)


@command
def clean(spark: SparkSession, csv, target, site) -> None:
    """Clean raw rows that were saved as CSV."""
    clean_from_csv(spark, csv, target, site)


@command
def load(spark: SparkSession, rows, history, replace_runs) -> None:
    """Load clean rows into the history table."""
    load_clean_rows(
        read_parquet(spark, rows, schemas.CLEAN_SCHEMA), history, replace_runs
    )


@command
def adopt(spark: SparkSession, source, history) -> None:
    """Import runs from an external history into the history table."""
    source_df = (
        read_history_csv(spark, source)
        if source.endswith(".csv")
        else read_parquet(spark, source, schemas.HISTORY_SCHEMA)
    )
    load_clean_rows(source_df, history, replace_runs=True)


@command
def validate(spark: SparkSession, raw, target, site) -> None:
    """Split raw rows into valid and quarantined rows."""
    validate_raw(read_parquet(spark, raw, schemas.NUMBERED_RAW_SCHEMA), target, site)


@command
def backfill(spark: SparkSession, raw, runs, history, site) -> DataFrame:
    """Load finished runs that are missing from the history table."""
    raw_df = read_parquet(spark, raw, schemas.RAW_SCHEMA)
    run_events_df = read_parquet(spark, runs, schemas.RUN_EVENTS_SCHEMA)
    return maintenance.backfill(
        HistoryTable(spark, history).create(), raw_df, run_events_df, site
    )


@command
def compact(spark: SparkSession, history) -> None:
    """Rewrite the runs in the history table that contain duplicate rows."""
    maintenance.compact(_open_existing_history(spark, history))


@command
def upsert(spark: SparkSession, rows, catalog) -> None:
    """Upsert clean rows into the table of each article's latest state."""
    CurrentCatalog(spark, catalog).merge(
        read_parquet(spark, rows, schemas.CLEAN_SCHEMA)
    )


@command
def read(spark: SparkSession, kind, table) -> DataFrame:
    """Read the current rows of a table maintained by upsert, watch-raw or watch-prices."""
    return MERGED_TABLES[kind](spark, _require_path(spark, table, "table")).read()


@command
def settle(spark: SparkSession, kind, table) -> None:
    """Compact a merge-on-read table so that it can be read as plain Parquet."""
    MERGED_TABLES[kind](spark, _require_path(spark, table, "table")).compact()


@command
def match(spark: SparkSession, history, rivals) -> DataFrame:
    """Match each model to its equivalent in each competing shop."""
    history_df = read_parquet(spark, history, schemas.HISTORY_SCHEMA)
    competitor_df = read_parquet(spark, rivals, schemas.COMPETITOR_HISTORY_SCHEMA)
    return match_models(history_df, competitor_df)


@command
def sql(spark: SparkSession, history, statement) -> DataFrame:
    """Run a SQL statement against the history table."""
    table = _open_existing_history(spark, history)
    table.read().createOrReplaceTempView("catalog_history")
    return table.sql(statement)


@command
def watch_raw(spark: SparkSession, raw, target, state, site) -> None:
    """Merge newly landed raw rows into a clean table."""
    clean_table.maintain_clean_table(
        stream_parquet(spark, raw, schemas.RAW_SCHEMA), target, state, site
    )


@command
def watch_prices(spark: SparkSession, history, target, state) -> None:
    """Merge newly loaded history rows into a table of current, previous and lowest prices."""
    price_watch.watch_prices(
        stream_parquet(spark, history, schemas.HISTORY_SCHEMA), target, state
    )


@command
def watch_links(spark: SparkSession, tiles, swatches, target, state, site) -> None:
    """Queue the variant pages linked from newly landed tiles and swatches."""
    streams = stream_parquet(spark, tiles, schemas.TILES_SCHEMA), stream_parquet(
        spark, swatches, schemas.SWATCHES_SCHEMA
    )
    fetch_queue.queue_variant_pages(*streams, target, state, site)


@command
def watch_fetches(spark: SparkSession, pages, target, state) -> None:
    """Update the counts of failed and blocked fetches per ten-minute window."""
    fetch_health.watch_fetches(
        stream_parquet(spark, pages, schemas.FETCHES_SCHEMA), target, state
    )


@command
def query(
    spark: SparkSession, name, data, site, as_of, cutoff, gone_by, first_monday
) -> DataFrame:
    """Run a named query on a data folder."""
    function = named_queries()[name]
    query_params = inspect.signature(function).parameters
    date_options = {
        "as_of": as_of,
        "cutoff": cutoff,
        "gone_by": gone_by,
        "first_monday": first_monday,
    }
    options = {option: value for option, value in date_options.items() if value}
    if unsupported := options.keys() - query_params.keys():
        raise SystemExit(f"{name} has no use for {', '.join(sorted(unsupported))}.")
    return function(
        spark, data, **options, **({"site": site} if "site" in query_params else {})
    )


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` package, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if function.__module__ == module_info.name and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command_name = options.pop("command")
    output_path = options.pop("out", None)
    num_rows = options.pop("show", None)
    if command_name == "list":
        for name, function in named_queries().items():
            print(f"{name:<25}{function.__doc__}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfledger").setLevel(logging.INFO)
    result_df = COMMANDS[command_name](build_session(options.pop("master")), **options)
    if output_path:
        result_df.write.parquet(output_path)
    elif result_df is not None:
        result_df.show(num_rows, truncate=40)


def _open_existing_history(spark: SparkSession, path: str) -> HistoryTable:
    return HistoryTable(spark, _require_path(spark, path, "history")).create()


def _require_path(spark: SparkSession, path: str, description: str) -> str:
    if not Folder(spark, path).exists():
        raise SystemExit(f"There is no {description} at {path}.")
    return path


def _read_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _read_site(path: str) -> SiteProfile:
    return SiteProfile.from_json(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfledger", description="Build and query a shop's catalogue history."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    option_kwargs = {
        "replace_runs": {"action": "store_true"},
        "site": {"type": _read_site, "default": DEFAULT_SITE},
        "name": {"required": True, "choices": named_queries(), "metavar": "NAME"},
        "kind": {"required": True, "choices": MERGED_TABLES},
        "as_of": {"type": _read_time},
        **dict.fromkeys(
            ["cutoff", "gone_by", "first_monday"], {"type": date.fromisoformat}
        ),
    }
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        signature = inspect.signature(function)
        for parameter in list(signature.parameters)[1:]:
            flag = f"--{parameter.replace('_', '-')}"
            subparser.add_argument(
                flag,
                help=OPTION_HELP[parameter],
                **option_kwargs.get(parameter, {"required": True}),
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--out", help="new Parquet folder for the whole result"
            )
            subparser.add_argument(
                "--show", type=int, default=20, help="rows to print without --out"
            )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit doesn't set it"
        )
    return parser
