"""Command-line interface with one subcommand per job. All paths are arguments and accept any Hadoop URI."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import rooftree
from rooftree import plans
from rooftree.operators.mapping import Control
from rooftree.plans.exports.database_sync import (
    SETTINGS_PREFIX,
    STAGING_SETTINGS_PREFIX,
    get_configured_database,
)
from rooftree.plans.exports.documents import publish_documents
from rooftree.plans.feeds.archive import archive_crawls
from rooftree.plans.feeds.crawls import check_completeness
from rooftree.plans.feeds.cycle import (
    RESIDENTIAL_HISTORY,
    rental_history,
    run_feed_cycle,
)
from rooftree.plans.feeds.staging import (
    FEED_LEAF_TYPES,
    ingest_feed,
    write_staging_run,
    load_pages,
)
from rooftree.plans.geography.in_database import refresh_database_geography
from rooftree.plans.geography.load import refresh_geography
from rooftree.plans.history.rebuild import backfill
from rooftree.plans.history.upkeep import close_lapsed, compact, repair, rewrite_history
from rooftree.plans.normalised.model import build_normalised_model
from rooftree.plans.quality.staging import validate_staging
from rooftree.plans.rates.in_database import OFFERS, append_offers
from rooftree.plans.rates.ingest import ingest_rates
from rooftree.plans.warehouse.in_database import fill_tables, load_staged_run
from rooftree.plans.warehouse.job import CONTROL, Warehouse
from rooftree.plans.warehouse.ledger import (
    HISTORY_TABLE,
    LEDGER_TABLE,
    LEDGER_SCHEMA,
    summarise_ledger_by_run,
)
from rooftree.plans.warehouse.loads import DEFAULT_AGENT_SLOTS, sort_photos
from rooftree.plans.warehouse.migrations import migrate
from rooftree.plans.warehouse.snapshots import filter_by_runs
from rooftree.plans.warehouse.widening import widen
from rooftree.schemas import RUN_COLUMN, TABLE_SCHEMAS
from rooftree.session import build_session
from rooftree.sources.csv_archive import write_archive
from rooftree.sources.database import Database
from rooftree.sources.landing import (
    FILE_FORMATS,
    read_landing_files,
    stream_landing_files,
)
from rooftree.sources.store import TableStore
from rooftree.streaming import pages as page_streams
from rooftree.streaming import staging as staging_streams
from rooftree.streaming.runs import load_complete_runs

Handler = Callable[["Call"], DataFrame | None]

_JDBC = "jdbc"
_HISTORY_MAINTENANCE_OPS = {
    "repair": repair,
    "compact": compact,
    "close-lapsed": close_lapsed,
}
_STORE_STREAMS = {
    "listing-records": ("listing_pages", page_streams.append_listing_records),
    "crawl-progress": ("listing_pages", page_streams.track_crawls),
    "new-photos": ("rental_staging", staging_streams.append_new_photos),
    "rent-alerts": ("rental_staging", staging_streams.raise_rent_alerts),
    "hourly-supply": ("rental_staging", staging_streams.track_hourly_supply),
}


def _run_time(text: str) -> datetime:
    run_time = datetime.fromisoformat(text)
    return run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC)


_OPTIONS = {
    "input": {
        "required": True,
        "help": "the landed files, or the database table, to read",
    },
    "format": {
        "choices": [*FILE_FORMATS, _JDBC],
        "default": "parquet",
        "help": "the format of the input",
    },
    "store": {"required": True, "help": "the folder of the table store"},
    "control": {"help": "the control table, unless the store holds its own"},
    "control-rows": {"required": True, "help": "the control rows to add"},
    "columns": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("TABLE", "COLUMNS"),
        "help": "columns to add to a table, e.g. agency 'motto string, founded int'; once per table",
    },
    "control-format": {
        "choices": [*FILE_FORMATS, _JDBC],
        "default": "parquet",
        "help": "its format",
    },
    "documents": {"required": True, "help": "the landed locality documents"},
    "manifests": {"required": True, "help": "the folder in which run manifests land"},
    "archive": {"required": True, "help": "the folder of the CSV archive"},
    "land": {
        "help": "also land the rows and their manifest in this folder, for loads that run separately"
    },
    "target": {"help": "the name of the table in the database, if it differs"},
    "feed": {"required": True, "choices": sorted(FEED_LEAF_TYPES)},
    "table": {"required": True, "help": "the table's name"},
    "run": {
        "required": True,
        "type": _run_time,
        "help": "the run time in ISO form; UTC unless it has an offset",
    },
    "max-runs": {"type": int, "help": "stop after this many waiting runs"},
    "agent-slots": {
        "type": int,
        "default": DEFAULT_AGENT_SLOTS,
        "help": "how many agents of a listing to load",
    },
    "partial": {"action": "store_true", "help": "leave listings open that a run lacks"},
    "allow-empty": {
        "action": "store_true",
        "help": "load a run without rows, which closes every listing",
    },
    "dry-run": {"action": "store_true", "help": "show the rows and store nothing"},
    "how": {"required": True, "choices": sorted(_HISTORY_MAINTENANCE_OPS)},
    "job": {"required": True, "choices": sorted(_STORE_STREAMS)},
    "every": {"help": "keep running and look for input this often, e.g. '1 minute'"},
    "name": {"required": True, "help": "the query's name"},
    "data": {
        "required": True,
        "help": "a table store, or a folder of <table>.parquet files",
    },
    "output": {"help": "a new folder to write the result to, as Parquet"},
}
_INPUT_OPTIONS = ("input", "format")
_CONTROL_OPTIONS = ("control", "control-format")
_WAREHOUSE_OPTIONS = ("store", *_CONTROL_OPTIONS, "agent-slots", "partial")
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


class Call:
    """Context for one CLI invocation: the parsed arguments and accessors for the tables they refer to."""

    def __init__(self, spark: SparkSession, args: Namespace) -> None:
        self.spark = spark
        self.args = args

    def read(self, table: str, location: str, source_format: str) -> DataFrame:
        """Read files or a database table using the declared schema of `table`."""
        if source_format == _JDBC:
            return self.database(table).read_as(self.spark, location, table)
        return read_landing_files(self.spark, table, location, source_format)

    def database(self, table: str | None = None) -> Database:
        """Return the SQL database set in the session config. Staging may be configured to use a separate one."""
        staging_db = (
            get_configured_database(self.spark, STAGING_SETTINGS_PREFIX)
            if table == "rental_staging"
            else None
        )
        database = staging_db or get_configured_database(self.spark)
        if database is None:
            raise SystemExit(f"Set {SETTINGS_PREFIX}url")
        return database

    def landed(self, table: str) -> DataFrame:
        """Read the input as a batch DataFrame using the declared schema of `table`."""
        return self.read(table, self.args.input, self.args.format)

    def landing(self, table: str) -> DataFrame:
        """Read the input as a streaming DataFrame using the declared schema of `table`."""
        if self.args.format == _JDBC:
            raise SystemExit(
                "A stream follows a folder; use a batch command to read a database"
            )
        return stream_landing_files(
            self.spark, table, self.args.input, self.args.format
        )

    def store(self) -> TableStore:
        """Return the table store at `--store`."""
        return TableStore(self.spark, self.args.store)

    def control(self) -> Control:
        """Read the control table from `--control`, defaulting to the one in the store."""
        if self.args.control is None:
            if CONTROL not in self.store().current():
                raise SystemExit(
                    f"Give --control, or adopt a table {CONTROL} into the store"
                )
            return Control.read(self.store().read(CONTROL))
        return Control.read(
            self.read("control_map", self.args.control, self.args.control_format)
        )

    def warehouse(self) -> Warehouse:
        """Return the warehouse backed by the store's four listing tables."""
        return Warehouse(
            self.store(),
            self.control(),
            agent_slots=self.args.agent_slots,
            partial_runs=self.args.partial,
        )


def _command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_command("adopt", "input", "store", "table")
def _adopt(ctx: Call) -> None:
    """Register existing Parquet files as a table in the store, without copying them."""
    draft = ctx.store().draft()
    draft.adopt(ctx.args.table, TABLE_SCHEMAS[ctx.args.table], ctx.args.input)
    draft.publish()


@_command("check-pages", *_INPUT_OPTIONS, "store")
def _check_pages(ctx: Call) -> DataFrame:
    """List the pages to refetch and show the incomplete crawls."""
    crawls_df = check_completeness(ctx.landed("listing_pages"), ctx.store())
    return crawls_df.where("not is_complete").drop("missing_pages")


@_command("ingest-feed", *_INPUT_OPTIONS, "store", "feed", "land", "dry-run")
def _ingest_feed(ctx: Call) -> DataFrame:
    """Overwrite a feed's flattened staging table from landed pages."""
    staging_df = ingest_feed(
        ctx.landed("listing_pages"),
        ctx.store(),
        ctx.args.feed,
        dry_run=ctx.args.dry_run,
    )
    if ctx.args.land and not ctx.args.dry_run:
        write_staging_run(staging_df, ctx.args.land)
    return staging_df.groupBy(RUN_COLUMN).count()


@_command("archive-feed", *_INPUT_OPTIONS, "store", "feed")
def _archive_feed(ctx: Call) -> None:
    """Append new complete crawls to a feed's flattened archive, allowing for schema drift."""
    archive_crawls(ctx.landed("listing_pages"), ctx.store(), ctx.args.feed)


@_command("load-pages", *_INPUT_OPTIONS, *_WAREHOUSE_OPTIONS)
def _load_pages(ctx: Call) -> DataFrame:
    """Stage the rental feed and load it into the warehouse as one run."""
    return load_pages(ctx.landed("listing_pages"), ctx.warehouse())


@_command("rental-cycle", *_INPUT_OPTIONS, "store", *_CONTROL_OPTIONS)
def _rental_cycle(ctx: Call) -> None:
    """Merge new rental crawls into the history of each search."""
    history = rental_history(
        ctx.control(),
        ctx.store().read(HISTORY_TABLE, TABLE_SCHEMAS[HISTORY_TABLE]).schema,
    )
    run_feed_cycle(ctx.landed("listing_pages"), ctx.store(), history)


@_command("residential-cycle", *_INPUT_OPTIONS, "store")
def _residential_cycle(ctx: Call) -> None:
    """Merge new for-sale crawls into the history of each search."""
    run_feed_cycle(ctx.landed("listing_pages"), ctx.store(), RESIDENTIAL_HISTORY)


@_command("ingest-rates", *_INPUT_OPTIONS, "store", "archive", "dry-run")
def _ingest_rates(ctx: Call) -> DataFrame:
    """Extract new rate pages, archive them and append them to the rate history."""
    return ingest_rates(
        ctx.landed("rate_pages"),
        ctx.store(),
        ctx.args.archive,
        dry_run=ctx.args.dry_run,
    )


@_command("load-geography", *_INPUT_OPTIONS, "store")
def _load_geography(ctx: Call) -> DataFrame:
    """Refresh the place, location bridge and adjacency tables from locality documents."""
    return refresh_geography(ctx.landed("locality_docs"), ctx.store())


@_command("screen", *_INPUT_OPTIONS, "store")
def _screen(ctx: Call) -> DataFrame:
    """Validate staging rows and quarantine the invalid ones."""
    return validate_staging(ctx.landed("rental_staging"), ctx.store())


@_command("load-run", *_INPUT_OPTIONS, *_WAREHOUSE_OPTIONS, "run", "allow-empty")
def _load_run(ctx: Call) -> DataFrame:
    """Load one staging run into the warehouse."""
    return ctx.warehouse().load_run(
        ctx.landed("rental_staging"), ctx.args.run, allow_empty=ctx.args.allow_empty
    )


@_command("catch-up", *_INPUT_OPTIONS, *_WAREHOUSE_OPTIONS, "max-runs")
def _catch_up(ctx: Call) -> DataFrame:
    """Load all staging runs not yet recorded in the ledger."""
    runs = ctx.warehouse().catch_up(
        ctx.landed("rental_staging"), max_runs=ctx.args.max_runs
    )
    return summarise_ledger_by_run(
        filter_by_runs(ctx.store().read(LEDGER_TABLE, LEDGER_SCHEMA), *runs)
    ).orderBy(RUN_COLUMN)


@_command(
    "widen", *_INPUT_OPTIONS, "store", "columns", "control-rows", "control-format"
)
def _widen(ctx: Call) -> None:
    """Add columns to the store's tables and rows to its control table. The input is the staging table."""
    new_columns = {table: StructType.fromDDL(ddl) for table, ddl in ctx.args.columns}
    control_df = ctx.read(CONTROL, ctx.args.control_rows, ctx.args.control_format)
    widen(ctx.store(), new_columns, control_df, ctx.landed("rental_staging").columns)


@_command("fill-database", *_INPUT_OPTIONS, "table")
def _fill_database(ctx: Call) -> None:
    """Overwrite a staging, control, listing or geography table in its SQL database."""
    fill_tables(
        ctx.spark,
        ctx.database(ctx.args.table),
        {ctx.args.table: ctx.landed(ctx.args.table)},
    )


@_command("load-database", "agent-slots", "partial")
def _load_database(ctx: Call) -> DataFrame:
    """Load the run from the staging database into the warehouse database in one transaction."""
    databases = ctx.database("rental_staging"), ctx.database()
    return load_staged_run(
        ctx.spark,
        *databases,
        agent_slots=ctx.args.agent_slots,
        partial_run=ctx.args.partial,
    )


@_command("load-database-geography", *_INPUT_OPTIONS)
def _load_database_geography(ctx: Call) -> DataFrame:
    """Refresh the geography tables of the SQL database from locality documents, in one transaction."""
    return refresh_database_geography(ctx.landed("locality_docs"), ctx.database())


@_command("load-database-rates", *_INPUT_OPTIONS, "target", "dry-run")
def _load_database_rates(ctx: Call) -> DataFrame:
    """Append offers from new rate pages to the rate history in the SQL database."""
    database = None if ctx.args.dry_run else ctx.database()
    return append_offers(ctx.landed("rate_pages"), database, ctx.args.target or OFFERS)


@_command("sort-photos", "store")
def _sort_photos(ctx: Call) -> None:
    """Rewrite the photo table sorted by listing to enable data skipping during loads."""
    sort_photos(ctx.store())


@_command("backfill", *_INPUT_OPTIONS, "store", *_CONTROL_OPTIONS)
def _backfill(ctx: Call) -> None:
    """Rebuild the listing history from archived staging runs."""
    backfill(ctx.landed("rental_staging"), ctx.control(), ctx.store())


@_command("mend-history", "store", "how")
def _mend_history(ctx: Call) -> None:
    """Repair or compact the listing history, or close lapsed listings."""
    rewrite_history(ctx.store(), _HISTORY_MAINTENANCE_OPS[ctx.args.how])


@_command("migrate", "store", "table")
def _migrate(ctx: Call) -> None:
    """Migrate a listing table to the current schema."""
    migrate(ctx.store(), ctx.args.table)


@_command("normalise", *_INPUT_OPTIONS, "documents", "store")
def _normalise(ctx: Call) -> None:
    """Merge new crawls of both feeds into the normalised model."""
    locality_docs_df = ctx.read("locality_docs", ctx.args.documents, ctx.args.format)
    build_normalised_model(ctx.landed("listing_pages"), locality_docs_df, ctx.store())


@_command("archive", *_INPUT_OPTIONS, "archive")
def _archive(ctx: Call) -> None:
    """Archive staging runs as CSV."""
    write_archive(ctx.landed("rental_staging"), ctx.args.archive)


@_command("publish-documents", "store")
def _publish_documents(ctx: Call) -> None:
    """Export one JSON document per active listing."""
    publish_documents(ctx.store())


@_command("mirror", "store", "table", "target")
def _mirror(ctx: Call) -> None:
    """Mirror a store table, with all its columns, to the SQL database set in the session config."""
    ctx.database().fill(
        ctx.args.target or ctx.args.table, [ctx.store().read(ctx.args.table)]
    )


@_command("stream", *_INPUT_OPTIONS, "store", "job", "every")
def _stream(ctx: Call) -> None:
    """Incrementally update a table from a stream of pages or staging rows."""
    source_table, start_query = _STORE_STREAMS[ctx.args.job]
    start_query(
        ctx.landing(source_table), ctx.store(), ctx.args.every
    ).awaitTermination()


@_command("stream-agencies", *_INPUT_OPTIONS, "store", *_CONTROL_OPTIONS, "every")
def _stream_agencies(ctx: Call) -> None:
    """Upsert the agency dimension from a stream of staging rows."""
    staging_df = ctx.landing("rental_staging")
    mapping = ctx.control()["agency"]
    staging_streams.upsert_agencies(
        staging_df, ctx.store(), mapping, ctx.args.every
    ).awaitTermination()


@_command("stream-runs", *_INPUT_OPTIONS, "manifests", *_WAREHOUSE_OPTIONS, "every")
def _stream_runs(ctx: Call) -> None:
    """Load each staging run as soon as it is complete."""
    manifests_df = stream_landing_files(
        ctx.spark, "run_manifests", ctx.args.manifests, ctx.args.format
    )
    load_complete_runs(
        ctx.landing("rental_staging"), manifests_df, ctx.warehouse(), ctx.args.every
    ).awaitTermination()


@_command("stream-rates", *_INPUT_OPTIONS, "store", "every")
def _stream_rates(ctx: Call) -> None:
    """Append offers from a stream of rate pages to the streamed_rates table."""
    page_streams.append_rates(
        ctx.landing("rate_pages"), ctx.store(), ctx.args.every
    ).awaitTermination()


@_command("show", "store", "table")
def _show(ctx: Call) -> DataFrame:
    """Show the first rows of a table."""
    return ctx.store().read(ctx.args.table)


@_command("query", "name", "data", "output")
def _query(ctx: Call) -> DataFrame | None:
    """Run a report or dry-run a job without modifying the data."""
    queries = discover_queries()
    if ctx.args.name not in queries:
        raise SystemExit(
            f"No query {ctx.args.name!r}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[ctx.args.name](ctx.spark, ctx.args.data)
    if ctx.args.output is None:
        return result_df
    result_df.write.parquet(ctx.args.output)
    return None


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every `queries` module under `rooftree.plans`, keyed by name."""
    module_names = [
        module_info.name
        for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in (
            importlib.import_module(name)
            for name in module_names
            if name.endswith(".queries")
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(prog="rooftree", description=rooftree.__doc__)
    subcommands = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand and show the first rows of its report, if it returns one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rooftree").setLevel(logging.INFO)
    report_df = args.handler(Call(spark or build_session(), args))
    if report_df is not None:
        report_df.show(50, truncate=60)
