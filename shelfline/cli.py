"""Prepare and audit a retail product catalog."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs import audit, batch_export, catalog, extract, feeds
from shelfline.jobs.diagnostics import validate_staging
from shelfline.jobs.keywords import build_keyword_index
from shelfline.jobs.repairs import export_repaired_sheets
from shelfline.jobs.screening import screen_files
from shelfline.jobs.snapshot import snapshot_database
from shelfline.layouts import AUDIT_TABLES, EXTRACT_TABLES, POS_RELATIONS
from shelfline.operators.joins import skew_join
from shelfline.plans.extract import extract_styles
from shelfline.plans.feed import UPLOAD_LIMIT, with_synonyms
from shelfline.plans.line_breaks import merge_multiline_records
from shelfline.plans.sheets import parse_sheets
from shelfline.plans.whole_files import READY
from shelfline.queries import get_all_queries
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.session import build_session
from shelfline.sources.database import (
    DatabaseSettings,
    fetch_relation,
    fetch_for_extract,
)
from shelfline.sources.stored_table import read_stored_table, replace_table
from shelfline.sources.tables import read_table, stream_table
from shelfline.sources.text_files import (
    read_files,
    read_key_list,
    read_lines,
    read_modification_times,
)
from shelfline.storage.scratch import stash
from shelfline.streaming.requests import extract_on_request, maintain_listed_styles
from shelfline.streaming.sheets import maintain_feed, watch_barcode_conflicts
from shelfline.streaming.stock import count_weekly_arrivals, watch_unlisted_stock

# Exit code for a run in which at least one input file was rejected.
EXIT_FILES_REJECTED = 3

OPTIONS = {
    "--tables": {
        "help": "folder of <table>.parquet input tables, or the output of snapshot"
    },
    "--database": {
        "help": "JSON file with the connection settings of the POS database"
    },
    "--input": {"required": True, "help": "a staging CSV file, or a folder of them"},
    "--multi-line": {
        "action": "store_true",
        "help": "quoted fields of the input may hold line breaks",
    },
    "--styles": {"required": True, "help": "text file with one style code per line"},
    "--barcodes": {
        "required": True,
        "help": "text file with one storefront barcode per line",
    },
    "--listed": {
        "help": "the stored listed-styles table, if not the one among --tables"
    },
    "--output": {"required": True, "help": "folder to publish to"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "time in the feed names, ISO format (default: now)",
    },
    "--store": {"type": int, "help": "the store that feeds the storefront"},
    "--stores": {
        "type": int,
        "nargs": "+",
        "default": (),
        "help": "the stores to extract (default: all)",
    },
    "--limit": {
        "type": int,
        "help": "write titled upload files of at most this many rows, keeping products whole",
    },
    "--synonyms": {"help": "a saved table of learned keyword synonyms to apply"},
    "--catalog": {"required": True, "help": "the table that merge-catalog maintains"},
    "--waves": {
        "type": int,
        "default": batch_export.DEFAULT_NUM_BATCHES,
        "help": "number of parts to publish the files in",
    },
    "--loads": {
        "type": int,
        "default": catalog.LOADS,
        "help": "number of commits to merge the files in",
    },
    "--every": {
        "help": "time between batches, such as '1 minute' (default: catch up and end)"
    },
    "--save": {
        "help": "folder to publish the result to as Parquet (default: show its first rows)"
    },
    "--rules": {"help": "JSON file that overrides business rules"},
    "path": {"help": "the table's folder"},
    "name": {
        "choices": sorted(get_all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}
POS_OPTIONS = ("--tables", "--database", "--output", "--rules")
STORE_OPTIONS = (*POS_OPTIONS, "--store")
STAGING_OPTIONS = ("--input", "--multi-line", "--output")
FEED_OPTIONS = (*STAGING_OPTIONS, "--run-time", "--rules")
STREAM_OPTIONS = ("--tables", "--output", "--every")


@dataclass
class CommandContext:
    """Parsed options and input readers for a single command invocation."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def rules(self) -> Rules:
        """The default rules, overridden by ``--rules`` and then by ``--store``."""
        rules = (
            Rules.from_file(self.options.rules) if self.options.rules else DEFAULT_RULES
        )
        return (
            rules
            if self.options.store is None
            else replace(rules, store_id=self.options.store)
        )

    @property
    def output(self) -> str:
        """The output directory."""
        return self.options.output

    @cached_property
    def time(self) -> datetime:
        """The run timestamp used in feed names."""
        return self.options.run_time or datetime.now()

    def required(self, option: str) -> str:
        """Return the value of a conditionally required option, or exit if it is missing."""
        if not getattr(self.options, option):
            raise SystemExit(f"shelfline: this command needs --{option}")
        return getattr(self.options, option)

    def table(self, name: str) -> DataFrame:
        """Read an input table from the most specific source given in the options."""
        if name == "style_keys":
            return read_key_list(self.spark, self.options.styles, "style_key")
        if name == "barcode_keys":
            return read_key_list(self.spark, self.options.barcodes, "barcode")
        if name == "listed_styles" and self.options.listed:
            return read_stored_table(self.spark, self.options.listed)
        if name in POS_RELATIONS and self.options.database:
            store_ids = (
                [self.rules.store_id]
                if self.options.stores is None
                else self.options.stores
            )
            return fetch_relation(
                self.spark,
                DatabaseSettings.from_file(self.options.database),
                name,
                store_ids,
                self.rules,
            )
        return read_table(self.spark, self.required("tables"), name)

    def tables(self, *names: str) -> list[DataFrame]:
        """Read multiple input tables in the given order."""
        return [self.table(name) for name in names]

    def requested(self) -> list[DataFrame]:
        """Read the inputs for a style-list extract. Database reads fetch only the required data."""
        if not self.options.database:
            return self.tables(*EXTRACT_TABLES, "style_keys")
        settings = DatabaseSettings.from_file(self.options.database)
        return [
            *fetch_for_extract(self.spark, settings, self.rules),
            self.table("style_keys"),
        ]

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(self.spark, self.required("tables"), name)

    def lines(self, keep_empty_files: bool = False) -> DataFrame:
        """Read the input sheets as raw text, one row per CSV record."""
        lines = read_lines(self.spark, self.options.input, keep_empty_files)
        return (
            stash(merge_multiline_records(lines)) if self.options.multi_line else lines
        )

    def records(self) -> DataFrame:
        """Parse the input sheets and attach any ``--synonyms`` for use in their feeds."""
        staging = stash(parse_sheets(self.lines()))
        synonyms_path = self.options.synonyms
        return (
            stash(with_synonyms(staging, read_stored_table(self.spark, synonyms_path)))
            if synonyms_path
            else staging
        )

    def sheets(self) -> DataFrame:
        """Parse the input sheets and join each record to its file's modification time."""
        modification_times = read_modification_times(self.spark, self.options.input)
        return stash(
            skew_join(
                parse_sheets(self.lines()), modification_times, "source_file", "left"
            )
        )


Handler = Callable[[CommandContext], int | None]
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Handler], Handler]:
    """Register a command handler. Its docstring is used as help text, and it may return an exit code."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, options
        return handler

    return register


@command("extract", *STORE_OPTIONS, "--styles")
def _extract(run: CommandContext) -> None:
    """Write the staging CSV of the listed styles."""
    extract.export_staging(*run.requested(), run.output, run.rules)


@command("extract-packs", *STORE_OPTIONS, "--styles")
def _extract_packs(run: CommandContext) -> None:
    """Write the staging CSV of the listed styles, merging each pack-size family into one product."""
    extract.export_merged_packs(*run.requested(), run.output, run.rules)


@command("extract-stores", *POS_OPTIONS, "--stores")
def _extract_stores(run: CommandContext) -> None:
    """Write each store's full sellable catalog as a staging CSV."""
    extract.export_store_catalogs(
        *run.tables(*EXTRACT_TABLES), run.output, run.options.stores, run.rules
    )


@command("screen", "--input", "--output")
def _screen(run: CommandContext) -> int:
    """Convert the readable sheets in a drop folder to UTF-8 and quarantine all other files."""
    manifest = screen_files(read_files(run.spark, run.options.input), run.output)
    return _exit_code(manifest.filter(manifest.status != READY).count())


@command("feed", *FEED_OPTIONS, "--synonyms")
def _feed(run: CommandContext) -> int:
    """Convert staging CSV files into import feeds."""
    return _exit_code(
        feeds.export_feeds(run.records(), run.output, run.time, run.rules).voided_files
    )


@command("catalog-feed", *STORE_OPTIONS, "--styles", "--run-time", "--limit")
def _catalog_feed(run: CommandContext) -> int:
    """Write the import feed of the listed styles directly from the POS tables."""
    staging = extract_styles(*run.requested(), run.rules)
    return _exit_code(
        feeds.export_extract(
            staging, run.output, run.time, run.rules, run.options.limit
        ).voided_files
    )


@command("gap-feed", *STORE_OPTIONS, "--listed", "--run-time", "--limit")
def _gap_feed(run: CommandContext) -> int:
    """Write the import feed of all products that are in stock but unlisted."""
    tables = run.tables(*EXTRACT_TABLES, "sku_report", "listed_styles")
    result = feeds.export_unlisted_stock(
        *tables, run.output, run.time, run.rules, run.options.limit
    )
    return _exit_code(result.voided_files)


@command("export-batch", *FEED_OPTIONS, "--waves")
def _export_batch(run: CommandContext) -> int:
    """Convert a folder of staging files, using a manifest to resume after an interruption."""
    lines = run.lines(keep_empty_files=True)
    manifest = batch_export.export_batch(
        lines, run.output, run.time, run.options.waves, run.rules
    )
    return _exit_code(manifest.filter("status = 'aborted'").count())


@command("quarantine-feed", *FEED_OPTIONS)
def _quarantine_feed(run: CommandContext) -> None:
    """Convert staging files, quarantining invalid product runs instead of rejecting the whole file."""
    feeds.export_with_quarantine(run.sheets(), run.output, run.time, run.rules)


@command("upload-batches", *FEED_OPTIONS, "--limit", "--synonyms")
def _upload_batches(run: CommandContext) -> int:
    """Convert staging files into upload files of limited size."""
    limit = UPLOAD_LIMIT if run.options.limit is None else run.options.limit
    return _exit_code(
        feeds.export_upload_batches(
            run.records(), run.output, run.time, limit, run.rules
        ).feed.voided_files
    )


@command("validate", *STAGING_OPTIONS, "--rules")
def _validate(run: CommandContext) -> int:
    """Validate staging files and save the diagnostics without exporting feeds."""
    return _exit_code(
        validate_staging(run.sheets(), run.output, run.rules).voided_files
    )


@command("repair", *STORE_OPTIONS, "--input", "--multi-line")
def _repair(run: CommandContext) -> None:
    """Write copies of staging files with codes and prices normalized and missing headers restored."""
    export_repaired_sheets(run.sheets(), run.table("tickets"), run.output, run.rules)


@command("audit", *POS_OPTIONS, "--listed")
def _audit(run: CommandContext) -> None:
    """Write the worksheet of in-stock products that are not listed."""
    audit.export_worksheet(*run.tables(*AUDIT_TABLES), run.output, run.rules)


@command("audit-barcodes", *STORE_OPTIONS, "--barcodes")
def _audit_barcodes(run: CommandContext) -> None:
    """Resolve the storefront's barcodes to listed styles, then write the worksheet."""
    audit.audit_storefront(
        *run.tables("barcode_keys", "tickets", "styles", "sku_report"),
        run.output,
        run.rules,
    )


@command("resolve", *STORE_OPTIONS, "--barcodes")
def _resolve(run: CommandContext) -> None:
    """Resolve the storefront's barcodes to styles and write them as a list of SQL literals."""
    audit.export_style_literals(
        *run.tables("tickets", "styles", "barcode_keys"), run.output, run.rules
    )


@command("reload-listed", *STORE_OPTIONS, "--barcodes")
def _reload_listed(run: CommandContext) -> None:
    """Replace the listed-styles table with the styles of the storefront's barcodes."""
    table = audit.listed_styles_table(run.spark, run.output)
    changes = audit.reload_listed_styles(
        table, *run.tables("tickets", "styles", "barcode_keys"), run.rules
    )
    changes.groupBy("change").count().show()


@command("merge-listed", *STAGING_OPTIONS)
def _merge_listed(run: CommandContext) -> None:
    """Add the products in staging files to the listed-styles table."""
    merged = audit.add_exported_styles(
        audit.listed_styles_table(run.spark, run.output), run.sheets()
    )
    merged.groupBy("action").count().show()


@command("stock-update", *STORE_OPTIONS, "--barcodes")
def _stock_update(run: CommandContext) -> None:
    """Write the current stock of each storefront barcode as a CSV for upload."""
    audit.export_stock_update(
        *run.tables("barcode_keys", "tickets", "sku_report"), run.output, run.rules
    )


@command("merge-catalog", *STAGING_OPTIONS, "--loads")
def _merge_catalog(run: CommandContext) -> None:
    """Upsert the feeds built from staging files into the catalog table."""
    catalog.merge_into_catalog(run.sheets(), run.output, run.options.loads, run.rules)


@command("price-update", *STORE_OPTIONS, "--catalog")
def _price_update(run: CommandContext) -> None:
    """Write an upload CSV with the POS price of each variant whose storefront price differs."""
    items = read_stored_table(run.spark, run.options.catalog)
    catalog.export_price_update(items, run.table("tickets"), run.output, run.rules)


@command("price-history", *STAGING_OPTIONS)
def _price_history(run: CommandContext) -> None:
    """Add the prices in staging files to the price history."""
    catalog.update_price_history(run.sheets(), run.output)


@command("keyword-index", *STAGING_OPTIONS, "--rules")
def _keyword_index(run: CommandContext) -> None:
    """Rebuild the inverted index from search keywords to products."""
    build_keyword_index(run.sheets(), run.output, run.rules)


@command("snapshot", "--database", "--output")
def _snapshot(run: CommandContext) -> None:
    """Snapshot the POS database relations and show control totals."""
    snapshot_database(
        run.spark, DatabaseSettings.from_file(run.required("database")), run.output
    ).show()


@command("stream-feed", *STREAM_OPTIONS, "--rules")
def _stream_feed(run: CommandContext) -> None:
    """Incrementally update the import feed from the staging_rows stream."""
    maintain_feed(
        run.stream("staging_rows"), run.output, run.options.every, run.rules
    ).finish()


@command("stream-conflicts", *STREAM_OPTIONS)
def _stream_conflicts(run: CommandContext) -> None:
    """Maintain alerts for barcodes assigned to multiple products in the staging_rows stream."""
    watch_barcode_conflicts(
        run.stream("staging_rows"), run.output, run.options.every
    ).finish()


@command("stream-requests", *STREAM_OPTIONS, "--rules", "--store")
def _stream_requests(run: CommandContext) -> None:
    """Extract each distinct style in the style_keys stream once."""
    tables = run.tables(*EXTRACT_TABLES)
    extract_on_request(
        run.stream("style_keys"), *tables, run.output, run.options.every, run.rules
    ).finish()


@command("stream-barcodes", *STREAM_OPTIONS, "--rules", "--store")
def _stream_barcodes(run: CommandContext) -> None:
    """Incrementally update the listed styles from the barcode_keys stream."""
    tables = run.tables("tickets", "styles")
    maintain_listed_styles(
        run.stream("barcode_keys"), *tables, run.output, run.options.every, run.rules
    ).finish()


@command("stream-unlisted", *STREAM_OPTIONS, "--rules", "--listed")
def _stream_unlisted(run: CommandContext) -> None:
    """Incrementally update the unlisted in-stock styles from the sku_report stream."""
    tables = run.tables("styles", "listed_styles")
    watch_unlisted_stock(
        run.stream("sku_report"), *tables, run.output, run.options.every, run.rules
    ).finish()


@command("stream-arrivals", *STREAM_OPTIONS, "--listed")
def _stream_arrivals(run: CommandContext) -> None:
    """Count newly received stock per week from the sku_report stream."""
    count_weekly_arrivals(
        run.stream("sku_report"),
        run.table("listed_styles"),
        run.output,
        run.options.every,
    ).finish()


@command("query", "name", "--tables", "--save")
def _query(run: CommandContext) -> None:
    """Run a report, a model or a single step by name, with the default rules."""
    _show_or_save(
        get_all_queries()[run.options.name](run.spark, run.required("tables")),
        run.options.save,
    )


@command("table", "path", "--save")
def _table(run: CommandContext) -> None:
    """Read the current rows of a table that another command maintains."""
    _show_or_save(read_stored_table(run.spark, run.options.path), run.options.save)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="shelfline", description=__doc__)
    parser.set_defaults(store=None, stores=None, database=None, listed=None, rules=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfline").setLevel(logging.INFO)
    return options.handler(CommandContext(spark or build_session(), options)) or 0


def _show_or_save(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        replace_table(df, output_dir)
    else:
        df.show(truncate=40)


def _exit_code(num_rejected_files: int) -> int:
    return EXIT_FILES_REJECTED if num_rejected_files else 0
