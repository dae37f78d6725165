"""Queries that convert staging sheets to import feeds and maintain tables of exported data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.feed import (
    is_known_item_type,
    option_string,
    price_override,
    search_keywords,
    shipping_profile,
)
from shelfline.jobs import feeds
from shelfline.jobs.batch_export import export_batch
from shelfline.jobs.catalog import (
    export_price_update,
    merge_into_catalog,
    update_price_history,
)
from shelfline.jobs.diagnostics import validate_staging
from shelfline.jobs.keywords import build_keyword_index
from shelfline.jobs.screening import read_records, screen_files
from shelfline.plans.history import get_latest_items
from shelfline.plans.runs import (
    RECORD_KEY,
    filter_headers,
    segment_runs,
    filter_variants,
)
from shelfline.plans.sheets import parse_sheets
from shelfline.plans.validation import build_product_log
from shelfline.sources.tables import read_table
from shelfline.storage.scratch import create_session_folder


def parse_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw staging CSV lines in either layout into numbered records with a common schema."""
    return parse_sheets(read_table(spark, data_dir, "staging_lines"))


def parse_multi_line_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse whole UTF-8 or UTF-16 staging files into numbered records, allowing multiline fields."""
    return read_records(
        read_table(spark, data_dir, "staging_files"), create_session_folder(spark)
    )


def screen_incoming_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drop folder manifest with each file's encoding, readiness and any rejection reason."""
    return screen_files(
        read_table(spark, data_dir, "staging_files"), create_session_folder(spark)
    ).drop("stored_as")


def segment_product_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staging record's position in its product run, with the header's price and item type."""
    runs = segment_runs(read_table(spark, data_dir, "staging_rows"))
    return runs.select(
        *RECORD_KEY,
        "is_header",
        "run_start",
        "run_position",
        "header_price",
        "header_item_type"
    )


def product_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's search keywords from its seed keywords, code and name tokens."""
    products = filter_headers(segment_runs(read_table(spark, data_dir, "staging_rows")))
    return products.select(*RECORD_KEY, search_keywords().alias("search_keywords"))


def shipping_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's tax class, weight and parcel dimensions."""
    products = filter_headers(segment_runs(read_table(spark, data_dir, "staging_rows")))
    shipping_columns = (expr.alias(name) for name, expr in shipping_profile().items())
    return products.select(
        *RECORD_KEY, *shipping_columns, is_known_item_type().alias("known_type")
    )


def variant_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's option string, and its price if it differs from the header price."""
    variants = filter_variants(
        segment_runs(read_table(spark, data_dir, "staging_rows"))
    )
    return variants.select(
        *RECORD_KEY, option_string().alias("options"), price_override().alias("price")
    )


def feed_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staging records that would invalidate a feed, be skipped or use default shipping values."""
    staging = read_table(spark, data_dir, "staging_rows")
    return validate_staging(staging, create_session_folder(spark)).rows.drop(
        "is_first_fatal"
    )


def feed_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each exported product's name, price and type, with its file's exported row count."""
    return build_product_log(segment_runs(read_table(spark, data_dir, "staging_rows")))


def build_import_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the import feed for every valid staging file."""
    staging = read_table(spark, data_dir, "staging_rows")
    return feeds.export_feeds(
        staging, create_session_folder(spark), datetime.now()
    ).rows.drop("line_no")


def csv_to_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw staging CSV to an import CSV and return the output lines."""
    lines = read_table(spark, data_dir, "staging_lines")
    return feeds.export_sheets(
        lines, create_session_folder(spark), datetime.now()
    ).lines()


def export_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a restartable export of all raw staging files and return its manifest."""
    return export_batch(
        read_table(spark, data_dir, "staging_lines"),
        create_session_folder(spark),
        datetime.now(),
    )


def quarantine_bad_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid product runs instead of rejecting the file, and return each record's destination."""
    staging = read_table(spark, data_dir, "staging_rows")
    return feeds.export_with_quarantine(
        staging, create_session_folder(spark), datetime.now()
    )


def feed_upload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each feed into size-limited upload files, keeping each product's rows in one file."""
    staging = read_table(spark, data_dir, "staging_rows")
    return feeds.export_upload_batches(
        staging, create_session_folder(spark), datetime.now()
    ).rows


def upsert_storefront_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all feeds into the catalog, keeping the latest saved version of each item."""
    return merge_into_catalog(
        read_table(spark, data_dir, "staging_rows"), create_session_folder(spark)
    )


def storefront_price_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export variants whose storefront price, explicit or inherited, differs from the POS price."""
    catalog = get_latest_items(read_table(spark, data_dir, "staging_rows"))
    return export_price_update(
        catalog, read_table(spark, data_dir, "tickets"), create_session_folder(spark)
    )


def variant_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each variant's history of submitted prices, with validity periods."""
    return update_price_history(
        read_table(spark, data_dir, "staging_rows"), create_session_folder(spark)
    )


def keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from search keywords to products, with each keyword's selectivity."""
    return build_keyword_index(
        read_table(spark, data_dir, "staging_rows"), create_session_folder(spark)
    )
