"""Queries that run the streaming jobs until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.layouts import EXTRACT_TABLES
from shelfline.sources.tables import read_table, read_tables, stream_table
from shelfline.storage.scratch import create_session_folder
from shelfline.streaming.requests import extract_on_request, maintain_listed_styles
from shelfline.streaming.sheets import maintain_feed, watch_barcode_conflicts
from shelfline.streaming.stock import count_weekly_arrivals, watch_unlisted_stock


def stream_import_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the import feed from a stream of staging records."""
    return maintain_feed(
        stream_table(spark, data_dir, "staging_rows"), create_session_folder(spark)
    ).finish()


def stream_barcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts when incoming sheets assign the same barcode to different products."""
    return watch_barcode_conflicts(
        stream_table(spark, data_dir, "staging_rows"), create_session_folder(spark)
    ).finish()


def stream_style_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each style's staging rows once, on its first request."""
    requests = stream_table(spark, data_dir, "style_keys")
    return extract_on_request(
        requests,
        *read_tables(spark, data_dir, *EXTRACT_TABLES),
        create_session_folder(spark)
    ).finish()


def stream_resolve_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the listed styles from a stream of storefront barcodes."""
    barcodes = stream_table(spark, data_dir, "barcode_keys")
    tickets, styles = read_tables(spark, data_dir, "tickets", "styles")
    return maintain_listed_styles(
        barcodes, tickets, styles, create_session_folder(spark)
    ).finish()


def stream_unlisted_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track unlisted styles with stock on hand from a stream of stock records."""
    stock = stream_table(spark, data_dir, "sku_report")
    styles, listed_styles = read_tables(spark, data_dir, "styles", "listed_styles")
    return watch_unlisted_stock(
        stock, styles, listed_styles, create_session_folder(spark)
    ).finish()


def stream_weekly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate newly received stock by week and market group, including how much is unlisted."""
    stock = stream_table(spark, data_dir, "sku_report")
    return count_weekly_arrivals(
        stock,
        read_table(spark, data_dir, "listed_styles"),
        create_session_folder(spark),
    ).finish()
