"""Data quality queries that catch errors in key lists, POS data and sheets before they reach a feed."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.repairs import export_repaired_sheets
from shelfline.plans import repairs
from shelfline.reports import barcodes, prices, requests, sheets, variants
from shelfline.sources.tables import read_table, read_tables
from shelfline.storage.scratch import create_session_folder


def style_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested style is extracted and, if not, which rule excludes it."""
    return requests.style_request_outcomes(
        *read_tables(spark, data_dir, "style_keys", "tickets", "styles")
    )


def suggest_style_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely style for each requested key that has no match."""
    return requests.suggest_style_keys(
        *read_tables(spark, data_dir, "style_keys", "styles")
    )


def barcode_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each storefront barcode resolves to a style and, if not, where else it appears."""
    return requests.barcode_outcomes(
        *read_tables(
            spark, data_dir, "barcode_keys", "tickets", "styles", "sku_lookups"
        )
    )


def duplicate_feed_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate SKUs within each feed."""
    return sheets.duplicate_feed_skus(read_table(spark, data_dir, "staging_rows"))


def product_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants added, removed or changed between the two latest sheets containing each product."""
    return sheets.diff_sheet_revisions(read_table(spark, data_dir, "staging_rows"))


def sheet_pos_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually entered variants whose barcode, style, price or UPC does not match the POS."""
    return sheets.find_pos_mismatches(
        *read_tables(spark, data_dir, "staging_rows", "tickets", "sku_lookups")
    )


def repair_typed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manually entered prices that have a nonstandard format, with their corrected values."""
    return repairs.find_price_repairs(read_table(spark, data_dir, "staging_rows"))


def restore_lost_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing product run headers from another sheet or from the POS."""
    return repairs.recover_missing_headers(
        *read_tables(spark, data_dir, "staging_rows", "tickets")
    )


def repair_staging_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize codes and prices and restore missing headers so that fewer sheets are rejected."""
    return export_repaired_sheets(
        *read_tables(spark, data_dir, "staging_rows", "tickets"),
        create_session_folder(spark)
    )


def find_duplicate_variant_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct SKUs within a style that have the same storefront options."""
    return variants.find_duplicate_options(read_table(spark, data_dir, "tickets"))


def find_size_grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find selectable color, size and width combinations that have no SKU."""
    return variants.find_missing_option_combinations(
        read_table(spark, data_dir, "tickets")
    )


def style_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find styles whose tickets have conflicting brands, descriptions or types."""
    return variants.style_conflicts(*read_tables(spark, data_dir, "tickets", "styles"))


def item_type_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the assigned item type and matching rule for each product type and market group."""
    return variants.item_type_review(read_table(spark, data_dir, "tickets"))


def upc_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each UPC's format and check digit, restoring missing leading zeros."""
    return barcodes.validate_upcs(read_table(spark, data_dir, "sku_lookups"))


def shared_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcodes and UPCs that map to more than one SKU."""
    return barcodes.shared_barcodes(
        *read_tables(spark, data_dir, "tickets", "sku_lookups")
    )


def vendor_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SKUs per vendor and brand that a feed would skip, export without a UPC or duplicate."""
    return barcodes.vendor_code_coverage(
        *read_tables(spark, data_dir, "tickets", "sku_lookups")
    )


def store_price_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store prices that differ from the price sent to the storefront."""
    return prices.store_price_differences(read_table(spark, data_dir, "tickets"))


def find_variant_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing prices and outliers that suggest data entry errors."""
    return prices.find_price_outliers(read_table(spark, data_dir, "tickets"))
