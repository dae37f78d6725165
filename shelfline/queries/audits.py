"""Queries that reconcile stock with storefront listings."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs import audit
from shelfline.layouts import AUDIT_TABLES
from shelfline.reports import stock
from shelfline.sources.stored_table import StoredTable
from shelfline.sources.tables import read_table, read_tables
from shelfline.storage.scratch import create_session_folder


def audit_unlisted_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the worksheet of sellable, in-stock products that are not listed on the storefront."""
    return audit.export_worksheet(
        *read_tables(spark, data_dir, *AUDIT_TABLES), create_session_folder(spark)
    )


def resolve_listed_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the storefront's barcodes to active styles."""
    tables = read_tables(spark, data_dir, "tickets", "styles", "barcode_keys")
    return audit.export_style_literals(*tables, create_session_folder(spark))


def audit_from_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit worksheet, recomputing the listed styles from the storefront's barcodes."""
    tables = read_tables(
        spark, data_dir, "barcode_keys", "tickets", "styles", "sku_report"
    )
    return audit.audit_storefront(*tables, create_session_folder(spark))


def replace_listed_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes from reloading the listed-styles table using the storefront's barcodes."""
    tables = read_tables(spark, data_dir, "tickets", "styles", "barcode_keys")
    return audit.reload_listed_styles(
        _create_scratch_listed_styles(spark, data_dir), *tables
    )


def merge_listed_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes from merging newly exported products into the listed-styles table."""
    staging = read_table(spark, data_dir, "staging_rows")
    return audit.add_exported_styles(
        _create_scratch_listed_styles(spark, data_dir), staging
    )


def stage_listed_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a scratch listed-styles table with the input list and return its contents."""
    return _create_scratch_listed_styles(spark, data_dir).read()


def storefront_stock_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units on hand across all stores for each storefront barcode."""
    tables = read_tables(spark, data_dir, "barcode_keys", "tickets", "sku_report")
    return audit.export_stock_update(*tables, create_session_folder(spark))


def audit_missing_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-stock sizes and colours of listed styles that are missing from the storefront."""
    return stock.find_missing_variants(
        *read_tables(spark, data_dir, "barcode_keys", "tickets", "styles", "sku_report")
    )


def audit_exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much stock each audit rule excludes."""
    return stock.compute_exclusion_funnel(*read_tables(spark, data_dir, *AUDIT_TABLES))


def description_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock excluded from the audit because its description differs from the active style's."""
    return stock.description_mismatches(
        *read_tables(spark, data_dir, "sku_report", "styles")
    )


def offsetting_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs whose negative stock in one store offsets positive stock in another."""
    return stock.offsetting_stock(read_table(spark, data_dir, "sku_report"))


def stale_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed styles that should be removed from the storefront."""
    return stock.stale_listings(
        *read_tables(spark, data_dir, "listed_styles", "styles", "sku_report")
    )


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing coverage of in-stock products by market group, department and brand."""
    return stock.listing_coverage(
        *read_tables(spark, data_dir, "sku_report", "listed_styles")
    )


def top_unlisted_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten unlisted styles in each department by retail value in stock."""
    return stock.top_unlisted_styles(*read_tables(spark, data_dir, *AUDIT_TABLES))


def unlisted_stock_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of unlisted stock by market group."""
    return stock.compute_unlisted_stock_aging(
        *read_tables(spark, data_dir, *AUDIT_TABLES)
    )


def _create_scratch_listed_styles(spark: SparkSession, data_dir: str) -> StoredTable:
    """Create a scratch copy of the listed styles so that a dry run does not modify the real table."""
    table = audit.listed_styles_table(spark, create_session_folder(spark))
    table.replace(read_table(spark, data_dir, "listed_styles"))
    return table
