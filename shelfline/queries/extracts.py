"""Queries that build staging files or feeds from the POS tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfline.functions.csv import QUOTE_ALL
from shelfline.jobs.extract import (
    export_merged_packs,
    export_staging,
    export_store_catalogs,
)
from shelfline.jobs.feeds import export_extract, export_unlisted_stock
from shelfline.layouts import EXTRACT_TABLES, FEED_HEADERS, STAGING_HEADERS
from shelfline.plans.extract import extract_styles
from shelfline.plans.feed import UPLOAD_LIMIT
from shelfline.sources.csv_files import to_csv_lines
from shelfline.sources.tables import read_tables
from shelfline.storage.scratch import create_session_folder


def extract_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the requested styles as staging rows: one header per style, plus its variants."""
    tables = read_tables(spark, data_dir, *EXTRACT_TABLES, "style_keys")
    return export_staging(*tables, create_session_folder(spark)).drop("row_num")


def write_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the requested styles as a sorted, fully quoted staging CSV and return its lines."""
    tables = read_tables(spark, data_dir, *EXTRACT_TABLES, "style_keys")
    return to_csv_lines(
        export_staging(*tables, create_session_folder(spark)),
        STAGING_HEADERS,
        "row_num",
        QUOTE_ALL,
    )


def merge_pack_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the requested styles as staging rows, merging each pack-size family into one product."""
    return export_merged_packs(
        *read_tables(spark, data_dir, *EXTRACT_TABLES, "style_keys"),
        create_session_folder(spark)
    )


def extract_full_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract staging rows for all products that each store can sell online."""
    return export_store_catalogs(
        *read_tables(spark, data_dir, *EXTRACT_TABLES), create_session_folder(spark)
    )


def catalog_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the import feed for the requested styles directly from the POS tables."""
    staging = extract_styles(
        *read_tables(spark, data_dir, *EXTRACT_TABLES, "style_keys")
    )
    return export_extract(
        staging, create_session_folder(spark), datetime.now()
    ).rows.select("row_num", *FEED_HEADERS)


def gap_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the import feed for products that the audit reports as in stock but unlisted."""
    tables = read_tables(
        spark, data_dir, *EXTRACT_TABLES, "sku_report", "listed_styles"
    )
    return export_unlisted_stock(
        *tables, create_session_folder(spark), datetime.now()
    ).rows.select("row_num", *FEED_HEADERS)


def pos_to_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export upload-ready files for the requested styles and unlisted stock, and return their lines."""
    pos_tables = read_tables(spark, data_dir, *EXTRACT_TABLES)
    style_keys, *audit_tables = read_tables(
        spark, data_dir, "style_keys", "sku_report", "listed_styles"
    )
    now = datetime.now()
    exports = {
        "requested": export_extract(
            extract_styles(*pos_tables, style_keys),
            create_session_folder(spark),
            now,
            limit=UPLOAD_LIMIT,
        ),
        "unlisted": export_unlisted_stock(
            *pos_tables,
            *audit_tables,
            create_session_folder(spark),
            now,
            limit=UPLOAD_LIMIT
        ),
    }
    feed_lines = (
        export.lines().withColumn("feed", lit(feed_name))
        for feed_name, export in exports.items()
    )
    return DataFrame.union(*feed_lines).select("feed", "batch_no", "line_no", "line")
