"""Publish the audit worksheet and the stock upload, and maintain the listed-styles table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.layouts import (
    FIRST_DATA_ROW,
    STOCK_UPDATE_HEADERS,
    TABLE_SCHEMAS,
    WORKSHEET_HEADERS,
)
from shelfline.operators.ordering import number_rows
from shelfline.plans.audit import number_worksheet, find_unlisted_stock, build_worksheet
from shelfline.plans.listings import (
    diff_style_lists,
    merge_exported_styles,
    resolve_barcodes,
    get_stock_by_barcode,
)
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.sources.csv_files import publish_csv
from shelfline.sources.stored_table import StoredTable
from shelfline.storage import folders
from shelfline.storage.scratch import stash

log = logging.getLogger(__name__)


def listed_styles_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the stored table of styles listed on the storefront."""
    return StoredTable(spark, path, TABLE_SCHEMAS["listed_styles"])


def export_worksheet(
    sku_report: DataFrame,
    styles: DataFrame,
    listed_styles: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replace the worksheet CSV at ``output`` and return its rows in order."""
    worksheet = number_worksheet(
        build_worksheet(find_unlisted_stock(sku_report, styles, listed_styles, rules))
    )
    if (
        worksheet.isEmpty()
        and not listed_styles.filter(col("styleid").isNull()).isEmpty()
    ):
        log.warning(
            "the worksheet is empty because the listed styles hold a null, which could be any style"
        )
    publish_csv(worksheet, WORKSHEET_HEADERS, output)
    return worksheet.drop("row_num")


def audit_storefront(
    barcodes: DataFrame,
    tickets: DataFrame,
    styles: DataFrame,
    sku_report: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reload ``<output>/listed_styles`` from the storefront's barcodes and audit against it.

    Writes the worksheet to ``<output>/worksheet`` and returns its rows.
    """
    listed_table = listed_styles_table(tickets.sparkSession, f"{output}/listed_styles")
    listed_table.replace(
        resolve_barcodes(tickets, styles, barcodes, rules).select(
            col("style").alias("styleid")
        )
    )
    return export_worksheet(
        sku_report, styles, listed_table.read(), f"{output}/worksheet", rules
    )


def export_style_literals(
    tickets: DataFrame,
    styles: DataFrame,
    barcodes: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Resolve barcodes to styles, replace ``output`` with one SQL literal per line, and return the styles."""
    resolved_styles = stash(resolve_barcodes(tickets, styles, barcodes, rules))
    version_path = folders.get_next_version_path(tickets.sparkSession, output)
    resolved_styles.orderBy("style").select("style_literal").write.text(version_path)
    log.info("wrote %s", version_path)
    return resolved_styles


def reload_listed_styles(
    table: StoredTable,
    tickets: DataFrame,
    styles: DataFrame,
    barcodes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Create or replace the table with the barcodes' styles, and return the change type for each style code."""
    resolved_styles = resolve_barcodes(tickets, styles, barcodes, rules).select("style")
    changes = stash(diff_style_lists(table.read(), resolved_styles))
    table.replace(changes.filter(col("change") != "removed"))
    return changes


def add_exported_styles(table: StoredTable, staging: DataFrame) -> DataFrame:
    """Merge products exported from staging files into the table, and return the action for each style code."""
    merged = stash(merge_exported_styles(table.read(), staging))
    table.replace(merged)
    return merged


def export_stock_update(
    barcodes: DataFrame,
    tickets: DataFrame,
    sku_report: DataFrame,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replace the CSV at ``output`` with the current stock of each barcode, and return the detail rows."""
    stock = get_stock_by_barcode(barcodes, tickets, sku_report, rules)
    numbered_rows = number_rows(stock, [col("barcode")], "row_num", FIRST_DATA_ROW)
    publish_csv(
        numbered_rows.withColumn("current_stock", col("current_stock").cast("string")),
        STOCK_UPDATE_HEADERS,
        output,
    )
    return numbered_rows.drop("row_num")
