"""Individual audit steps run on full tables, for debugging dropped rows and tracing value lineage."""

from pyspark.sql import Column, DataFrame, SparkSession

from shelfline.functions.pos import (
    in_audited_department,
    format_received_date,
    style_literal,
)
from shelfline.functions.prices import format_price
from shelfline.functions.text import double_quotes
from shelfline.layouts import AUDIT_TABLES
from shelfline.operators.joins import salted_join
from shelfline.plans import audit
from shelfline.plans.listings import deduplicate_style_codes
from shelfline.plans.pos import filter_by_key_list
from shelfline.sources.tables import read_table, read_tables


def semi_join_barcode_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets whose barcode is listed on the storefront."""
    return filter_by_key_list(
        read_table(spark, data_dir, "tickets"),
        "lookup",
        read_table(spark, data_dir, "barcode_keys"),
    )


def distinct_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the style master's codes, deduplicated the same way as in barcode resolution."""
    return deduplicate_style_codes(read_table(spark, data_dir, "styles"))


def format_style_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each style code as a literal for a SQL list."""
    styles = read_table(spark, data_dir, "styles")
    return styles.select(
        "style_id", "style", style_literal("style").alias("style_literal")
    )


def filter_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock rows whose department is eligible for the storefront."""
    return read_table(spark, data_dir, "sku_report").filter(in_audited_department())


def anti_join_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock rows whose style is not listed."""
    return audit.exclude_listed_styles(
        *read_tables(spark, data_dir, "sku_report", "listed_styles"), join=salted_join
    )


def semi_join_active_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock rows whose code and description match an active style."""
    return audit.filter_active_stock(
        *read_tables(spark, data_dir, "sku_report", "styles"), join=salted_join
    )


def agg_stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock across all stores and return the in-stock audit lines, before exclusions."""
    return audit.filter_in_stock(
        audit.aggregate_stock(read_table(spark, data_dir, "sku_report"))
    )


def project_gap_worksheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every in-stock audit line in the worksheet layout."""
    return audit.build_worksheet(agg_stock_on_hand(spark, data_dir))


def sort_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worksheet rows, numbered in file order."""
    return audit.number_worksheet(
        audit.build_worksheet(
            audit.find_unlisted_stock(*read_tables(spark, data_dir, *AUDIT_TABLES))
        )
    )


def escape_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock row's description, both raw and escaped for the worksheet."""
    return _project_stock_columns(
        spark, data_dir, "description", escaped_description=double_quotes("description")
    )


def format_retail_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock row's price, both raw and formatted for the worksheet."""
    return _project_stock_columns(
        spark, data_dir, "price", retail_price=format_price("price")
    )


def format_first_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock row's first received date, both raw and formatted for the worksheet."""
    return _project_stock_columns(
        spark, data_dir, "first_rcvd", received_on=format_received_date("first_rcvd")
    )


def _project_stock_columns(
    spark: SparkSession, data_dir: str, *inputs: str, **cells: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "sku_report")
        .select("sku_id", "store_id", *inputs)
        .withColumns(cells)
    )
