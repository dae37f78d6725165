"""Individual extract steps run on full tables, for tracing row and column lineage."""

from pyspark.sql import Column, DataFrame, SparkSession

from shelfline.functions.pos import (
    clean_barcode,
    clean_color,
    clean_size,
    in_sellable_season,
    item_type,
)
from shelfline.functions.text import wrap_in_quotes, null_to_empty
from shelfline.jobs.extract import export_staging
from shelfline.layouts import EXTRACT_TABLES
from shelfline.plans import extract, pos
from shelfline.plans.line_breaks import merge_multiline_records
from shelfline.plans.sheets import parse_sheets
from shelfline.sources.tables import read_table, read_tables
from shelfline.sources.text_files import read_lines
from shelfline.storage.scratch import create_session_folder, stash


def filter_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter tickets to the storefront's source store."""
    return pos.get_store_tickets(read_table(spark, data_dir, "tickets"))


def filter_active_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active styles."""
    return pos.get_active_styles(read_table(spark, data_dir, "styles"))


def filter_sellable_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter tickets to seasons that are sold online."""
    return read_table(spark, data_dir, "tickets").filter(in_sellable_season())


def join_tickets_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join tickets to the product master to add the style code and status."""
    return pos.join_style_master(*read_tables(spark, data_dir, "tickets", "styles"))


def join_upc_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join tickets to UPCs on SKU, giving one row per UPC, or a single row if there is none."""
    return extract.with_upcs(*read_tables(spark, data_dir, "tickets", "sku_lookups"))


def semi_join_style_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter tickets to the requested styles."""
    return pos.filter_by_key_list(
        read_table(spark, data_dir, "tickets"),
        "style",
        read_table(spark, data_dir, "style_keys"),
    )


def first_ticket_per_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ticket used to build each extracted style's header row."""
    header_tickets = extract.select_header_tickets(
        _load_requested_tickets(spark, data_dir)
    )
    return header_tickets.select(
        "style", "sku_id", "description", "price", "brand", "of6", "typ", "of2"
    )


def project_staging_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extract's header rows."""
    return extract.build_header_rows(_load_requested_tickets(spark, data_dir))


def project_staging_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extract's variant rows."""
    return extract.build_variant_rows(
        _load_requested_tickets(spark, data_dir),
        read_table(spark, data_dir, "sku_lookups"),
    )


def union_headers_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the extract's header and variant rows, without sorting or writing them."""
    return extract.extract_styles(
        *read_tables(spark, data_dir, *EXTRACT_TABLES, "style_keys")
    )


def sort_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the extracted rows into file order and assign row numbers."""
    return extract.number_staging(union_headers_variants(spark, data_dir))


def sink_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging CSV and read its records back as a feed job would."""
    output_path = f"{create_session_folder(spark)}/staging.csv"
    export_staging(
        *read_tables(spark, data_dir, *EXTRACT_TABLES, "style_keys"), output_path
    )
    return parse_sheets(stash(merge_multiline_records(read_lines(spark, output_path))))


def classify_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the item type that each ticket would assign to its style."""
    return _project_ticket_columns(spark, data_dir, "typ", "of2", item_type=item_type())


def normalize_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's raw and normalized size."""
    return _project_ticket_columns(spark, data_dir, "siz", size=clean_size("siz"))


def normalize_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's raw and normalized color."""
    return _project_ticket_columns(spark, data_dir, "attr1", color=clean_color("attr1"))


def default_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's raw width and its staged value, which replaces null with an empty string."""
    return _project_ticket_columns(
        spark, data_dir, "attr2", width=null_to_empty("attr2")
    )


def normalize_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's raw and normalized barcode."""
    return _project_ticket_columns(
        spark, data_dir, "lookup", primary_barcode=clean_barcode("lookup")
    )


def quote_brand_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's brand and vendor, both raw and quoted for staging."""
    return _project_ticket_columns(
        spark,
        data_dir,
        "brand",
        "of6",
        quoted_brand=wrap_in_quotes("brand"),
        pref_vendor=wrap_in_quotes("of6"),
    )


def _load_requested_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.filter_requested_tickets(
        *read_tables(spark, data_dir, "tickets", "styles", "style_keys")
    )


def _project_ticket_columns(
    spark: SparkSession, data_dir: str, *inputs: str, **cells: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "tickets")
        .select("sku_id", "store_id", *inputs)
        .withColumns(cells)
    )
