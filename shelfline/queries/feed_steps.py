"""Individual feed steps run on full tables, for tracing row and column lineage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfline.functions.feed import (
    keyword_list,
    name_keywords,
    option_string,
    price_override,
    shipping_profile,
)
from shelfline.functions.text import (
    clean_name,
    split_on_commas,
    is_blank,
    name_words,
    strip,
)
from shelfline.jobs.feeds import export_feeds, read_feed_lines
from shelfline.layouts import STAGING_HEADERS
from shelfline.plans import validation
from shelfline.plans.feed import filter_exportable_records, to_feed_rows
from shelfline.plans.runs import (
    RECORD_KEY,
    filter_headers,
    segment_runs,
    filter_variants,
)
from shelfline.plans.sheets import number_records
from shelfline.sources.tables import read_table
from shelfline.storage.scratch import create_session_folder


def number_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's row number to its source line number. Empty lines cause the two to differ."""
    return number_records(read_table(spark, data_dir, "staging_lines")).select(
        "source_file", "line_no", "row_num"
    )


def carry_header_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that each variant inherits from its header row."""
    return filter_variants(_load_runs(spark, data_dir)).select(
        *RECORD_KEY, "run_start", "header_price", "header_item_type"
    )


def filter_barcoded_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter staging records to variant rows."""
    return filter_variants(_load_runs(spark, data_dir)).select(
        *RECORD_KEY, "product", "primary_barcode"
    )


def join_shipping_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product headers per raw item type and add each type's shipping profile."""
    item_type_counts = (
        filter_headers(_load_runs(spark, data_dir))
        .groupBy("item_type")
        .agg(count("*").alias("products"))
    )
    return item_type_counts.withColumns(shipping_profile())


def project_feed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feeds' Product rows."""
    return to_feed_rows(
        filter_headers(filter_exportable_records(_load_runs(spark, data_dir)))
    )


def project_feed_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feeds' Variant rows."""
    return to_feed_rows(
        filter_variants(filter_exportable_records(_load_runs(spark, data_dir)))
    )


def restore_feed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows in write order, with each row's position in its feed."""
    feed = to_feed_rows(
        filter_exportable_records(_load_runs(spark, data_dir)), keep=["feed_position"]
    )
    return feed.select(*RECORD_KEY, "feed_position", "item", "sku").orderBy(*RECORD_KEY)


def sink_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feeds and read their lines back from the output files."""
    export = export_feeds(
        read_table(spark, data_dir, "staging_rows"),
        create_session_folder(spark),
        datetime.now(),
    )
    return read_feed_lines(spark, export.folder) if export.folder else export.lines()


def trim_and_flag_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each record's product code and name, and flag whether it has a barcode."""
    derived_columns = {
        "trimmed_product": strip("product"),
        "trimmed_name": strip("name"),
        "has_barcode": ~is_blank("primary_barcode"),
    }
    return _project_record_columns(
        spark, data_dir, "product", "name", "primary_barcode", **derived_columns
    )


def clean_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's name, both raw and cleaned for tokenization."""
    return _project_record_columns(
        spark, data_dir, "name", cleaned_name=clean_name("name")
    )


def tokenize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each record's name into word tokens."""
    return _project_record_columns(spark, data_dir, "name", words=name_words("name"))


def canonicalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each record's name and replace synonyms with their canonical form."""
    return _project_record_columns(
        spark, data_dir, "name", name_keywords=name_keywords("name")
    )


def parse_seed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's manually entered, comma-separated seed keywords."""
    return _project_record_columns(
        spark, data_dir, "search_keywords", seeds=split_on_commas("search_keywords")
    )


def build_search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's keyword list alongside its source columns."""
    products = filter_headers(_load_runs(spark, data_dir))
    return products.select(
        *RECORD_KEY,
        "search_keywords",
        "product",
        "name",
        keyword_list().alias("keywords")
    )


def build_variant_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's option string alongside its source columns."""
    variants = filter_variants(_load_runs(spark, data_dir))
    return variants.select(
        *RECORD_KEY,
        "color",
        "size",
        "width",
        "header_item_type",
        option_string().alias("options")
    )


def variant_price_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's price, its header price and the resulting price override."""
    variants = filter_variants(_load_runs(spark, data_dir))
    return variants.select(
        *RECORD_KEY, "price", "header_price", price_override().alias("price_override")
    )


def check_orphan_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants with no header row. A single orphan causes its whole file to be rejected."""
    return _get_diagnostics_by_code(spark, data_dir, validation.ORPHAN_VARIANT)


def check_missing_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that are skipped because they have no barcode."""
    return _get_diagnostics_by_code(spark, data_dir, validation.MISSING_BARCODE)


def check_unknown_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that fall back to default shipping values because their item type is unknown."""
    return _get_diagnostics_by_code(spark, data_dir, validation.UNKNOWN_ITEM_TYPE)


def summarize_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each staging file's status and its product, variant and skipped record counts."""
    staging = read_table(spark, data_dir, "staging_rows")
    return validation.summarize_file_outcomes(staging, segment_runs(staging))


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_runs(read_table(spark, data_dir, "staging_rows"))


def _get_diagnostics_by_code(
    spark: SparkSession, data_dir: str, code: str
) -> DataFrame:
    return (
        validation.build_diagnostics(_load_runs(spark, data_dir))
        .filter(col("code") == code)
        .drop("is_first_fatal")
    )


def _project_record_columns(
    spark: SparkSession, data_dir: str, *inputs: str, **cells: Column
) -> DataFrame:
    records = read_table(spark, data_dir, "staging_rows").fillna(
        "", subset=list(STAGING_HEADERS)
    )
    return records.select(*RECORD_KEY, *inputs).withColumns(cells)
