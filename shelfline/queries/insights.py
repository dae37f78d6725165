"""Queries that group related styles, estimate catalog statistics and predict missing values."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.learning.categories import cluster_styles
from shelfline.learning.labels import predict_departments, predict_item_types
from shelfline.learning.pricing import estimate_style_prices
from shelfline.learning.priority import score_listing_priority
from shelfline.learning.synonyms import learn_synonyms
from shelfline.reports import estimates, families, keywords
from shelfline.sources.tables import read_table, read_tables


def pack_size_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group styles that represent the same product in different pack sizes."""
    return families.pack_size_families(read_table(spark, data_dir, "styles"))


def similar_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find styles with near-duplicate descriptions."""
    return families.find_similar_styles(read_table(spark, data_dir, "styles"))


def barcode_linked_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group styles linked directly or transitively by shared barcodes and UPCs."""
    return families.find_barcode_linked_styles(
        *read_tables(spark, data_dir, "tickets", "sku_lookups")
    )


def superseded_code_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each old code listed in a newer product's seed keywords to the current product."""
    return families.resolve_superseded_codes(
        read_table(spark, data_dir, "staging_rows")
    )


def approx_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct style, SKU and barcode counts per store and brand, with subtotals."""
    return estimates.estimate_catalog_counts(read_table(spark, data_dir, "tickets"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price quantiles per market group and product type, for use in price filters."""
    return estimates.compute_price_quantiles(read_table(spark, data_dir, "tickets"))


def approx_frequent_name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that are too frequent in product names to be useful search keywords."""
    return keywords.find_frequent_name_words(read_table(spark, data_dir, "tickets"))


def learn_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an item type for each product name."""
    return predict_item_types(read_table(spark, data_dir, "staging_rows"))


def learn_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a department for each style."""
    return predict_departments(read_table(spark, data_dir, "sku_report"))


def learn_style_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the retail price of each style."""
    return estimate_style_prices(read_table(spark, data_dir, "tickets"))


def learn_listing_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each style by its similarity to the styles already listed."""
    return score_listing_priority(
        *read_tables(spark, data_dir, "sku_report", "listed_styles")
    )


def learn_storefront_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active styles that have a description into draft storefront categories."""
    return cluster_styles(*read_tables(spark, data_dir, "styles", "tickets"))


def learn_keyword_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map abbreviations and spelling variants in product names to canonical keywords."""
    return learn_synonyms(*read_tables(spark, data_dir, "styles", "staging_rows"))
