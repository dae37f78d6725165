"""Catalog history: the latest version of each item and the validity periods of each price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lag,
    lead,
    max_by,
    substring_index,
    when,
)

from shelfline.functions.prices import parse_price
from shelfline.functions.text import normalize_code
from shelfline.operators.ordering import first_per_group
from shelfline.plans.feed import VARIANT, build_feed
from shelfline.rules import DEFAULT_RULES, Rules

# The order in which staging records were submitted.
SUBMISSION_ORDER = ("saved_at", "source_file", "row_num")


def latest_first_order() -> list[Column]:
    """Return sort keys that put the most recently submitted record first."""
    return [desc(name) for name in SUBMISSION_ORDER]


def get_latest_items(staging: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the latest submitted feed row for each product and variant. Expects complete staging files."""
    feed = build_feed(staging, rules, keep=["saved_at", "header_product"])
    has_parent = (col("item") == VARIANT) & col("header_product").isNotNull()
    items = feed.select(
        "item",
        normalize_code("sku").alias("sku"),
        when(has_parent, normalize_code("header_product")).alias("parent_sku"),
        "name",
        "options",
        "price",
        "upc_ean",
        *SUBMISSION_ORDER,
    )
    return first_per_group(
        items.filter(col("sku") != ""), ["sku", "item"], latest_first_order()
    )


def get_submitted_prices(staging: DataFrame) -> DataFrame:
    """Return the last valid price submitted for each barcode and ``saved_at`` timestamp."""
    prices = staging.select(
        normalize_code("primary_barcode").alias("barcode"),
        parse_price("price").alias("price"),
        *SUBMISSION_ORDER,
    )
    valid_prices = prices.filter((col("barcode") != "") & col("price").isNotNull())
    return first_per_group(valid_prices, ["barcode", "saved_at"], latest_first_order())


def price_periods(prices: DataFrame) -> DataFrame:
    """Merge each barcode's consecutive equal prices from ``get_submitted_prices`` into validity periods.

    Periods are first built within each hour. Only an hour's first and last periods can cross its
    boundaries, so only those go through the per-barcode window, however often a barcode was submitted.
    """
    # Extract the hour from the string, because date functions would shift a local time in a daylight saving gap.
    hour = substring_index(col("valid_from").cast("string"), ":", 1)
    hour_window = Window.partitionBy("barcode", "hour").orderBy("valid_from")
    hourly_periods = (
        prices.select("barcode", col("saved_at").alias("valid_from"), "price")
        .withColumn("hour", hour)
        .withColumn("previous_price", lag("price").over(hour_window))
        .filter(~col("price").eqNullSafe(col("previous_price")))
        .withColumn("valid_to", lead("valid_from").over(hour_window))
    )
    is_boundary = col("previous_price").isNull() | col("valid_to").isNull()

    barcode_window = Window.partitionBy("barcode").orderBy("valid_from")
    merged_periods = (
        hourly_periods.filter(is_boundary)
        .withColumns(
            {
                "is_new": ~col("price").eqNullSafe(
                    coalesce("previous_price", lag("price").over(barcode_window))
                ),
                "valid_to": coalesce(
                    "valid_to", lead("valid_from").over(barcode_window)
                ),
            }
        )
        .withColumn("period", count_if("is_new").over(barcode_window))
        .groupBy("barcode", "period", "price")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )
    columns = ["barcode", "valid_from", "valid_to", "price"]
    return (
        hourly_periods.filter(~is_boundary)
        .select(*columns)
        .union(merged_periods.select(*columns))
    )
