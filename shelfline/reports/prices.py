"""Data quality checks on ticket prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from shelfline.functions.pos import is_source_store
from shelfline.functions.prices import parse_price
from shelfline.functions.text import null_to_empty, normalize_code
from shelfline.operators.joins import salted_join
from shelfline.operators.medians import lower_median
from shelfline.plans.feed import PRODUCT, VARIANT
from shelfline.plans.pos import get_store_tickets
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.storage.scratch import stash


def store_price_differences(
    tickets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the SKU and store pairs whose lowest price differs from the price sent to the storefront."""
    online_price = col("online_price")
    store_price = col("store_price")
    # The aggregation leaves one row per SKU and store, so each window partition is small.
    source_store_price = F.max(when(is_source_store(rules), store_price)).over(
        Window.partitionBy("sku_id")
    )
    return (
        tickets.dropna(subset=["price"])
        .groupBy("sku_id", "store_id")
        .agg(F.min("price").alias("store_price"))
        .select(
            "sku_id",
            "store_id",
            source_store_price.alias("online_price"),
            "store_price",
        )
        .filter(store_price != online_price)
        .withColumn("difference", store_price - online_price)
        .withColumn(
            "ratio", try_divide(store_price.cast("double"), online_price.cast("double"))
        )
    )


def compute_price_corrections(
    catalog: DataFrame, tickets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return catalog variants whose displayed price is not the lowest POS price, with the ``new_price`` to set.

    A variant with no price falls back to its parent product's price and is flagged as ``inherited``.
    """
    pos_prices = (
        get_store_tickets(tickets, rules)
        .filter(col("price") > 0)
        .groupBy(normalize_code("lookup").alias("sku"))
        .agg(F.min("price").alias("new_price"))
    )
    products = (
        catalog.filter(col("item") == PRODUCT)
        .select("sku", "price")
        .toDF("parent_sku", "product_price")
    )
    variants = catalog.filter(col("item") == VARIANT).select(
        "sku", "parent_sku", "price"
    )
    is_inherited = col("price") == ""
    shown_price = when(is_inherited, null_to_empty("product_price")).otherwise(
        col("price")
    )
    return (
        salted_join(variants, products, "parent_sku", "left")
        .join(pos_prices, "sku")
        .select(
            "sku",
            "parent_sku",
            shown_price.alias("shown_price"),
            is_inherited.alias("inherited"),
            "new_price",
        )
        .filter(~parse_price("shown_price").eqNullSafe(col("new_price")))
    )


def find_price_outliers(
    tickets: DataFrame, factor: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return prices that are null, non-positive, or more than ``factor`` times above or below the style median."""
    price = col("price")
    median = col("median_price")
    tickets_with_style = get_store_tickets(tickets, rules).dropna(subset=["style_id"])
    prices = stash(tickets_with_style.select("style_id", "sku_id", "price").distinct())
    medians = lower_median(
        prices.filter(price > 0), "style_id", "price", "median_price"
    )
    problem = (
        when(price.isNull(), "missing")
        .when(price <= 0, "not_positive")
        .when(price > median * factor, "too_high")
        .when(price * factor < median, "too_low")
    )
    return (
        salted_join(prices, medians, "style_id", "left")
        .withColumn("problem", problem)
        .dropna(subset=["problem"])
    )
