"""Data quality checks for POS barcodes and UPCs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, lpad, rtrim, when

from shelfline.functions.barcodes import UPC_LENGTH, normalize_barcode, upc_status
from shelfline.functions.text import fold_or_empty, null_to_empty
from shelfline.operators.joins import skew_join
from shelfline.plans.pos import get_store_tickets, get_upcs
from shelfline.rules import DEFAULT_RULES, Rules


def validate_upcs(sku_lookups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Validate each SKU's UPCs, setting ``usable_code`` for those valid or only missing a leading zero."""
    code, status = col("code"), col("status")
    usable_code = when(status == "valid", code).when(
        status == "lost_zero", lpad(code, UPC_LENGTH, "0")
    )
    return (
        get_upcs(sku_lookups, rules)
        .select("sku_id", null_to_empty(rtrim("upc")).alias("code"))
        .distinct()
        .withColumn("status", upc_status(code))
        .withColumn("usable_code", usable_code)
    )


def shared_barcodes(
    tickets: DataFrame, sku_lookups: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find barcodes and UPCs that map to more than one SKU."""
    primary_barcodes = tickets.select(
        normalize_barcode("lookup").alias("code"),
        "sku_id",
        lit(True).alias("is_primary"),
    )
    upcs = get_upcs(sku_lookups, rules).select(
        normalize_barcode("upc"), "sku_id", lit(False)
    )
    return (
        primary_barcodes.union(upcs)
        .filter(col("code") != "")
        .groupBy("code", "sku_id")
        .agg(
            bool_or("is_primary").alias("as_primary"),
            bool_or(~col("is_primary")).alias("as_upc"),
        )
        .groupBy("code")
        .agg(
            count("*").alias("skus"),
            count_if("as_primary").alias("as_primary"),
            count_if("as_upc").alias("as_upc"),
            F.min("sku_id").alias("first_sku_id"),
        )
        .filter(col("skus") > 1)
    )


def vendor_code_coverage(
    tickets: DataFrame, sku_lookups: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count SKUs per vendor and brand that a feed would skip, export without a UPC or duplicate."""
    skus = (
        get_store_tickets(tickets, rules)
        .groupBy(
            fold_or_empty("of6").alias("vendor"),
            fold_or_empty("brand").alias("brand"),
            "sku_id",
        )
        .agg(bool_or(fold_or_empty("lookup") != "").alias("has_barcode"))
    )
    upc_stats = (
        get_upcs(sku_lookups, rules)
        .groupBy("sku_id")
        .agg(
            count("*").alias("upc_rows"),
            bool_or(fold_or_empty("upc") != "").alias("has_upc"),
        )
    )
    return (
        skew_join(skus, upc_stats, "sku_id", "left")
        .groupBy("vendor", "brand")
        .agg(
            count("*").alias("skus"),
            count_if(~col("has_barcode")).alias("without_barcode"),
            (count("*") - count_if("has_upc")).alias("without_upc"),
            count_if(col("upc_rows") > 1).alias("doubled"),
        )
        .withColumn("upc_coverage", 1 - col("without_upc") / col("skus"))
    )
