"""Resolve the styles listed on the storefront and track changes to that list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from shelfline.functions.aggregates import total
from shelfline.functions.pos import style_literal
from shelfline.functions.text import fold, fold_or_empty, is_blank, null_to_empty
from shelfline.operators.joins import keep_matches, salted_join, skew_join
from shelfline.plans.feed import PRODUCT, build_feed
from shelfline.plans.pos import (
    get_active_styles,
    normalize_key_list,
    filter_by_key_list,
    get_store_tickets,
    join_style_master,
)
from shelfline.rules import DEFAULT_RULES, Rules


def resolve_barcodes(
    tickets: DataFrame,
    styles: DataFrame,
    barcode_list: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Resolve a single-column barcode list to active styles, returning each code and its SQL literal."""
    matched = filter_by_key_list(
        get_store_tickets(tickets, rules), "lookup", barcode_list
    ).select("style_id")
    resolved = deduplicate_style_codes(
        keep_matches(get_active_styles(styles, rules), matched)
    )
    return resolved.withColumn("style_literal", style_literal("style"))


def deduplicate_style_codes(styles: DataFrame) -> DataFrame:
    """Deduplicate by normalized ``style`` code, keeping the spelling that sorts first. Null is treated as ''."""
    return (
        styles.groupBy(fold_or_empty("style"))
        .agg(F.min(null_to_empty("style")).alias("style"))
        .select("style")
    )


def build_barcode_style_lookup(
    tickets: DataFrame, styles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a lookup of distinct, normalized ``(barcode, style)`` pairs for active styles."""
    resolvable = join_style_master(
        get_store_tickets(tickets, rules), get_active_styles(styles, rules)
    )
    return resolvable.select(
        fold("lookup").alias("barcode"), fold_or_empty("master_style").alias("style")
    ).distinct()


def diff_style_lists(old_list: DataFrame, new_list: DataFrame) -> DataFrame:
    """Compare two single-column style lists and label each code as added, removed or kept."""
    entries = normalize_key_list(old_list, "styleid").withColumn("is_old", lit(True))
    entries = entries.union(
        normalize_key_list(new_list, "styleid").withColumn("is_old", lit(False))
    )
    old_row_count = count_if("is_old")
    change = (
        when(old_row_count == 0, "added")
        .when(bool_and("is_old"), "removed")
        .otherwise("kept")
    )
    return entries.groupBy("styleid").agg(
        change.alias("change"), old_row_count.alias("old_rows")
    )


def merge_exported_styles(listed_styles: DataFrame, staging: DataFrame) -> DataFrame:
    """Merge codes exported from staging with the listed codes, labelling each inserted, matched or untouched."""
    exported = (
        build_feed(staging, keep=["saved_at"])
        .filter((col("item") == PRODUCT) & ~is_blank("sku"))
        .select(
            fold("sku").alias("styleid"), "saved_at", lit(True).alias("is_exported")
        )
    )
    listed = normalize_key_list(listed_styles, "styleid").withColumn(
        "is_exported", lit(False)
    )
    action = when(bool_and("is_exported"), "inserted").when(
        bool_or("is_exported"), "matched"
    )
    return (
        exported.unionByName(listed, allowMissingColumns=True)
        .groupBy("styleid")
        .agg(
            action.otherwise("untouched").alias("action"),
            F.min("saved_at").alias("first_exported_at"),
        )
    )


def get_stock_by_barcode(
    barcode_list: DataFrame,
    tickets: DataFrame,
    sku_report: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sum the units on hand across all stores for each listed barcode found in the source store."""
    skus = get_store_tickets(tickets, rules).select(
        fold("lookup").alias("barcode"), "sku_id"
    )
    listed_skus = keep_matches(
        skus, normalize_key_list(barcode_list, "barcode"), salted_join
    ).distinct()
    stock = sku_report.groupBy("sku_id").agg(F.sum("qoh").alias("units"))
    return (
        skew_join(listed_skus, stock, "sku_id", "left")
        .groupBy("barcode")
        .agg(count("*").alias("skus"), total("units").alias("on_hand"))
        .withColumn("current_stock", greatest("on_hand", lit(0)))
    )
