"""Checks on how a style's tickets would appear on the storefront."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode_outer,
    greatest,
    inline,
    lit,
    nullif,
    struct,
    upper,
)

from shelfline.functions.aggregates import has_multiple_values
from shelfline.functions.pos import clean_color, clean_size, item_type, item_type_rule
from shelfline.functions.text import fold, fold_or_empty, null_to_empty
from shelfline.operators.tiling import build_tiles
from shelfline.plans.pos import get_sellable_tickets, get_store_tickets
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.storage.scratch import stash

OPTIONS = ("color", "size", "width")
OPTIONS_PER_TILE = 32


def find_duplicate_options(
    tickets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return option combinations shared by multiple SKUs of a style, flagging duplicates caused by cleaning."""
    return (
        _get_storefront_options(tickets, rules)
        .groupBy("style", *OPTIONS)
        .agg(
            count_distinct("sku_id").alias("skus"),
            F.min("sku_id").alias("first_sku_id"),
            has_multiple_values(fold("siz"), fold("attr1")).alias("by_cleaning"),
        )
        .filter(col("skus") > 1)
    )


def find_missing_option_combinations(
    tickets: DataFrame, rules: Rules = DEFAULT_RULES, edge: int = OPTIONS_PER_TILE
) -> DataFrame:
    """Return each style's selectable color, size and width combinations that have no SKU."""
    existing_variants = stash(
        _get_storefront_options(tickets, rules).select("style", *OPTIONS).distinct()
    )

    def build_option_struct(option: str) -> Column:
        value = nullif(col(option), lit(""))
        return struct(
            *((value if name == option else lit(None)).alias(name) for name in OPTIONS)
        )

    option_values = existing_variants.select(
        "style", inline(array(*map(build_option_struct, OPTIONS)))
    ).distinct()
    combinations = build_tiles(option_values, "style", OPTIONS, edge)
    for option in OPTIONS:
        combinations = combinations.withColumn(option, explode_outer(option))
    return combinations.fillna("", subset=list(OPTIONS)).join(
        existing_variants, existing_variants.columns, "left_anti"
    )


def style_conflicts(
    tickets: DataFrame, styles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return styles with conflicting ticket attributes, which make the product header arbitrary or split a run.

    Trailing spaces in a brand are significant, because the extract sorts on the quoted brand value.
    """
    attributes = {
        "style_ids": col("style_id"),
        "descriptions": fold_or_empty("description"),
        "types": struct(fold_or_empty("typ"), fold_or_empty("of2")),
        "brands": upper(null_to_empty("brand")),
    }
    return (
        get_sellable_tickets(
            get_store_tickets(tickets, rules).dropna(subset=["style"]), styles, rules
        )
        .select(
            fold("style").alias("style"),
            *(expr.alias(name) for name, expr in attributes.items())
        )
        .distinct()
        .groupBy("style")
        .agg(*(count_distinct(name).alias(name) for name in attributes))
        .filter(greatest(*attributes) > 1)
        .withColumn("may_abort_feed", col("brands") > 1)
    )


def item_type_review(tickets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the item type, matching rule, and style and SKU counts for each product type and market group."""
    return (
        tickets.groupBy(
            fold_or_empty("typ").alias("typ"), fold_or_empty("of2").alias("of2")
        )
        .agg(
            count_distinct("style_id").alias("styles"),
            count_distinct("sku_id").alias("skus"),
        )
        .withColumns({"rule": item_type_rule(rules), "item_type": item_type(rules)})
        .select("typ", "of2", "rule", "item_type", "styles", "skus")
    )


def _get_storefront_options(tickets: DataFrame, rules: Rules) -> DataFrame:
    """Return the source store's tickets with style and options normalized as the storefront compares them."""
    return (
        get_store_tickets(tickets, rules)
        .dropna(subset=["style"])
        .withColumns(
            {
                "style": fold("style"),
                "color": fold(clean_color("attr1")),
                "size": fold(clean_size("siz")),
                "width": fold_or_empty("attr2"),
            }
        )
    )
