"""Reports on the outcome of each entry in a style list or barcode list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    when,
)

from shelfline.functions.aggregates import total
from shelfline.functions.pos import is_source_store, in_sellable_season
from shelfline.functions.text import fold
from shelfline.operators.edits import count_single_edit_matches
from shelfline.operators.joins import anti_join, flag_matches, keep_matches, salted_join
from shelfline.operators.ordering import first_per_group
from shelfline.plans.pos import get_active_styles, normalize_key_list
from shelfline.rules import DEFAULT_RULES, Rules

# Barcode match outcomes, from highest to lowest priority.
BARCODE_OUTCOMES = [
    "resolved",
    "no_active_style",
    "other_stores_only",
    "alternate_code",
]


def style_request_outcomes(
    style_list: DataFrame,
    tickets: DataFrame,
    styles: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Label each requested style as extracted, or with the rule that excludes it from the extract."""
    ticket_stats = tickets.groupBy(fold("style").alias("style_key"), "style_id").agg(
        bool_or(is_source_store(rules)).alias("in_store"),
        count_if(is_source_store(rules) & in_sellable_season(rules)).alias("in_season"),
    )
    style_stats = (
        flag_matches(
            ticket_stats, get_active_styles(styles, rules).select("style_id"), "active"
        )
        .groupBy("style_key")
        .agg(
            bool_or("in_store").alias("in_store"),
            bool_or(col("in_store") & col("active")).alias("active"),
            total(when(col("active"), col("in_season"))).alias("eligible_tickets"),
        )
    )
    outcome = (
        when(col("in_store").isNull(), "unknown")
        .when(~col("in_store"), "other_stores_only")
        .when(~col("active"), "inactive")
        .when(col("eligible_tickets") == 0, "out_of_season")
        .otherwise("extracted")
    )
    return (
        normalize_key_list(style_list, "style_key")
        .groupBy("style_key")
        .agg(count("*").alias("times_requested"))
        .join(style_stats, "style_key", "left")
        .fillna(0, subset=["eligible_tickets"])
        .select(
            "style_key", "times_requested", outcome.alias("outcome"), "eligible_tickets"
        )
    )


def suggest_style_keys(
    style_list: DataFrame, styles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each unknown requested style code, count the active codes a single edit away and suggest one."""
    unknown_keys = anti_join(
        normalize_key_list(style_list, "key").distinct(),
        styles.select(fold("style").alias("key")),
    )
    active_codes = normalize_key_list(
        get_active_styles(styles, rules).select("style"), "code"
    ).distinct()
    return unknown_keys.join(
        count_single_edit_matches(unknown_keys, active_codes), "key", "left"
    ).select(
        col("key").alias("style_key"),
        coalesce("matches", lit(0)).alias("candidates"),
        col("first_match").alias("suggestion"),
    )


def barcode_outcomes(
    barcode_list: DataFrame,
    tickets: DataFrame,
    styles: DataFrame,
    sku_lookups: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Classify each storefront barcode by whether it resolves to an active style or matches elsewhere in the POS."""
    barcodes = normalize_key_list(barcode_list, "barcode").distinct()
    barcode = fold("lookup").alias("barcode")
    get_rank = BARCODE_OUTCOMES.index

    ticket_matches = keep_matches(
        tickets.select(barcode, "sku_id", "style_id", "store_id"), barcodes, salted_join
    )
    ticket_rank = (
        when(~is_source_store(rules), get_rank("other_stores_only"))
        .when(col("active"), get_rank("resolved"))
        .otherwise(get_rank("no_active_style"))
    )
    alternate_codes = sku_lookups.select(
        barcode, "sku_id", lit(get_rank("alternate_code")).alias("rank")
    )
    ranked_matches = (
        flag_matches(
            ticket_matches.distinct(),
            get_active_styles(styles, rules).select("style_id"),
            "active",
        )
        .select("barcode", "sku_id", ticket_rank.alias("rank"))
        .union(keep_matches(alternate_codes, barcodes, salted_join))
        .groupBy("barcode", "rank")
        .agg(count_distinct("sku_id").alias("skus"), F.min("sku_id").alias("sku_id"))
    )
    return barcodes.join(
        first_per_group(ranked_matches, ["barcode"], ["rank"]), "barcode", "left"
    ).select(
        "barcode",
        coalesce(get(lit(BARCODE_OUTCOMES), "rank"), lit("unknown")).alias("outcome"),
        coalesce("skus", lit(0)).alias("skus"),
        "sku_id",
    )
