"""Filters and joins on the POS tables, shared by several plans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfline.functions.pos import (
    is_source_store,
    in_sellable_season,
    is_active,
    is_upc,
)
from shelfline.functions.text import fold, is_blank
from shelfline.operators.joins import keep_matches, salted_join
from shelfline.rules import DEFAULT_RULES, Rules


def get_store_tickets(tickets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the tickets of the storefront's source store."""
    return tickets.filter(is_source_store(rules))


def get_active_styles(styles: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the styles that are still sold."""
    return styles.filter(is_active(rules))


def get_sellable_tickets(
    tickets: DataFrame, styles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the tickets with an active style and a season that is sold online."""
    in_season = tickets.filter(in_sellable_season(rules))
    return keep_matches(
        in_season, get_active_styles(styles, rules).select("style_id"), salted_join
    )


def join_style_master(tickets: DataFrame, styles: DataFrame) -> DataFrame:
    """Inner-join tickets to the style master, adding ``master_style`` and ``status_finish``."""
    master = styles.select(
        "style_id", col("style").alias("master_style"), "status_finish"
    )
    return salted_join(tickets, master, "style_id")


def get_upcs(sku_lookups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return ``(sku_id, upc)`` for every UPC row, without normalizing or deduplicating."""
    return sku_lookups.filter(is_upc(rules)).select(
        "sku_id", col("lookup").alias("upc")
    )


def normalize_key_list(key_list: DataFrame, output_column: str) -> DataFrame:
    """Normalize a single-column key list for POS comparison, dropping blanks and keeping duplicates."""
    (column,) = key_list.columns
    return key_list.filter(~is_blank(column)).select(fold(column).alias(output_column))


def filter_by_key_list(df: DataFrame, column: str, key_list: DataFrame) -> DataFrame:
    """Keep rows whose normalized ``column`` is in a single-column key list. Keys are literals, never patterns."""
    return keep_matches(
        df.withColumn("_key", fold(column)),
        normalize_key_list(key_list, "_key"),
        salted_join,
    ).drop("_key")
