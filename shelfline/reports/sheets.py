"""Checks on manually maintained staging sheets: duplicates, changes between revisions and POS mismatches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    struct,
    when,
)

from shelfline.functions.aggregates import has_multiple_values
from shelfline.functions.prices import format_price, parse_price
from shelfline.functions.text import null_to_empty, normalize_code
from shelfline.operators.joins import (
    anti_join,
    flag_matches,
    keep_matches,
    salted_join,
    skew_join,
)
from shelfline.operators.ordering import block_index, top_per_group
from shelfline.plans.feed import PRODUCT, build_feed
from shelfline.plans.pos import get_store_tickets, get_upcs
from shelfline.plans.runs import RECORD_KEY
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.storage.scratch import stash

# Columns compared to detect whether a variant changed between two sheets.
VARIANT_COLUMNS = ("price", "upc", "size", "width", "color")
MAX_SALTS = 8192


def duplicate_feed_skus(staging: DataFrame) -> DataFrame:
    """Return the duplicate SKUs in each source file's feed, with the cause of the duplication."""
    cause = (
        when(bool_or(col("item") == PRODUCT), "product_code")
        .when(has_multiple_values("run_start"), "several_products")
        .when(has_multiple_values("upc_ean"), "several_upcs")
        .otherwise("repeated")
    )
    return (
        build_feed(staging, keep=["run_start"])
        .groupBy("source_file", normalize_code("sku").alias("sku"))
        .agg(
            count("*").alias("feed_rows"),
            F.min("row_num").alias("first_row"),
            cause.alias("cause"),
        )
        .filter((col("sku") != "") & (col("feed_rows") > 1))
    )


def diff_sheet_revisions(staging: DataFrame) -> DataFrame:
    """Return the variants added, removed or changed between the two latest sheets that contain each product."""
    records = staging.select(
        normalize_code("product").alias("product"),
        normalize_code("primary_barcode").alias("barcode"),
        struct(*(null_to_empty(name).alias(name) for name in VARIANT_COLUMNS)).alias(
            "cells"
        ),
        "saved_at",
        *RECORD_KEY,
        pmod(block_index("row_num"), lit(MAX_SALTS)).alias("salt"),
    ).filter(col("product") != "")

    # Salt the join to spread out a product's rows in a large sheet, using only the salts present in those rows.
    sheets = records.groupBy("product", "source_file").agg(
        F.max("saved_at").alias("saved_at"), collect_set("salt").alias("salts")
    )
    latest_revisions = (
        top_per_group(sheets, ["product"], [desc("saved_at"), desc("source_file")], 2)
        .groupBy("product")
        .agg(
            max_by("source_file", "place").alias("old_file"),
            min_by("source_file", "place").alias("new_file"),
            collect_list(struct("source_file", "salts")).alias("both"),
        )
        .filter(size("both") == 2)
        .select("product", "old_file", "new_file", inline("both"))
        .withColumn("salt", explode("salts"))
    )

    def get_last_values(file_column: str) -> Column:
        return max_by(
            "cells", when(col("source_file") == col(file_column), col("row_num"))
        )

    old, new = col("old"), col("new")
    return (
        records.filter(col("barcode") != "")
        .join(latest_revisions, ["product", "source_file", "salt"])
        .groupBy("product", "barcode", "old_file", "new_file")
        .agg(
            get_last_values("old_file").alias("old"),
            get_last_values("new_file").alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "product",
            "barcode",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change"),
            "old_file",
            "new_file",
            old["price"].alias("old_price"),
            new["price"].alias("new_price"),
        )
    )


def find_pos_mismatches(
    staging: DataFrame,
    tickets: DataFrame,
    sku_lookups: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the variants whose barcode, style, price or UPC does not match the POS, one row per issue.

    Each variant is unpivoted into up to three checks, which are anti-joined against the POS values
    for its barcode. Every unmatched check is an issue. This avoids comparing a variant with each ticket.
    """
    barcode, upc = col("barcode"), col("upc")
    variants = staging.select(
        *RECORD_KEY,
        normalize_code("primary_barcode").alias("barcode"),
        normalize_code("product").alias("style"),
        parse_price("price").alias("price"),
        normalize_code("upc").alias("upc"),
    ).filter(barcode != "")

    store_tickets = get_store_tickets(tickets, rules).select(
        normalize_code("lookup").alias("barcode"),
        normalize_code("style").alias("style"),
        "price",
        "sku_id",
    )
    sku_upcs = stash(
        get_upcs(sku_lookups, rules)
        .withColumn("upc", normalize_code("upc"))
        .filter(upc != "")
        .distinct()
    )
    matched_tickets = keep_matches(
        store_tickets, variants.select("barcode"), salted_join
    ).distinct()
    pos_records = stash(
        flag_matches(matched_tickets, sku_upcs.select("sku_id"), "has_upc")
    )

    def build_check(issue: str, value: Column | None = None) -> Column:
        """Build an ``(issue, value)`` struct that must match the POS to pass. A check with no value always fails."""
        return struct(lit(issue).alias("issue"), lit(value).alias("value"))

    style_check = build_check("wrong_style", col("style"))
    price_check = build_check("wrong_price", format_price("price"))
    upc_check = build_check("wrong_upc", upc)
    pos_values = pos_records.select(
        "barcode", inline(array(style_check, price_check))
    ).union(
        _match_barcode_upc_pairs(pos_records, sku_upcs, variants).select(
            "barcode", inline(array(upc_check))
        )
    )

    optional_upc_check = when(upc != "", upc_check).when(
        col("has_upc"), build_check("missing_upc")
    )
    check_array = when(
        col("has_upc").isNull(), array(build_check("unknown_barcode"))
    ).otherwise(array_compact(array(style_check, price_check, optional_upc_check)))
    barcodes = pos_records.groupBy("barcode").agg(bool_or("has_upc").alias("has_upc"))
    checks = salted_join(variants, barcodes, "barcode", "left").select(
        *RECORD_KEY, "barcode", inline(check_array)
    )
    return anti_join(checks, pos_values).select(*RECORD_KEY, "issue")


def _match_barcode_upc_pairs(
    tickets: DataFrame, sku_upcs: DataFrame, variants: DataFrame
) -> DataFrame:
    """Return the ``(barcode, upc)`` pairs in ``variants`` where both codes belong to the same SKU.

    Barcodes and UPCs are both many-to-many with SKUs and can be heavily skewed. To limit join fan-out,
    each pair is joined on the code with fewer SKUs, and those candidates are filtered by the other code.
    """
    sku_mappings = {
        "barcode": stash(tickets.select("barcode", "sku_id").distinct()),
        "upc": sku_upcs,
    }
    pairs = variants.select(*sku_mappings).distinct()
    for key, skus in sku_mappings.items():
        pairs = skew_join(
            pairs, skus.groupBy(key).agg(count("*").alias(f"{key}_skus")), key
        )
    selective_key = when(col("barcode_skus") <= col("upc_skus"), "barcode").otherwise(
        "upc"
    )
    pairs = stash(pairs.select(*sku_mappings, selective_key.alias("rarer")))

    def match_pairs(key: str, other_key: str) -> DataFrame:
        candidates = salted_join(
            pairs.filter(col("rarer") == key),
            sku_mappings[key],
            key,
            right_may_be_hot=True,
        )
        return keep_matches(candidates, sku_mappings[other_key]).select(*sku_mappings)

    return match_pairs("barcode", "upc").union(match_pairs("upc", "barcode"))
