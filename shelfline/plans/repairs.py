"""Repair data entry errors in manually maintained sheets where the fix is unambiguous.

The feed uses sheet values verbatim: an extra space in a code or a missing header invalidates the
whole file, and ``10.5`` under a header's ``10.50`` becomes a price override. These plans propose
corrections and leave values they cannot repair unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, upper

from shelfline.functions.prices import repair_price
from shelfline.functions.text import is_blank, strip, normalize_code
from shelfline.layouts import STAGING_HEADERS
from shelfline.operators.joins import keep_matches, salted_join, skew_join
from shelfline.operators.ordering import first_per_group
from shelfline.plans.extract import HEADER_PRIORITY, build_header_rows
from shelfline.plans.history import latest_first_order
from shelfline.plans.pos import get_store_tickets
from shelfline.plans.runs import RECORD_KEY, filter_headers, segment_runs
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.storage.scratch import stash

HEADER_COLUMNS = ("search_keywords", "name", "price", "item_type")


def find_price_repairs(staging: DataFrame) -> DataFrame:
    """Return each price that is not in canonical format, with its ``repaired`` value or null if unparseable."""
    prices = staging.filter(~is_blank("price")).select(
        *RECORD_KEY, "price", repair_price("price").alias("repaired")
    )
    return prices.filter(~col("price").eqNullSafe(col("repaired")))


def clean_codes_and_prices(staging: DataFrame) -> DataFrame:
    """Trim whitespace from product codes and convert parseable prices to canonical format."""
    return staging.withColumns(
        {"product": strip("product"), "price": coalesce(repair_price("price"), "price")}
    )


def recover_missing_headers(
    staging: DataFrame, tickets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a header to insert before each barcoded record that still starts a run after codes are cleaned.

    ``origin`` is ``sheet`` for the product's most recently saved header with a name, falling back to
    ``pos``. If neither source has the product, it is ``none`` and the header columns are null.
    """
    run_headers = stash(
        filter_headers(segment_runs(clean_codes_and_prices(staging))).select(
            *RECORD_KEY,
            "saved_at",
            "product",
            upper("product").alias("code"),
            "has_barcode",
            *HEADER_COLUMNS
        )
    )
    orphans = run_headers.filter("has_barcode").select(*RECORD_KEY, "product", "code")
    orphan_codes = orphans.filter(col("code") != "").select("code")

    sheet_headers = keep_matches(
        run_headers.filter(~is_blank("name")), orphan_codes
    ).withColumn("origin", lit("sheet"))
    normalized_tickets = get_store_tickets(tickets, rules).withColumn(
        "style", normalize_code("style")
    )
    pos_headers = build_header_rows(
        keep_matches(normalized_tickets, orphan_codes.toDF("style"), salted_join), rules
    ).select(col("product").alias("code"), *HEADER_COLUMNS, lit("pos").alias("origin"))
    # POS headers have a null saved_at, so they sort after all sheet headers.
    latest_headers = first_per_group(
        sheet_headers.unionByName(pos_headers, allowMissingColumns=True),
        ["code"],
        latest_first_order(),
    )
    recovered = skew_join(
        orphans,
        latest_headers.select("code", "origin", *HEADER_COLUMNS),
        "code",
        "left",
    )
    return recovered.drop("code").fillna({"origin": "none"})


def repair_sheets(
    staging: DataFrame, tickets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all cleaned records plus ``restored`` headers, each with the ``row_num`` of the record it precedes."""
    cleaned = clean_codes_and_prices(staging).select(
        *RECORD_KEY, lit(False).alias("restored"), *STAGING_HEADERS
    )
    restored = (
        recover_missing_headers(staging, tickets, rules)
        .filter(col("origin") != "none")
        .drop("origin")
        .withColumns({"restored": lit(True), "row_priority": lit(HEADER_PRIORITY)})
    )
    return cleaned.unionByName(restored, allowMissingColumns=True).fillna("")
