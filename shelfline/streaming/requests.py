"""Streaming jobs that look up incoming key list entries in static POS tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfline.functions.text import fold
from shelfline.layouts import STAGING_HEADERS
from shelfline.operators.joins import salted_join
from shelfline.plans.extract import staging_rows
from shelfline.plans.listings import build_barcode_style_lookup
from shelfline.plans.pos import (
    normalize_key_list,
    get_sellable_tickets,
    get_store_tickets,
)
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.sources.stored_table import (
    StoredTable,
    build_indexed_table,
    refresh_derived_table,
)
from shelfline.storage.scratch import stash
from shelfline.streaming.batches import LiveTable, deduplicate_stream, start_stream

STAGING_SCHEMA = ", ".join(f"{name} string" for name in STAGING_HEADERS)


def extract_on_request(
    style_list: DataFrame,
    tickets: DataFrame,
    styles: DataFrame,
    sku_lookups: DataFrame,
    folder: str,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> LiveTable:
    """Append each style's staging rows to ``<folder>/staging`` when it is first requested.

    Staging rows for all eligible styles are precomputed at startup, so each batch only performs a lookup.
    """
    staging_df = staging_rows(
        get_sellable_tickets(get_store_tickets(tickets, rules), styles, rules),
        sku_lookups,
        rules,
    )
    lookup_table = build_indexed_table(
        staging_df.withColumn("style", fold("product")), "style"
    )
    staging_table = StoredTable(
        tickets.sparkSession, f"{folder}/staging", STAGING_SCHEMA
    )

    def apply_batch(new_keys_df: DataFrame, load_id: str) -> None:
        staging_table.load(lookup_table.read(new_keys_df), load_id=load_id)

    return LiveTable(
        start_stream(
            deduplicate_stream(normalize_key_list(style_list, "style")),
            apply_batch,
            folder,
            every,
        ),
        staging_table,
    )


def maintain_listed_styles(
    barcode_list: DataFrame,
    tickets: DataFrame,
    styles: DataFrame,
    folder: str,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> LiveTable:
    """Maintain ``<folder>/styles``, the table of styles that match the barcodes received so far.

    The streaming state holds a running count per barcode. Each batch recomputes the counts for the
    styles that its barcodes belong to.
    """
    lookup_table = build_indexed_table(
        build_barcode_style_lookup(tickets, styles, rules), "barcode"
    )
    make_table = partial(StoredTable, tickets.sparkSession, lookup=["style"])
    barcodes_table = make_table(
        f"{folder}/barcodes",
        "style string, barcode string, arrivals bigint",
        key=["style", "barcode"],
    )
    styles_table = make_table(
        f"{folder}/styles",
        "style string, barcodes bigint, arrivals bigint",
        key=["style"],
    )

    def aggregate_by_style(barcodes_df: DataFrame) -> DataFrame:
        return barcodes_df.groupBy("style").agg(
            count("*").alias("barcodes"), F.sum("arrivals").alias("arrivals")
        )

    def apply_batch(batch_df: DataFrame, load_id: str) -> None:
        matched_df = salted_join(
            lookup_table.read(batch_df.select("barcode")), batch_df, "barcode"
        )
        refresh_derived_table(
            barcodes_table, stash(matched_df), styles_table, aggregate_by_style, load_id
        )

    counts_df = (
        normalize_key_list(barcode_list, "barcode")
        .groupBy("barcode")
        .agg(count("*").alias("arrivals"))
    )
    return LiveTable(start_stream(counts_df, apply_batch, folder, every), styles_table)
