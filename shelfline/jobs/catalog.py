"""Incrementally update the storefront catalog and price history from staging files.

Loads into both tables are idempotent and order-independent: a table's contents depend only on the
set of files ingested.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.functions.prices import format_price
from shelfline.jobs.loads import split_into_file_batches
from shelfline.layouts import FIRST_DATA_ROW, PRICE_UPDATE_HEADERS
from shelfline.operators.ordering import number_rows
from shelfline.plans.history import (
    SUBMISSION_ORDER,
    get_latest_items,
    price_periods,
    get_submitted_prices,
)
from shelfline.reports.prices import compute_price_corrections
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.sources.csv_files import publish_csv
from shelfline.sources.stored_table import StoredTable, refresh_derived_table
from shelfline.storage.scratch import stash

CATALOG_SCHEMA = (
    "item string, sku string, parent_sku string, name string, options string, price string, upc_ean string, "
    "source_file string, saved_at timestamp_ntz, row_num bigint"
)
SUBMISSIONS_SCHEMA = "barcode string, saved_at timestamp_ntz, price decimal(19,2), source_file string, row_num bigint"
PERIODS_SCHEMA = "barcode string, valid_from timestamp_ntz, valid_to timestamp_ntz, price decimal(19,2)"
LOADS = 3


def catalog_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the stored catalog table, which keeps the most recently saved version of each item."""
    return StoredTable(
        spark, path, CATALOG_SCHEMA, key=["sku", "item"], latest_by=SUBMISSION_ORDER
    )


def merge_into_catalog(
    staging: DataFrame,
    path: str,
    num_batches: int = LOADS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the feeds of complete staging files into the catalog at ``path``, and return the catalog.

    Args:
        num_batches: Number of batches to merge the files in. Each batch is committed atomically.
    """
    catalog = catalog_table(staging.sparkSession, path)
    for batch in split_into_file_batches(staging, num_batches):
        catalog.load(get_latest_items(batch, rules))
    return catalog.read().drop("row_num")


def export_price_update(
    catalog: DataFrame, tickets: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replace the CSV at ``output`` with corrections that sync catalog prices to the POS, and return the detail rows."""
    corrections = stash(
        compute_price_corrections(
            stash(catalog.select("item", "sku", "parent_sku", "price")), tickets, rules
        )
    )
    numbered_rows = number_rows(corrections, [col("sku")], "row_num", FIRST_DATA_ROW)
    publish_csv(
        numbered_rows.withColumn("new_price", format_price("new_price")),
        PRICE_UPDATE_HEADERS,
        output,
    )
    return numbered_rows.drop("row_num")


def update_price_history(staging: DataFrame, history_dir: str) -> DataFrame:
    """Merge staging records into ``<history_dir>/periods`` and return the full price history.

    Every submitted price is retained in ``<history_dir>/submissions`` so that a late-arriving file
    can split a validity period. Periods are recomputed only for barcodes in the new records.
    """
    spark = staging.sparkSession
    make_barcode_table = partial(StoredTable, spark, lookup=["barcode"])
    submissions = make_barcode_table(
        f"{history_dir}/submissions",
        SUBMISSIONS_SCHEMA,
        ["barcode", "saved_at"],
        SUBMISSION_ORDER,
    )
    periods = make_barcode_table(
        f"{history_dir}/periods", PERIODS_SCHEMA, key=["barcode", "valid_from"]
    )
    refresh_derived_table(
        submissions, stash(get_submitted_prices(staging)), periods, price_periods
    )
    return periods.read()
