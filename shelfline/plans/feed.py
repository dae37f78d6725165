"""From segmented staging records to the rows of the storefront's import feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    map_from_entries,
    sequence,
    struct,
    transform,
    when,
)

from shelfline.functions.feed import (
    option_string,
    price_override,
    search_keywords,
    shipping_profile,
)
from shelfline.functions.text import ColumnOrName, name_words, strip
from shelfline.layouts import FEED_HEADERS
from shelfline.operators.joins import salted_join
from shelfline.operators.ordering import block_index
from shelfline.operators.packing import FAN_IN, pack_in_order
from shelfline.plans.runs import RECORD_KEY, segment_runs
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.storage.scratch import stash

PRODUCT = "Product"
VARIANT = "Variant"

# The cells that are the same on all Product rows, and on all Variant rows. A product arrives
# hidden and without stock, so that someone can finish it before shoppers see it.
PRODUCT_CONSTANTS = {
    "item": PRODUCT,
    "type": "physical",
    "inventory": "variant",
    "current_stock": "0",
    "free_shipping": "False",
    "fixed_shipping_cost": "0",
    "is_visible": "False",
    "is_featured": "False",
    "product_condition": "New",
    "show_product_condition": "False",
    "sort_order": "0",
}
VARIANT_CONSTANTS = {"item": VARIANT, "free_shipping": "False"}

EXPORT_DROP_COLUMNS = (
    "saved_at",
    "brand",
    "pref_vendor",
    "row_priority",
    "run_position",
    "header_product",
    "orphan_run",
)
UPLOAD_LIMIT = 100
SYNONYMS_COLUMN = "synonyms"


def build_feed(
    staging: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """The feed rows of all staging files, each with its ``source_file`` and ``row_num``."""
    return to_feed_rows(filter_exportable_records(segment_runs(staging)), rules, keep)


def with_synonyms(staging: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Give each record those ``(variant, keyword)`` synonyms, one per variant, that its name has use for.

    Every feed that is built from the result applies them. The table is joined, so it may be of any size.
    """
    variants = array_distinct(transform(name_words("name"), lambda word: lower(word)))
    used = salted_join(
        staging.select(*RECORD_KEY, explode(variants).alias("variant")),
        synonyms,
        "variant",
    )
    own = map_from_entries(collect_set(struct("variant", "keyword")))
    return staging.join(
        used.groupBy(*RECORD_KEY).agg(own.alias(SYNONYMS_COLUMN)), RECORD_KEY, "left"
    )


def prepare_export(staging: DataFrame) -> DataFrame:
    """Segment the records once, keeping what validating and exporting them will need."""
    return stash(segment_runs(staging).drop(*EXPORT_DROP_COLUMNS))


def filter_exportable_records(runs: DataFrame) -> DataFrame:
    """The records that reach a feed: headers and barcoded variants of files without an orphan."""
    return runs.filter(
        col("fatal_row").isNull() & (col("is_header") | col("has_barcode"))
    )


def to_feed_rows(
    records: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Turn each header into a Product row and each other record into a Variant row.

    Args:
        keep: Further columns to carry along, after the feed's own.
    """
    return records.select(*RECORD_KEY, *build_feed_columns(records, rules), *keep)


def build_feed_columns(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> list[Column]:
    """The feed's columns, as expressions over segmented records."""
    product = {
        **{name: lit(value) for name, value in PRODUCT_CONSTANTS.items()},
        **{
            name: value.cast("string")
            for name, value in shipping_profile(rules).items()
        },
        "name": strip("name"),
        "sku": col("product"),
        "price": col("price"),
        "search_keywords": search_keywords(
            rules, col(SYNONYMS_COLUMN) if SYNONYMS_COLUMN in records.columns else None
        ),
    }
    variant = {
        **{name: lit(value) for name, value in VARIANT_CONSTANTS.items()},
        "sku": col("primary_barcode"),
        "options": option_string(rules),
        "price": price_override(),
        "upc_ean": col("upc"),
    }
    return [
        when(col("is_header"), product.get(name, ""))
        .otherwise(variant.get(name, ""))
        .alias(name)
        for name in FEED_HEADERS
    ]


def assign_upload_batches(
    records: DataFrame, limit: int = UPLOAD_LIMIT, fan_in: int = FAN_IN
) -> DataFrame:
    """Share out the runs of exported records among upload batches of at most ``limit`` rows.

    Returns one row per run, with its ``batch_no``. A run is never divided, because the storefront
    attaches variants to the Product row above them. This runs the plan.
    """
    runs = records.groupBy("source_file", "run_start").agg(
        F.min("row_num").alias("first_row"),
        F.max("row_num").alias("last_row"),
        count("*").alias("size"),
        (F.min("feed_position") - 1).alias("offset"),
        F.max("feed_rows").alias("total"),
    )
    return pack_in_order(stash(runs), "source_file", limit, fan_in)


def with_batch_numbers(records: DataFrame, assigned: DataFrame) -> DataFrame:
    """Give exported records the ``batch_no`` of their run, and count their feed positions within that batch.

    A long run is joined block by block.
    """
    batch = Window.partitionBy("source_file", "batch_no")
    extents = assigned.withColumns(
        {
            "skipped": F.min("offset").over(batch),
            "batch_rows": F.sum("size").over(batch),
        }
    )
    # A struct makes the null run, the variants before a file's first header, equal to itself.
    run = struct("run_start").alias("run")
    blocks = sequence(
        block_index(col("offset") + 1), block_index(col("offset") + col("size"))
    )
    batches = extents.select(
        "source_file",
        run,
        explode(blocks).alias("block"),
        "batch_no",
        "skipped",
        "batch_rows",
    )
    placed = records.select("*", run, block_index("feed_position").alias("block"))
    return (
        placed.join(batches, ["source_file", "run", "block"])
        .withColumns(
            {
                "feed_position": col("feed_position") - col("skipped"),
                "feed_rows": col("batch_rows"),
            }
        )
        .select(*records.columns, "batch_no")
    )


def summarize_upload_batches(assigned: DataFrame) -> DataFrame:
    """One row per batch of ``assign_upload_batches``, with its extent and size."""
    return assigned.groupBy("source_file", "batch_no").agg(
        F.min("first_row").alias("first_row"),
        F.max("last_row").alias("last_row"),
        count("run_start").alias("products"),
        F.sum("size").alias("feed_rows"),
    )
