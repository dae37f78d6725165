"""Streaming jobs over staging records. Records may arrive out of order, and late data is never dropped."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, max_by, min_by, struct

from shelfline.functions.text import normalize_code
from shelfline.layouts import FEED_HEADERS, STAGING_HEADERS
from shelfline.operators.joins import anti_join, keep_matches
from shelfline.operators.ordering import BLOCK_ROWS, first_per_group, top_per_group
from shelfline.plans.feed import filter_exportable_records, to_feed_rows
from shelfline.plans.history import SUBMISSION_ORDER
from shelfline.plans.runs import (
    BLOCK_KEY,
    RECORD_KEY,
    assign_blocks,
    label_records,
    compute_block_context,
    summarize_blocks,
)
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.sources.stored_table import (
    StoredTable,
    refresh_derived_table,
    get_schema_ddl,
)
from shelfline.storage.scratch import stash
from shelfline.streaming.batches import LiveTable, start_stream

FEED_SCHEMA = ", ".join(
    [
        "source_file string",
        "row_num bigint",
        *(f"{name} string" for name in FEED_HEADERS),
    ]
)
CONFLICTS_SCHEMA = "barcode string, products bigint, first_product string, conflict_product string, conflict_at timestamp_ntz"


def maintain_feed(
    staging: DataFrame,
    folder: str,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
    block_rows: int = BLOCK_ROWS,
) -> LiveTable:
    """Incrementally maintain ``<folder>/feed`` from all staging records received so far.

    A late record can change which rows are headers, invalidate its file, or make it valid again. The job
    stores the records and a summary of each block. Each batch recomputes only the blocks that received
    records or whose inherited file context changed, so appending to a large file rewrites one block
    rather than all of them. ``block_rows`` must not change between runs that use the same folder.
    """
    spark = staging.sparkSession
    stream_df = assign_blocks(staging.select(*RECORD_KEY, *STAGING_HEADERS), block_rows)
    records_table = StoredTable(
        spark, f"{folder}/records", get_schema_ddl(stream_df), lookup=BLOCK_KEY
    )
    summary_schema = get_schema_ddl(summarize_blocks(records_table.read()))
    blocks_table = StoredTable(
        spark, f"{folder}/blocks", summary_schema, key=BLOCK_KEY, lookup=["source_file"]
    )
    feed_table = StoredTable(spark, f"{folder}/feed", FEED_SCHEMA, key=RECORD_KEY)

    def read_block_records(blocks_df: DataFrame) -> DataFrame:
        """Read the records of the given blocks, deduplicated and partitioned by block."""
        records_df = records_table.read(blocks_df.select(*BLOCK_KEY))
        return first_per_group(
            records_df.repartition(*BLOCK_KEY),
            [*BLOCK_KEY, "row_num"],
            list(STAGING_HEADERS),
        )

    def apply_batch(batch_df: DataFrame, load_id: str) -> None:
        records_table.load(batch_df, load_id=load_id)
        new_summaries_df = stash(summarize_blocks(read_block_records(batch_df)))
        old_summaries_df = blocks_table.read(new_summaries_df.select("source_file"))
        context_df = compute_block_context(
            anti_join(old_summaries_df, new_summaries_df.select(*BLOCK_KEY)).union(
                new_summaries_df
            )
        )
        changed_deps_df = _get_block_dependencies(context_df).subtract(
            _get_block_dependencies(compute_block_context(old_summaries_df))
        )
        stale_blocks_df = stash(
            keep_matches(
                context_df,
                changed_deps_df.select(*BLOCK_KEY).union(
                    new_summaries_df.select(*BLOCK_KEY)
                ),
            )
        )

        affected_df = read_block_records(stale_blocks_df)
        feed_df = to_feed_rows(
            filter_exportable_records(label_records(affected_df, stale_blocks_df)),
            rules,
        )
        feed_table.load(
            feed_df,
            remove=affected_df if feed_table.exists() else None,
            load_id=load_id,
        )
        # Commit the summaries last: a retried batch must see them as they were before its first attempt.
        blocks_table.load(new_summaries_df, load_id=load_id)

    return LiveTable(
        start_stream(stream_df, apply_batch, folder, every, has_state=False), feed_table
    )


def watch_barcode_conflicts(
    staging: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain ``<folder>/alerts``, the table of barcodes that staging sheets assign to multiple products.

    The streaming state holds the earliest submission of each (barcode, product) pair. Each batch
    recomputes the alerts for the barcodes it contains.
    """
    first_uses_df = (
        staging.groupBy(
            normalize_code("primary_barcode").alias("barcode"),
            normalize_code("product").alias("product"),
        )
        .agg(F.min(struct(*SUBMISSION_ORDER)).alias("submitted"))
        .filter((col("barcode") != "") & (col("product") != ""))
    )
    make_table = partial(StoredTable, staging.sparkSession, lookup=["barcode"])
    uses_table = make_table(
        f"{folder}/uses", get_schema_ddl(first_uses_df), key=["barcode", "product"]
    )
    alerts_table = make_table(f"{folder}/alerts", CONFLICTS_SCHEMA, key=["barcode"])

    def apply_batch(batch_df: DataFrame, load_id: str) -> None:
        refresh_derived_table(
            uses_table, batch_df, alerts_table, _find_barcode_conflicts, load_id
        )

    return LiveTable(
        start_stream(first_uses_df, apply_batch, folder, every), alerts_table
    )


def _get_block_dependencies(context_df: DataFrame) -> DataFrame:
    """Select the values from outside each block that its feed rows depend on."""
    return context_df.select(
        *BLOCK_KEY,
        "opens_with_header",
        "carried_header.price",
        "carried_header.item_type",
        isnull("fatal_row"),
    )


def _find_barcode_conflicts(uses: DataFrame) -> DataFrame:
    first_two_products_df = (
        top_per_group(uses, ["barcode"], ["submitted"], 2)
        .groupBy("barcode")
        .agg(
            min_by("product", "place").alias("first_product"),
            max_by("product", "place").alias("conflict_product"),
            F.max("submitted.saved_at").alias("conflict_at"),
        )
    )
    conflicts_df = (
        uses.groupBy("barcode")
        .agg(count("*").alias("products"))
        .filter(col("products") > 1)
    )
    return conflicts_df.join(first_two_products_df, "barcode")
