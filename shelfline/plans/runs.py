"""Group consecutive staging records into product runs.

A record is a *header* if its product differs from that of the previous record, ignoring case. A
*run* is a header and the records up to the next one. A header with a barcode is really a variant
whose header is missing; such an *orphan* invalidates its file.

A single window per file could compute this, but would process a large file in one task. Instead,
files are split into blocks of consecutive rows. Each block is aggregated to a one-row summary, the
summaries provide each block's context within its file, and the blocks are then labelled independently.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    upper,
    when,
)

from shelfline.functions.text import is_blank
from shelfline.layouts import STAGING_HEADERS
from shelfline.operators.joins import join_blocks
from shelfline.operators.ordering import block_index, get_block_size

RECORD_KEY = ["source_file", "row_num"]
BLOCK_KEY = ["source_file", "block"]


def segment_runs(staging: DataFrame, block_size: int | None = None) -> DataFrame:
    """Label every staging record with its position in its run and its file.

    Keeps the input columns, replaces null staging values with '', and adds:

    - ``is_header`` and ``has_barcode``.
    - ``run_start``, ``run_position``, ``header_product``, ``header_price``, ``header_item_type``
      and ``orphan_run``, which describe the record's run and are null before a file's first header.
    - ``feed_position``, the running count of headers and barcoded records including this one,
      and ``feed_rows``, their total count in the file.
    - ``fatal_row``, the ``row_num`` of the file's first orphan, or null.

    Columns that the caller does not use are pruned.
    """
    records = assign_blocks(staging, block_size or get_block_size(staging.sparkSession))
    return label_records(records, compute_block_context(summarize_blocks(records)))


def filter_headers(runs: DataFrame) -> DataFrame:
    """Return the header records, including those in invalid files."""
    return runs.filter("is_header")


def filter_variants(runs: DataFrame) -> DataFrame:
    """Return the non-header records that have a barcode, including those in invalid files."""
    return runs.filter(~col("is_header") & col("has_barcode"))


def assign_blocks(staging: DataFrame, block_size: int) -> DataFrame:
    """Replace null staging values with '' and add ``block`` and ``has_barcode``."""
    return staging.fillna("", subset=list(STAGING_HEADERS)).withColumns(
        {
            "block": block_index("row_num", block_size),
            "has_barcode": ~is_blank("primary_barcode"),
        }
    )


def summarize_blocks(records: DataFrame) -> DataFrame:
    """Aggregate each block to one row. Whether its first record is a header is resolved later."""
    flagged = records.withColumns(
        {
            "place": row_number().over(_block_window()),
            "new_product": _normalized_product_code()
            != lag(_normalized_product_code()).over(_block_window()),
        }
    )
    is_new_product = col("new_product")
    has_barcode = col("has_barcode")
    return flagged.groupBy(*BLOCK_KEY).agg(
        count("*").alias("records"),
        min_by(_header_struct(lit(1)), "row_num").alias("first_record"),
        upper(max_by("product", "row_num")).alias("last_code"),
        F.max(when(is_new_product, _header_struct(col("place")))).alias(
            "last_sure_header"
        ),
        F.min(when(is_new_product & has_barcode, col("row_num"))).alias(
            "first_sure_orphan"
        ),
        count_if(is_new_product | has_barcode).alias("sure_feed_rows"),
    )


def compute_block_context(summaries: DataFrame) -> DataFrame:
    """Compute each block's starting header state, row offsets and file-level aggregates."""
    file_window = Window.partitionBy("source_file")
    ordered_file_window = file_window.orderBy("block")
    preceding_window = ordered_file_window.rowsBetween(Window.unboundedPreceding, -1)

    first_record = col("first_record")
    with_context = summaries.withColumns(
        {
            "opens_with_header": upper(first_record["product"])
            != lag("last_code", default="").over(ordered_file_window),
            "records_before": coalesce(F.sum("records").over(preceding_window), lit(0)),
        }
    )
    opens_with_header = col("opens_with_header")
    last_header = coalesce("last_sure_header", when(opens_with_header, first_record))
    last_header = last_header.withField(
        "place", col("records_before") + last_header["place"]
    )
    first_orphan = coalesce(
        when(opens_with_header & first_record["has_barcode"], first_record["row_num"]),
        "first_sure_orphan",
    )
    feed_row_count = col("sure_feed_rows") + (
        opens_with_header & ~first_record["has_barcode"]
    ).cast("int")
    return with_context.select(
        *BLOCK_KEY,
        "opens_with_header",
        "records_before",
        last(last_header, ignorenulls=True)
        .over(preceding_window)
        .alias("carried_header"),
        coalesce(F.sum(feed_row_count).over(preceding_window), lit(0)).alias(
            "feed_rows_before"
        ),
        F.sum(feed_row_count).over(file_window).alias("feed_rows"),
        F.min(first_orphan).over(file_window).alias("fatal_row"),
    )


def label_records(records: DataFrame, block_context: DataFrame) -> DataFrame:
    """Join records to their block context and add the columns described in ``segment_runs``."""
    running_window = _block_window().rowsBetween(Window.unboundedPreceding, 0)
    flagged = join_blocks(records, block_context, BLOCK_KEY).withColumns(
        {
            "place": col("records_before") + row_number().over(_block_window()),
            "is_header": coalesce(
                _normalized_product_code()
                != lag(_normalized_product_code()).over(_block_window()),
                "opens_with_header",
            ),
        }
    )
    is_header = col("is_header")
    header = col("header")
    header_in_block = last(
        when(is_header, _header_struct(col("place"))), ignorenulls=True
    ).over(running_window)
    return flagged.withColumns(
        {
            "header": coalesce(header_in_block, "carried_header"),
            "feed_position": col("feed_rows_before")
            + count_if(is_header | col("has_barcode")).over(running_window),
        }
    ).select(
        *(name for name in records.columns if name != "block"),
        "is_header",
        header["row_num"].alias("run_start"),
        (col("place") - header["place"]).alias("run_position"),
        header["product"].alias("header_product"),
        header["price"].alias("header_price"),
        header["item_type"].alias("header_item_type"),
        header["has_barcode"].alias("orphan_run"),
        "feed_position",
        "feed_rows",
        "fatal_row",
    )


def _normalized_product_code() -> Column:
    return upper("product")


def _block_window() -> WindowSpec:
    return Window.partitionBy(*BLOCK_KEY).orderBy("row_num")


def _header_struct(position: Column) -> Column:
    """Build a struct of the header fields used by a run. These structs sort in file order."""
    return struct(
        "row_num",
        position.cast("bigint").alias("place"),
        "product",
        "price",
        "item_type",
        "has_barcode",
    )
