"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfline.layouts import EXTRACT_TABLES, TABLE_SCHEMAS
from shelfline.sources.tables import stream_table
from shelfline.streaming.requests import extract_on_request, maintain_listed_styles
from shelfline.streaming.sheets import maintain_feed, watch_barcode_conflicts
from shelfline.streaming.stock import count_weekly_arrivals, watch_unlisted_stock
from tests.support import (
    DEFAULTS,
    make_arrow_table,
    make_header_row,
    get_latest_version,
    sheet,
    table,
    values,
    make_variant_row,
)

# Maps each query name to its job, streaming source table and static tables.
STREAMS = {
    "stream_import_feed": (maintain_feed, "staging_rows", []),
    "stream_barcode_conflicts": (watch_barcode_conflicts, "staging_rows", []),
    "stream_style_requests": (extract_on_request, "style_keys", EXTRACT_TABLES),
    "stream_resolve_barcodes": (
        maintain_listed_styles,
        "barcode_keys",
        ["tickets", "styles"],
    ),
    "stream_unlisted_stock": (
        watch_unlisted_stock,
        "sku_report",
        ["styles", "listed_styles"],
    ),
    "stream_weekly_arrivals": (count_weekly_arrivals, "sku_report", ["listed_styles"]),
}


class Inbox:
    """A streaming source directory where each new file becomes one micro-batch."""

    def __init__(self, spark, parent_dir: Path, name: str):
        self.spark, self.name = spark, name
        self.folder = parent_dir / f"{name}.parquet"
        self.folder.mkdir()

    def deliver(self, rows):
        rows_with_defaults = [{**DEFAULTS.get(self.name, {}), **row} for row in rows]
        temp_file = self.folder / "_unfinished"
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[self.name], rows_with_defaults), temp_file
        )
        temp_file.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")

    def stream(self):
        return stream_table(
            self.spark, str(self.folder.parent), self.name, files_per_batch=1
        )


def test_late_records_invalidate_repair_and_reprice_a_file(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "staging_rows")
    state_dir = tmp_path / "state"
    records = [
        make_header_row("A1", price="7"),
        make_header_row("A1"),
        *(make_variant_row("A1", f"B{i}") for i in range(7)),
        make_variant_row("K2", "B"),
    ]
    first_header, second_header, *variants, last_variant, orphan = sheet(
        "a.csv", *records
    )

    def ingest_and_get_prices(rows):
        inbox.deliver(rows)
        feed_df = maintain_feed(inbox.stream(), str(state_dir), block_rows=2).finish()
        return [price for _, price in values(feed_df, "row_num", "price")]

    assert ingest_and_get_prices(variants) == []
    assert ingest_and_get_prices([second_header, variants[0]]) == ["10", *[""] * 6]
    assert ingest_and_get_prices([first_header]) == ["7", *["10"] * 6]
    assert ingest_and_get_prices([last_variant]) == ["7", *["10"] * 7]
    rewritten_df = spark.read.parquet(str(get_latest_version(state_dir / "feed")))
    assert set(values(rewritten_df, "row_num")) == {last_variant["row_num"]}
    assert ingest_and_get_prices([orphan]) == []


def test_existing_tables_without_checkpoint_are_rejected(spark, tiny_dir, tmp_path):
    (tmp_path / "alerts").mkdir()
    with pytest.raises(FileExistsError, match="no checkpoint"):
        watch_barcode_conflicts(
            stream_table(spark, tiny_dir, "staging_rows"), str(tmp_path)
        )


def test_running_stream_removes_and_restores_unlisted_style_as_stock_changes(
    spark, tmp_path
):
    inbox = Inbox(spark, tmp_path, "sku_report")
    inbox.deliver([])
    static_tables = table(spark, "styles", {}), table(spark, "listed_styles", None)
    job = watch_unlisted_stock(
        inbox.stream(),
        *static_tables,
        str(tmp_path / "state"),
        every="100 milliseconds",
    )

    def ingest_and_get_unlisted_stock(row):
        inbox.deliver([row])
        job.query.processAllAvailable()
        return values(job.table.read())

    try:
        assert ingest_and_get_unlisted_stock({"qoh": 3}) == [("A1", 3, 1, 1)]
        assert ingest_and_get_unlisted_stock({"qoh": -3, "store_id": 2}) == []
        assert ingest_and_get_unlisted_stock({"qoh": 1}) == [("A1", 1, 3, 2)]
    finally:
        job.query.stop()
