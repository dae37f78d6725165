"""Tests for the files and tables written by the feed jobs."""

import csv
from datetime import timedelta

import pytest

from shelfline.jobs import batch_export, feeds
from shelfline.layouts import FEED_HEADERS
from shelfline.plans.extract import extract_styles
from shelfline.queries.extracts import pos_to_upload_files
from shelfline.sources.tables import read_table
from tests.support import (
    RUN_TIME,
    make_header_row,
    get_latest_version,
    make_staging_lines_df,
    read_csv_records,
    sheet,
    table,
    read_output_text,
    values,
    make_variant_row,
)

PREFIX = "feed=NewProducts2025-03-04_0506"


def read_skus_by_feed(output_dir):
    feed_dirs = sorted(get_latest_version(output_dir / "feeds").glob("feed=*"))
    return {
        feed_dir.name.removeprefix(PREFIX): [
            record["SKU"] for record in read_csv_records(feed_dir)
        ]
        for feed_dir in feed_dirs
    }


def read_latest_parquet(spark, output_dir):
    return spark.read.parquet(str(get_latest_version(output_dir)))


def test_export_writes_one_feed_per_valid_file_and_reports_invalid_files(
    spark, tmp_path, caplog
):
    staging_df = table(
        spark,
        "staging_rows",
        *sheet(
            "good.csv",
            make_header_row("A1", item_type="9"),
            make_variant_row("A1", "B1"),
            make_variant_row("A1", " "),
        ),
        *sheet(
            "voided.csv",
            make_header_row("A1"),
            make_variant_row("A2", "B1"),
            make_variant_row("A3", "B2"),
        ),
        *sheet("no rows.csv", make_variant_row("", "")),
    )
    export = feeds.export_feeds(staging_df, str(tmp_path), RUN_TIME)

    assert read_skus_by_feed(tmp_path) == {"_good.csv": ["A1", "B1"]}
    assert export.voided_files == 1
    first_fatal_df = read_latest_parquet(spark, tmp_path / "diagnostics").filter(
        "is_first_fatal"
    )
    assert values(first_fatal_df, "source_file", "row_num") == [("voided.csv", 3)]
    assert "voided.csv gives no feed: row 3" in caplog.text
    assert "2 variant rows have no barcode" in caplog.text
    assert "1 products have an unknown item type" in caplog.text


def test_feed_csv_uses_minimal_quoting(spark, tmp_path):
    lines_df = make_staging_lines_df(
        spark,
        {
            "a.csv": 'Product,Name,Item Type,Primary Barcode\nA1 ,8" Café,2,\nA1 ,,,"#\\ "'
        },
    )
    feeds.export_sheets(lines_df, str(tmp_path), RUN_TIME)
    assert read_output_text(
        get_latest_version(tmp_path / "feeds") / f"{PREFIX}_a.csv"
    ).split("\n") == [
        ",".join(FEED_HEADERS.values()),
        'Product,,"8"" Café",physical,A1 ,,variant,0,,"A1, 8"", Café",,False,0,1,5,3,1,False,False,1,New,False,0',
        "Variant,,,,#\\ ,,,,,,,False,,,,,,,,,,,",
        "",
    ]


def test_returned_lines_match_written_files(spark, small_dir, tmp_path):
    export = feeds.export_sheets(
        read_table(spark, small_dir, "staging_lines"), str(tmp_path), RUN_TIME
    )
    feed_dirs = sorted(get_latest_version(tmp_path / "feeds").glob("feed=*"))
    written_lines = [
        (feed_dir.name.removeprefix(f"{PREFIX}_"), line_no, line)
        for feed_dir in feed_dirs
        for line_no, line in enumerate(
            read_output_text(feed_dir).removesuffix("\n").split("\n"), 1
        )
    ]
    assert written_lines == values(export.lines())
    assert {len(list(feed_dir.glob("part-*"))) for feed_dir in feed_dirs} == {1}


def test_large_feed_preserves_row_order_across_part_files(spark, tmp_path):
    barcodes = [f"B{i}" for i in range(20_000)]
    rows = sheet(
        "large.csv",
        make_header_row("A1"),
        *(make_variant_row("A1", barcode) for barcode in barcodes),
    )
    feeds.export_feeds(
        table(spark, "staging_rows", *reversed(rows)), str(tmp_path), RUN_TIME
    )

    assert read_skus_by_feed(tmp_path) == {"_large.csv": ["A1", *barcodes]}
    assert len(list(get_latest_version(tmp_path / "feeds").glob("*/part-*"))) > 3


def test_extract_with_conflicting_brands_writes_no_feed(spark, tmp_path, caplog):
    tickets_df = table(spark, "tickets", {"brand": "B"}, {"sku_id": 2, "brand": "A"})
    staging_df = extract_styles(
        tickets_df,
        table(spark, "styles", {}),
        table(spark, "sku_lookups"),
        table(spark, "style_keys", "A1"),
    )
    export = feeds.export_extract(staging_df, str(tmp_path), RUN_TIME)

    assert (export.folder, export.voided_files, export.rows.count()) == (None, 1, 0)
    assert not (tmp_path / "feeds").exists()
    assert "the extract gives no feed: row 2" in caplog.text


def test_unlisted_style_with_conflicting_brands_is_quarantined(spark, tmp_path):
    valid_style = {"style_id": 2, "style": "K2"}
    feeds.export_unlisted_stock(
        table(
            spark,
            "tickets",
            {"brand": "B"},
            {"sku_id": 2, "brand": "A"},
            valid_style,
            {**valid_style, "brand": "ACME"},
        ),
        table(spark, "styles", {}, valid_style),
        table(spark, "sku_lookups"),
        table(spark, "sku_report", {}, valid_style),
        table(spark, "listed_styles"),
        str(tmp_path),
        RUN_TIME,
    )
    assert read_skus_by_feed(tmp_path) == {".csv": ["K2", "B1", "B1"]}
    assert (
        values(read_latest_parquet(spark, tmp_path / "quarantine"), "product")
        == ["A1"] * 3
    )


def test_every_record_is_exported_or_quarantined_unchanged(spark, tmp_path):
    records = [
        make_variant_row(None, "B0"),
        make_header_row("A1"),
        make_variant_row("X", "B1"),
        make_variant_row("X", "B2"),
        make_header_row("A1"),
        make_variant_row("A1", None),
    ]
    staging_df = table(
        spark, "staging_rows", *sheet("a.csv", *records, make_variant_row("A1", "B3"))
    )
    feeds.export_with_quarantine(staging_df, str(tmp_path), RUN_TIME)

    quarantine_df = read_latest_parquet(spark, tmp_path / "quarantine")
    assert read_skus_by_feed(tmp_path) == {"_a.csv": ["A1", "A1", "B3"]}
    assert dict(values(quarantine_df, "row_num", "reason")) == {
        2: "no_product",
        4: "orphan_run",
        5: "orphan_run",
        7: "missing_barcode",
    }
    assert values(quarantine_df.drop("reason")) == values(
        staging_df.filter("row_num IN (2, 4, 5, 7)")
    )


def test_upload_batches_do_not_split_products(spark, tmp_path):
    def make_product_rows(code, num_variants):
        return [
            make_header_row(code),
            *(make_variant_row(code, f"{code}{i}") for i in range(num_variants)),
        ]

    records = [
        make_variant_row("", "loose"),
        *make_product_rows("A", 1),
        *make_product_rows("B", 0),
        *make_product_rows("C", 4),
        *make_product_rows("D", 0),
    ]
    staging_df = table(spark, "staging_rows", *sheet("a.csv", *records))
    batches_df = feeds.export_upload_batches(
        staging_df, str(tmp_path), RUN_TIME, limit=3
    ).rows

    assert read_skus_by_feed(tmp_path) == {
        "_batch00001_a.csv": ["loose", "A", "A0"],
        "_batch00002_a.csv": ["B"],
        "_batch00003_a.csv": ["C", "C0", "C1", "C2", "C3"],
        "_batch00004_a.csv": ["D"],
    }
    assert values(batches_df, "batch_no", "products", "feed_rows") == [
        (1, 1, 3),
        (2, 1, 1),
        (3, 1, 5),
        (4, 1, 1),
    ]


def test_batch_export_resumes_without_rewriting_committed_feeds(
    spark, tmp_path, monkeypatch
):
    csv_header = "Product,Primary Barcode\n"
    valid_files = {f"s{i}.csv": f"{csv_header}A{i},\nA{i},B1\nA{i}," for i in range(8)}
    lines_df = make_staging_lines_df(
        spark,
        {
            **valid_files,
            "aborted.csv": f"{csv_header}A1,\nA2,B1",
            "empty.csv": csv_header,
        },
    )
    original_write_feeds = batch_export.write_feeds

    def interrupt_second_wave(*args):
        original_write_feeds(*args)
        if (tmp_path / "v000001").exists():
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(batch_export, "write_feeds", interrupt_second_wave)
        batch_export.export_batch(lines_df, str(tmp_path), RUN_TIME, waves=2)
    committed_files = set(tmp_path.rglob("part-*.csv"))
    assert 0 < len(committed_files) < len(valid_files)
    assert batch_export.read_manifest(spark, str(tmp_path)).filter(
        "status = 'written'"
    ).count() == len(committed_files)

    manifest_df = batch_export.export_batch(
        lines_df, str(tmp_path), RUN_TIME + timedelta(hours=1), waves=1
    )
    part_files = set(tmp_path.rglob("part-*.csv"))
    assert committed_files < part_files
    assert sorted(
        part_file.parent.name.rpartition("_")[2] for part_file in part_files
    ) == sorted(valid_files)
    assert values(manifest_df) == [
        ("aborted.csv", "aborted", 2, 0, 0, 0, 3),
        ("empty.csv", "empty", 0, 0, 0, 0, None),
        *((name, "written", 3, 1, 1, 1, None) for name in valid_files),
    ]

    assert values(
        batch_export.export_batch(lines_df, str(tmp_path), RUN_TIME)
    ) == values(manifest_df)
    assert set(tmp_path.rglob("part-*.csv")) == part_files
