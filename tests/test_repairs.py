"""Tests for repairing manually maintained sheets. The data entry errors here are synthetic."""

from shelfline.jobs.repairs import export_repaired_sheets
from shelfline.plans.feed import build_feed
from shelfline.plans.repairs import recover_missing_headers, find_price_repairs
from shelfline.plans.sheets import parse_sheets
from shelfline.sources.text_files import read_lines
from tests.support import make_header_row, sheet, table, values, make_variant_row


def test_only_parseable_prices_are_repaired(spark):
    expected = {
        "10.5": "10.50",
        " $ 10.50": "10.50",
        "10,50": "10.50",
        "$1,050": "1050.00",
        "1,050.5": "1050.50",
        "1.050,50": None,
        "10.505": None,
        "0,500": None,
        ".99": "0.99",
        ".": None,
        "ask": None,
    }
    records = sheet(
        "a.csv",
        *(
            make_header_row("A1", price=price)
            for price in [*expected, "10.50", " ", None]
        ),
    )
    assert (
        dict(
            values(
                find_price_repairs(table(spark, "staging_rows", *records)),
                "price",
                "repaired",
            )
        )
        == expected
    )


def test_missing_header_is_recovered_from_latest_sheet_with_pos_fallback(spark):
    staging_df = table(
        spark,
        "staging_rows",
        *sheet("old.csv", make_header_row("K2", name="Old")),
        *sheet("new.csv", make_header_row("k2 ", name="New"), day=3),
        *sheet(
            "broken.csv",
            *(make_variant_row(code, "B") for code in ("K2", "K2 ", "A1", "Z9", "")),
            day=2,
        ),
    )
    tickets_df = table(spark, "tickets", {}, {"style": "K2"}, {"style": ""})
    assert values(
        recover_missing_headers(staging_df, tickets_df), "row_num", "origin", "name"
    ) == [
        (2, "sheet", "New"),
        (4, "pos", "Work Boot"),
        (5, "none", None),
        (6, "none", None),
    ]


def test_rejected_sheet_produces_feed_after_repair(spark, tmp_path):
    records = sheet(
        "a=5%.csv",
        make_variant_row("A1", "B1", price="$10"),
        make_variant_row("A1 ", "B2", price="12,5"),
    )
    staging_df = table(spark, "staging_rows", *records)
    assert build_feed(staging_df).isEmpty()

    export_repaired_sheets(staging_df, table(spark, "tickets", {}), str(tmp_path))

    feed_df = build_feed(parse_sheets(read_lines(spark, str(tmp_path))))
    assert values(feed_df, "source_file", "row_num", "sku", "price") == [
        ("a=5%.csv", 2, "A1", "10.00"),
        ("a=5%.csv", 3, "B1", ""),
        ("a=5%.csv", 4, "B2", "12.50"),
    ]
