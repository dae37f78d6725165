"""Test the storefront audit, barcode resolution and the listed-styles table."""

from datetime import datetime
from decimal import Decimal

import pytest

from shelfline.jobs import audit
from shelfline.layouts import AUDIT_TABLES, WORKSHEET_HEADERS
from shelfline.plans.audit import exclude_listed_styles, find_unlisted_stock
from shelfline.sources.tables import read_tables
from tests.support import (
    make_header_row,
    get_latest_version,
    read_csv_records,
    sheet,
    table,
    read_output_text,
    values,
    make_variant_row,
)


@pytest.fixture
def inputs(spark):
    def build_tables(*stock, styles=({},), listed=()):
        return [
            table(spark, name, *rows)
            for name, rows in zip(AUDIT_TABLES, [stock, styles, listed])
        ]

    return build_tables


@pytest.mark.parametrize(
    ("listed", "remaining"),
    [([], [None, "A1", "B2"]), (["a1 ", " B2"], ["B2"]), (["other", None], [])],
)
def test_exclude_listed_styles_follows_sql_null_semantics(inputs, listed, remaining):
    stock_df, _, listed_styles_df = inputs(
        {}, {"style": "B2"}, {"style": None}, listed=listed
    )
    assert (
        values(exclude_listed_styles(stock_df, listed_styles_df), "style") == remaining
    )


def test_stock_is_netted_across_stores_and_spellings_but_not_prices_or_timestamps(
    inputs,
):
    morning = datetime(2025, 1, 2, 8)
    noon = datetime(2025, 1, 2, 12)
    tables = inputs(
        {"qoh": 3},
        {"qoh": -3, "store_id": 2, "brand": "ACME "},
        {"qoh": 2, "price": Decimal(20)},
        {"qoh": 2, "price": Decimal(20), "brand": "ACME "},
        {"qoh": 5, "first_rcvd": morning},
        {"qoh": -5, "first_rcvd": noon},
        {"qoh": None, "price": None},
    )
    assert values(find_unlisted_stock(*tables), "units", "brand") == [
        (4, "ACME "),
        (5, "Acme"),
    ]


def test_excludes_unsellable_stock(inputs):
    unsellable_rows = [
        {"dept": None},
        {"dept": "Pet impulse bar"},
        {"of1": "so"},
        {"description": "Old Boot"},
        {"style": "B2"},
    ]
    tables = inputs(
        {"dept": ""},
        *unsellable_rows,
        styles=[{}, {"style_id": 2, "style": "B2", "status_finish": "Y"}],
    )
    assert values(find_unlisted_stock(*tables), "dept") == [""]


def test_worksheet_cell_formatting(inputs, tmp_path):
    overrides = {"description": '8" Boot'}
    tables = inputs(
        overrides,
        {**overrides, "first_rcvd": datetime(2024, 12, 30, 23, 59)},
        styles=[overrides],
    )
    audit.export_worksheet(*tables, str(tmp_path))

    undated, dated = read_csv_records(get_latest_version(tmp_path))
    assert list(dated) == list(WORKSHEET_HEADERS.values())
    assert (
        "|".join(dated.values())
        == 'FOOT|BOOTS|||Acme|A1|8"" Boot|10.00|FALL|12/30/2024||||'
    )
    assert undated["First Rcvd"] == "########"


def test_logs_reason_when_null_listed_style_empties_worksheet(inputs, tmp_path, caplog):
    assert audit.export_worksheet(*inputs({}, listed=[None]), str(tmp_path)).isEmpty()
    assert "hold a null" in caplog.text
    assert (
        read_output_text(get_latest_version(tmp_path))
        == ",".join(WORKSHEET_HEADERS.values()) + "\n"
    )


def test_full_audit_reloads_listed_styles_and_writes_sorted_worksheet(
    spark, small_dir, tmp_path
):
    tables = read_tables(
        spark, small_dir, "barcode_keys", "tickets", "styles", "sku_report"
    )
    listed_table = audit.listed_styles_table(spark, str(tmp_path / "listed_styles"))
    listed_table.replace(table(spark, "listed_styles", "left over"))

    result_df = audit.audit_storefront(*tables, str(tmp_path))

    records = read_csv_records(get_latest_version(tmp_path / "worksheet"))
    sort_keys = [
        [
            record[header].rstrip(" ").upper()
            for header in ("Brand", "SEASON", "PRODUCT")
        ]
        for record in records
    ]
    assert len(sort_keys) == result_df.count() > 0
    assert sort_keys == sorted(sort_keys)
    assert "left over" not in values(listed_table.read())
    assert not set(values(listed_table.read())) & set(values(result_df, "product"))


@pytest.fixture
def resolvable(spark):
    """Return tickets, styles and barcodes that resolve to the style codes O'X, K2 and null."""
    codes = {1: "o'x", 2: "O'X ", 3: None, 4: "K2", 5: "finished", 6: "other store"}
    styles = [
        {"style_id": style_id, "style": code, "status_finish": "NY"[style_id == 5]}
        for style_id, code in codes.items()
    ]
    tickets = [
        {
            "style_id": style_id,
            "lookup": f"b{style_id} ",
            "store_id": 1 + (style_id == 6),
            "of1": "DISCO",
        }
        for style_id in codes
    ]
    barcodes_df = table(
        spark, "barcode_keys", "B1", *(f"B{style_id}" for style_id in codes)
    )
    return (
        table(spark, "tickets", *tickets),
        table(spark, "styles", *styles),
        barcodes_df,
    )


def test_exports_one_literal_per_line_from_style_master(resolvable, tmp_path):
    audit.export_style_literals(*resolvable, str(tmp_path))
    assert read_output_text(get_latest_version(tmp_path)) == "'',\n'K2',\n'O'X ',\n"


def test_reload_replaces_listed_styles_and_is_idempotent(spark, resolvable, tmp_path):
    listed_table = audit.listed_styles_table(spark, str(tmp_path))
    listed_table.replace(table(spark, "listed_styles", "k2", "K2 ", "gone", None, "\t"))

    first_changes_df = audit.reload_listed_styles(listed_table, *resolvable)
    second_changes_df = audit.reload_listed_styles(listed_table, *resolvable)

    assert values(first_changes_df) == [
        ("GONE", "removed", 1),
        ("K2", "kept", 2),
        ("O'X", "added", 0),
    ]
    assert values(second_changes_df) == [("K2", "kept", 1), ("O'X", "kept", 1)]
    assert values(listed_table.read()) == ["K2", "O'X"]


def test_reload_creates_missing_table(spark, resolvable, tmp_path):
    listed_table = audit.listed_styles_table(spark, str(tmp_path / "absent"))
    assert values(audit.reload_listed_styles(listed_table, *resolvable), "change") == [
        "added",
        "added",
    ]
    assert values(listed_table.read()) == ["K2", "O'X"]


def test_merge_of_exported_styles_is_idempotent(spark, tmp_path):
    listed_table = audit.listed_styles_table(spark, str(tmp_path))
    listed_table.replace(table(spark, "listed_styles", "a1", "A1", "Z9"))
    staging_df = table(
        spark,
        "staging_rows",
        *sheet("good", make_header_row("A1"), make_header_row("n2 ")),
        *sheet("voided", make_variant_row("V3", "B")),
    )

    first_merge_df = audit.add_exported_styles(listed_table, staging_df)
    second_merge_df = audit.add_exported_styles(listed_table, staging_df)

    assert values(first_merge_df, "styleid", "action") == [
        ("A1", "matched"),
        ("N2", "inserted"),
        ("Z9", "untouched"),
    ]
    assert "inserted" not in values(second_merge_df, "action")
    assert values(listed_table.read()) == ["A1", "N2", "Z9"]


def test_stock_update_counts_each_sku_once_and_never_goes_negative(spark, tmp_path):
    audit.export_stock_update(
        table(spark, "barcode_keys", "b1", "B1", "B2", "unknown"),
        table(spark, "tickets", {}, {}, {"sku_id": 2, "lookup": "B2"}),
        table(
            spark,
            "sku_report",
            {"qoh": 5},
            {"qoh": -2, "store_id": 2},
            {"sku_id": 2, "qoh": -1},
        ),
        str(tmp_path),
    )
    assert (
        read_output_text(get_latest_version(tmp_path))
        == "SKU,Current Stock\nB1,3\nB2,0\n"
    )
