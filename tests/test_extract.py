"""Tests for the POS extract and the staging files it publishes."""

from dataclasses import replace
from decimal import Decimal

import pytest

from shelfline.jobs.extract import export_staging, export_store_catalogs
from shelfline.layouts import STAGING_HEADERS
from shelfline.plans.extract import extract_styles, number_staging
from shelfline.rules import DEFAULT_RULES
from tests.support import (
    get_latest_version,
    read_csv_records,
    table,
    read_output_text,
    values,
)


@pytest.fixture
def inputs(spark):
    def build_tables(*tickets, styles=({},), lookups=(), keys=("A1",)):
        rows_by_table = {
            "tickets": tickets,
            "styles": styles,
            "sku_lookups": lookups,
            "style_keys": keys,
        }
        return [
            table(spark, name, *table_rows)
            for name, table_rows in rows_by_table.items()
        ]

    return build_tables


def filter_variants(staging_df):
    return staging_df.filter("row_priority = '0'")


def test_extract_keeps_only_requested_active_sellable_tickets_for_store(inputs):
    tables = inputs(
        {"lookup": "kept", "style": "a1  "},
        {"lookup": "kept too", "of1": " SO"},
        {"lookup": "other store", "store_id": 2},
        {"style": " A1"},
        {"style_id": 2},
        {"style_id": None},
        *({"of1": season} for season in (None, "", " ", "so ", "NSTOCK", "Disco")),
        styles=[{"status_finish": "n "}, {"style_id": 2, "status_finish": "Y"}],
        keys=["A1", "a1 "],
    )
    assert values(filter_variants(extract_styles(*tables)), "primary_barcode") == [
        "kept",
        "kept too",
    ]
    second_store_df = extract_styles(*tables, replace(DEFAULT_RULES, store_id=2))
    assert values(filter_variants(second_store_df), "primary_barcode") == [
        "other store"
    ]


@pytest.mark.parametrize("keys", [[], ["", " "], ["%", "A_", "A1','x", "') OR 1=1 --"]])
def test_blank_wildcard_and_sql_injection_keys_match_nothing(inputs, keys):
    # The SQL injection strings are synthetic test data.
    assert extract_styles(*inputs({}, {"style": ""}, keys=keys)).isEmpty()


def test_header_uses_first_ticket_by_description_then_price(inputs):
    tickets = [("b", 1), ("A", 7), ("a ", 5), ("A", 6)]
    staging_df = extract_styles(
        *inputs(
            *({"description": name, "price": Decimal(price)} for name, price in tickets)
        )
    )
    assert values(staging_df.filter("row_priority = '1'"), "name", "price") == [
        ("a ", "5.00")
    ]


def test_item_type_uses_first_matching_rule(inputs):
    cases = [
        ("WOOLSOCKS", "FOOT", "2"),
        ("gelinsoles", None, "2"),
        ("BOTDENIM", "foot ", "1"),
        ("botndwork", "APPAR", "5"),
        (" BOTDENIM", "APPAR", "3"),
        ("TOYS", "PET", "4"),
        (None, None, "4"),
    ]
    tickets = [
        {"style": str(index), "typ": typ, "of2": group}
        for index, (typ, group, _) in enumerate(cases)
    ]
    staging_df = extract_styles(
        *inputs(*tickets, keys=[ticket["style"] for ticket in tickets])
    )
    actual = values(staging_df.filter("row_priority = '1'"), "product", "item_type")
    assert [item_type for _, item_type in actual] == [
        item_type for *_, item_type in cases
    ]


def test_sizes_and_colors_are_normalized(inputs):
    cases = {
        "n/a": ("One Size", ""),
        "NA ": ("One Size", ""),
        None: ("One Size", ""),
        "": ("", ""),
        "1/2": ("12", "12"),
    }
    tickets = [
        {"lookup": str(index), "siz": raw, "attr1": raw}
        for index, raw in enumerate(cases)
    ]
    actual = values(
        filter_variants(extract_styles(*inputs(*tickets))),
        "primary_barcode",
        "size",
        "color",
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_each_upc_produces_a_variant_and_codes_are_trimmed_and_truncated(inputs):
    tables = inputs(
        {"sku_id": 1, "lookup": "7" * 35},
        {"sku_id": 2, "lookup": " B2  "},
        lookups=[
            {"lookup": "01 "},
            {"lookup": "02"},
            {"sku_id": 2, "typ": 2, "lookup": "vendor code"},
        ],
    )
    actual = values(filter_variants(extract_styles(*tables)), "primary_barcode", "upc")
    assert actual == [(" B2", ""), ("7" * 30, "01"), ("7" * 30, "02")]


def test_header_sorts_first_and_sizes_sort_lexicographically(inputs):
    staging_df = number_staging(
        extract_styles(*inputs({"siz": "9"}, {"siz": "10"}, {"siz": "10"}, {"siz": ""}))
    )
    assert values(staging_df, "row_num", "size", "row_priority") == [
        (2, "", "1"),
        (3, "", "0"),
        (4, "10", "0"),
        (5, "10", "0"),
        (6, "9", "0"),
    ]


def test_staging_export_quotes_all_fields_and_replaces_previous_output(
    inputs, tmp_path
):
    export_staging(*inputs({"style": "OLD"}, keys=["OLD"]), str(tmp_path))
    export_staging(*inputs({"description": ' 8" Boot, Café'}), str(tmp_path))
    assert read_output_text(get_latest_version(tmp_path)).splitlines() == [
        ",".join(f'"{header}"' for header in STAGING_HEADERS.values()),
        '"A1",""," 8"" Boot, Café","10.00","1","","","","","","""Acme""","""""","1"',
        '"A1","","","10.00","","","B1","One Size","","","""Acme""","""""","0"',
    ]

    export_staging(*inputs({}, keys=[]), str(tmp_path))
    assert read_output_text(get_latest_version(tmp_path)) == ""


def test_rerun_replaces_only_selected_store_partitions(inputs, tmp_path):
    def read_barcodes(store_id):
        return [
            record["Primary Barcode"]
            for record in read_csv_records(
                get_latest_version(tmp_path / f"store_id={store_id}")
            )
        ]

    export_store_catalogs(
        *inputs(*({"store_id": store_id, "lookup": "old"} for store_id in (1, 2, 3)))[
            :3
        ],
        str(tmp_path),
    )
    updated_tables = inputs(
        *({"store_id": store_id, "lookup": "new"} for store_id in (1, 2))
    )[:3]
    export_store_catalogs(*updated_tables, str(tmp_path), stores=[2, 3])

    assert [read_barcodes(store_id) for store_id in (1, 2, 3)] == [
        ["", "old"],
        ["", "new"],
        [],
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "store_id=1",
        "store_id=2",
        "store_id=3",
    ]
