"""Tests for the feed transformation rules, using hand-computed expected results."""

import random
from dataclasses import replace

import pytest

from shelfline.layouts import FEED_HEADERS
from shelfline.plans import validation
from shelfline.plans.feed import build_feed
from shelfline.plans.runs import segment_runs
from shelfline.plans.sheets import parse_sheets
from shelfline.rules import DEFAULT_RULES, ShippingProfile
from tests.support import (
    make_header_row,
    make_staging_lines_df,
    sheet,
    table,
    values,
    make_variant_row,
)

SHEET = """Product,Search Keywords,Name,Price,Item Type,UPC,Primary Barcode,Size,width,Color
A1,"work, ,A1,work",R&D tshirt T-Shirt: Red/red ,10.50,3,,,,,
a1,,,10.50,,001,B1,S,,TAN
A1,,,10.5,5,,B2,M,W,
A1,,Again,9,1,,,,,
P5,denim,"Jean 8"" Cuff",40,5,,,,,
P5,,,45,,,B3,32,30,
P5,,,45,,,B4,,,
A1,,Back,1,9,,,,,"""


@pytest.fixture(scope="module")
def staging(spark):
    return parse_sheets(make_staging_lines_df(spark, {"a.csv": SHEET}))


@pytest.fixture(scope="module")
def feed(staging):
    """Return the non-empty fields of each feed row, keyed by row number."""
    return {
        row.row_num: {
            column: row[column] for column in FEED_HEADERS if row[column] != ""
        }
        for row in build_feed(staging).collect()
    }


def test_product_row_has_expected_fields(feed):
    assert feed[2] == {
        "item": "Product",
        "name": "R&D tshirt T-Shirt: Red/red",
        "type": "physical",
        "sku": "A1",
        "inventory": "variant",
        "current_stock": "0",
        "price": "10.50",
        "search_keywords": "work, A1, RD, T-Shirt, T, Shirt, Red, red",
        "free_shipping": "False",
        "fixed_shipping_cost": "0",
        "weight": "2",
        "width": "15",
        "height": "13",
        "depth": "3",
        "is_visible": "False",
        "is_featured": "False",
        "tax_class": "1",
        "product_condition": "New",
        "show_product_condition": "False",
        "sort_order": "0",
    }


def test_variant_row_has_expected_fields_and_no_separator_between_options(feed):
    assert feed[3] == {
        "item": "Variant",
        "sku": "B1",
        "options": "Type=Rectangle|Name=Color|Value=TANType=Rectangle|Name=Size|Value=S",
        "upc_ean": "001",
        "free_shipping": "False",
    }


def test_variant_and_header_prices_are_compared_as_strings(feed):
    assert [feed[row_num].get("price") for row_num in (3, 4, 7, 8)] == [
        None,
        "10.5",
        "45",
        "45",
    ]


def test_option_labels_depend_only_on_header_item_type(feed):
    assert (
        feed[4]["options"]
        == "Type=Rectangle|Name=Size|Value=MType=Rectangle|Name=Width|Value=W"
    )
    assert (
        feed[7]["options"]
        == "Type=Rectangle|Name=Waist|Value=32Type=Rectangle|Name=Length|Value=30"
    )
    assert "options" not in feed[8]


def test_keywords_list_product_code_after_input_keywords_and_keep_punctuation(feed):
    assert feed[6]["search_keywords"] == 'denim, P5, Jean, 8", Cuff'


def test_nonconsecutive_code_starts_new_product_and_unknown_type_uses_default_shipping(
    feed,
):
    assert feed[9]["item"] == "Product"
    assert [feed[9][column] for column in ShippingProfile._fields] == [
        "0",
        "5",
        "10",
        "8",
        "6",
    ]


def test_duplicate_header_is_skipped_and_warnings_are_reported(staging, feed):
    assert 5 not in feed
    assert values(
        validation.build_diagnostics(segment_runs(staging)),
        "row_num",
        "code",
        "severity",
    ) == [
        (5, "missing_barcode", "warning"),
        (9, "unknown_item_type", "warning"),
    ]


def test_orphan_variant_rejects_only_its_source_file(spark):
    staging_df = table(
        spark,
        "staging_rows",
        *sheet(
            "gained a space",
            make_header_row("A1"),
            make_variant_row("A1", "B1"),
            make_variant_row("A1 ", "B2"),
        ),
        *sheet("lost its header", make_variant_row("A1", "B1")),
        *sheet(
            "starts without a product",
            make_variant_row(None, "B1"),
            make_header_row("A1"),
        ),
    )
    assert values(
        build_feed(staging_df), "source_file", "row_num", "item", "price"
    ) == [
        ("starts without a product", 2, "Variant", "10"),
        ("starts without a product", 3, "Product", "10"),
    ]


def test_custom_rules_override_defaults(spark):
    rules = replace(
        DEFAULT_RULES,
        shipping_profiles={
            "4": ShippingProfile(0, 1, 1, 1, 1),
            "hat": ShippingProfile(2, 7, 8, 9, 10),
        },
        keyword_synonyms={"WTRPRF": "Waterproof"},
    )
    staging_df = table(
        spark,
        "staging_rows",
        *sheet("a.csv", make_header_row("H1", name="Wtrprf tshirt", item_type="hat")),
    )
    assert values(build_feed(staging_df, rules), "search_keywords", "weight") == [
        ("H1, Waterproof, tshirt", "7")
    ]


def reference_labels(records):
    """Compute the expected run labels for one file by scanning its records sequentially."""
    (
        labels,
        current_code,
        header_record,
        run_position,
        exported_count,
        orphan_row_nums,
    ) = ([], "", None, None, 0, [])
    for record in records:
        is_header = record["product"].upper() != current_code
        current_code = record["product"].upper()
        if is_header:
            header_record, run_position = record, -1
            orphan_row_nums += [record["row_num"]] * bool(record["primary_barcode"])
        run_position = header_record and run_position + 1
        exported_count += is_header or bool(record["primary_barcode"])
        run_fields = (
            (header_record["row_num"], run_position, header_record["price"])
            if header_record
            else (None, None, None)
        )
        labels.append(
            (
                record["source_file"],
                record["row_num"],
                is_header,
                *run_fields,
                exported_count,
            )
        )
    return [
        (*label, exported_count, min(orphan_row_nums, default=None)) for label in labels
    ]


@pytest.mark.parametrize("block_rows", [1, 3, 16, 4096])
def test_segment_runs_is_independent_of_block_size_and_row_order(spark, block_rows):
    rng = random.Random(block_rows)
    rows, expected = [], []
    for file_index in range(40):
        products = [
            code
            for code in rng.choices(["", "a", "A", "A ", "b"], k=6)
            for _ in range(rng.choice([1, 2, 20]))
        ]
        row_nums = sorted(rng.sample(range(2, 200), len(products)))
        records = [
            {
                "source_file": f"f{file_index}",
                "row_num": row_num,
                **make_variant_row(code, rng.choice(["", "", "B"]), price=str(row_num)),
            }
            for row_num, code in zip(row_nums, products)
        ]
        rows += records
        expected += reference_labels(records)
    rng.shuffle(rows)

    runs_df = segment_runs(table(spark, "staging_rows", *rows), block_rows)
    columns = [
        "is_header",
        "run_start",
        "run_position",
        "header_price",
        "feed_position",
        "feed_rows",
        "fatal_row",
    ]
    assert values(runs_df, "source_file", "row_num", *columns) == sorted(
        expected, key=lambda label: label[:2]
    )
