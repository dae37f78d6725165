"""Edge case tests for the reports, with manually computed expected results."""

from datetime import datetime, timedelta
from decimal import Decimal

from shelfline.reports import (
    barcodes,
    families,
    prices,
    requests,
    sheets,
    stock,
    variants,
)
from tests.support import make_header_row, sheet, table, values, make_variant_row


def test_upc_statuses(spark):
    expected = {
        "": ("blank", None),
        " 036000291452": ("not_numeric", None),
        "000000000000": ("placeholder", None),
        "36000291452": ("lost_zero", "036000291452"),
        "36000291453": ("bad_length", None),
        "000036000291452": ("bad_length", None),
        "036000291453": ("bad_check_digit", None),
        "96385074": ("valid", "96385074"),
        "4006381333931": ("valid", "4006381333931"),
    }
    lookups_df = table(
        spark,
        "sku_lookups",
        {"lookup": None},
        *({"lookup": f"{code}  "} for code in expected),
    )
    assert {
        code: tuple(rest)
        for _, code, *rest in values(barcodes.validate_upcs(lookups_df))
    } == expected


def test_price_at_exactly_factor_of_five_from_median_is_not_an_outlier(spark):
    amounts = [None, *map(Decimal, ["0", "1.99", "2", "10", "11", "50", "50.01"])]
    tickets_df = table(
        spark,
        "tickets",
        *({"sku_id": sku_id, "price": price} for sku_id, price in enumerate(amounts)),
    )
    assert values(
        prices.find_price_outliers(tickets_df), "sku_id", "median_price", "problem"
    ) == [
        (0, 10, "missing"),
        (1, 10, "not_positive"),
        (2, 10, "too_low"),
        (7, 10, "too_high"),
    ]


def test_age_bands_count_calendar_days(spark):
    latest = datetime(2025, 6, 1, 0, 1)
    ages = [0, 30, 31, 90, 91, 365, 366]
    rows = [
        {"first_rcvd": latest - timedelta(days=age, minutes=-age), "qoh": age + 1000}
        for age in ages
    ]
    tables = (
        table(spark, "sku_report", *rows, {}),
        table(spark, "styles", {}),
        table(spark, "listed_styles"),
    )
    assert dict(
        values(stock.compute_unlisted_stock_aging(*tables), "age_band", "units")
    ) == {
        "0-30": 2030,
        "31-90": 2121,
        "91-365": 2456,
        "366+": 1366,
        "unknown": 1,
    }


def test_missing_combinations_ignore_empty_options_unless_all_are_empty(spark):
    options = [("red", "9"), ("RED ", "n/a"), ("blue", "9"), (None, "10")]
    tickets_df = table(
        spark, "tickets", *({"attr1": color, "siz": size} for color, size in options)
    )
    assert values(
        variants.find_missing_option_combinations(tickets_df, edge=1),
        "color",
        "size",
        "width",
    ) == [
        ("BLUE", "10", ""),
        ("BLUE", "ONE SIZE", ""),
        ("RED", "10", ""),
    ]


def test_flags_duplicate_sizes_caused_by_cleaning(spark):
    sizes = ["1/2", "12", "m", "M "]
    tickets_df = table(
        spark,
        "tickets",
        *({"sku_id": sku_id, "siz": size} for sku_id, size in enumerate(sizes)),
    )
    assert values(
        variants.find_duplicate_options(tickets_df), "size", "by_cleaning"
    ) == [("12", True), ("M", False)]


def test_suggests_style_key_with_leading_zero_restored(spark):
    codes = {"0123": "N", "1123": "N", "0456": "Y"}
    rows = (
        {"style_id": int(code), "style": code, "status_finish": status}
        for code, status in codes.items()
    )
    keys_df = table(spark, "style_keys", "123", "456", "0456")
    assert values(
        requests.suggest_style_keys(keys_df, table(spark, "styles", *rows))
    ) == [
        ("123", 2, "0123"),
        ("456", 0, None),
    ]


def test_sheet_is_validated_against_regular_and_catch_all_skus(spark):
    tickets_df = table(
        spark,
        "tickets",
        {},
        {"sku_id": 2, "lookup": "B2"},
        {"sku_id": 3, "lookup": "B3"},
    )
    catch_all_lookups = ({"sku_id": 2, "lookup": f"U{i}"} for i in range(9))
    records = sheet(
        "a.csv",
        make_variant_row(" a1", "b1\t", upc="01", price="10.0"),
        make_variant_row("A1", "B2", upc="u3"),
        make_variant_row("A1", "B3"),
        make_variant_row("A1", "B1", upc="U3"),
        make_variant_row("A1", "B2", upc="01"),
        make_variant_row("K2", "B2", price="$10"),
        make_variant_row("K2", "B4", price="$10"),
    )
    lookups_df = table(spark, "sku_lookups", {"lookup": "01"}, *catch_all_lookups)
    issues_df = sheets.find_pos_mismatches(
        table(spark, "staging_rows", *records), tickets_df, lookups_df
    )
    assert values(issues_df, "row_num", "issue") == [
        (5, "wrong_upc"),
        (6, "wrong_upc"),
        (7, "missing_upc"),
        (7, "wrong_price"),
        (7, "wrong_style"),
        (8, "unknown_barcode"),
    ]


def test_styles_are_linked_only_by_non_placeholder_barcodes(spark):
    rows = [
        (1, 1, "007"),
        (2, 2, "7 "),
        (2, 3, None),
        (3, 3, None),
        (4, 4, "000"),
        (5, 4, "000"),
    ]
    tickets_df = table(
        spark,
        "tickets",
        *(dict(zip(["style_id", "sku_id", "lookup"], row)) for row in rows),
    )
    lookups_df = table(
        spark,
        "sku_lookups",
        {"sku_id": 3, "lookup": "9"},
        {"sku_id": 4, "lookup": "0000"},
    )
    assert values(families.find_barcode_linked_styles(tickets_df, lookups_df)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_superseded_code_uses_successor_from_latest_sheet(spark):
    earlier = sheet(
        "z.csv", make_header_row("V1"), make_header_row("X", search_keywords="v1, gift")
    )
    later = sheet(
        "a.csv",
        make_header_row("V2", search_keywords="V1,V2"),
        make_header_row("V3", search_keywords=" v2 "),
        day=2,
    )
    chains_df = families.resolve_superseded_codes(
        table(spark, "staging_rows", *earlier, *later)
    )
    assert values(chains_df) == [("V1", "V2", "V3", 2), ("V2", "V3", "V3", 1)]


def test_descriptions_are_matched_by_word_set_similarity(spark):
    names = [
        "R&D Sun/Wind Polo",
        "polo: rd SUN-wind v2",
        "RD Sun Hat",
        "& -",
        None,
        "Mints",
        "mints mints",
    ]
    styles_df = table(
        spark,
        "styles",
        *({"style_id": key, "description": name} for key, name in enumerate(names)),
    )
    assert values(families.find_similar_styles(styles_df)) == [
        (0, 1, 0.8),
        (1, 0, 0.8),
        (5, 6, 1.0),
        (6, 5, 1.0),
    ]
