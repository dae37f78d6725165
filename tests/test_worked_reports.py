"""Test reports on small inputs against hand-computed results, covering ties, nulls and rule precedence."""

from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest

from shelfline.layouts import TABLE_SCHEMAS
from shelfline.queries import get_all_queries
from tests.support import (
    make_arrow_table,
    fill_row_defaults,
    make_header_row,
    sheet,
    values,
    make_variant_row,
)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query against the given tables. Omitted tables are written empty."""

    def run_query(query_name, *columns, **tables):
        for name, schema in TABLE_SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, fill_row_defaults(name, tables.get(name, []))),
                tmp_path / f"{name}.parquet",
            )
        return values(get_all_queries()[query_name](spark, str(tmp_path)), *columns)

    return run_query


def rows(columns, *row_values):
    return [dict(zip(columns.split(), row, strict=True)) for row in row_values]


def styles(*codes):
    """Build style rows with sequential IDs starting at 1. Styles with the code ``OLD`` are marked inactive."""
    return rows(
        "style_id style status_finish",
        *((n, code, "NY"[code == "OLD"]) for n, code in enumerate(codes, 1)),
    )


def test_audit_exclusion_funnel(report):
    stock = [
        {"style": "l1 ", "of1": "DISCO", "qoh": 2},
        {"of1": None, "dept": "Impulse", "qoh": None},
        {"dept": None, "style": "OLD"},
        {"style": "OLD", "description": "other"},
        {"style": None},
        {"description": None},
        {"price": Decimal(5), "qoh": 3},
        {"price": Decimal(5), "qoh": -3, "store_id": 2},
        *[{"qoh": 4}] * 2,
    ]
    tables = {
        "sku_report": stock,
        "styles": styles("A1", "OLD"),
        "listed_styles": ["L1", None],
    }
    assert report("audit_exclusion_funnel", **tables) == [
        ("department", 1, 1, 1),
        ("description", 1, 1, 1),
        ("listed", 1, 1, 2),
        ("no_active_style", 2, 1, 2),
        ("no_net_stock", 2, 1, 0),
        ("reported", 2, 1, 8),
        ("season", 1, 1, 0),
    ]


def test_offsetting_stock(report):
    balances = [
        (1, 2, 3),
        (1, 1, 3),
        (1, 4, -3),
        (1, 3, -3),
        (2, 1, 5),
        (2, 2, -1),
        (2, 2, -1),
        (3, 1, 4),
        (3, 1, -9),
    ]
    stock = rows("sku_id store_id qoh", *balances, (3, 2, None))
    assert report("offsetting_stock", sku_report=stock) == [
        (1, 6, -6, True, 1, 3),
        (2, 5, -2, False, 1, 2),
    ]


def test_stale_listings(report):
    stock = [
        ("X", 2, "SO"),
        ("OLD", -1, "SO"),
        ("B", 1, "SO"),
        ("b ", -1, "FALL"),
        ("C", 3, None),
        ("D", 1, "FALL"),
    ]
    assert report(
        "stale_listings",
        listed_styles=["x", "X ", "OLD", "B", "C", "D", "E", "\t", None],
        styles=styles("OLD", *"BCDE"),
        sku_report=rows("style qoh of1", *stock, ("D", 1, "SO")),
    ) == [
        ("B", "out_of_stock", 0),
        ("C", "out_of_season", 3),
        ("E", "out_of_stock", 0),
        ("OLD", "inactive", -1),
        ("X", "unknown", 2),
    ]


def test_listing_coverage(report):
    stock = rows(
        "style brand qoh",
        ("A", "x", 2),
        ("A", None, 3),
        ("l", "X ", 1),
        ("B", "x", 0),
        (None, "x", 9),
    )
    assert report("listing_coverage", sku_report=stock, listed_styles=["L", None]) == [
        (0, None, None, None, 2, 1, 0.5, 5),
        (1, "FOOT", None, None, 2, 1, 0.5, 5),
        (2, "FOOT", "BOOTS", None, 2, 1, 0.5, 5),
        (3, "FOOT", "BOOTS", "", 1, 0, 0.0, 3),
        (3, "FOOT", "BOOTS", "X", 2, 1, 0.5, 2),
    ]


def test_top_unlisted_styles(report):
    stock = [{"style": code} for code in "LKJIHGFEDCBA"]
    stock += [
        {"style": "L", "price": Decimal("0.5"), "qoh": 2},
        {"style": "a", "dept": "tack", "price": None},
    ]
    assert report(
        "top_unlisted_styles",
        sku_report=stock,
        styles=styles(*"ABCDEFGHIJKL"),
        listed_styles=["B"],
    ) == [
        ("BOOTS", 1, "L", 3, 11),
        *(("BOOTS", rank, code, 1, 10) for rank, code in enumerate("ACDEFGHIJ", 2)),
        ("TACK", 1, "A", 1, 0),
    ]


def test_style_request_outcomes(report):
    tickets = [
        ("B", 2, 2, "SO"),
        ("C", 1, 2, "SO"),
        ("C", 2, 1, "FALL"),
        ("D", 1, 1, None),
        ("D", 1, 2, "FALL"),
    ]
    assert report(
        "style_request_outcomes",
        style_keys=[" E", "B", "C", "D", "e", "E ", " "],
        tickets=rows(
            "style store_id style_id of1",
            *tickets,
            *[("E", 1, 1, "FALL")] * 2,
            ("E", 1, 1, ""),
        ),
        styles=styles("A1", "OLD"),
    ) == [
        (" E", 1, "unknown", 0),
        ("B", 1, "other_stores_only", 0),
        ("C", 1, "inactive", 0),
        ("D", 1, "out_of_season", 0),
        ("E", 2, "extracted", 2),
    ]


def test_barcode_outcomes(report):
    tickets = [
        ("a ", 1, 1, 7),
        ("A", 1, 1, 5),
        ("A", 1, 2, 1),
        ("B", 1, None, 3),
        ("B", 2, 1, 2),
        ("C", 3, 1, 4),
    ]
    assert report(
        "barcode_outcomes",
        barcode_keys=["a", "A", "B", "C", "9", "09", ""],
        tickets=rows("lookup store_id style_id sku_id", *tickets),
        styles=styles("A1", "OLD"),
        sku_lookups=rows("lookup typ sku_id", ("C", 1, 1), ("9", None, 8)),
    ) == [
        ("09", "unknown", 0, None),
        ("9", "alternate_code", 1, 8),
        ("A", "resolved", 2, 5),
        ("B", "no_active_style", 1, 3),
        ("C", "other_stores_only", 1, 4),
    ]


def test_duplicate_feed_skus(report):
    sku_upc_pairs = [("b", ""), (" a", ""), ("C", "1"), ("C", "1 "), ("D", None)]
    product_a_variants = [
        make_variant_row("A", sku, upc=upc) for sku, upc in sku_upc_pairs
    ]
    records = sheet(
        "a.csv",
        make_variant_row("", "B", upc="1"),
        make_header_row("A"),
        *product_a_variants,
        make_variant_row("A", "d", upc=""),
    )
    assert report(
        "duplicate_feed_skus",
        staging_rows=[*records, *sheet("voided", *[make_variant_row("A", "D")] * 3)],
    ) == [
        ("a.csv", "A", 2, 3, "product_code"),
        ("a.csv", "B", 2, 2, "several_products"),
        ("a.csv", "C", 2, 6, "several_upcs"),
        ("a.csv", "D", 2, 8, "repeated"),
    ]


def test_product_revision_diff(report):
    latest_variants = [
        make_variant_row("a ", "same", price="9"),
        make_variant_row("A", "SAME", size=""),
        make_variant_row("A", "C", price="10.0"),
    ]
    records = [
        *sheet("z", make_variant_row("A", "ancient"), make_variant_row("ONCE", "B")),
        *sheet(
            "m",
            make_variant_row("A", "same"),
            make_variant_row("A", "gone"),
            make_variant_row("A", "C"),
            day=5,
        ),
        *sheet("n", *latest_variants, make_variant_row("A", "new", price=None), day=5),
    ]
    assert report("product_revision_diff", staging_rows=records) == [
        ("A", "C", "changed", "m", "n", "10", "10.0"),
        ("A", "GONE", "removed", "m", "n", "10", None),
        ("A", "NEW", "added", "m", "n", None, ""),
    ]


def test_style_conflicts(report):
    tickets = [
        *({"style": code} for code in "ABC"),
        {"style": "a ", "brand": "Acme "},
        {
            "style": "B",
            "style_id": 2,
            "description": None,
            "of2": "PET",
            "brand": "ACME",
        },
        {"style": "C", "description": "WORK BOOT ", "typ": ""},
        {"style": "C", "brand": "Other", "of1": "SO"},
    ]
    assert report("style_conflicts", tickets=tickets, styles=styles("A", "B")) == [
        ("A", 1, 1, 1, 2, True),
        ("B", 2, 2, 2, 1, False),
    ]


def test_item_type_review(report):
    type_category_pairs = [
        ("woolsocks", "FOOT"),
        ("BOTDEN", "foot "),
        ("BOTND1", "APPAR"),
        (" BOTND", "APPAR"),
    ]
    type_category_pairs += [("", "PET"), ("", "")]
    tickets = [
        *rows("typ of2", *type_category_pairs),
        {"of2": None, "style_id": None, "sku_id": 2, "store_id": 4},
    ]
    assert report("item_type_review", tickets=tickets) == [
        ("", "", "default", "4", 1, 2),
        ("", "PET", "pet", "4", 1, 1),
        (" BOTND", "APPAR", "apparel", "3", 1, 1),
        ("BOTDEN", "FOOT", "footwear", "1", 1, 1),
        ("BOTND1", "APPAR", "bottoms", "5", 1, 1),
        ("WOOLSOCKS", "FOOT", "sock_insole", "2", 1, 1),
    ]


def test_shared_barcodes(report):
    tickets = rows(
        "sku_id lookup",
        (4, "007a "),
        (4, "7A"),
        (5, "7a"),
        (6, "00"),
        (7, "0"),
        (8, "alone"),
    )
    sku_lookups = rows(
        "sku_id typ lookup", (4, 1, "07A"), (3, 1, "7A"), (1, 2, "7A"), (8, 1, "ALONE")
    )
    assert report("shared_barcodes", tickets=tickets, sku_lookups=sku_lookups) == [
        ("7A", 3, 2, 2, 3)
    ]


def test_vendor_code_coverage(report):
    barcodes = [
        (1, 1, "B"),
        (1, 1, ""),
        (2, 1, " "),
        (2, 2, "B"),
        (3, 1, None),
        (4, 1, "B"),
    ]
    tickets = rows("sku_id store_id lookup", *barcodes)
    sku_lookups = rows(
        "sku_id typ lookup",
        (1, 1, "U"),
        (1, 1, "U"),
        (2, 1, " "),
        (2, 1, None),
        (3, 2, "V"),
    )
    assert report("vendor_code_coverage", tickets=tickets, sku_lookups=sku_lookups) == [
        ("", "ACME", 4, 2, 3, 2, 0.25)
    ]


def test_store_price_differences(report):
    prices = [
        (1, 1, 8),
        (1, 1, 9),
        (1, 2, 10),
        (1, 3, 8),
        (1, 3, 20),
        (1, 4, None),
        (2, 1, 0),
        (2, 2, 5),
        (3, 2, 1),
    ]
    assert report(
        "store_price_differences", tickets=rows("sku_id store_id price", *prices)
    ) == [
        (1, 2, 8, 10, 2, 1.25),
        (2, 2, 0, 5, 5, None),
    ]


def test_pack_size_families(report):
    descriptions = [
        "Kibble 5 lb",
        "KIBBLE  12LB ",
        "kibble 12.0lb",
        "Kibble 3oz",
        "Stew 2ct",
        "Stew 2.0 CT",
        " 1LB",
        " 2LB",
    ]
    inactive_style = {"style_id": 9, "description": "Stew 9ct", "status_finish": "Y"}
    style_rows = [
        *rows("style_id description", *enumerate([*descriptions, None])),
        inactive_style,
    ]
    assert report("pack_size_families", styles=style_rows) == [
        (0, "KIBBLE", "LB", 5, 3, 1),
        (1, "KIBBLE", "LB", 12, 3, 1),
        (2, "KIBBLE", "LB", 12, 3, 1),
    ]


def test_keyword_index(report):
    headers = [
        make_header_row(code, name="Boot")
        for code in ("F", "e", "D", "C", "B", "A", " ", "f ")
    ]
    records = sheet(
        "a.csv",
        *headers,
        make_header_row("G", name="", search_keywords="Cold Day, a"),
        make_header_row("H", name=None),
    )
    assert report("keyword_index", staging_rows=records) == sorted(
        [
            ("a", 2, 0.25, ["A", "G"]),
            ("boot", 6, 0.75, [*"ABCDE"]),
            ("cold day", 1, 0.125, ["G"]),
            *((code.lower(), 1, 0.125, [code]) for code in "BCDEFGH"),
        ]
    )


def test_feed_run_summary(report):
    records = [
        make_variant_row("", "B0"),
        make_header_row("A", name=" Boot\t"),
        *[make_variant_row("a", "B")] * 2,
        make_variant_row("A", " "),
    ]
    staging_rows = [
        *sheet("a", *records, {"product": "A "}),
        *sheet("voided", make_header_row("A"), make_variant_row("K", "B")),
    ]
    assert report("feed_run_summary", staging_rows=staging_rows) == [
        ("a", 3, "A", "Boot", "10", "1", 2, 5),
        ("a", 7, "A ", "", "", "", 0, 5),
    ]


def test_approx_frequent_name_words(report):
    descriptions = [
        *["R&D/boot-Boot: x"] * 248,
        *["five"] * 5,
        *["three"] * 3,
        None,
        "&",
    ]
    assert report(
        "approx_frequent_name_words", tickets=rows("description", *zip(descriptions))
    ) == [
        ("boot", 496),
        ("five", 5),
        ("rd", 248),
        ("x", 248),
    ]


def test_description_mismatches(report):
    style_values = [
        (1, "boots!", "Y"),
        (5, "Boot", "N"),
        (3, "Roots", "N"),
        (2, None, "N"),
    ]
    style_rows = rows("style_id description status_finish", *style_values)
    stock = rows(
        "description qoh",
        ("boots", 2),
        ("BOOTS ", 1),
        ("boot ", 4),
        ("Sold out", 0),
        (None, 1),
        ("", 1),
    )
    assert report(
        "description_mismatches",
        sku_report=[*stock, {"style": "K2"}],
        styles=style_rows,
    ) == [
        ("A1", "", 1, 5, "BOOT", 4),
        ("A1", "BOOTS", 3, 3, "ROOTS", 1),
    ]


def test_audit_missing_variants(report):
    tickets = [
        (1, 1, "on ", "SO"),
        (1, 1, "off", "FALL"),
        (2, 1, "b2", "FALL"),
        (2, 1, "a2", "SO"),
    ]
    tickets += [
        (3, 1, "\t", "FALL"),
        (4, 1, "b4", "DISCO"),
        (5, 1, "b5", "FALL"),
        (6, 2, "b6", "FALL"),
    ]
    assert report(
        "audit_missing_variants",
        barcode_keys=["ON", "\t"],
        tickets=rows("sku_id style_id lookup of1", *tickets),
        styles=styles("m", "unlisted"),
        sku_report=rows(
            "sku_id qoh", *zip(range(1, 7), count(1)), (2, None), (2, 2), (5, -5)
        ),
    ) == [("M", 2, "A2", 4, 1), ("M", 3, None, 3, 1)]


def test_storefront_price_update(report):
    storefront_prices = {"inherits": "10", "equal": "10.5", "typo": "$12", "free": "3"}
    records = [make_variant_row("", "loose", price=""), make_header_row("A")]
    records += [
        make_variant_row("A", sku, price=price)
        for sku, price in storefront_prices.items()
    ]
    pos_prices = [
        (" Inherits\t", 12),
        ("inherits", 11),
        ("inherits", 0),
        ("equal", Decimal("10.50")),
    ]
    tickets = rows("lookup price", *pos_prices, ("typo", 12), ("free", 0), ("loose", 1))
    assert report(
        "storefront_price_update", staging_rows=sheet("a", *records), tickets=tickets
    ) == [
        ("INHERITS", "A", "10", True, 11),
        ("LOOSE", None, "", True, 1),
        ("TYPO", "A", "$12", False, 12),
    ]


def test_merge_pack_sizes(report):
    packs = [
        ("A ", "KIBBLE 5 lb", 9, "a"),
        ("B", "Stew 3oz", 2, "a"),
        ("C", "Kibble  26.0lb ", 40, "c"),
    ]
    columns = "row_num product search_keywords name price size brand".split()
    tickets = rows(
        "style description price brand", *packs, ("D", "kibble 12LB", 20, "d")
    )
    assert report(
        "merge_pack_sizes", *columns, tickets=tickets, styles=[{}], style_keys="ABCD"
    ) == [
        (2, "B", "", "Stew 3oz", "2.00", "", '"a"'),
        (3, "B", "", "", "2.00", "One Size", '"a"'),
        (4, "C", "D, A", "Kibble", "9.00", "", '"c"'),
        (5, "C", "", "", "40.00", "26.0LB", '"c"'),
        (6, "C", "", "", "20.00", "12LB", '"c"'),
        (7, "C", "", "", "9.00", "5LB", '"c"'),
    ]
