"""From POS tables to staging rows: one header per style, then a variant per ticket and UPC."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, upper

from shelfline.functions.pos import (
    clean_barcode,
    clean_color,
    clean_size,
    in_sellable_season,
    item_type,
)
from shelfline.functions.prices import format_price
from shelfline.functions.text import (
    double_quotes,
    fold,
    wrap_in_quotes,
    is_blank,
    null_to_empty,
)
from shelfline.layouts import FIRST_DATA_ROW, STAGING_HEADERS
from shelfline.operators.joins import (
    flag_matches,
    salted_semi_join_all,
    keep_matches,
    salted_join,
)
from shelfline.operators.ordering import first_per_group, number_rows
from shelfline.plans.pos import (
    get_active_styles,
    normalize_key_list,
    get_sellable_tickets,
    get_store_tickets,
    get_upcs,
)
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.session import can_broadcast
from shelfline.storage.scratch import stash

HEADER_PRIORITY = "1"
VARIANT_PRIORITY = "0"


def extract_styles(
    tickets: DataFrame,
    styles: DataFrame,
    sku_lookups: DataFrame,
    style_list: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The staging rows of the styles in a one-column list, in no particular order."""
    return staging_rows(
        filter_requested_tickets(tickets, styles, style_list, rules), sku_lookups, rules
    )


def extract_all_stores(
    tickets: DataFrame,
    styles: DataFrame,
    sku_lookups: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The staging rows of every sellable style, separately for each ``store_id``."""
    eligible = get_sellable_tickets(tickets.filter(~is_blank("style")), styles, rules)
    return staging_rows(eligible, sku_lookups, rules, per=["store_id"])


def filter_requested_tickets(
    tickets: DataFrame,
    styles: DataFrame,
    style_list: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The feeding store's sellable tickets of the listed styles."""
    in_season = (
        get_store_tickets(tickets, rules)
        .filter(in_sellable_season(rules))
        .withColumn("_key", fold("style"))
    )
    wanted = normalize_key_list(style_list, "_key"), get_active_styles(
        styles, rules
    ).select("style_id")
    return salted_semi_join_all(in_season, *wanted).drop("_key")


def staging_rows(
    tickets: DataFrame,
    sku_lookups: DataFrame,
    rules: Rules = DEFAULT_RULES,
    per: Sequence[str] = (),
) -> DataFrame:
    """Headers and variants of the given tickets. Each value of the ``per`` columns has its own.

    The tickets are computed at once, since both kinds of row need them.
    """
    tickets = stash(tickets)
    return build_header_rows(tickets, rules, per).union(
        build_variant_rows(tickets, sku_lookups, rules, per)
    )


def select_header_tickets(tickets: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """The ticket that speaks for each style: the cheapest of those with the first description.

    The remaining columns break ties between repeated tickets, so that reruns agree.
    """
    keyed = tickets.withColumns(
        {"_style": fold("style"), "_description": fold("description")}
    )
    order = [
        "_description",
        "price",
        "sku_id",
        "style",
        "description",
        "brand",
        "of6",
        "typ",
        "of2",
    ]
    return first_per_group(keyed, ["_style", *per], order).drop(
        "_style", "_description"
    )


def build_header_rows(
    tickets: DataFrame, rules: Rules = DEFAULT_RULES, per: Sequence[str] = ()
) -> DataFrame:
    """One staging header per style."""
    cells = {
        "name": null_to_empty("description"),
        "item_type": item_type(rules),
        "row_priority": lit(HEADER_PRIORITY),
    }
    return select_header_tickets(tickets, per).select(*per, *_staging_cells(cells))


def with_upcs(
    tickets: DataFrame, sku_lookups: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each ticket once per ``upc`` of its SKU, or once with null. The storefront wants every UPC."""
    codes = get_upcs(sku_lookups, rules)
    if can_broadcast(tickets.select("sku_id")) and not can_broadcast(codes):
        # A left join cannot broadcast its left side, and would shuffle every code for a few tickets.
        codes = keep_matches(codes, tickets.select("sku_id"))
    return salted_join(tickets, codes, "sku_id", "left", right_may_be_hot=True)


def build_variant_rows(
    tickets: DataFrame,
    sku_lookups: DataFrame,
    rules: Rules = DEFAULT_RULES,
    per: Sequence[str] = (),
) -> DataFrame:
    """One staging variant per ticket and UPC."""
    cells = {
        "upc": clean_barcode("upc", rules),
        "primary_barcode": clean_barcode("lookup", rules),
        "size": clean_size("siz"),
        "width": null_to_empty("attr2"),
        "color": clean_color("attr1"),
        "row_priority": lit(VARIANT_PRIORITY),
    }
    return with_upcs(tickets, sku_lookups, rules).select(*per, *_staging_cells(cells))


def staging_order() -> list[Column]:
    """The sort keys of a staging file, the last being the line's text.

    A header's options are empty, which puts it before its variants.
    """
    return [
        *map(fold, ["brand", "product", "color", "size", "width"]),
        col("row_priority") != HEADER_PRIORITY,
        *map(col, ["primary_barcode", "upc", "price"]),
        concat_ws('","', *map(double_quotes, STAGING_HEADERS)),
    ]


def number_staging(staging: DataFrame) -> DataFrame:
    """Sort staging rows into one file and give each its ``row_num``. This runs the plan.

    A sort samples its input before it reads it, so the rows are stored first and no join runs twice.
    """
    return number_rows(stash(staging), staging_order(), "row_num", FIRST_DATA_ROW)


def flag_split_products(staging: DataFrame) -> DataFrame:
    """Add ``is_split``: the product's rows differ in brand or in code by more than case.

    The sort would part such rows, or the feed take them for a new product, and a variant that is
    parted from its header voids the whole feed.
    """
    keyed = staging.withColumn("_product", fold("product"))
    spellings = keyed.select("_product", upper("product"), upper("brand")).distinct()
    split = (
        spellings.groupBy("_product")
        .count()
        .filter(col("count") > 1)
        .select("_product")
    )
    return flag_matches(keyed, split, "is_split", salted_join).drop("_product")


def _staging_cells(own: Mapping[str, Column]) -> list[Column]:
    cells = {
        "product": null_to_empty("style"),
        "price": null_to_empty(format_price("price")),
        "brand": wrap_in_quotes("brand"),
        "pref_vendor": wrap_in_quotes("of6"),
        **own,
    }
    return [cells.get(name, lit("")).alias(name) for name in STAGING_HEADERS]
