"""Merge an item's pack sizes, which the POS stores as separate styles, into one staged product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    isnotnull,
    isnull,
    regexp_extract,
    rtrim,
    size,
    sort_array,
    struct,
)

from shelfline.functions.prices import PRICE_TYPE
from shelfline.functions.text import fold, null_to_empty
from shelfline.layouts import FIRST_DATA_ROW, STAGING_HEADERS
from shelfline.operators.joins import salted_join
from shelfline.operators.ordering import number_rows
from shelfline.plans.extract import HEADER_PRIORITY
from shelfline.storage.scratch import stash

# Matches a description ending in a pack size. Capture groups: name, amount and unit.
PACK_SIZE_PATTERN = r"(?si)\A(.*) ([0-9]+(?:\.[0-9]+)?) ?(LB|OZ|CT) *\z"
FAMILY_KEY = ["family", "unit"]


def parse_pack_size(description: str) -> dict[str, Column]:
    """Parse a description into normalized ``family``, ``amount``, ``unit`` and ``pack`` (amount plus unit).

    ``family`` is empty if the description does not end in a pack size.
    """
    name, amount, unit = (
        regexp_extract(fold(description), PACK_SIZE_PATTERN, group)
        for group in (1, 2, 3)
    )
    return {
        "family": rtrim(name),
        "unit": unit,
        "amount": amount.try_cast("double"),
        "pack": concat(amount, unit),
    }


def merge_packs(staging: DataFrame) -> DataFrame:
    """Merge each family with multiple pack sizes in a numbered extract, then renumber the rows.

    The largest pack is the lead. Its header, with the pack size removed from the name, becomes the
    header for all of the family's variants, whose size is set to their pack size. The other members'
    codes become the product's search keywords.
    """
    is_header = col("row_priority") == HEADER_PRIORITY
    records = staging.withColumn("code", fold("product"))
    min_prices = (
        records.filter(~is_header)
        .groupBy("code")
        .agg(F.min(col("price").try_cast(PRICE_TYPE)).alias("low"))
    )
    packs = stash(
        records.filter(is_header)
        .withColumns(parse_pack_size("name"))
        .filter(col("family") != "")
        .withColumn("rank", struct((-col("amount")).alias("smallness"), "row_num"))
        .join(min_prices, "code", "left")
    )
    # The code list fills a single output cell, so join it only to the lead header, not to every variant.
    codes = sort_array(collect_list(struct("rank", rtrim("product").alias("product"))))[
        "product"
    ]
    families = stash(
        packs.groupBy(*FAMILY_KEY)
        .agg(
            F.min(struct("rank", "product", "brand")).alias("lead"),
            null_to_empty(F.min("low").cast("string")).alias("base_price"),
            array_join(F.slice(codes, 2, size(codes)), ", ").alias("other_codes"),
            (F.min("amount") != F.max("amount")).alias("has_sizes"),
        )
        .filter("has_sizes")
    )
    members = salted_join(
        packs, families.select(*FAMILY_KEY, "lead"), FAMILY_KEY
    ).select("code", "lead", "rank", "pack")
    enriched = stash(salted_join(records, stash(members), "code", "left"))

    lead_row_num = col("lead.rank.row_num")
    headers = enriched.filter(col("row_num") == lead_row_num).join(
        families.drop(*FAMILY_KEY), "lead"
    )
    headers = headers.withColumns(
        {
            "name": rtrim(regexp_extract("name", PACK_SIZE_PATTERN, 1)),
            "price": col("base_price"),
            "search_keywords": col("other_codes"),
        }
    )
    variants = enriched.filter(~is_header & isnotnull("lead")).withColumns(
        {
            "product": col("lead.product"),
            "brand": col("lead.brand"),
            "size": col("pack"),
        }
    )
    merged = (
        enriched.filter(isnull("lead"))
        .union(variants)
        .union(headers.select(*enriched.columns))
    )
    sort_keys = [
        coalesce(lead_row_num, "row_num"),
        ~is_header,
        col("rank"),
        col("row_num"),
    ]
    return number_rows(merged, sort_keys, "place", FIRST_DATA_ROW).select(
        col("place").alias("row_num"), *STAGING_HEADERS
    )
