"""Audit sellable stock that is not listed on the storefront."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfline.functions.pos import (
    in_audited_department,
    in_sellable_season,
    format_received_date,
)
from shelfline.functions.prices import format_price
from shelfline.functions.text import double_quotes, fold
from shelfline.layouts import FIRST_DATA_ROW, WORKSHEET_HEADERS
from shelfline.operators.joins import JoinFunction, anti_join, keep_matches, skew_join
from shelfline.operators.ordering import number_rows
from shelfline.plans.pos import get_active_styles
from shelfline.rules import DEFAULT_RULES, Rules

# Grouping keys: stock rows that match on all of these columns form one audit line.
TEXT_KEYS = ("style", "description", "of2", "dept", "typ", "subtyp_1", "brand", "of1")
VALUE_KEYS = ("price", "first_rcvd")


def find_unlisted_stock(
    sku_report: DataFrame,
    styles: DataFrame,
    listed_styles: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the unlisted stock groups to report, each with its ``units`` on hand across all stores.

    The join conditions use only grouping columns, so rows are aggregated before the joins.
    """
    groups = filter_in_stock(aggregate_stock(filter_auditable_stock(sku_report, rules)))
    return exclude_listed_styles(
        filter_active_stock(groups, styles, rules), listed_styles
    )


def filter_auditable_stock(stock: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep stock whose season and department are eligible for the storefront."""
    return stock.filter(in_sellable_season(rules) & in_audited_department(rules))


def aggregate_stock(sku_report: DataFrame) -> DataFrame:
    """Sum stock into ``units`` per audit line, keeping the minimum raw value of each text column.

    Pre-aggregating on the raw values uses a hash aggregate and leaves few rows to normalize and sort.
    """
    subtotals = sku_report.groupBy(*TEXT_KEYS, *VALUE_KEYS).agg(
        F.sum("qoh").alias("units")
    )
    return (
        subtotals.groupBy(*map(fold, TEXT_KEYS), *VALUE_KEYS)
        .agg(
            *(F.min(name).alias(name) for name in TEXT_KEYS),
            F.sum("units").alias("units")
        )
        .select(*TEXT_KEYS, *VALUE_KEYS, "units")
    )


def filter_in_stock(groups: DataFrame) -> DataFrame:
    """Keep groups with a positive net quantity on hand."""
    return groups.filter(col("units") > 0)


def get_active_descriptions(
    styles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the normalized ``style`` and ``description`` of every active style."""
    return get_active_styles(styles, rules).select(
        fold("style").alias("style"), fold("description").alias("description")
    )


def get_listed_codes(listed_styles: DataFrame) -> DataFrame:
    """Return the normalized ``style`` of every row in the listed-styles table."""
    return listed_styles.select(fold("styleid").alias("style"))


def filter_active_stock(
    stock: DataFrame,
    styles: DataFrame,
    rules: Rules = DEFAULT_RULES,
    join: JoinFunction = skew_join,
) -> DataFrame:
    """Keep stock that matches an active style on both code and description, since codes get reused."""
    keys = {"_style": fold("style"), "_description": fold("description")}
    return keep_matches(
        stock.withColumns(keys),
        get_active_descriptions(styles, rules).toDF(*keys),
        join,
    ).drop(*keys)


def exclude_listed_styles(
    stock: DataFrame, listed_styles: DataFrame, join: JoinFunction = skew_join
) -> DataFrame:
    """Exclude stock whose style is listed, following SQL ``NOT IN`` null semantics.

    A null in the list excludes every row, and a null style is kept only if the list is empty.
    Spark's built-in ``NOT IN`` would broadcast the list regardless of its size.
    """
    list_has_null = listed_styles.filter(col("styleid").isNull()).exists()
    passes_null_check = ~list_has_null & (
        col("style").isNotNull() | ~listed_styles.exists()
    )
    keyed = stock.filter(passes_null_check).withColumn("_style", fold("style"))
    return anti_join(keyed, get_listed_codes(listed_styles).toDF("_style"), join).drop(
        "_style"
    )


def build_worksheet(groups: DataFrame) -> DataFrame:
    """Map stock groups to the worksheet schema. The last four columns are left blank for manual entry."""
    columns = {
        "mkt_group": col("of2"),
        "dept": col("dept"),
        "product_type": col("typ"),
        "subtype_1": col("subtyp_1"),
        "brand": col("brand"),
        "product": col("style"),
        "description": double_quotes("description"),
        "retail_price": format_price("price"),
        "season": col("of1"),
        "first_rcvd": format_received_date("first_rcvd"),
    }
    return groups.select(
        *(columns.get(name, lit("")).alias(name) for name in WORKSHEET_HEADERS)
    )


def number_worksheet(worksheet: DataFrame) -> DataFrame:
    """Sort worksheet rows by brand, season and product, and add ``row_num``. Triggers a Spark action."""
    order = [*map(fold, ["brand", "season", "product"]), *map(col, WORKSHEET_HEADERS)]
    return number_rows(worksheet, order, "row_num", FIRST_DATA_ROW)
