"""Stock reports that supplement the audit: exclusions, undetected stock, coverage and listing priorities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    size,
    struct,
    to_date,
    when,
)

from shelfline.functions.aggregates import total
from shelfline.functions.pos import in_audited_department, in_sellable_season, is_active
from shelfline.functions.prices import TOTAL_TYPE
from shelfline.functions.text import fold, fold_or_empty, is_blank
from shelfline.operators.edits import find_nearest_text
from shelfline.operators.joins import (
    anti_join,
    flag_matches,
    keep_matches,
    salted_join,
    skew_join,
)
from shelfline.operators.ordering import top_per_group
from shelfline.plans.audit import (
    TEXT_KEYS,
    VALUE_KEYS,
    get_active_descriptions,
    filter_in_stock,
    get_listed_codes,
    find_unlisted_stock,
)
from shelfline.plans.pos import (
    get_active_styles,
    normalize_key_list,
    get_store_tickets,
    join_style_master,
)
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.storage.scratch import stash

# Age bands and their inclusive upper bounds in days.
AGE_BANDS = {"0-30": 30, "31-90": 90, "91-365": 365}
OLDEST_BAND = "366+"


def compute_exclusion_funnel(
    sku_report: DataFrame,
    styles: DataFrame,
    listed_styles: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the stock rows, styles and units that each audit rule excludes, and those that remain."""
    sum_exprs = [F.sum("stock_rows").alias("stock_rows"), F.sum("units").alias("units")]
    groups = (
        sku_report.groupBy(*(fold(name).alias(name) for name in TEXT_KEYS), *VALUE_KEYS)
        .agg(count("*").alias("stock_rows"), F.sum("qoh").alias("units"))
        .groupBy(
            "style",
            "description",
            in_sellable_season(rules).alias("in_season"),
            in_audited_department(rules).alias("in_department"),
            (col("units") > 0).alias("in_stock"),
        )
        .agg(*sum_exprs)
    )
    active_descriptions = get_active_descriptions(styles, rules)
    groups = flag_matches(groups, active_descriptions, "is_described")
    # Aggregating away the description leaves only a few rows per style, regardless of its stock row count.
    groups = groups.groupBy(
        "style", "is_described", "in_season", "in_department", "in_stock"
    ).agg(*sum_exprs)
    groups = flag_matches(groups, active_descriptions.select("style"), "is_active")
    groups = flag_matches(groups, get_listed_codes(listed_styles), "is_listed")
    stage = (
        when(col("is_listed"), "listed")
        .when(~col("in_season"), "season")
        .when(~col("in_department"), "department")
        .when(~col("is_active"), "no_active_style")
        .when(~col("is_described"), "description")
        .when(col("in_stock"), "reported")
        .otherwise("no_net_stock")
    )
    return groups.groupBy(stage.alias("stage")).agg(
        F.sum("stock_rows").alias("stock_rows"),
        count_distinct("style").alias("styles"),
        total("units").alias("units"),
    )


def find_missing_variants(
    barcode_list: DataFrame,
    tickets: DataFrame,
    styles: DataFrame,
    sku_report: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return sellable, in-stock SKUs that are missing from the storefront but whose style has other SKUs online.

    A SKU counts as online if any of its barcodes is in ``barcode_list``, regardless of style.
    """
    active_styles = get_active_styles(styles, rules).filter(~is_blank("style"))
    sku_barcodes = stash(
        join_style_master(get_store_tickets(tickets, rules), active_styles)
        .withColumns(
            {
                "style": fold("master_style"),
                "barcode": when(~is_blank("lookup"), fold("lookup")),
            }
        )
        .groupBy("style", "sku_id", "barcode")
        .agg(bool_or(in_sellable_season(rules)).alias("in_season"))
    )
    online_skus = keep_matches(
        sku_barcodes, normalize_key_list(barcode_list, "barcode"), salted_join
    ).select("sku_id")
    skus = stash(
        flag_matches(sku_barcodes, online_skus, "is_online", salted_join)
        .groupBy("style", "sku_id", "is_online")
        .agg(F.min("barcode").alias("barcode"), bool_or("in_season").alias("in_season"))
    )
    online_counts = (
        skus.filter("is_online").groupBy("style").agg(count("*").alias("online_skus"))
    )
    missing_skus = salted_join(
        skus.filter(col("in_season") & ~col("is_online")), online_counts, "style"
    )
    stock = filter_in_stock(
        sku_report.groupBy("sku_id").agg(F.sum("qoh").alias("units"))
    )
    return skew_join(missing_skus, stock, "sku_id").select(
        "style", "sku_id", "barcode", "units", "online_skus"
    )


def description_mismatches(
    sku_report: DataFrame, styles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return stock that the audit misses because its description matches no active style with the same code.

    Each row includes the active style with the closest description by edit distance.
    """
    keys = [fold("style").alias("style"), fold("description").alias("text")]
    stock = filter_in_stock(
        sku_report.dropna(subset=["style", "description"])
        .groupBy(*keys)
        .agg(F.sum("qoh").alias("units"))
    )
    active_descriptions = (
        get_active_styles(styles, rules)
        .dropna(subset=["style", "description"])
        .groupBy(*keys)
        .agg(F.min("style_id").alias("choice_id"))
    )
    unmatched_stock = stash(
        anti_join(stock, active_descriptions.select("style", "text"))
    )
    best_matches = find_nearest_text(
        unmatched_stock,
        active_descriptions.withColumnRenamed("text", "choice"),
        "style",
    )
    return unmatched_stock.join(best_matches, ["style", "text"]).select(
        "style",
        col("text").alias("description"),
        "units",
        col("choice_id").alias("style_id"),
        col("choice").alias("master_description"),
        col("distance").alias("edit_distance"),
    )


def offsetting_stock(sku_report: DataFrame) -> DataFrame:
    """Return SKUs whose negative stock in one store offsets positive stock in another."""
    balance = col("balance")
    positive_units = F.sum(when(balance > 0, balance))
    negative_units = F.sum(when(balance < 0, balance))
    return (
        sku_report.filter(col("qoh") != 0)
        .groupBy("sku_id", "store_id")
        .agg(F.sum("qoh").alias("balance"))
        .groupBy("sku_id")
        .agg(
            positive_units.alias("positive_units"),
            negative_units.alias("negative_units"),
            (positive_units + negative_units <= 0).alias("hidden"),
            F.min(struct(-balance, "store_id"))["store_id"].alias("best_store"),
            F.min(struct(balance, "store_id"))["store_id"].alias("worst_store"),
        )
        .dropna(subset=["positive_units", "negative_units"])
    )


def stale_listings(
    listed_styles: DataFrame,
    styles: DataFrame,
    sku_report: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return listed styles to remove from the storefront, with the reason. This is the inverse of the audit."""
    style_code = fold("style").alias("styleid")
    style_status = styles.groupBy(style_code).agg(
        bool_or(is_active(rules)).alias("active")
    )
    stock = sku_report.groupBy(style_code).agg(
        F.sum("qoh").alias("units"),
        bool_or(in_sellable_season(rules)).alias("in_season"),
    )
    reason = (
        when(col("active").isNull(), "unknown")
        .when(~col("active"), "inactive")
        .when(col("units") <= 0, "out_of_stock")
        .when(~col("in_season"), "out_of_season")
    )
    return (
        normalize_key_list(listed_styles, "styleid")
        .distinct()
        .join(style_status, "styleid", "left")
        .join(stock, "styleid", "left")
        .fillna(0, subset=["units"])
        .select("styleid", reason.alias("reason"), "units")
        .dropna(subset=["reason"])
    )


def listing_coverage(sku_report: DataFrame, listed_styles: DataFrame) -> DataFrame:
    """Compute the share of in-stock styles that are listed, by market group, department and brand, with subtotals."""
    dimensions = {"mkt_group": "of2", "dept": "dept", "brand": "brand"}
    style_stock = filter_in_stock(
        sku_report.dropna(subset=["style"])
        .groupBy(
            *(fold_or_empty(column).alias(name) for name, column in dimensions.items()),
            fold("style").alias("style"),
        )
        .agg(F.sum("qoh").alias("units"))
    )
    is_listed = col("is_listed")
    grouping_sets = [
        ["style", "is_listed", *list(dimensions)[:depth]]
        for depth in range(len(dimensions) + 1)
    ]
    return (
        flag_matches(style_stock, get_listed_codes(listed_styles), "is_listed")
        .groupingSets(grouping_sets, "style", "is_listed", *dimensions)
        .agg(F.sum("units").alias("units"))
        .groupBy(size(array_compact(array(*dimensions))).alias("level"), *dimensions)
        .agg(
            count("*").alias("styles"),
            count_if(is_listed).alias("listed"),
            (count_if(is_listed) / count("*")).alias("coverage"),
            total(when(~is_listed, col("units"))).alias("unlisted_units"),
        )
    )


def top_unlisted_styles(
    sku_report: DataFrame,
    styles: DataFrame,
    listed_styles: DataFrame,
    top_n: int = 10,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``top_n`` unlisted styles in each department, ranked by retail stock value."""
    style_totals = (
        find_unlisted_stock(sku_report, styles, listed_styles, rules)
        .groupBy(fold("dept").alias("dept"), fold("style").alias("style"))
        .agg(*_build_stock_aggregates())
    )
    ranked = top_per_group(
        style_totals, ["dept"], [desc("stock_value"), "style"], top_n
    )
    return ranked.select("dept", "place", "style", "units", "stock_value")


def compute_unlisted_stock_aging(
    sku_report: DataFrame,
    styles: DataFrame,
    listed_styles: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate unlisted stock by market group and age band, as of the latest receipt date in the data."""
    age = col("age")
    age_band = coalesce(
        when(age.isNull(), "unknown"),
        *(when(age <= max_days, band) for band, max_days in AGE_BANDS.items()),
        lit(OLDEST_BAND),
    )
    as_of_date = sku_report.agg(to_date(F.max("first_rcvd"))).scalar()
    return (
        find_unlisted_stock(sku_report, styles, listed_styles, rules)
        .withColumn("age", datediff(as_of_date, to_date("first_rcvd")))
        .groupBy(fold_or_empty("of2").alias("mkt_group"), age_band.alias("age_band"))
        .agg(count_distinct(fold("style")).alias("styles"), *_build_stock_aggregates())
    )


def _build_stock_aggregates() -> list[Column]:
    return [
        F.sum("units").alias("units"),
        total(col("units") * col("price")).cast(TOTAL_TYPE).alias("stock_value"),
    ]
