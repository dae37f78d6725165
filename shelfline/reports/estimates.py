"""Catalog statistics from mergeable sketches and histograms, each computed in one pass over the tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    when,
)

from shelfline.functions.aggregates import total
from shelfline.functions.text import fold, fold_or_empty
from shelfline.operators.medians import compute_percentiles

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
SKETCH_BITS = 13

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_catalog_counts(tickets: DataFrame) -> DataFrame:
    """Estimate distinct style, SKU and barcode counts per store and brand, with subtotals and a grand total.

    HyperLogLog sketches are built once per store and brand, then merged to compute the totals.
    """
    distinct_columns = {
        "styles": nullif(fold("style"), lit("")),
        "skus": col("sku_id"),
        "barcodes": nullif(fold("lookup"), lit("")),
    }
    sketches = tickets.groupBy("store_id", fold_or_empty("brand").alias("brand")).agg(
        count("*").alias("ticket_rows"),
        *(
            hll_sketch_agg(expr, SKETCH_BITS).alias(name)
            for name, expr in distinct_columns.items()
        ),
    )
    agg_exprs = [
        total("ticket_rows").alias("ticket_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
            for name in distinct_columns
        ),
    ]
    subtotals = sketches.groupingSets(
        [["store_id", "brand"], ["store_id"], ["brand"]], "store_id", "brand"
    )
    return subtotals.agg(*agg_exprs).unionByName(
        sketches.agg(*agg_exprs), allowMissingColumns=True
    )


def compute_price_quantiles(tickets: DataFrame) -> DataFrame:
    """Compute quantiles of positive prices per market group and product type, without interpolation."""
    group_columns = {"mkt_group": fold_or_empty("of2"), "typ": fold_or_empty("typ")}
    percents = {name: round(100 * quantile) for name, quantile in QUANTILES.items()}
    percentiles = compute_percentiles(
        tickets.filter(col("price") > 0).withColumns(group_columns),
        [*group_columns],
        "price",
        [*percents.values()],
    )
    return percentiles.groupBy(*group_columns, col("count").alias("prices")).agg(
        *(
            F.max(when(col("percent") == percent, col("price"))).alias(name)
            for name, percent in percents.items()
        )
    )
