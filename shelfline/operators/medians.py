"""Exact medians and percentiles of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, explode, floor, lit

from shelfline.operators.joins import join_blocks

# Prices have two decimal places, so a band of this width holds at most 4,000 distinct values.
BAND_WIDTH = 40


def lower_median(
    df: DataFrame,
    key: str,
    value_col: str,
    output_col: str,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Return the median non-null value per ``key``, using the lower middle value for even counts."""
    return compute_percentiles(df, [key], value_col, [50], band_width).select(
        key, col(value_col).alias(output_col)
    )


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Return the nearest-rank percentile per group and ``percent``, with the ``count`` of non-null values.

    Non-null values are first aggregated into a histogram. Band totals locate the band containing each
    target rank, and only that band is sorted, so no task processes all values of a group.
    """
    band_keys = [*keys, "_band"]
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", floor(col(value_col) / band_width))
    )
    rank = call_function("div", col("count") * col("percent") + 99, lit(100))
    target_bands = (
        histogram.groupBy(*band_keys)
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("count", F.sum("_rows").over(Window.partitionBy(*keys)))
        .withColumn(
            "_below",
            F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_band"))
            - col("_rows"),
        )
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn("_rank_in_band", rank - col("_below"))
        .filter(col("_rank_in_band").between(1, col("_rows")))
        .drop("_rows")
    )
    rows_below = F.sum("_rows").over(
        Window.partitionBy(*band_keys, "percent").orderBy(value_col)
    ) - col("_rows")
    return (
        join_blocks(histogram, target_bands, band_keys)
        .withColumn("_rank_in_value", col("_rank_in_band") - rows_below)
        .filter(col("_rank_in_value").between(1, col("_rows")))
        .select(*keys, "count", "percent", value_col)
    )
