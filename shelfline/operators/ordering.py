"""Sorting, numbering and ranking without a window over a whole table or a whole group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    desc,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shelfline.functions.text import ColumnOrName
from shelfline.session import get_shuffle_partitions
from shelfline.storage.scratch import checkpoint

# Order-dependent operations run on blocks of this many consecutive rows, then on one summary row per block.
BLOCK_ROWS = 4096


def get_block_size(spark: SparkSession) -> int:
    """Return a block size at which the block count never exceeds the average number of rows per task."""
    return max(BLOCK_ROWS, get_shuffle_partitions(spark))


def block_index(position: ColumnOrName, block_rows: int = BLOCK_ROWS) -> Column:
    """Return the index of the block containing ``position``."""
    return call_function("div", position, lit(block_rows))


def with_sort_keys(
    df: DataFrame, order: Sequence[Column]
) -> tuple[DataFrame, list[str]]:
    """Add ascending sort keys as columns, so that they are computed once and not per comparison.

    The last key is the input partition ID. It lets range partitioning split a large group of
    tied rows and, unlike a random salt, is stable across task retries.
    """
    keys = {
        f"_sort_key_{index}": key
        for index, key in enumerate([*order, spark_partition_id()])
    }
    return df.withColumns(keys), list(keys)


def number_rows(
    df: DataFrame, order: Sequence[Column], output_col: str, start: int = 1
) -> DataFrame:
    """Sort ascending and assign consecutive row numbers. The result stays sorted.

    The sorted partitions are checkpointed and counted; each partition's row numbers are then offset
    by the cumulative row count of the preceding partitions.
    """
    keyed, keys = with_sort_keys(df, order)
    sorted_df = checkpoint(
        keyed.orderBy(*keys).select(
            *df.columns,
            spark_partition_id().alias("_partition"),
            monotonically_increasing_id().alias("_id"),
        )
    )
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_id"), count("*")).collect()
    )

    offsets = [0] * (
        max((partition for partition, _, _ in partition_stats), default=0) + 1
    )
    next_number = start
    for partition, first_id, size in sorted(partition_stats):
        offsets[partition] = next_number - first_id
        next_number += size
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_partition")]
    return sorted_df.select((col("_id") + offset).alias(output_col), *df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank.

    Spark applies a rank limit to every input partition before the shuffle, so the task for a skewed
    group receives at most ``limit`` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1, "_place").drop("_place")


def most_frequent_per_group(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the most frequent combination of ``value_cols`` per group, breaking ties by smallest value."""
    counts = df.groupBy(*keys, *value_cols).agg(count("*").alias("_rows"))
    return first_per_group(
        counts, keys, [desc("_rows"), *map(asc_nulls_last, value_cols)]
    ).drop("_rows")
