"""Distribute per-group Cartesian products across the cluster by tiling them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfline.operators.joins import salted_join
from shelfline.session import get_shuffle_partitions


def build_tiles(
    df: DataFrame, key: str, axes: Sequence[str], tile_size: int
) -> DataFrame:
    """Split the Cartesian product of each key's axes into tiles of about ``tile_size`` values per axis.

    Each row of ``df`` holds a key and one distinct value of one axis; its other axes are null.
    The result has one row per tile, with the key and an array per axis, and every combination is in
    exactly one tile. A small group fits in one tile. Joining on the key alone would send a large group
    to a single task, undetected by skew handling because only the join's output is large.
    """
    slice_counts = {
        axis: greatest(ceil(F.count(axis) / tile_size), lit(1)) for axis in axes
    }
    shapes = df.groupBy(key).agg(
        struct(*(count.alias(axis) for axis, count in slice_counts.items())).alias(
            "_shape"
        )
    )

    # Hash each value to one slice of its own axis and replicate it across all slices of the other axes.
    tiled = salted_join(df, shapes, key)
    for axis in axes:
        count = col("_shape")[axis]
        hash_slice = when(col(axis).isNotNull(), array(pmod(xxhash64(axis), count)))
        tiled = tiled.withColumn(
            f"_{axis}_slice", explode(hash_slice.otherwise(sequence(lit(0), count - 1)))
        )

    tile_keys = [key, *(f"_{axis}_slice" for axis in axes)]
    return (
        tiled.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(*(collect_list(axis).alias(axis) for axis in axes))
        .select(key, *axes)
    )
