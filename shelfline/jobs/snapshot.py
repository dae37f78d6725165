"""Snapshot the POS database relations and compute control totals for reconciliation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfline.functions.aggregates import total
from shelfline.functions.prices import TOTAL_TYPE
from shelfline.functions.text import null_to_empty
from shelfline.layouts import POS_RELATIONS
from shelfline.sources.database import DatabaseSettings, read_relation
from shelfline.sources.tables import read_table
from shelfline.storage import folders

# Maximum number of buckets for duplicate row hashes, which bounds the broadcast regardless of relation size.
HASH_BUCKETS = 1 << 22


def snapshot_database(
    spark: SparkSession,
    settings: DatabaseSettings,
    output: str,
    relations: Sequence[str] = POS_RELATIONS,
) -> DataFrame:
    """Overwrite the snapshot at ``output`` and return the control totals of each copied relation.

    The relations are committed together, so a failed read raises and the previous snapshot stays
    current. ``output`` can be used as the tables folder of any job.
    """
    version_path = folders.get_next_version_path(spark, output)
    for relation in relations:
        read_relation(spark, settings, relation).write.parquet(
            f"{version_path}/{relation}.parquet"
        )
    folders.mark_finished(spark, version_path)
    totals = (
        compute_control_totals(read_table(spark, version_path, relation), relation)
        for relation in relations
    )
    return reduce(DataFrame.union, totals)


def compute_control_totals(df: DataFrame, relation: str) -> DataFrame:
    """Return one row of counts and sums for detecting missing or duplicated rows and truncated or padded strings."""
    occurrences = col("copies")
    zero = lit(0).cast("bigint")
    null_count = sum((col(name).isNull().cast("int") for name in df.columns), zero)
    char_count = sum(
        (length(null_to_empty(name)) for name, dtype in df.dtypes if dtype == "string"),
        zero,
    )
    price = col("price") if "price" in df.columns else lit(None)
    return (
        _flag_duplicate_candidates(df)
        # Rows known to be unique share the null key, so partial aggregation collapses them before the shuffle.
        .groupBy(when(col("_may_repeat"), struct(*df.columns)).alias("row"))
        .agg(
            count("*").alias("copies"),
            F.sum(null_count).alias("nulls"),
            F.sum(char_count).alias("characters"),
            F.sum(price).alias("prices"),
        )
        .agg(
            lit(relation).alias("relation"),
            total(occurrences).alias("row_count"),
            total(when(isnull("row"), occurrences).otherwise(1)).alias("distinct_rows"),
            total("nulls").alias("null_cells"),
            total("characters").alias("text_chars"),
            F.sum("prices").cast(TOTAL_TYPE).alias("price_sum"),
        )
    )


def _flag_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Add ``_may_repeat``: true for all duplicate rows, with possible false positives. Only hashes are shuffled."""
    row_hash = xxhash64(*df.columns)
    duplicate_hashes = (
        df.groupBy(row_hash.alias("hash")).count().filter(col("count") > 1)
    )
    buckets = duplicate_hashes.select(
        pmod("hash", lit(HASH_BUCKETS)).alias("_bucket")
    ).distinct()
    joined = df.join(
        broadcast(buckets), pmod(row_hash, lit(HASH_BUCKETS)) == col("_bucket"), "left"
    )
    return joined.withColumn("_may_repeat", isnotnull("_bucket")).drop("_bucket")
