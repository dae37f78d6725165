"""Split a backlog of staging files into batches that are committed sequentially."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfline.storage import folders
from shelfline.storage.scratch import create_session_folder


def split_into_file_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Hash-partition rows by ``source_file`` into at most ``num_batches`` DataFrames.

    A file never spans batches. The input is read once and is not shuffled.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one load")
    spark = df.sparkSession
    folder = f"{create_session_folder(spark)}/loads"
    df.withColumn(
        "load", pmod(xxhash64("source_file"), lit(num_batches))
    ).write.partitionBy("load").parquet(folder)
    partitions = [
        name
        for name in folders.list_child_names(spark, folder)
        if name.startswith("load=")
    ]
    return [
        spark.read.schema(df.schema).parquet(f"{folder}/{partition}")
        for partition in partitions
    ]
