"""Readers for the input tables, stored in one folder as ``<table>.parquet`` files or folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfline.layouts import TABLE_SCHEMAS
from shelfline.storage.folders import resolve_input_path, is_folder

FILES_PER_BATCH = 1000


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match an input table's schema."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    actual_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *(
            (
                field.name
                if actual_types.get(field.name) == field.dataType
                else col(field.name).cast(field.dataType).alias(field.name)
            )
            for field in schema
        )
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table."""
    return conform_to_schema(
        spark.read.parquet(f"{resolve_input_path(spark, data_dir)}/{table}.parquet"),
        table,
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of its existing files, followed by new files as they arrive."""
    path = f"{data_dir}/{table}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a folder or a glob, so use a glob for single-file tables.
    return conform_to_schema(
        reader.parquet(
            path if is_folder(spark, path) else f"{data_dir}/{{{table}}}.parquet"
        ),
        table,
    )
