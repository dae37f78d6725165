"""Validate the files in a drop folder before export, recording the status of each."""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    inline,
    isnull,
    lit,
    regexp_replace,
    right,
    struct,
    when,
)

from shelfline.plans.whole_files import (
    READY,
    file_summary_columns,
    inspect_files,
    parse_files,
)
from shelfline.sources.stored_table import replace_table
from shelfline.storage import folders
from shelfline.storage.loose_files import Place

log = logging.getLogger(__name__)

# Maximum number of trailing source path characters in a copy's file name, after its unique ID prefix.
MAX_NAME_CHARS = 40


def screen_files(files: DataFrame, output: str) -> DataFrame:
    """Copy each ``(file_id, source_file, content)`` to a new version of ``output`` and return the manifest.

    - ``ready/`` contains each valid sheet, encoded as UTF-8;
    - ``quarantine/<status>/`` contains the original bytes of every other file;
    - ``manifest/`` is a table with one row per file, where ``stored_as`` is the copy's relative path.
    """
    spark = files.sparkSession
    version_path = folders.get_next_version_path(spark, output)
    destination = Place.of(spark, version_path)

    def write_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for relative_path, content in zip(batch["stored_as"], batch["copy"]):
                destination.write(relative_path.as_py(), content.as_py())
            yield batch.drop_columns("copy")

    is_ready = col("status") == READY
    folder = when(is_ready, READY).otherwise(concat(lit("quarantine/"), "status"))
    sanitized_name = regexp_replace(
        right("source_file", lit(MAX_NAME_CHARS)), r"[^\p{L}\p{N}.-]", "_"
    )
    copies = inspect_files(files).select(
        *file_summary_columns(),
        format_string("%s/%d_%s", folder, "file_id", sanitized_name).alias("stored_as"),
        when(is_ready, col("text").cast("binary"))
        .otherwise(col("content"))
        .alias("copy"),
    )
    manifest_schema = copies.drop("copy").schema
    copies.mapInArrow(write_copies, manifest_schema).write.parquet(
        f"{version_path}/manifest"
    )
    folders.mark_finished(spark, version_path)

    manifest = spark.read.schema(manifest_schema).parquet(f"{version_path}/manifest")
    _log_quarantined_files(manifest, f"{version_path}/quarantine")
    log.info("wrote %s", version_path)
    return manifest


def read_records(files: DataFrame, output: str) -> DataFrame:
    """Parse whole files into staging records, reporting unreadable files in ``<output>/unreadable``."""
    inspected = inspect_files(files)
    unreadable = when(isnull("records"), array(struct(*file_summary_columns())))
    report_path = replace_table(
        inspected.select(inline(unreadable)), f"{output}/unreadable"
    )
    _log_quarantined_files(files.sparkSession.read.parquet(report_path), report_path)
    return parse_files(inspected)


def _log_quarantined_files(summaries: DataFrame, path: str) -> None:
    for status, file_count in sorted(
        summaries.filter(col("status") != READY).groupBy("status").count().collect()
    ):
        log.warning("%d files are set aside as %s; see %s", file_count, status, path)
