"""Resumable export of a directory of staging files.

Files are exported in batches. Each batch writes its ``feeds``, ``diagnostics`` and ``manifest``
entries to a hidden work directory, then commits them as a new output version with a single rename.
A feed is therefore visible if and only if the manifest lists it, and a restart skips listed files.
The output file system must support atomic directory renames, as HDFS and POSIX file systems do.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.diagnostics import log_diagnostics
from shelfline.jobs.feeds import feed_name, write_feeds
from shelfline.jobs.loads import split_into_file_batches
from shelfline.operators.joins import anti_join, salted_join
from shelfline.plans.feed import (
    filter_exportable_records,
    build_feed_columns,
    prepare_export,
)
from shelfline.plans.sheets import parse_sheets
from shelfline.plans.validation import build_diagnostics, summarize_file_outcomes
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.sources.stored_table import read_parquet
from shelfline.storage import folders
from shelfline.storage.scratch import stash, work_folder

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = (
    "source_file string, status string, records bigint, products bigint, variants bigint, skipped bigint, "
    "fatal_row bigint"
)
DEFAULT_NUM_BATCHES = 2


def export_batch(
    lines: DataFrame,
    output: str,
    run_time: datetime,
    waves: int = DEFAULT_NUM_BATCHES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the files not yet recorded in the manifest at ``output``, and return the updated manifest.

    Args:
        waves: Number of batches to publish the files in. An interruption loses at most one batch of work.
    """
    spark = lines.sparkSession
    pending_lines = anti_join(
        lines, read_manifest(spark, output).select("source_file"), salted_join
    )
    for batch in split_into_file_batches(pending_lines, waves):
        _export_file_batch(batch, output, run_time, rules)
    return read_manifest(spark, output)


def read_manifest(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per processed file with its status: written, empty or aborted."""
    manifest_paths = [
        f"{version_path}/manifest"
        for version_path in folders.iter_finished_versions(spark, output)
    ]
    return read_parquet(spark, MANIFEST_SCHEMA, manifest_paths)


def _export_file_batch(
    lines: DataFrame, output: str, run_time: datetime, rules: Rules
) -> None:
    spark = lines.sparkSession
    product_runs = prepare_export(stash(parse_sheets(lines)))
    with work_folder(spark, output) as work_dir:
        write_feeds(
            filter_exportable_records(product_runs),
            build_feed_columns(product_runs, rules),
            feed_name(run_time),
            f"{work_dir}/wave/feeds",
        )
        summarize_file_outcomes(lines, product_runs).write.parquet(
            f"{work_dir}/wave/manifest"
        )
        build_diagnostics(product_runs, rules).write.parquet(
            f"{work_dir}/wave/diagnostics"
        )
        folders.mark_finished(spark, f"{work_dir}/wave")
        version_path = folders.get_next_version_path(spark, output)
        folders.rename_folder(spark, f"{work_dir}/wave", version_path)
    log.info("published %s", version_path)
    log_diagnostics(
        spark.read.parquet(f"{version_path}/diagnostics"), f"{version_path}/diagnostics"
    )
