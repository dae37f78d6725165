"""Validate staging records and publish them as import feeds.

Each job in this module writes under a single output folder:

- ``feeds``: one version per run, with a CSV ``feed=<name>`` for each input file;
- ``diagnostics``: a Parquet table of the latest run's validation errors and warnings;
- ``quarantine``: the records rejected by the latest run, for jobs that quarantine records.
"""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from shelfline.functions.csv import QUOTE_AS_NEEDED
from shelfline.functions.text import percent_decode
from shelfline.jobs.diagnostics import write_diagnostics
from shelfline.layouts import FEED_HEADERS, FIRST_DATA_ROW, STAGING_HEADERS
from shelfline.operators.ordering import block_index
from shelfline.plans import validation
from shelfline.plans.audit import find_unlisted_stock
from shelfline.plans.extract import extract_styles, flag_split_products, number_staging
from shelfline.plans.feed import (
    UPLOAD_LIMIT,
    assign_upload_batches,
    summarize_upload_batches,
    filter_exportable_records,
    build_feed_columns,
    prepare_export,
    to_feed_rows,
    with_batch_numbers,
)
from shelfline.plans.line_breaks import merge_multiline_records
from shelfline.plans.runs import RECORD_KEY, segment_runs
from shelfline.plans.sheets import number_lines, parse_sheets
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.sources.csv_files import (
    to_csv_lines,
    restore_full_names,
    write_csv_per_group,
    write_numbered_groups,
)
from shelfline.sources.stored_table import replace_table
from shelfline.sources.text_files import read_lines
from shelfline.storage import folders
from shelfline.storage.scratch import stash

log = logging.getLogger(__name__)

# strftime format of the feed name prefix: a fixed label followed by the run time.
FEED_NAME_FORMAT = "NewProducts%Y-%m-%d_%H%M"


class FeedExport(NamedTuple):
    """The result of a feed export.

    Attributes:
        rows: The feed rows, with ``source_file``, ``row_num`` and ``line_no``. Line numbers are
            relative to the feed, or to the upload batch if the rows have a ``batch_no``.
        folder: The path of the written feeds, or None if there was nothing to write.
        voided_files: The number of files rejected because of a fatal validation error.
    """

    rows: DataFrame
    folder: str | None
    voided_files: int

    def lines(self) -> DataFrame:
        """Return the feeds as CSV lines: ``(source_file, line_no, line)``, plus ``batch_no`` if present."""
        return to_csv_lines(
            self.rows.drop("row_num"), FEED_HEADERS, "line_no", QUOTE_AS_NEEDED
        )


class UploadExport(NamedTuple):
    """The result of a batched export: ``rows`` has one summary row per batch and ``feed`` has the feed rows."""

    rows: DataFrame
    feed: FeedExport


def export_feeds(
    staging: DataFrame, output: str, run_time: datetime, rules: Rules = DEFAULT_RULES
) -> FeedExport:
    """Write one feed per staging file, skipping files with a fatal error or no feed rows."""
    runs = prepare_export(staging)
    voided_files = write_diagnostics(runs, output, rules).voided_files
    return FeedExport(
        *_publish(filter_exportable_records(runs), feed_name(run_time), output, rules),
        voided_files,
    )


def export_sheets(
    lines: DataFrame, output: str, run_time: datetime, rules: Rules = DEFAULT_RULES
) -> FeedExport:
    """Like ``export_feeds``, for the raw lines of staging CSV files."""
    return export_feeds(stash(parse_sheets(lines)), output, run_time, rules)


def export_extract(
    staging: DataFrame,
    output: str,
    run_time: datetime,
    rules: Rules = DEFAULT_RULES,
    limit: int | None = None,
) -> FeedExport:
    """Like ``export_feeds``, for extracted staging rows, which are sorted and treated as one unnamed file.

    Args:
        limit: If set, split the feed into upload-ready files with this row limit; see ``export_upload_batches``.
    """
    numbered_staging = number_staging(staging.withColumn("source_file", lit("")))
    if limit is None:
        return export_feeds(numbered_staging, output, run_time, rules)
    return export_upload_batches(numbered_staging, output, run_time, limit, rules).feed


def export_unlisted_stock(
    tickets: DataFrame,
    styles: DataFrame,
    sku_lookups: DataFrame,
    sku_report: DataFrame,
    listed_styles: DataFrame,
    output: str,
    run_time: datetime,
    rules: Rules = DEFAULT_RULES,
    limit: int | None = None,
) -> FeedExport:
    """Write a feed of all unlisted styles found by the audit, using ``export_extract``.

    The list is not manually reviewed, so styles that could invalidate the whole feed are quarantined.
    """
    unlisted_styles = find_unlisted_stock(
        sku_report, styles, listed_styles, rules
    ).select("style")
    flagged = flag_split_products(
        stash(extract_styles(tickets, styles, sku_lookups, unlisted_styles, rules))
    )
    replace_table(flagged.filter("is_split").drop("is_split"), f"{output}/quarantine")
    return export_extract(
        flagged.filter(~col("is_split")).drop("is_split"),
        output,
        run_time,
        rules,
        limit,
    )


def export_with_quarantine(
    staging: DataFrame, output: str, run_time: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write a feed for every file, quarantining invalid product runs and records.

    Quarantined records keep their original values and gain a ``reason``. Returns the
    ``destination`` and ``reason`` of every record.
    """
    was_null = struct(*(isnull(name).alias(name) for name in STAGING_HEADERS))
    runs = segment_runs(staging.withColumn("was_null", was_null))
    runs = stash(runs.withColumn("reason", validation.quarantine_reason()))
    is_valid = col("reason").isNull()

    original_values = {
        name: when(~col("was_null")[name], col(name)) for name in STAGING_HEADERS
    }
    quarantined = (
        runs.filter(~is_valid)
        .withColumns(original_values)
        .select(*staging.columns, "reason")
    )
    replace_table(quarantined, f"{output}/quarantine")
    feed = to_feed_rows(runs.filter(is_valid), rules).withColumn(
        "feed", feed_name(run_time)
    )
    if not feed.isEmpty():
        version_path = folders.get_next_version_path(
            feed.sparkSession, f"{output}/feeds"
        )
        sort_keys = [block_index("row_num"), col("row_num")]
        write_csv_per_group(
            feed,
            FEED_HEADERS,
            "feed",
            sort_keys,
            version_path,
            keep_first_key_whole=True,
        )
        log.info("wrote the feeds to %s", version_path)
    return runs.select(
        *RECORD_KEY,
        when(is_valid, "feed").otherwise("quarantine").alias("destination"),
        "reason",
    )


def export_upload_batches(
    staging: DataFrame,
    output: str,
    run_time: datetime,
    limit: int = UPLOAD_LIMIT,
    rules: Rules = DEFAULT_RULES,
) -> UploadExport:
    """Split each feed into CSV files of at most ``limit`` rows, each with a header.

    A product and its variants always share a batch, even if the batch then exceeds the limit.
    """
    runs = prepare_export(staging)
    voided_files = write_diagnostics(runs, output, rules).voided_files
    records = filter_exportable_records(runs)
    batch_assignments = stash(assign_upload_batches(records, limit))
    batched_records = stash(with_batch_numbers(records, batch_assignments))
    name = feed_name(run_time, format_string("batch%05d", "batch_no"))
    feed = FeedExport(
        *_publish(batched_records, name, output, rules, "batch_no"), voided_files
    )
    return UploadExport(summarize_upload_batches(batch_assignments), feed)


def feed_name(run_time: datetime, *qualifiers: Column) -> Column:
    """Build each row's feed name from the run time, any qualifiers and the source file name."""
    source_file = col("source_file")
    prefix = concat_ws("_", lit(run_time.strftime(FEED_NAME_FORMAT)), *qualifiers)
    return concat(
        prefix, when(source_file == "", ".csv").otherwise(concat(lit("_"), source_file))
    )


def write_feeds(
    records: DataFrame, cells: list[Column], name: Column, folder: str
) -> bool:
    """Write ``cells`` (from ``build_feed_columns``) to ``<folder>/feed=<name>``; return whether there were any rows."""
    numbered = records.withColumns(
        {"feed": name, "line_no": _line_no(), "group_rows": col("feed_rows")}
    )
    return write_numbered_groups(numbered, FEED_HEADERS, "feed", cells, folder)


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``export_feeds`` in the same format as ``FeedExport.lines``."""
    lines = number_lines(stash(merge_multiline_records(read_lines(spark, folder))))
    feed_lines = lines.withColumn(
        "feed", percent_decode(regexp_replace("source_file", r"\Afeed=", ""))
    )
    source_file = regexp_extract("feed", r"(?s)\A[^_]+_[0-9]+_(.*)", 1).alias(
        "source_file"
    )
    return restore_full_names(feed_lines, "feed", folder).select(
        source_file, col("row_num").alias("line_no"), "line"
    )


def _line_no() -> Column:
    return (col("feed_position") + FIRST_DATA_ROW - 1).alias("line_no")


def _publish(
    records: DataFrame, name: Column, output: str, rules: Rules, *extra_columns: str
) -> tuple[DataFrame, str | None]:
    """Write a new version of the feeds. Return the feed rows and the version path (None if there are no rows)."""
    feed_columns = build_feed_columns(records, rules)
    feed_rows = records.select(*RECORD_KEY, *feed_columns, *extra_columns, _line_no())
    version_path = folders.get_next_version_path(
        records.sparkSession, f"{output}/feeds"
    )
    if not write_feeds(records, feed_columns, name, version_path):
        log.warning("there are no feed rows, so no feed is written")
        return feed_rows, None
    log.info("wrote the feeds to %s", version_path)
    return feed_rows, version_path
