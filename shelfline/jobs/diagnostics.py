"""Persist and log validation diagnostics for staging records."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from shelfline.plans import validation
from shelfline.plans.runs import RECORD_KEY, segment_runs
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.sources.stored_table import replace_table

log = logging.getLogger(__name__)

WARNINGS = {
    validation.MISSING_BARCODE: "%d variant rows have no barcode and are skipped; see %s",
    validation.UNKNOWN_ITEM_TYPE: "%d products have an unknown item type and ship with default values; see %s",
}


class JobResult(NamedTuple):
    """A job's output rows and the number of files rejected because of a fatal validation error."""

    rows: DataFrame
    voided_files: int


def validate_staging(
    staging: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> JobResult:
    """Validate staging records and write diagnostics without exporting any feeds."""
    return write_diagnostics(segment_runs(staging), output, rules)


def write_diagnostics(
    runs: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> JobResult:
    """Overwrite ``<output>/diagnostics`` with the diagnostics for segmented records, and log a summary."""
    diagnostics = validation.build_diagnostics(runs, rules)
    path = replace_table(diagnostics, f"{output}/diagnostics")
    stored_diagnostics = runs.sparkSession.read.schema(diagnostics.schema).parquet(path)
    return JobResult(stored_diagnostics, log_diagnostics(stored_diagnostics, path))


def log_diagnostics(diagnostics: DataFrame, path: str) -> int:
    """Log a summary of the diagnostics stored at ``path`` and return the number of rejected files."""
    voided_files = 0
    for code, record_count, file_count in (
        diagnostics.groupBy("code")
        .agg(count("*"), count_if("is_first_fatal"))
        .collect()
    ):
        voided_files += file_count
        if code in WARNINGS:
            log.warning(WARNINGS[code], record_count, path)
    if voided_files:
        for row in (
            diagnostics.filter("is_first_fatal")
            .select(*RECORD_KEY)
            .hint("rebalance")
            .toLocalIterator()
        ):
            source_name = row.source_file or "the extract"
            log.error(
                "%s gives no feed: row %d starts a product on a variant",
                source_name,
                row.row_num,
            )
        log.error(
            "%d files are voided; the first offending row of each is marked in %s",
            voided_files,
            path,
        )
    return voided_files
