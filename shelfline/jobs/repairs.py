"""Publish repaired copies of staging sheets for manual review before export."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfline.functions.csv import QUOTE_ALL
from shelfline.layouts import STAGING_HEADERS
from shelfline.operators.ordering import block_index
from shelfline.plans.repairs import repair_sheets
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.sources.csv_files import write_csv_per_group
from shelfline.storage import folders
from shelfline.storage.scratch import stash

log = logging.getLogger(__name__)


def export_repaired_sheets(
    staging: DataFrame, tickets: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite ``output`` with one repaired staging CSV per source file and return the repaired records.

    ``output`` can be used as the input of any feed job.
    """
    repaired = stash(repair_sheets(staging, tickets, rules))
    version_path = folders.get_next_version_path(staging.sparkSession, output)
    sort_keys = [block_index("row_num"), col("row_num"), ~col("restored")]
    write_csv_per_group(
        repaired,
        STAGING_HEADERS,
        "source_file",
        sort_keys,
        version_path,
        QUOTE_ALL,
        keep_first_key_whole=True,
    )
    log.info("wrote %s", version_path)
    return repaired
