"""Validate segmented staging records and summarize the outcome of each file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from shelfline.functions.feed import is_known_item_type
from shelfline.functions.text import is_blank, strip
from shelfline.plans.runs import RECORD_KEY
from shelfline.rules import DEFAULT_RULES, Rules

ORPHAN_VARIANT = "orphan_variant"
UNKNOWN_ITEM_TYPE = "unknown_item_type"
MISSING_BARCODE = "missing_barcode"


def build_diagnostics(runs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return a diagnostic for each record that invalidates its file, is skipped, or is exported with defaults.

    ``is_first_fatal`` marks the first fatal record of each invalid file.
    """
    is_header = col("is_header")
    has_barcode = col("has_barcode")
    code = (
        when(is_header & has_barcode, ORPHAN_VARIANT)
        .when(is_header & ~is_known_item_type(rules), UNKNOWN_ITEM_TYPE)
        .when(~is_header & ~has_barcode, MISSING_BARCODE)
    )
    severity = when(code == ORPHAN_VARIANT, "fatal").otherwise("warning")
    is_first_fatal = col("row_num").eqNullSafe(col("fatal_row"))
    return runs.filter(code.isNotNull()).select(
        *RECORD_KEY,
        "product",
        code.alias("code"),
        severity.alias("severity"),
        is_first_fatal.alias("is_first_fatal")
    )


def quarantine_reason() -> Column:
    """Return the reason a record cannot be exported with the rest of its file, or null if it can."""
    return (
        when(is_blank("product"), "no_product")
        .when(col("orphan_run"), "orphan_run")
        .when(~col("is_header") & ~col("has_barcode"), MISSING_BARCODE)
    )


def build_product_log(runs: DataFrame) -> DataFrame:
    """Return each exported product with its variant count and the row count of its feed."""
    header = when(
        col("is_header"),
        struct("product", strip("name").alias("name"), "price", "item_type"),
    )
    return (
        runs.filter(col("fatal_row").isNull() & col("run_start").isNotNull())
        .groupBy("source_file", col("run_start").alias("row_num"))
        .agg(
            F.max(header).alias("header"),
            count_if("has_barcode").alias("variants"),
            F.max("feed_rows").alias("rows_exported"),
        )
        .select(*RECORD_KEY, "header.*", "variants", "rows_exported")
    )


def summarize_file_outcomes(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the status and record counts of each ``source_file`` in ``files``, even if it has no records."""
    is_header = col("is_header")
    has_barcode = col("has_barcode")
    is_valid = col("fatal_row").isNull()
    counts = {
        "records": F.count("*"),
        "products": count_if(is_valid & is_header),
        "variants": count_if(is_valid & ~is_header & has_barcode),
        "skipped": count_if(is_valid & ~is_header & ~has_barcode),
    }
    file_stats = runs.groupBy("source_file").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min("fatal_row").alias("fatal_row")
    )
    status = (
        when(~is_valid, "aborted")
        .when(col("products") + col("variants") == 0, "empty")
        .otherwise("written")
    )
    return (
        files.select("source_file")
        .distinct()
        .join(file_stats, "source_file", "left")
        .fillna(0, subset=list(counts))
        .select("source_file", status.alias("status"), *counts, "fatal_row")
    )
