"""Parse the raw lines of staging sheets into numbered records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    first,
    get,
    lit,
    ltrim,
    min_by,
    row_number,
    transform,
    upper,
)

from shelfline.functions.csv import BYTE_ORDER_MARK, parse_field, split_fields
from shelfline.functions.text import null_to_empty
from shelfline.layouts import FIRST_DATA_ROW, STAGING_HEADERS
from shelfline.operators.joins import join_blocks
from shelfline.operators.ordering import block_index, get_block_size


def parse_sheets(lines: DataFrame, block_size: int | None = None) -> DataFrame:
    """Parse ``(source_file, line_no, line)`` into ``source_file``, ``row_num`` and the staging columns.

    Columns are matched by title, ignoring order and case. Missing columns and fields default to ''.
    """
    return parse_staging_columns(
        number_records(lines, block_size), "source_file", "row_num"
    )


def parse_staging_columns(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``passthrough_columns`` followed by the staging columns parsed from ``line`` using ``layout``."""
    raw_fields = records.withColumn("fields", split_fields("line")).select(
        *passthrough_columns,
        *(
            get("fields", col("layout")[index]).alias(name)
            for index, name in enumerate(STAGING_HEADERS)
        )
    )
    return raw_fields.withColumns(
        {name: null_to_empty(parse_field(col(name))) for name in STAGING_HEADERS}
    )


def number_records(lines: DataFrame, block_size: int | None = None) -> DataFrame:
    """Return the data rows from ``number_lines``, excluding each file's title row."""
    return number_lines(lines, block_size).filter(col("row_num") >= FIRST_DATA_ROW)


def number_lines(lines: DataFrame, block_size: int | None = None) -> DataFrame:
    """Return the non-empty lines, each with its ``row_num`` and its file's ``layout``.

    Row 1 of a file holds its column titles. ``layout`` gives the field index of each staging column,
    or -1 if missing. Lines are numbered within blocks, and the per-file window sorts only one row per
    block, so large files stay distributed across tasks.
    """
    block = block_index("line_no", block_size or get_block_size(lines.sparkSession))
    non_empty_lines = lines.filter(col("line") != "").withColumn("block", block)
    running_window = Window.partitionBy("source_file").orderBy("block")
    blocks = (
        non_empty_lines.groupBy("source_file", "block")
        .agg(count("*").alias("lines"), min_by("line", "line_no").alias("first_line"))
        .select(
            "source_file",
            "block",
            (F.sum("lines").over(running_window) - col("lines")).alias("lines_before"),
            first("first_line").over(running_window).alias("title_line"),
        )
        .withColumn(
            "titles", parse_column_titles(ltrim("title_line", lit(BYTE_ORDER_MARK)))
        )
        .withColumn("layout", get_column_layout(col("titles")))
    )
    block_row_num = row_number().over(
        Window.partitionBy("source_file", "block").orderBy("line_no")
    )
    return join_blocks(non_empty_lines, blocks, ["source_file", "block"]).select(
        "source_file",
        "line_no",
        (col("lines_before") + block_row_num).alias("row_num"),
        "line",
        "layout",
    )


def parse_column_titles(line: Column) -> Column:
    """Parse a file's first record into an array of uppercase column titles."""
    return transform(split_fields(line), lambda field: upper(parse_field(field)))


def get_column_layout(titles: Column) -> Column:
    """Return each staging column's index in the output of ``parse_column_titles``, or -1 if missing."""
    return array(
        *(
            array_position(titles, title.upper()).cast("int") - 1
            for title in STAGING_HEADERS.values()
        )
    )
