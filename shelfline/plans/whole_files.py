"""Decode, validate and parse whole staging files from their binary content.

Each file is one ``(file_id, source_file, content)`` row, split into records by a single linear-time
regex, so there is no shuffle and no file can affect another. Quoted fields may contain line breaks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    decode,
    get,
    isnull,
    length,
    lit,
    posexplode,
    size,
    substr,
    substring,
    try_element_at,
    try_validate_utf8,
    when,
)

from shelfline.functions.csv import BYTE_ORDER_MARK, ends_inside_quotes, split_records
from shelfline.layouts import FIRST_DATA_ROW, STAGING_HEADERS
from shelfline.plans.sheets import (
    parse_column_titles,
    get_column_layout,
    parse_staging_columns,
)

READY = "ready"
# A sheet must have these columns to produce a feed.
REQUIRED_COLUMNS = ("product", "name", "primary_barcode")

# Maps each hex UTF-16 BOM to its encoding and a regex for valid hex content (surrogates must be paired).
UTF_16_BY_BOM = {
    "FFFE": ("UTF-16LE", r"\A(?:..D[89AB]..D[C-F]|..(?!D[89A-F])..)*+\z"),
    "FEFF": ("UTF-16BE", r"\A(?:D[89AB]..D[C-F]..|(?!D[89A-F])....)*+\z"),
}


def inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's ``encoding``, ``text``, ``records`` (title row included), ``titles`` and ``status``.

    ``text`` and ``records`` are null if the content cannot be decoded. ``records`` is also null if the
    text ends inside quotes. ``status`` is the first validation failure, or ``ready``.
    """
    prefix_hex = F.hex(substring("content", 1, 2))
    encoding = lit("UTF-8")
    text = try_validate_utf8(col("content").cast("string"))
    for bom, (charset, valid_pattern) in UTF_16_BY_BOM.items():
        encoding = when(prefix_hex == bom, charset).otherwise(encoding)
        decoded = when(
            F.hex("content").rlike(valid_pattern), decode("content", charset)
        )
        text = when(prefix_hex == bom, decoded).otherwise(text)

    required_titles = lit(
        [STAGING_HEADERS[column].upper() for column in REQUIRED_COLUMNS]
    )
    status = (
        when(isnull("text"), "undecodable")
        .when(isnull("records"), "unclosed_quote")
        .when(size("records") == 0, "empty")
        .when(size(array_except(required_titles, "titles")) > 0, "missing_titles")
        .when(size("records") == 1, "no_records")
        .otherwise(READY)
    )
    has_unclosed_quote = ends_inside_quotes(try_element_at("records", lit(-1)))
    return (
        files.select(
            "file_id",
            "source_file",
            "content",
            encoding.alias("encoding"),
            text.alias("text"),
        )
        .withColumn("text", _strip_bom(col("text")))
        .withColumn("records", split_records("text"))
        .withColumn("records", when(has_unclosed_quote, None).otherwise(col("records")))
        .withColumn("titles", parse_column_titles(get("records", 0)))
        .withColumn("status", status)
    )


def file_summary_columns() -> list[Column]:
    """Return the manifest columns for an inspected file."""
    return [
        *map(col, ["file_id", "source_file", "encoding", "status"]),
        length("text").cast("bigint").alias("characters"),
        array_size(_data_records()).cast("bigint").alias("records"),
    ]


def parse_files(inspected: DataFrame) -> DataFrame:
    """Parse readable files into records with ``file_id``, ``source_file``, ``row_num`` and the staging columns."""
    records = (
        inspected.withColumn("layout", get_column_layout(col("titles")))
        .select(
            "file_id",
            "source_file",
            "layout",
            posexplode(_data_records()).alias("place", "line"),
        )
        .withColumn("row_num", col("place").cast("bigint") + FIRST_DATA_ROW)
    )
    return parse_staging_columns(records, "file_id", "source_file", "row_num")


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def _data_records() -> Column:
    return F.slice("records", 2, array_size("records"))
