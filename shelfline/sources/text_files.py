"""Read key lists and staging sheets from files with arbitrary names.

Files are decoded as UTF-16 if they start with a UTF-16 byte-order mark (BOM), and as UTF-8 otherwise.
"""

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    timestamp_micros,
    when,
    xxhash64,
)

from shelfline.functions.csv import BYTE_ORDER_MARK
from shelfline.functions.text import is_blank, percent_decode
from shelfline.operators.joins import skew_join
from shelfline.session import get_shuffle_partitions
from shelfline.storage import folders
from shelfline.storage.loose_files import Place, list_files
from shelfline.storage.scratch import stash

# Maps each BOM to its encoding and the NumPy dtype of its code units.
ENCODINGS_BY_BOM = {
    codecs.BOM_UTF16_LE: ("utf-16-le", "<u2"),
    codecs.BOM_UTF16_BE: ("utf-16-be", ">u2"),
}
UTF_8 = ("utf-8", "u1")
LINE_FEED, CARRIAGE_RETURN = b"\n\r"

MAX_SPLIT_BYTES = 16 << 20
PEEK_BYTES = 1 << 16

# Match Spark's part files, whose names are unlikely to clash with user files, and their sidecar files.
PART_FILE_PATTERN = r"(\A|/)part-[0-9]{5,}-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}[-.]c[0-9]{3}[^/]*\z"
METADATA_FILE_PATTERN = rf"(\A|/)({folders.SUCCESS_MARKER}|\.[^/]+\.crc)\z|{PART_FILE_PATTERN}(?<=\.parquet)"


def read_key_list(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read one key per non-blank line, without normalizing or deduplicating."""
    location, files_df = _list_text_files(spark, path)
    return (
        _read_splits(location, files_df)
        .select(col("line").alias(column))
        .filter(~is_blank(column))
    )


def read_lines(
    spark: SparkSession, path: str, keep_empty_files: bool = False
) -> DataFrame:
    """Read text as ``(source_file, line_no, line)``, numbering the lines of each file from 1.

    ``path`` is a file, a CSV output of this package, or a folder of files. ``source_file`` is relative
    to that folder. Spark part files in the same folder are treated as one file; all other files stay
    separate. For a Spark partition folder ``source_file=<name>``, the original name is restored. Bytes
    that are invalid in a file's encoding are replaced with U+FFFD.

    Large files are read in parallel splits. Lines are numbered within each split, then offset by the
    line counts of the preceding splits.

    Args:
        keep_empty_files: Emit one empty line for each empty file, so that it appears in the result.
    """
    location, files_df = _list_text_files(spark, path)
    lines_df = _read_splits(location, files_df)
    source_file_col = _build_source_file_column(spark, path)
    file_window = Window.partitionBy("source_file").orderBy("name", "start")
    splits_df = (
        lines_df.groupBy("name", "start")
        .agg(count("*").alias("lines"))
        .select("*", source_file_col)
        .withColumn("lines_before", F.sum("lines").over(file_window) - col("lines"))
    )
    numbered_df = skew_join(lines_df, splits_df, ["name", "start"], "left").select(
        "source_file", (col("lines_before") + col("place") + 1).alias("line_no"), "line"
    )
    if not keep_empty_files:
        return numbered_df
    empty_files_df = files_df.select(source_file_col).subtract(
        splits_df.select("source_file")
    )
    return numbered_df.union(empty_files_df.select("source_file", lit(1), lit("")))


def read_modification_times(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(source_file, saved_at)`` for the files that ``read_lines`` reads, in the session time zone."""
    _, files_df = _list_text_files(spark, path)
    saved_at = timestamp_micros(F.max("modified")).cast("timestamp_ntz")
    return files_df.groupBy(_build_source_file_column(spark, path)).agg(
        saved_at.alias("saved_at")
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under a folder, including hidden files, as ``(file_id, source_file, content)``.

    ``file_id`` is a hash of the file name, so it is stable across runs.
    """
    location = Place.of(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with location.open(name) as file:
                yield pa.record_batch({"source_file": [name], "content": [file.read()]})

    names_df = (
        list_files(spark, location)
        .select("name")
        .repartition(get_shuffle_partitions(spark), "name")
    )
    files_df = names_df.mapInArrow(read_partition, "source_file string, content binary")
    return files_df.select(
        xxhash64("source_file").bitwiseAND(2**63 - 1).alias("file_id"), "*"
    )


def _list_text_files(spark: SparkSession, path: str) -> tuple[Place, DataFrame]:
    resolved_path = folders.resolve_input_path(spark, path)
    if not folders.exists(spark, resolved_path):
        raise FileNotFoundError(f"there is nothing at {path}")
    location = Place.of(spark, resolved_path)
    return location, list_files(spark, location).filter(
        ~col("name").rlike(METADATA_FILE_PATTERN)
    )


def _build_source_file_column(spark: SparkSession, path: str) -> Column:
    """Derive ``source_file`` from the relative ``name``, using the base name if ``path`` is itself the source."""
    base_name = folders.qualify_path(spark, path).rpartition("/")[2]
    name = regexp_replace("name", PART_FILE_PATTERN, "")
    partition_value = when(
        name != col("name"), regexp_extract(name, r"\Asource_file=(.+)", 1)
    )
    restored_name = when(name == "", base_name).when(
        partition_value != "", percent_decode(partition_value)
    )
    return restored_name.otherwise(name).alias("source_file")


def _read_splits(location: Place, files_df: DataFrame) -> DataFrame:
    """Read ``(name, start, place, line)``: each line, the offset of the split it starts in, and its index there."""
    spark = files_df.sparkSession
    split_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        MAX_SPLIT_BYTES,
    )
    split_bytes += split_bytes % 2

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with location.open(split["name"]) as file:
                lines = _read_lines_in_split(
                    file, split["start"], split["start"] + split_bytes
                )
            split_columns = {
                column: pa.repeat(value, len(lines)) for column, value in split.items()
            }
            yield pa.record_batch(
                {
                    **split_columns,
                    "place": np.arange(len(lines)),
                    "line": pa.array(lines, pa.string()),
                }
            )

    split_offsets = sequence(lit(0), col("size") - 1, lit(split_bytes))
    splits_df = files_df.filter(col("size") > 0).select(
        "name", explode(split_offsets).alias("start")
    )
    partitioned_df = splits_df.repartition(
        get_shuffle_partitions(spark), "name", "start"
    )
    return stash(
        partitioned_df.mapInArrow(
            read_partition, "name string, start bigint, place bigint, line string"
        )
    )


def _read_lines_in_split(file: pa.NativeFile, start: int, end: int) -> list[bytes]:
    encoding, dtype = ENCODINGS_BY_BOM.get(file.read_at(2, 0), UTF_8)
    read_start, read_end = (
        offset and _find_next_line_start(file, offset, np.dtype(dtype))
        for offset in (start, end)
    )
    text = file.read_at(read_end - read_start, read_start).decode(encoding, "replace")
    # Unlike str.splitlines, bytes.splitlines splits only on CR, LF and CRLF.
    return (text if start else text.removeprefix(BYTE_ORDER_MARK)).encode().splitlines()


def _find_next_line_start(file: pa.NativeFile, offset: int, dtype: np.dtype) -> int:
    """Return the byte offset of the first line starting at or after ``offset``, or the file size if there is none."""
    for start in range(offset - dtype.itemsize, file.size(), PEEK_BYTES):
        chunk = file.read_at(PEEK_BYTES + dtype.itemsize, start).ljust(
            PEEK_BYTES + dtype.itemsize, b"\xff"
        )
        codes = np.frombuffer(chunk, dtype)
        is_line_end = (codes[:-1] == LINE_FEED) | (
            (codes[:-1] == CARRIAGE_RETURN) & (codes[1:] != LINE_FEED)
        )
        if is_line_end.any():
            return start + (int(is_line_end.argmax()) + 1) * dtype.itemsize
    return file.size()
