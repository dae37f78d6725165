"""Write ordered UTF-8 CSV files.

Each CSV is a directory of part files. Concatenating them in filename order gives one header row followed
by the data rows. A small CSV has a single part file; a large one is written by many tasks.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    least,
    left,
    lit,
    octet_length,
    pmod,
    regexp_count,
    right,
    sha2,
    struct,
    when,
    xxhash64,
)

from shelfline.functions.csv import QUOTE_AS_NEEDED, to_csv_line
from shelfline.layouts import FIRST_DATA_ROW
from shelfline.operators.joins import skew_join
from shelfline.operators.ordering import BLOCK_ROWS, with_sort_keys
from shelfline.session import get_shuffle_partitions
from shelfline.storage import folders

log = logging.getLogger(__name__)

# These files are edited by hand. On a local disk, Hadoop would write .crc files and then reject the edited CSVs.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Maximum size of an escaped partition value, given the 255-byte file system limit on names.
MAX_NAME_BYTES = 240
# Lookup table, stored alongside the CSVs, that maps shortened partition values to their originals.
FULL_NAMES_DIR = "_full_names"
SLICES_PER_TASK = 4


def with_header_row(
    df: DataFrame, headers: Mapping[str, str], line_column: str
) -> DataFrame:
    """Insert a header row as line 1 before each first data row. Other columns pass through unchanged."""
    record = struct(col(line_column), *headers)
    header_row = struct(
        lit(FIRST_DATA_ROW - 1).cast("bigint").alias(line_column),
        *_build_header_columns(headers),
    )
    lines = when(
        col(line_column) == FIRST_DATA_ROW, array(header_row, record)
    ).otherwise(array(record))
    passthrough_columns = [
        name for name in df.columns if name != line_column and name not in headers
    ]
    return df.select(*passthrough_columns, inline(lines))


def to_csv_lines(
    df: DataFrame,
    headers: Mapping[str, str],
    line_column: str,
    quoting: Mapping[str, str],
) -> DataFrame:
    """Serialize numbered rows to CSV with a header, replacing the ``headers`` columns with ``line_no`` and ``line``."""
    rows = with_header_row(df, headers, line_column).withColumnRenamed(
        line_column, "line_no"
    )
    return rows.withColumn("line", to_csv_line(headers, quoting)).drop(*headers)


def publish_csv(
    df: DataFrame,
    headers: Mapping[str, str],
    output_dir: str,
    quoting: Mapping[str, str] = QUOTE_AS_NEEDED,
    always_titles: bool = True,
) -> str:
    """Publish one CSV as the next version of ``output_dir`` and return that version's path.

    Args:
        df: The output of ``number_rows``, with ``row_num`` starting at 2. The rows are already
            sorted, so they are written without a shuffle.
        always_titles: Write the header row instead of an empty file when there are no data rows.
    """
    version_path = folders.get_next_version_path(df.sparkSession, output_dir)
    lines = with_header_row(df, headers, "row_num").select(*headers)
    if always_titles and df.isEmpty():
        lines = df.sparkSession.range(0, 1, numPartitions=1).select(
            *_build_header_columns(headers)
        )
    lines.write.options(**quoting, **NO_CHECKSUM_OPTIONS).csv(version_path)
    log.info("wrote %s", version_path)
    return version_path


def write_csv_per_group(
    df: DataFrame,
    headers: Mapping[str, str],
    group_key: str,
    order: Sequence[Column],
    output_dir: str,
    quoting: Mapping[str, str] = QUOTE_AS_NEEDED,
    keep_first_key_whole: bool = False,
) -> None:
    """Write one ordered CSV per group to ``<output_dir>/<group_key>=<value>`` in a single job.

    Rows are range partitioned, so a task writes many small groups or part of a large one. Values too
    long for a directory name are shortened; use ``restore_full_names`` to recover them.

    Args:
        order: Ascending sort keys. The first must not be null.
        keep_first_key_whole: Keep rows that share the first ``order`` key in the same part file.
    """
    keyed_df, keys = with_sort_keys(
        df.withColumn(group_key, _shorten_name(group_key)), order
    )
    header_rows = (
        keyed_df.groupBy(group_key)
        .agg(F.min(keys[0]).alias(keys[0]))
        .select("*", lit(True).alias("_is_title"), *_build_header_columns(headers))
    )
    lines = (
        keyed_df.select(group_key, *keys, *headers)
        .unionByName(header_rows, allowMissingColumns=True)
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession),
            group_key,
            *(keys[:1] if keep_first_key_whole else keys),
        )
        .sortWithinPartitions(group_key, asc_nulls_last("_is_title"), *keys)
    )
    lines.select(group_key, *headers).write.partitionBy(group_key).options(
        **quoting, **NO_CHECKSUM_OPTIONS
    ).csv(output_dir)
    if not df.filter(_is_too_long(group_key)).isEmpty():
        _write_full_names(df, group_key, output_dir)


def write_numbered_groups(
    df: DataFrame,
    headers: Mapping[str, str],
    group_key: str,
    output_columns: Sequence[Column],
    output_dir: str,
) -> bool:
    """Write one ordered CSV per group from rows that have ``line_no`` (starting at 2) and ``group_rows``.

    Unlike ``write_csv_per_group``, this computes each row's partition ID directly, so no sampling is needed.
    ``output_columns`` are evaluated only after the shuffle. Returns whether any rows were written.
    """
    row_count, has_long_names = df.agg(
        count("*"), bool_or(_is_too_long(group_key))
    ).collect()[0]
    if not row_count:
        return False

    # Assign a group's slices to consecutive partitions so that part filename order matches row order.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    rows_per_slice = max(BLOCK_ROWS, row_count // (SLICES_PER_TASK * num_partitions))
    num_slices = least(ceil(col("group_rows") / rows_per_slice), lit(num_partitions))
    slice_index = call_function(
        "div", (col("line_no") - FIRST_DATA_ROW) * num_slices, col("group_rows")
    )
    partitioned_df = df.repartitionById(
        num_partitions,
        (pmod(xxhash64(group_key), num_partitions - num_slices + 1) + slice_index).cast(
            "int"
        ),
    )

    records = partitioned_df.select(
        _shorten_name(group_key).alias(group_key), "line_no", *output_columns
    )
    lines = (
        with_header_row(records, headers, "line_no")
        .sortWithinPartitions(group_key, "line_no")
        .drop("line_no")
    )
    lines.write.partitionBy(group_key).options(
        **QUOTE_AS_NEEDED, **NO_CHECKSUM_OPTIONS
    ).csv(output_dir)
    if has_long_names:
        _write_full_names(df, group_key, output_dir)
    return True


def restore_full_names(df: DataFrame, group_key: str, input_dir: str) -> DataFrame:
    """Replace shortened ``group_key`` values with their originals in rows read from the CSVs in ``input_dir``."""
    lookup_path = f"{input_dir}/{FULL_NAMES_DIR}"
    if not folders.exists(df.sparkSession, lookup_path):
        return df
    joined_df = skew_join(
        df, df.sparkSession.read.parquet(lookup_path), group_key, "left"
    )
    return joined_df.withColumn(group_key, coalesce("full_name", group_key)).select(
        *df.columns
    )


def _is_too_long(group_key: str) -> Column:
    """Check whether a partition value may exceed ``MAX_NAME_BYTES``. Spark escapes some punctuation as three bytes."""
    size = octet_length(col(group_key).cast("string"))
    escape_pattern = r"[\x00-\x7F&&[^\w.-]]"
    return (3 * size > MAX_NAME_BYTES) & (
        size + 2 * regexp_count(group_key, lit(escape_pattern)) > MAX_NAME_BYTES
    )


def _shorten_name(group_key: str) -> Column:
    """Shorten overlong partition values to ``<prefix>~<hash>~<suffix>``, leaving other values unchanged."""
    value = col(group_key).cast("string")
    name_parts = (
        left(value, lit(38)),
        left(sha2(value, 256), lit(20)),
        right(value, lit(16)),
    )
    return when(_is_too_long(group_key), concat_ws("~", *name_parts)).otherwise(value)


def _write_full_names(df: DataFrame, group_key: str, output_dir: str) -> None:
    names = df.filter(_is_too_long(group_key)).select(
        _shorten_name(group_key).alias(group_key), col(group_key).alias("full_name")
    )
    names.distinct().write.parquet(f"{output_dir}/{FULL_NAMES_DIR}")


def _build_header_columns(headers: Mapping[str, str]) -> list[Column]:
    return [lit(header).alias(name) for name, header in headers.items()]
