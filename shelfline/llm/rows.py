"""Column expressions shared by the corpus operators, and helpers that apply their results to full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    crc32,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` is in the fold excluded from training. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so that their names cannot collide with an operator's columns."""
    return struct("*").alias("row")


def row_key(*content_columns: str) -> Column:
    """Build a compact key that distinguishes rows even if their ids are null or duplicated.

    Keys sort by ``doc_id``, with nulls last.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(*content_columns).alias("content"),
    )


def repeat_rows(docs: DataFrame, key: Column, repeat_counts: DataFrame) -> DataFrame:
    """Deduplicate by ``key`` and repeat each row per ``repeat_counts``, which has one ``(row_key, repeats)`` per key.

    This shuffles the texts, so pass only the rows that need it. Duplicate rows are collapsed before the shuffle.
    """
    # A stored key has nullable fields. Cast here, as an implicit cast in the join would cause a second shuffle.
    key = key.cast(repeat_counts.schema["row_key"].dataType)
    rows = docs.select(key.alias("row_key"), pack_row()).dropDuplicates(["row_key"])
    return unpack_and_repeat_rows(
        rows.join(repeat_counts.filter(col("repeats") > 0), "row_key"), col("repeats")
    )


def unpack_and_repeat_rows(df: DataFrame, repeats: Column) -> DataFrame:
    """Unpack the struct built by ``pack_row`` and emit each row ``repeats`` times."""
    return df.select(
        "row", explode(array_repeat(lit(True), repeats.cast("int")))
    ).select("row.*")
