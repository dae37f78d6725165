"""Exact deduplication by progressive refinement, in built-in functions only.

Texts are grouped by length, those that share a length by the hash of their first characters, and
only those that still have company are hashed in full. A text that an early step shows to be unique
is neither digested nor shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from shelfline.llm.bloom import flag_candidates
from shelfline.llm.rows import text_or_empty, pack_row
from shelfline.operators.joins import keep_matches, salted_join
from shelfline.operators.ordering import first_per_group
from shelfline.storage.scratch import stash

PREFIX_CHARS = 128


def find_exact_duplicates(
    docs: DataFrame,
    carried: Mapping[str, Column] | None = None,
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Tell for each ``(doc_id, text)`` which of the documents with an identical text stays.

    Returns one row per input row, so none for an empty table: ``doc_id``, ``keep_id`` (the group's
    largest id), ``group_size`` and ``kept``. Texts of any length are compared whole, and null equals
    empty. A null id stays only in a group without other ids. Repeated rows each count in
    ``group_size`` and share their verdict.

    Args:
        carried: Further columns to return, as expressions over ``docs``.
    """
    carried = carried or {}
    payload = struct(
        "doc_id", *(value.alias(name) for name, value in carried.items())
    ).alias("row")
    rows = stash(_hash_duplicate_candidates(docs, payload, prefix_chars))
    survivors = rows.filter(isnotnull("digest"))
    groups = survivors.groupBy("digest").agg(
        F.max("row.doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    alone = rows.filter(isnull("digest")).withColumns(
        {"keep_id": col("row.doc_id"), "group_size": lit(1)}
    )
    return (
        salted_join(survivors, groups, "digest")
        .unionByName(alone)
        .select(
            "row.doc_id",
            "keep_id",
            "group_size",
            col("row.doc_id").eqNullSafe(col("keep_id")).alias("kept"),
            *(col("row")[name].alias(name) for name in carried),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """The rows that ``find_exact_duplicates`` keeps, with all their columns; of repeated rows, one."""
    rows = _hash_duplicate_candidates(docs, pack_row(), prefix_chars)
    keepers = first_per_group(
        rows.filter("survives"), ["digest"], [desc_nulls_last("row.doc_id")]
    )
    return rows.filter(~col("survives")).unionByName(keepers).select("row.*")


def _hash_duplicate_candidates(
    docs: DataFrame, payload: Column, prefix_chars: int
) -> DataFrame:
    """``(row, survives, digest)``, where the digest is null for a text that is known to be unique."""
    cheap_keys = [
        octet_length(text_or_empty()).alias("length"),
        xxhash64(substring(text_or_empty(), 1, prefix_chars)).alias("prefix"),
    ]
    keys = stash(docs.select(*cheap_keys))
    same_length = keep_matches(
        keys, stash(_find_duplicate_keys(keys, "length")), salted_join
    )
    same_prefix = _find_duplicate_keys(same_length, "length", "prefix")

    # A text that is flagged by mistake costs one needless digest and changes no result.
    rows = flag_candidates(
        docs.select(payload, text_or_empty().alias("content"), *cheap_keys),
        same_prefix,
        "survives",
    )
    return rows.select(
        "row",
        "survives",
        when(col("survives"), unhex(sha2("content", 256))).alias("digest"),
    )


def _find_duplicate_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """The keys that more than one row has."""
    return rows.groupBy(*keys).count().filter(col("count") > 1).select(*keys)
