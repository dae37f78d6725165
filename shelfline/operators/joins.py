"""Skew-aware joins."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    xxhash64,
)

from shelfline.session import can_broadcast, get_shuffle_partitions

# Keys are counted per hash bucket, and a hot bucket is salted into slices of a quarter of the average task
# size. The other side's rows in that bucket are replicated to each slice, which adds at most 25% overhead.
BUCKETS_PER_TASK = 16
SLICES_PER_TASK = 4

JoinFunction = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key of ``left`` across tasks.

    AQE splits a skewed partition only if the join owns both of its shuffles and no downstream operator
    relies on their partitioning. A regular join silently loses this optimization when it is adjacent
    to an aggregate or another join on the same key. Adding the key's hash to the join keys gives the
    same rows with a partitioning that no adjacent operator shares. Spark still broadcasts a small side.
    """
    keys = _validate_join_keys(left, right, on)
    key_hash = F.hash(*keys)
    return (
        left.withColumn("_key_hash", key_hash)
        .join(right.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    right_may_be_hot: bool = False,
) -> DataFrame:
    """Join like ``skew_join``, but detect hot keys by row count and salt them.

    AQE detects skew by size in bytes, so it misses hot keys whose rows are similar and compress well.
    The count is skipped if ``right`` is small enough to broadcast. Otherwise it runs eagerly and reads
    only the join keys, so use this where ``left`` is cheap to recompute.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        right_may_be_hot: Count and salt the right side of an inner or left join as well.
    """
    keys = _validate_join_keys(left, right, on)
    if can_broadcast(right):
        return skew_join(left, right, keys, how)

    (left_slices,) = _compute_salt_factors(left, [keys])
    (right_slices,) = (
        _compute_salt_factors(right, [keys])
        if right_may_be_hot and how in ("inner", "left")
        else [None]
    )
    return _join_with_salts(left, right, keys, how, left_slices, right_slices)


def _join_with_salts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_slices: Column | None,
    right_slices: Column | None = None,
) -> DataFrame:
    salted_left, salted_right = _add_salt(left, right, left_slices, "_left_salt")
    salted_right, salted_left = _add_salt(
        salted_right, salted_left, right_slices, "_right_salt"
    )
    salt_cols = [name for name in salted_left.columns if name not in left.columns]

    if how == "left" and right_slices is not None:
        # An unmatched left row must appear only once, even if it was replicated across salt values.
        matched = skew_join(salted_left, salted_right, [*keys, *salt_cols]).drop(
            *salt_cols
        )
        return matched.unionByName(
            anti_join(left, right.select(*keys), salted_join), allowMissingColumns=True
        )
    return skew_join(salted_left, salted_right, [*keys, *salt_cols], how).drop(
        *salt_cols
    )


def join_blocks(
    rows: DataFrame, block_summaries: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join each row to its block's summary row, leaving the result partitioned by block.

    Windows over a block then need no further shuffle. Without the hint, Spark may treat ``rows`` as
    the smaller side, broadcast it, and run those windows in the coarser partitions of ``block_summaries``.
    """
    return rows.join(block_summaries.hint("shuffle_hash"), list(on))


def keep_matches(
    rows: DataFrame, keys: DataFrame, join: JoinFunction = skew_join
) -> DataFrame:
    """Semi-join ``rows`` with ``keys`` on all columns of ``keys``."""
    return join(rows, keys.distinct(), keys.columns, "left_semi").select(*rows.columns)


def salted_semi_join_all(rows: DataFrame, *key_dfs: DataFrame) -> DataFrame:
    """Apply a salted semi-join with each of ``key_dfs``, detecting all hot keys in a single pass."""
    small_dfs, large_dfs = [], []
    for keys in key_dfs:
        (small_dfs if can_broadcast(keys) else large_dfs).append(keys)
    matched = reduce(keep_matches, small_dfs, rows)
    for keys, salt_factor in zip(
        large_dfs, _compute_salt_factors(rows, [keys.columns for keys in large_dfs])
    ):
        matched = keep_matches(
            matched, keys, partial(_join_with_salts, left_slices=salt_factor)
        )
    return matched


def anti_join(
    rows: DataFrame, keys: DataFrame, join: JoinFunction = skew_join
) -> DataFrame:
    """Return the rows with no match in ``keys``. Null keys never match."""
    return join(rows, keys.distinct(), keys.columns, "left_anti").select(*rows.columns)


def flag_matches(
    rows: DataFrame, keys: DataFrame, flag_col: str, join: JoinFunction = skew_join
) -> DataFrame:
    """Add a boolean column indicating whether each row has a match in ``keys``."""
    flagged = join(
        rows, keys.distinct().withColumn(flag_col, lit(True)), keys.columns, "left"
    )
    return flagged.select(*rows.columns, col(flag_col).isNotNull().alias(flag_col))


def _validate_join_keys(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> list[str]:
    """Return the join keys, checking that their types match. Equal values of different types hash differently."""
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"cannot join {key} of type {left_types[key]} with one of type {right_types[key]}"
            )
    return keys


def _compute_salt_factors(
    rows: DataFrame, key_lists: Sequence[Sequence[str]]
) -> Iterator[Column | None]:
    """Yield the number of salt values per key for each list of key columns, or None if no key is hot.

    Only bucket counts are collected, so driver memory scales with the task count, not the data size.
    """
    if not key_lists:
        return
    num_tasks = get_shuffle_partitions(rows.sparkSession)
    buckets = [
        pmod(xxhash64(*keys), lit(BUCKETS_PER_TASK * num_tasks)) for keys in key_lists
    ]
    sizes = [[0] * (BUCKETS_PER_TASK * num_tasks) for _ in key_lists]
    for pos, bucket_id, size in (
        rows.select(posexplode(array(*buckets))).groupBy("pos", "col").count().collect()
    ):
        sizes[pos][bucket_id] = size
    total_rows = max(sum(sizes[0]), 1)
    for bucket, bucket_sizes in zip(buckets, sizes):
        salt_factors = [
            max(SLICES_PER_TASK * num_tasks * size // total_rows, 1)
            for size in bucket_sizes
        ]
        yield (
            from_json(lit(str(salt_factors)), "array<int>")[bucket]
            if max(salt_factors) > 1
            else None
        )


def _add_salt(
    rows: DataFrame, other: DataFrame, factor: Column | None, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each row of ``rows``, and replicate each row of ``other`` across its key's salts."""
    if factor is None:
        return rows, other
    # Unlike a random number, the partition ID is stable across task retries.
    row_salt = spark_partition_id() % factor
    all_salts = explode(sequence(lit(0), factor - 1))
    return rows.withColumn(salt_col, row_salt), other.withColumn(salt_col, all_salts)
