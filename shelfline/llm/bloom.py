"""Flag candidate rows with a broadcast Bloom filter, so that non-matching rows can skip the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from shelfline.storage.scratch import stash

# Maximum number of 64-bit cells per filter. Caps the broadcast at 64 MB of values, regardless of corpus size.
FILTER_CELLS = 1 << 22


def flag_candidates(
    df: DataFrame, keys_df: DataFrame, flag_col: str, num_cells: int = FILTER_CELLS
) -> DataFrame:
    """Add ``flag_col``, which is true for every row that matches a row of ``keys_df`` on all of its columns.

    The keys are broadcast as a Bloom filter, so there are false positives: 1% at 20 million keys, and
    nearly 100% at a billion. Callers must verify flagged rows with an exact check. Matching is
    null-safe. Only built-in functions are used, and ``df`` is not shuffled.
    """
    key_hash = xxhash64(*keys_df.columns)
    cell = pmod(key_hash, lit(num_cells))
    mask = (
        _bit_mask(key_hash, 32)
        .bitwiseOR(_bit_mask(key_hash, 40))
        .bitwiseOR(_bit_mask(key_hash, 48))
    )
    bloom_filter = stash(
        keys_df.groupBy(cell.alias("_cell")).agg(bit_or(mask).alias("_bits"))
    )
    joined = df.join(broadcast(bloom_filter), cell == col("_cell"), "left")
    return joined.withColumn(
        flag_col, col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_cell", "_bits")


def _bit_mask(key_hash: Column, shift: int) -> Column:
    """Return a 64-bit mask with one bit set, selected by the six hash bits starting at ``shift``."""
    bit_index = shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
