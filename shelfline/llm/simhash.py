"""SimHash near-deduplication by tiled, exact comparison of fingerprints.

Distinct fingerprints are grouped into tiles by population count (popcount). The Hamming distance of
two fingerprints is at least the difference of their popcounts, so only tiles whose popcounts are
within the radius are paired. A task compares each pair of tiles with XOR and a bit count, and returns
a spanning forest instead of all the edges.

The cost is quadratic in the number of fingerprints that are tiled together. A large corpus is
therefore split into overlapping shards of bounded size, such that every close pair shares a shard.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shelfline.llm.batches import apply_text_udf, prepare_workers
from shelfline.llm.bloom import flag_candidates
from shelfline.llm.components import (
    EDGE_SCHEMA,
    compute_spanning_edges,
    with_component_min,
)
from shelfline.llm.rows import repeat_rows, row_key, pack_row
from shelfline.operators.joins import salted_join
from shelfline.session import get_shuffle_partitions
from shelfline.storage.scratch import stash

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
RADIUS = 3

TILE_SIZE = 4096
SHARD_SIZE = 1 << 17
# Batch sizes for comparing tile rows and counting shingle hash bits, both chosen to fit a core's cache.
COMPARISON_BATCH_ROWS = 16
SHINGLE_BATCH_SIZE = 1 << 14


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Group ``(doc_id, text)`` rows into connected components of fingerprints within Hamming distance ``radius``.

    Returns one row per input row (none for an empty table): ``doc_id``, ``fingerprint`` (signed),
    ``component_id`` (the group's smallest id), ``kept`` and ``row_key``. Texts are never truncated.
    Null, empty and blank texts have fingerprint zero and are matched like any other. A row with a null id
    is matched too, but is kept only if its group has no other ids. Duplicate rows get the same result.
    """
    fingerprints = apply_text_udf(
        docs.sparkSession,
        lambda texts: pa.array([fingerprint(text, shingle_words) for text in texts]),
        "bigint",
    )
    rows = stash(
        docs.select(row_key("text").alias("row_key"), fingerprints.alias("node"))
    )
    edges = link_fingerprints(rows.select(col("node").alias("fingerprint")), radius)
    return with_component_min(rows, edges, col("row_key")).select(
        "row_key.doc_id",
        col("node").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        (col("row_key") == col("first")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group, preserving all columns.

    Only candidates for removal are shuffled for the join with the deduplication results.
    """
    groups = find_near_duplicates(docs, shingle_words, radius)
    repeat_counts = stash(
        groups.groupBy("row_key", col("kept").cast("int").alias("repeats")).count()
    )
    duplicate_keys = repeat_counts.filter(col("count") > col("repeats")).select(
        "row_key"
    )
    flagged = flag_candidates(
        docs.select(row_key("text").alias("row_key"), pack_row()),
        duplicate_keys,
        "may_go",
    )
    deduplicated = repeat_rows(
        flagged.filter("may_go").select("row.*"), row_key("text"), repeat_counts
    )
    return flagged.filter(~col("may_go")).select("row.*").union(deduplicated)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``(node, neighbour)`` edges with the same connectivity as all ``fingerprint`` pairs within ``radius``.

    ``tile_size`` and ``shard_size`` only partition the work; they do not affect the connected components.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must be from 0 to {FINGERPRINT_BITS - 1}")
    spark = fingerprints.sparkSession
    prepare_workers(spark)
    distinct = stash(fingerprints.select("fingerprint").distinct())
    sharded = distinct.select(
        "fingerprint",
        explode(_shard_keys(distinct.count(), radius, shard_size)).alias("shard"),
        bit_count("fingerprint").alias("ones"),
    )
    bucket_keys = ["shard", "ones"]
    tile_keys = ["shard", "ones", "tile"]
    tile_counts = stash(
        sharded.groupBy(*bucket_keys).agg(ceil(F.count("*") / tile_size).alias("tiles"))
    )
    tiles = (
        salted_join(sharded, tile_counts, bucket_keys)
        .groupBy(
            *bucket_keys, pmod(xxhash64("fingerprint"), col("tiles")).alias("tile")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )

    # Pair each tile with itself, later tiles of the same popcount, and all tiles of the next ``radius`` popcounts.
    left_tiles = tiles.select(
        "shard",
        explode(sequence("ones", col("ones") + radius)).alias("ones"),
        struct("ones", "tile", "members").alias("visitor"),
    )
    first_tile = when(
        col("ones") == col("visitor.ones"), col("visitor.tile")
    ).otherwise(0)
    probes = left_tiles.join(tile_counts, bucket_keys).withColumn(
        "tile", explode(sequence(first_tile, col("tiles") - 1))
    )
    tile_pairs = probes.repartition(get_shuffle_partitions(spark), *tile_keys).join(
        tiles.hint("shuffle_hash"), tile_keys
    )
    pair_members = tile_pairs.select(
        col("visitor.members").alias("left"), col("members").alias("right")
    )
    return pair_members.mapInArrow(partial(_compare_tiles, radius=radius), EDGE_SCHEMA)


def _shard_keys(count: int, radius: int, shard_size: int) -> Column:
    """Return a fingerprint's shard keys. Close fingerprints match in at least one of ``radius + 1`` disjoint bit bands."""
    num_bands = radius + 1
    if count <= num_bands * shard_size:
        return array(lit(0))
    band_bits = min(
        math.ceil(math.log2(count / shard_size)), FINGERPRINT_BITS // num_bands
    )
    values = (
        shiftrightunsigned("fingerprint", band * band_bits).bitwiseAND(2**band_bits - 1)
        for band in range(num_bands)
    )
    return array(*(value * num_bands + band for band, value in enumerate(values)))


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_tile, right_tile in zip(batch["left"], batch["right"]):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            left_idx, right_idx = _find_close_pairs(
                left.view(np.uint64), right.view(np.uint64), radius
            )
            if len(left_idx):
                yield pa.record_batch(
                    list(compute_spanning_edges(left[left_idx], right[right_idx])),
                    names=["node", "neighbour"],
                )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    flat_indices = [
        np.flatnonzero(
            np.bitwise_count(left[start : start + COMPARISON_BATCH_ROWS, None] ^ right)
            <= radius
        )
        + start * len(right)
        for start in range(0, len(left), COMPARISON_BATCH_ROWS)
    ]
    return np.divmod(np.concatenate(flat_indices), len(right))
