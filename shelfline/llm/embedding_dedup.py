"""Near-deduplication of embeddings: cross-polytope LSH finds candidate pairs, verified by cosine similarity.

Identical vectors are first collapsed into one weighted node. Each node is *indexed* in one bucket per
table and *probes* that bucket and a few neighbouring ones. Nodes are shuffled as 16-byte sketches; full
vectors are only sent to buckets where another sketch is close. A task then verifies the bucket's probe
rows against its index rows, and returns a link count and one spanning edge per node instead of the
pairs. Oversized buckets are split into tiles, all of which are verified.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shelfline.llm.batches import prepare_workers
from shelfline.llm.components import compute_spanning_edges, with_component_min
from shelfline.llm.cross_polytope import (
    CrossPolytopeIndex,
    plan_index,
    sketch_radius,
    l2_normalize,
)
from shelfline.operators.joins import salted_join
from shelfline.session import get_shuffle_partitions
from shelfline.storage.scratch import stash

TILE_SIZE = 1024
HASH_BATCH_SIZE = 1024
BUCKET_KEYS = ["length", "table", "bucket"]
TILE_KEYS = [*BUCKET_KEYS, "tile"]
SKETCH_COLUMNS = ["sketch_low", "sketch_high"]

Indexes = Mapping[int, CrossPolytopeIndex]


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    probes: int = 4,
    seed: int = 0,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row (none for empty input): ``vec_id``, ``n_links`` (number of other rows
    linked directly), ``component_id`` (the smallest reachable id) and ``kept`` (the two ids are equal).
    Vectors that are null, empty, all zero, or contain a null or non-finite element are never linked,
    nor are vectors of different dimensions. Duplicate rows link to each other. A null id links
    like any other, but is kept only if its component has no non-null ids.

    Args:
        recall: Probability of finding a pair exactly at the threshold, at any corpus size. More similar
            pairs have higher recall, and pairs below the threshold are never linked.
        probes: Number of buckets each vector probes per table.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    prepare_workers(embeddings.sparkSession)
    df = embeddings.select("vec_id", "embedding")
    valid_df = df.filter(_is_finite_nonzero("embedding"))
    nodes = stash(
        valid_df.groupBy("embedding")
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {"node": monotonically_increasing_id(), "length": size("embedding")}
        )
    )
    # Split the false-negative budget evenly between LSH bucketing and the sketch filter.
    step_recall = (1 + recall) / 2
    radius = sketch_radius(threshold, step_recall)
    indexes = {
        dim: plan_index(dim, count, threshold, step_recall, probes, seed)
        for dim, count in nodes.groupBy("length").count().collect()
    }

    tiles = _split_into_tiles(_assign_buckets(nodes, indexes), tile_size)
    candidates = stash(
        _apply_per_tile(
            tiles,
            lambda tile: _filter_by_sketch_distance(tile, radius),
            tiles.drop(*SKETCH_COLUMNS).schema.toNullable(),
        )
    )
    verified = stash(
        _apply_per_tile(
            candidates.join(nodes.drop("length"), "node"),
            lambda tile: _verify_tile(tile, indexes, threshold),
            "node bigint, neighbour bigint, links bigint",
        )
    )

    fingerprint = struct(xxhash64("embedding"), xxhash64(lit(1), "embedding")).alias(
        "identity"
    )
    link_counts = (
        nodes.select(fingerprint, "node", "copies")
        .join(
            verified.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .select(
            "identity",
            "node",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
    )
    members = stash(
        salted_join(
            valid_df.select("vec_id", fingerprint), link_counts, "identity"
        ).drop("identity")
    )
    clustered_df = with_component_min(
        members, verified.select("node", "neighbour"), col("vec_id")
    )
    invalid_df = df.filter(~_is_finite_nonzero("embedding")).select(
        "vec_id", lit(0), "vec_id"
    )
    return (
        clustered_df.select("vec_id", "n_links", col("first").alias("component_id"))
        .union(invalid_df)
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _is_finite_nonzero(vector_col: str) -> Column:
    # Spark orders NaN above infinity, and a null element makes the finiteness check null.
    is_finite = forall(vector_col, lambda x: F.abs(x) < float("inf"))
    return coalesce(is_finite & exists(vector_col, lambda x: x != 0), lit(False))


def _assign_buckets(nodes: DataFrame, indexes: Indexes) -> DataFrame:
    """Return one row per node and probed bucket, with ``resides`` true where the node is also indexed."""
    schema = "node bigint, length int, sketch_low bigint, sketch_high bigint, buckets array<array<bigint>>"
    hashed = stash(nodes.mapInArrow(partial(_hash_vectors, indexes=indexes), schema))
    node_cols = ["node", "length", *SKETCH_COLUMNS]
    return (
        hashed.select(*node_cols, posexplode("buckets").alias("table", "probed"))
        .select(*node_cols, "table", posexplode("probed").alias("rank", "bucket"))
        .select(*node_cols, "table", "bucket", (col("rank") == 0).alias("resides"))
    )


def _hash_vectors(
    batches: Iterator[pa.RecordBatch], indexes: Indexes
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dim in pc.unique(batch["length"]).to_pylist():
            dim_batch = batch.filter(pc.equal(batch["length"], dim))
            for start in range(0, len(dim_batch), HASH_BATCH_SIZE):
                nodes = dim_batch.slice(start, HASH_BATCH_SIZE)
                index = indexes[dim]
                vectors = _to_matrix(nodes["embedding"])
                hashes = dict(
                    zip(SKETCH_COLUMNS, index.sketches(vectors).T),
                    buckets=index.buckets(vectors).tolist(),
                )
                yield pa.record_batch(
                    {"node": nodes["node"], "length": nodes["length"], **hashes}
                )


def _split_into_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket's probe-by-index comparison matrix into tiles. Nearly all buckets fit in one tile."""
    oversized_buckets = (
        entries.groupBy(*BUCKET_KEYS)
        .agg(
            ceil(F.count("*") / tile_size).alias("rows"),
            ceil(count_if("resides") / tile_size).alias("columns"),
        )
        .filter(col("rows") > 1)
    )
    num_rows = greatest("rows", lit(1))
    num_cols = greatest("columns", lit(1))
    tile_row = pmod(xxhash64("node"), num_rows)
    tile_col = pmod(xxhash64("node"), num_cols)
    probe_tiles = sequence(tile_row * num_cols, (tile_row + 1) * num_cols - 1)
    index_tiles = sequence(tile_col, num_rows * num_cols - 1, num_cols)
    tile_ids = when(col("resides"), array_union(probe_tiles, index_tiles)).otherwise(
        probe_tiles
    )
    return (
        salted_join(entries, stash(oversized_buckets), BUCKET_KEYS, "left")
        .withColumn("tile", explode(tile_ids))
        .withColumn("visits", call_function("div", col("tile"), num_cols) == tile_row)
        .withColumn("resides", col("resides") & (col("tile") % num_cols == tile_col))
        .drop("rows", "columns")
    )


def _apply_per_tile(
    entries: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each tile. Tiles are small but compute-heavy, so partitions must not be coalesced."""
    return (
        entries.repartition(get_shuffle_partitions(entries.sparkSession), *TILE_KEYS)
        .groupBy(*TILE_KEYS)
        .applyInArrow(func, schema)
    )


def _split_probe_and_index_rows(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of a tile's probe rows (``visits``) and index rows (``resides``)."""
    return np.flatnonzero(tile["visits"].to_numpy()), np.flatnonzero(
        tile["resides"].to_numpy()
    )


def _filter_by_sketch_distance(tile: pa.Table, radius: int) -> pa.Table:
    """Keep rows in any probe/index pair of distinct nodes whose sketches are within Hamming distance ``radius``."""
    nodes, (probe_rows, index_rows) = tile[
        "node"
    ].to_numpy(), _split_probe_and_index_rows(tile)
    sketch_words = (
        tile[column].to_numpy().view(np.uint64) for column in SKETCH_COLUMNS
    )
    is_close = (
        sum(
            np.bitwise_count(word[probe_rows, None] ^ word[index_rows])
            for word in sketch_words
        )
        <= radius
    )
    is_close &= nodes[probe_rows, None] != nodes[index_rows]
    return tile.drop_columns(SKETCH_COLUMNS).take(
        np.union1d(probe_rows[is_close.any(axis=1)], index_rows[is_close.any(axis=0)])
    )


def _verify_tile(tile: pa.Table, indexes: Indexes, threshold: float) -> pa.Table:
    """Verify the pairs counted in this tile, returning a linked-row count and a spanning edge per linked node."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _to_matrix(tile["embedding"])
    probe_rows, index_rows = _split_probe_and_index_rows(tile)
    unit_vectors = l2_normalize(vectors)
    is_linked = unit_vectors[probe_rows] @ unit_vectors[index_rows].T >= threshold
    is_linked &= nodes[probe_rows, None] != nodes[index_rows]

    if is_linked.any():
        rows = is_linked.any(axis=1)
        columns = is_linked.any(axis=0)
        probe_rows = probe_rows[rows]
        index_rows = index_rows[columns]
        is_linked = is_linked[rows][:, columns]
        prefix_index = replace(
            indexes[vectors.shape[1]], tables=tile["table"][0].as_py() + 1
        )
        probe_buckets, index_buckets = np.split(
            prefix_index.buckets(vectors[np.concatenate([probe_rows, index_rows])]),
            [len(probe_rows)],
        )
        is_linked &= _is_first_collision(
            probe_buckets, index_buckets, nodes[probe_rows, None] < nodes[index_rows]
        )

    rows, columns = np.nonzero(is_linked)
    left = probe_rows[rows]
    right = index_rows[columns]
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    neighbours = dict(zip(*compute_spanning_edges(nodes[left], nodes[right])))
    linked_nodes = nodes[link_counts > 0]
    return pa.table(
        {
            "node": linked_nodes,
            "neighbour": np.array(
                [neighbours.get(node, node) for node in linked_nodes], np.int64
            ),
            "links": link_counts[link_counts > 0].astype(np.int64),
        }
    )


def _is_first_collision(
    probe_buckets: np.ndarray, index_buckets: np.ndarray, probe_is_smaller: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs to count in the last given table, deduplicating pairs without a shuffle.

    A pair is counted in the first table where it collides. If both nodes probe each other's bucket there,
    only the smaller node's probe counts.
    """

    def find_collisions(
        queries: np.ndarray, targets: np.ndarray, table: int
    ) -> np.ndarray:
        return np.logical_or.reduce(
            [probed[:, None] == targets[:, table, 0] for probed in queries[:, table].T]
        )

    *earlier_tables, current_table = range(probe_buckets.shape[1])
    is_first = (
        probe_is_smaller
        | ~find_collisions(index_buckets, probe_buckets, current_table).T
    )
    for table in earlier_tables:
        is_first &= ~(
            find_collisions(probe_buckets, index_buckets, table)
            | find_collisions(index_buckets, probe_buckets, table).T
        )
    return is_first


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
