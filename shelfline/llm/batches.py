"""Helpers for running NumPy and Arrow code on bounded-size chunks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfline.llm.rows import text_or_empty
from shelfline.storage.shipping import ship_library

CHUNK_BYTES = 1 << 20

# Each batch is copied off-heap several times between the JVM and Python. With long texts, Spark's
# default batch size would use hundreds of megabytes per task.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and cap the Arrow batch size, unless already configured."""
    ship_library(spark)
    spark.conf.set(
        ARROW_BATCH_BYTES_KEY, spark.conf.get(ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))
    )


def chunk_texts(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Split batches into chunks, preserving order. A chunk exceeds ``chunk_bytes`` by at most its last text."""
    for texts in batches:
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        _, chunk_starts, counts = np.unique(
            offsets // chunk_bytes, return_index=True, return_counts=True
        )
        for start, count in zip(chunk_starts, counts):
            yield texts.slice(start, count).to_pylist()


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It receives whole UTF-8 texts, with nulls as empty bytes.

    All other columns stay in the JVM.
    """
    prepare_workers(spark)

    @arrow_udf(result_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, chunk_texts(batches, chunk_bytes))

    return text_udf(text_or_empty().cast("binary"))


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sliding_uint64(content: bytes) -> np.ndarray:
    """Return the 8-byte window at each offset as a big-endian integer, zero-padded past the end."""
    return np.ndarray(len(content), dtype=">u8", buffer=content + bytes(8), strides=1)
