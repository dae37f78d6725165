"""Shared streaming helpers for exactly-once micro-batch writes to stored tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from shelfline.sources.stored_table import StoredTable
from shelfline.storage.folders import list_child_names
from shelfline.storage.scratch import scoped_stashes, stash

CHECKPOINT_DIR = "checkpoint"

ApplyBatch = Callable[[DataFrame, str], None]


class LiveTable(NamedTuple):
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: StoredTable

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def start_stream(
    stream_df: DataFrame,
    apply_batch: ApplyBatch,
    folder: str,
    every: str | None = None,
    has_state: bool = True,
) -> StreamingQuery:
    """Call ``apply_batch(batch_df, load_id)`` for each micro-batch, resuming from ``<folder>/checkpoint``.

    A batch replayed after a restart has the same rows and ``load_id``, which lets a stored table skip
    it if it was already loaded.

    Args:
        every: Trigger interval, such as ``"1 minute"``. If omitted, the query processes all available
            data and stops.
        has_state: Whether the stream has a stateful aggregation. If so, each batch is materialized and
            read back in the caller's session. This prevents repeated reads from updating the state
            twice, and gives ``apply_batch`` adaptive query execution, which is disabled in a stateful
            stream's own session.
    """
    spark = stream_df.sparkSession
    existing_names = list_child_names(spark, folder)
    if existing_names and CHECKPOINT_DIR not in existing_names:
        raise FileExistsError(
            f"{folder} is not empty but has no checkpoint, so new batches would pass for old ones"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scoped_stashes(spark):
            apply_batch(
                stash(batch_df, spark) if has_state else batch_df, f"batch{batch_id}"
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/{CHECKPOINT_DIR}")
        .trigger(**trigger)
        .start()
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. State is never evicted.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines
    them before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
