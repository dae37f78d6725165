"""Next-fit bin packing of ordered items into batches, using a parallel prefix scan.

Next-fit packing looks sequential: an item's batch depends on all preceding items. Model batch *n*
as the slots from ``(n - 1) * limit`` up to ``n * limit``. How far a segment of items advances the
next free slot then depends only on how full the current batch is, so the segment can be summarized
as a transition table with ``limit`` entries. Tables of adjacent segments compose into the table of
a longer segment. They are composed bottom-up until one segment covers the sequence, then start slots
are propagated top-down. No task holds more than ``fan_in`` items or tables of one sequence at a time.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

FAN_IN = 512

StepFunction = Callable[[Column, Column], Column]


def pack_in_order(
    items: DataFrame, key: str, limit: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Assign each item a 1-based ``batch_no`` within its ``key``.

    An item is added to the current batch if the batch stays within ``limit`` rows, and otherwise
    starts a new one, so an oversized item gets its own batch.

    Args:
        items: Must contain ``key``, the item's ``size`` in rows, its ``offset`` (preceding row count) and
            the ``total`` rows in its sequence. Other columns pass through. It is read several times.
    """
    if limit < 1 or fan_in < 2:
        raise ValueError("the batch limit must be at least 1 and the fan-in at least 2")
    max_total = items.agg(F.max("total")).first()[0] or 0

    def advance_slot(slot: Column, size: Column) -> Column:
        free_slots = limit - slot % limit
        return slot + size + when(size > free_slots, free_slots).otherwise(0)

    def apply_transitions(slot: Column, transitions: Column) -> Column:
        return slot - slot % limit + transitions[(slot % limit).cast("int")]

    def with_start_slots(
        steps: DataFrame, step_fn: StepFunction, rows_per_segment: int
    ) -> DataFrame:
        member = struct(
            "_index",
            *(name for name in steps.columns if name not in (key, "total", "_index"))
        )
        segments = steps.groupBy(
            key, "total", floor(col("_index") / fan_in).alias("_stretch")
        ).agg(sort_array(collect_list(member)).alias("_members"))
        start = lit(0).cast("bigint")
        if rows_per_segment < max_total:
            transitions = transform(
                sequence(start, start + limit - 1),
                lambda slot: aggregate("_members._step", slot, step_fn),
            )
            transition_tables = segments.filter(col("total") > rows_per_segment).select(
                key,
                "total",
                col("_stretch").alias("_index"),
                transitions.alias("_step"),
            )
            segment_starts = with_start_slots(
                transition_tables, apply_transitions, rows_per_segment * fan_in
            )
            segments = segments.join(
                segment_starts.select(
                    key, "total", col("_index").alias("_stretch"), "_start"
                ),
                [key, "total", "_stretch"],
                "left",
            )
            start = coalesce("_start", start)
        slots = _exclusive_scan("_members._step", start, step_fn)
        return segments.select(
            key,
            "total",
            inline(
                zip_with("_members", slots, lambda x, slot: x.withField("_start", slot))
            ),
        )

    item_steps = items.withColumns(
        {"_index": col("offset"), "_step": least("size", lit(limit))}
    )
    batch_no = ceil(advance_slot(col("_start"), col("_step")) / limit)
    return with_start_slots(item_steps, advance_slot, fan_in).select(
        *items.columns, batch_no.alias("batch_no")
    )


def _exclusive_scan(steps_col: str, start: Column, step_fn: StepFunction) -> Column:
    """Return the accumulated value before each step, beginning with ``start``."""
    return aggregate(
        F.slice(steps_col, 1, F.size(steps_col) - 1),
        array(start),
        lambda acc, step: concat(acc, array(step_fn(element_at(acc, -1), step))),
    )
