"""Reassemble CSV records whose quoted fields contain line breaks.

Spark's ``multiLine`` option does this by reading each file in a single task. Here files stay split
across tasks. Each line sets, toggles or preserves the "inside quotes" state. The same is true of a
whole block of lines, so the state at the start of every block can be computed from one summary row
per block.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    lit,
    ltrim,
    max_by,
    sort_array,
    struct,
    when,
)

from shelfline.functions.csv import BYTE_ORDER_MARK, ends_inside_quotes
from shelfline.operators.joins import join_blocks
from shelfline.operators.ordering import block_index, get_block_size


def merge_multiline_records(
    lines: DataFrame, block_size: int | None = None
) -> DataFrame:
    """Return one ``(source_file, line_no, line)`` row per record, numbered by its first line.

    A quote that is never closed is treated as malformed input. Each remaining line of the file then
    becomes a separate record instead of being merged into one.
    """
    block_window = Window.partitionBy("source_file", "block").orderBy("line_no")
    file_window = Window.partitionBy("source_file")
    ordered_file_window = file_window.orderBy("block")
    next_line = col("line_no") + 1

    line_states = _accumulate_quote_state(
        lines.withColumns(
            {
                "block": block_index(
                    "line_no", block_size or get_block_size(lines.sparkSession)
                ),
                "if_outside": ends_inside_quotes(ltrim("line", lit(BYTE_ORDER_MARK))),
                "if_inside": ends_inside_quotes(concat(lit('"'), "line")),
            }
        ),
        block_window,
    )
    summaries = line_states.groupBy("source_file", "block").agg(
        *(
            max_by(state, "line_no").alias(state)
            for state in ("if_outside", "if_inside")
        ),
        *(
            F.max(when(~col(state), next_line)).alias(f"start_{state}")
            for state in ("if_outside", "if_inside")
        ),
    )
    blocks = (
        _accumulate_quote_state(summaries, ordered_file_window)
        .withColumn(
            "starts_inside", lag("if_outside", default=False).over(ordered_file_window)
        )
        .withColumn(
            "carried_start",
            F.max(_resolve_quote_state("start_if_outside", "start_if_inside")).over(
                _preceding_rows_window(ordered_file_window)
            ),
        )
        .withColumn(
            "last_start",
            F.max(_resolve_quote_state("start_if_outside", "start_if_inside")).over(
                file_window
            ),
        )
        .select("source_file", "block", "starts_inside", "carried_start", "last_start")
    )

    start_in_block = F.max(
        when(~_resolve_quote_state("if_outside", "if_inside"), next_line)
    ).over(_preceding_rows_window(block_window))
    in_complete_record = col("line_no") < col("last_start")
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    return (
        join_blocks(line_states, blocks, ["source_file", "block"])
        .withColumn(
            "start",
            when(
                in_complete_record, coalesce(start_in_block, "carried_start")
            ).otherwise(col("line_no")),
        )
        .groupBy("source_file", "start")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines["line"], "\n").alias("line"),
        )
        .drop("start")
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert ``if_outside`` and ``if_inside`` from per-row quote states to cumulative states over ``window``."""
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    flipped = col("flipped")
    last_set_state = last(
        when(if_outside == if_inside, if_outside != flipped), ignorenulls=True
    ).over(window)
    return transitions.withColumn(
        "flipped", count_if(if_outside & ~if_inside).over(window) % 2 == 1
    ).withColumns(
        {
            "if_outside": coalesce(last_set_state, lit(False)) != flipped,
            "if_inside": coalesce(last_set_state, lit(True)) != flipped,
        }
    )


def _resolve_quote_state(if_outside: str, if_inside: str) -> Column:
    return when(col("starts_inside"), col(if_inside)).otherwise(col(if_outside))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
