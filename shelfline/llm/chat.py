"""Rebuild conversations from event logs and render them for training, using only built-in functions.

An event is ``(conv_id, seq, turn, message_id, kind, role, text)``. It applies to message
``message_id`` at position ``turn`` of its conversation, and ``seq`` gives the event order:

- ``message``, ``edit`` and ``regenerate`` create the message or overwrite its text;
- ``delta`` appends streamed text;
- ``delete`` removes the message, unless a later event recreates it.

Conversations are split into *parts*, each covering a fixed range of turns. Nearly all have one part; a very
long one spans many tasks and rows, whose texts concatenate in order to the full conversation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    asc_nulls_last,
    bool_or,
    call_function,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    first,
    flatten,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from shelfline.llm.rows import text_or_empty
from shelfline.operators.joins import anti_join, keep_matches
from shelfline.storage.scratch import stash

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 256

# Event kinds, in the order they are applied when events share a ``seq``.
EVENT_KINDS = ["message", "regenerate", "edit", "delta", "delete"]

PART_KEYS = ["conv_id", "part"]
MESSAGE_KEYS = [*PART_KEYS, "turn", "message_id"]


def format_chats(
    events: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Aggregate an event log into final messages and render them, in a single shuffle.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``: the zero-based ``(start, length)``, in code
    points, of each ``trained_role`` text. An empty log or a conversation with no messages produces
    no rows. Texts are never truncated. See ``aggregate_events`` for nulls, ties and duplicate events.
    """
    return render_messages(aggregate_events(events, turns_per_part), trained_role)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert final ``(conv_id, turn, role, text)`` rows to events, one message per row, including duplicates."""
    return turns.select(
        "conv_id",
        lit(0).alias("seq"),
        "turn",
        monotonically_increasing_id().alias("message_id"),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def aggregate_events(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return final messages: ``conv_id``, ``part``, ``turn``, ``opened`` (the first ``seq``), ``role`` and ``text``.

    A message takes its latest non-null role; a null role or text becomes empty. Duplicate events count
    once, and events with a null or unknown kind are ignored. A null ``seq`` sorts first, and ties are broken
    by ``EVENT_KINDS``, then by text. Null is a valid ``conv_id``, ``turn`` or ``message_id``.
    """
    valid_events = (
        events.filter(col("kind").isin(EVENT_KINDS))
        .select(
            "conv_id",
            "seq",
            "turn",
            "message_id",
            "kind",
            "role",
            text_or_empty().alias("text"),
        )
        .withColumn("part", call_function("div", col("turn"), lit(turns_per_part)))
        .repartition(*PART_KEYS)
        .withColumn("precedence", array_position(lit(EVENT_KINDS), col("kind")))
    )
    newest_first = Window.partitionBy(*MESSAGE_KEYS).orderBy(
        *map(desc, ["seq", "precedence", "text", "role"])
    )
    message_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    later_events_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    active_events = valid_events.withColumns(
        {
            "superseded": count_if(col("kind") != "delta").over(later_events_window)
            > 0,
            "last_role": first("role", ignorenulls=True).over(message_window),
            "opened": F.min("seq").over(message_window),
        }
    ).filter(~col("superseded"))
    fragments = sort_array(collect_set(struct("seq", "precedence", "text")))
    return (
        active_events.groupBy(
            *MESSAGE_KEYS, "opened", text_or_empty("last_role").alias("role")
        )
        .agg(
            array_join(fragments["text"], "").alias("text"),
            bool_or(col("kind") == "delete").alias("deleted"),
        )
        .filter(~col("deleted"))
        .select(*PART_KEYS, "turn", "opened", "role", "text")
    )


def render_messages(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render final messages in turn order, nulls last, breaking ties by ``opened``, role and text."""
    order = [asc_nulls_last("turn"), "opened", "role", "text"]
    running_window = (
        Window.partitionBy(*PART_KEYS)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = (
        messages.withColumn("body", escape(col("text")))
        .withColumn(
            "rendered",
            concat(
                lit(TURN_START), url_encode("role"), lit("\n"), "body", lit(TURN_END)
            ),
        )
        .withColumn("length", length("body"))
        .withColumn(
            "start",
            F.sum(length("rendered")).over(running_window)
            - len(TURN_END)
            - col("length"),
        )
    )
    loss_span = when(col("role") == trained_role, struct("start", "length"))
    return turns.groupBy(*PART_KEYS).agg(
        array_join(
            sort_array(collect_list(struct("start", "rendered")))["rendered"], ""
        ).alias("text"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    r"""Escape ``<|`` as ``<\|``. Already escaped sequences gain another backslash; other text is unchanged."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of ``(role, text)`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        fields = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            url_decode(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return transform(array_remove(split(text, rf"\Q{TURN_END}\E"), ""), parse_turn)


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums from the output of ``format_chats``, one row per conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text and newline per turn),
    ``loss_chars``, ``loss_sha256`` (of the unescaped text in the loss spans) and ``formatted_chars``.
    Partial SHA-256 digests cannot be merged, so all parts of a long conversation are shuffled to one
    task. Conversations that fit in their first part are not shuffled again.
    """
    loss_texts = transform(
        "loss_spans",
        lambda span: unescape(substr("text", span["start"] + 1, span["length"])),
    )
    parts = formatted.select(
        struct("conv_id").alias("conversation"),
        "part",
        parse_turns(col("text")).alias("turns"),
        array_join(loss_texts, "").alias("loss"),
        length("text").cast("bigint").alias("chars"),
    )
    # Unlike a filter on the part count, this predicate is pushed down below the event log shuffle.
    long_conversations = stash(
        parts.filter(~col("part").eqNullSafe(0)).select("conversation").distinct()
    )
    sorted_parts = sort_array(
        collect_list(struct(isnull("part"), "part", "turns", "loss"))
    )
    merged = (
        keep_matches(parts, long_conversations)
        .groupBy("conversation")
        .agg(sorted_parts.alias("parts"), F.sum("chars").alias("chars"))
        .select(
            "conversation",
            flatten("parts.turns"),
            array_join("parts.loss", ""),
            "chars",
        )
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    conversations = anti_join(parts, long_conversations).drop("part").union(merged)
    return conversations.select(
        "conversation.conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        col("chars").alias("formatted_chars"),
    )
