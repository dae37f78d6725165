"""Mix sources to target weights, filling each source's token budget with whole documents.

Each source is repeated for as many full epochs as its target allows. The remaining budget is solved as a
subset-sum problem over the source's histogram of exact lengths, giving a document quota per length. A
seeded ordering then determines which documents of each length are sampled.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfline.llm.batches import apply_text_udf, prepare_workers
from shelfline.llm.knapsack import fit_budget
from shelfline.llm.rows import repeat_rows, row_key, unpack_and_repeat_rows, pack_row
from shelfline.operators.ordering import number_rows
from shelfline.storage.scratch import stash

# Each (source, length) group is ranked in this many hash buckets (stripes) to tolerate skew, such as a third
# of the corpus being duplicates of one text. Changing this value changes the seeded ordering.
NUM_STRIPES = 512

# Broadcast threshold for the cutoff table, and the estimated size of one row excluding the source name.
BROADCAST_BYTES = 128 << 20
CUTOFF_BYTES = 256


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute how many times each ``(doc_id, source, text)`` row appears in a mix.

    Returns one row per input row (none for empty input): ``doc_id``, ``size``, ``source_size``,
    ``target`` (per source), ``taken`` (``size`` times ``repeats``), ``repeats``, ``source`` and
    ``row_key``. The plan is deterministic for given rows and seed, regardless of row order or partitioning.
    Null sources and ids are treated as ordinary values. Duplicate rows count as separate documents.
    Documents are never truncated; those with no tokens, such as null texts, are never sampled.

    Args:
        weights: ``(source, weight)`` rows, summed per source. Sources without a positive weight are excluded.
        budget_share: The size of the mix, as a fraction of all tokens.
        max_epochs: Maximum number of times a document may appear. Any resulting shortfall in a source
            is redistributed among the others by weight.
        size: Token count per document. Defaults to the word count, splitting on ASCII whitespace.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and at least one epoch must be allowed"
        )
    prepare_workers(docs.sparkSession)
    doc_sizes = stash(
        docs.select(
            _document_key().alias("row_key"),
            _source_join_key(),
            _token_count(docs, size),
        )
    )
    striped_docs = doc_sizes.withColumn(
        "place", _sampling_key(col("row_key"), seed)
    ).select(*doc_sizes.columns, "place.*")

    length_keys = ["origin", "size"]
    stripe_keys = ["origin", "size", "stripe"]
    histogram = stash(
        doc_sizes.groupBy(*length_keys).agg(count("*").alias("documents"))
    )
    quotas = _compute_sampling_quotas(
        histogram,
        _compute_source_targets(histogram, weights, budget_share, max_epochs),
        seed,
    )

    # Each length's quota is allocated to its stripes in order, so documents only need ranking within a stripe.
    stripe_offset = F.sum("count").over(
        Window.partitionBy(*length_keys).orderBy("stripe")
    ) - col("count")
    stripe_quotas = (
        striped_docs.groupBy(*stripe_keys)
        .count()
        .join(quotas, length_keys)
        .withColumn("quota", col("quota") - stripe_offset)
    )
    is_sampled = row_number().over(
        Window.partitionBy(*stripe_keys).orderBy("draw", "row_key")
    ) <= col("quota")
    return (
        striped_docs.join(stripe_quotas, stripe_keys)
        .withColumn(
            "repeats",
            when(col("size") > 0, col("epochs") + is_sampled.cast("int")).otherwise(0),
        )
        .withColumn("taken", col("size") * col("repeats"))
        .select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "repeats",
            "origin.source",
            "row_key",
        )
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    size: Column | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Repeat each document, with all its columns, as planned by ``plan_mix`` for the same arguments.

    Within each (source, length) group, documents are sampled up to a cutoff in the seeded ordering. The
    cutoff table grows with the number of sources and lengths, not documents. It is broadcast, so no text
    is shuffled, except for duplicate rows whose copies fall on both sides of a cutoff.

    Args:
        broadcast_bytes: If the cutoff table is larger than this, fall back to ``apply_mix`` for the same result.
    """
    plan = stash(plan_mix(docs, weights, budget_share, max_epochs, seed, size))
    sort_key = struct("repeats", _sampling_key(col("row_key"), seed).alias("place"))
    cutoffs = stash(
        plan.groupBy(_source_join_key(), "size").agg(
            F.max(sort_key).alias("drawn"), F.min(sort_key).alias("left")
        )
    )
    last_sampled = col("drawn")
    first_unsampled = col("left")
    sampling_key = col("place")
    splits_duplicates = (last_sampled["place"] == first_unsampled["place"]) & (
        last_sampled["repeats"] > first_unsampled["repeats"]
    )

    estimated_bytes = zeroifnull(
        F.sum(zeroifnull(octet_length("origin.source")) + CUTOFF_BYTES)
    )
    cutoff_bytes, has_split_duplicates = cutoffs.agg(
        estimated_bytes, bool_or(splits_duplicates)
    ).first()
    if cutoff_bytes > broadcast_bytes:
        return apply_mix(docs, plan)

    keyed_docs = docs.select(
        pack_row(),
        _source_join_key(),
        _token_count(docs, size),
        _sampling_key(_document_key(), seed).alias("place"),
    )
    joined_docs = keyed_docs.join(broadcast(cutoffs), ["origin", "size"])
    is_split_duplicate = splits_duplicates & (sampling_key == last_sampled["place"])
    repeats = when(
        sampling_key <= last_sampled["place"], last_sampled["repeats"]
    ).otherwise(first_unsampled["repeats"])
    mix = unpack_and_repeat_rows(joined_docs.filter(~is_split_duplicate), repeats)
    return (
        mix.union(
            apply_mix(joined_docs.filter(is_split_duplicate).select("row.*"), plan)
        )
        if has_split_duplicates
        else mix
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document, with all its columns, per a stored or edited ``plan_mix`` result. Shuffles the text."""
    return repeat_rows(
        docs,
        _document_key(),
        plan.groupBy("row_key").agg(F.sum("repeats").alias("repeats")),
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, assigning ``weights`` round-robin in code point order, nulls last."""
    sources = number_rows(
        stash(docs.select("source").distinct()),
        [isnull("source"), col("source")],
        "place",
        0,
    )
    return sources.select(
        "source", lit(list(weights))[col("place") % len(weights)].alias("weight")
    )


def _document_key() -> Column:
    return row_key("source", "text")


def _token_count(docs: DataFrame, size: Column | None) -> Column:
    if size is None:
        # Spark's regexp_count allocates a string per match, which costs more than the Python UDF overhead.
        size = apply_text_udf(
            docs.sparkSession,
            lambda texts: pa.array([len(text.split()) for text in texts]),
            "bigint",
        )
    return greatest(size, lit(0)).cast("bigint").alias("size")


def _sampling_key(doc_key: Column, seed: int) -> Column:
    """Return a document's sort key in the seeded ordering, computed independently of other rows."""
    key_hash = xxhash64(lit(seed), doc_key)
    return struct(
        pmod(key_hash, lit(NUM_STRIPES)).alias("stripe"), key_hash.alias("draw")
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's token target as ``(origin, source_size, target)``.

    Only totals are collected to the driver, so sources may have high cardinality, such as one per host.
    """
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = stash(
        histogram.groupBy("origin")
        .agg(F.sum(col("size") * col("documents")).alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    capacity = col("source_size") * float(max_epochs)
    allocation, prev_num_capped = lit(0.0), -1
    while True:
        is_capped = allocation > capacity
        num_capped, remaining_budget, remaining_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget_share
            - F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not remaining_weight:
            return sources.select(
                "origin", "source_size", least(allocation, capacity).alias("target")
            )
        allocation = col("weight") * remaining_budget / remaining_weight
        prev_num_capped = num_capped


def _compute_sampling_quotas(
    histogram: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute the full ``epochs`` and the ``quota`` of documents to sample once more, per source and length.

    Each group is one source's histogram, which has at most sqrt(2n) + 1 distinct lengths for n tokens.
    """

    def fit_source_budget(length_counts: pa.Table) -> pa.Table:
        length_counts = length_counts.sort_by("size")
        epochs, budget = divmod(
            round(length_counts["target"][0].as_py()),
            max(length_counts["source_size"][0].as_py(), 1),
        )
        quotas = fit_budget(
            length_counts["size"].to_numpy(),
            length_counts["documents"].to_numpy(),
            budget,
            seed,
        )
        return length_counts.append_column(
            "epochs", pa.repeat(epochs, len(length_counts))
        ).append_column("quota", pa.array(quotas))

    budgets = histogram.join(targets, "origin")
    schema = budgets.schema.toNullable().add("epochs", "long").add("quota", "long")
    return budgets.groupBy("origin").applyInArrow(fit_source_budget, schema)
