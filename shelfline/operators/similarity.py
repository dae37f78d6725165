"""Near-duplicate detection for word sets using MinHash locality-sensitive hashing (LSH).

Sets are compared by Jaccard similarity (intersection over union). Identical sets are deduplicated and
always match each other. Distinct sets of any size are bucketed by banded MinHash. Only one match per
set is needed, so each set is first compared with its bucket's leader. Sets that remain unmatched are
then compared with all other members of their buckets, pruning only those that cannot meet the threshold.
Every reported pair is verified exactly; a match is missed only if the two sets share no bucket.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfline.operators.joins import anti_join, keep_matches, salted_join, skew_join
from shelfline.operators.ordering import first_per_group
from shelfline.session import get_shuffle_partitions
from shelfline.storage.scratch import stash

# For a pair exactly at the threshold: the approximate probability of colliding in a given band, and in none.
BAND_COLLISION_PROBABILITY = 1 / 6
FALSE_NEGATIVE_RATE = 0.001


def find_similar_items(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(id, partner_id, similarity)`` for each ``(id, words)`` row matched at or above ``threshold``."""
    if not 0 < threshold < 1:
        raise ValueError("the similarity threshold must lie between 0 and 1")
    items = items.select(
        "id", sort_array(array_distinct("words")).alias("words")
    ).filter(F.size("words") > 0)
    sets = stash(
        items.groupBy("words").agg(
            F.min("id").alias("id"), F.max("id").alias("last_id")
        )
    )
    duplicates = sets.filter(col("id") != col("last_id"))
    all_entries = stash(_build_lsh_entries(sets, threshold))
    entries = stash(_find_colliding_entries(all_entries))
    leader_matches = stash(
        _verify_pairs(_pair_with_bucket_leaders(entries, threshold), sets, threshold)
    )
    matched_ids = leader_matches.select("id").union(duplicates.select("id"))
    matches = leader_matches.union(
        _verify_pairs(
            _find_remaining_candidates(entries, sets, matched_ids, threshold),
            sets,
            threshold,
        )
    )
    best_matches = first_per_group(
        anti_join(matches, duplicates.select("id")),
        ["id"],
        [desc("similarity"), "partner_id"],
    )
    return _pair_exact_duplicates(items, duplicates).union(best_matches)


def _pair_exact_duplicates(items: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Pair each exact duplicate with the lowest ID in its group, and the lowest ID with the highest."""
    partner_id = when(col("id") == col("first_id"), col("last_id")).otherwise(
        col("first_id")
    )
    duplicate_items = salted_join(
        items, duplicates.withColumnRenamed("id", "first_id"), "words"
    )
    return duplicate_items.select(
        "id", partner_id.alias("partner_id"), lit(1.0).alias("similarity")
    )


def _build_lsh_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(bucket, id, size)`` for each band of each set's MinHash signature."""
    band_width = max(round(math.log(BAND_COLLISION_PROBABILITY, threshold)), 1)
    num_bands = math.ceil(math.log(FALSE_NEGATIVE_RATE, 1 - threshold**band_width))

    def min_hash(index: int) -> Column:
        return array_min(
            transform(
                "hashes", lambda word: xxhash64(word, col("band") * band_width + index)
            )
        )

    return (
        sets.repartition(get_shuffle_partitions(sets.sparkSession), "id")
        .select("id", transform("words", lambda word: xxhash64(word)).alias("hashes"))
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .select(
            xxhash64(*map(min_hash, range(band_width))).alias("bucket"),
            "id",
            F.size("hashes").alias("size"),
        )
    )


def _find_colliding_entries(entries: DataFrame) -> DataFrame:
    """Return entries that share a bucket, with its ``members`` count and leader ``(partner_id, least_size)``.

    Singleton buckets produce no pairs, so they are dropped to avoid shuffling them downstream.
    """
    # Rank by a single number rather than a struct, so that this step, the largest, uses a hash aggregate, not a sort.
    rank = col("size").cast("bigint") * 2**32 + F.hash("id", "bucket")
    leaders = (
        entries.groupBy("bucket")
        .agg(
            min_by("id", rank).alias("partner_id"),
            F.min("size").alias("least_size"),
            count("*").alias("members"),
        )
        .filter(col("members") > 1)
    )
    return skew_join(entries, leaders, "bucket")


def _pair_with_bucket_leaders(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each entry with the smallest set in its bucket, which minimizes the union for a given overlap."""
    is_candidate = _meets_jaccard_threshold(
        col("least_size"), col("least_size"), col("size"), threshold
    )
    pairs = entries.filter((col("id") != col("partner_id")) & is_candidate)
    return pairs.select("id", "partner_id").distinct()


def _find_remaining_candidates(
    entries: DataFrame, sets: DataFrame, matched_ids: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each unmatched set with every member of its buckets that could meet the threshold.

    The overlap of two sets is bounded by the shorter suffix starting at their rarest shared word. The bound is
    checked once for all members that share it, so common boilerplate text does not cause an all-pairs join.
    """
    # In a two-member bucket, the only pair was already covered by the leader comparison.
    large_bucket_entries = entries.filter(col("members") > 2).select(
        "bucket", "id", "size"
    )
    pending_buckets = anti_join(large_bucket_entries, matched_ids).select("bucket")
    members = stash(keep_matches(large_bucket_entries, pending_buckets))
    prefix_index = _build_prefix_index(
        keep_matches(sets, members.select("id")), threshold
    )
    postings = stash(
        skew_join(members, prefix_index, "id").select(
            "bucket", "word", "id", "size", "rest"
        )
    )

    partners = postings.toDF(
        "bucket", "word", "partner_id", "partner_size", "partner_rest"
    )
    partner_groups = partners.drop("partner_id").distinct()
    is_candidate = _meets_jaccard_threshold(
        least("rest", "partner_rest"), col("size"), col("partner_size"), threshold
    )
    probes = stash(
        skew_join(
            anti_join(postings, matched_ids), partner_groups, ["bucket", "word"]
        ).filter(is_candidate)
    )
    pairs = salted_join(probes, partners, partner_groups.columns, right_may_be_hot=True)
    return (
        pairs.filter(col("id") != col("partner_id"))
        .select("id", "partner_id")
        .distinct()
    )


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(id, word, rest)`` for each word that could be the rarest one a set shares with a match.

    ``rest`` is the suffix length: the word itself plus the set's more frequent words.
    """
    words = sets.select("id", explode("words").alias("word")).withColumn(
        "word", xxhash64("word")
    )
    shared_words = words.groupBy("word").count().filter(col("count") > 1)
    ranked = (
        skew_join(words, shared_words, "word")
        .groupBy("id")
        .agg(
            sort_array(collect_list(struct("count", "word")), asc=False)["word"].alias(
                "ranked"
            )
        )
    )
    return (
        skew_join(ranked, sets.select("id", F.size("words").alias("size")), "id")
        .select("id", "size", posexplode("ranked").alias("commoner", "word"))
        .withColumn("rest", col("commoner") + 1)
        .filter(
            _meets_jaccard_threshold(col("rest"), col("rest"), col("size"), threshold)
        )
        .select("id", "word", "rest")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that meet the threshold, in both directions, with their exact ``similarity``."""
    words = sets.select("id", "words")
    joined = skew_join(
        skew_join(pairs, words, "id"),
        words.toDF("partner_id", "partner_words"),
        "partner_id",
    )
    size = F.size("words")
    partner_size = F.size("partner_words")
    overlap = F.size(array_intersect("words", "partner_words"))
    forward_pair = struct("id", "partner_id")
    reverse_pair = struct(col("partner_id").alias("id"), col("id").alias("partner_id"))
    return joined.filter(
        _meets_jaccard_threshold(overlap, size, partner_size, threshold)
    ).select(
        inline(array(forward_pair, reverse_pair)),
        (overlap / (size + partner_size - overlap)).alias("similarity"),
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )
