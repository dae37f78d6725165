"""Match text by edit distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    call_function,
    col,
    collect_list,
    count,
    explode,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfline.operators.joins import anti_join, keep_matches, salted_join, skew_join
from shelfline.operators.ordering import first_per_group
from shelfline.operators.tiling import build_tiles
from shelfline.storage.scratch import stash

# Non-positional signature kinds: the unmodified code, and the code with any one character deleted.
WHOLE, SHORTENED = 0, -1
TEXTS_PER_TILE = 256
# Long q-grams are more selective, and short ones tolerate more edits. Each text uses its cheapest usable length.
QGRAM_LENGTHS = [3, 6, 12]
NUM_SEED_CANDIDATES = 2


def count_single_edit_matches(keys: DataFrame, codes: DataFrame) -> DataFrame:
    """Count the codes that are one insertion, deletion or substitution away from each key.

    ``keys`` has a distinct ``key`` and ``codes`` a distinct ``code`` per row, and no key equals a code.
    Returns ``(key, matches, first_match)`` for keys with at least one match. Codes are aggregated by
    signature before the join, and a matching code shares exactly one signature with the key, so
    individual key-code pairs are never materialized.
    """
    eligible_keys = keys.filter(
        length("key") <= codes.agg(F.max(length("code")) + 1).scalar()
    )
    probes = _build_deletion_signatures(
        eligible_keys, "key", as_is=SHORTENED, less_one=WHOLE
    )
    signature_counts = (
        _build_deletion_signatures(codes, "code", as_is=WHOLE, less_one=SHORTENED)
        .groupBy("kind", "text")
        .agg(count("*").alias("matches"), F.min("code").alias("first_match"))
    )
    return (
        skew_join(probes, signature_counts, ["kind", "text"])
        .groupBy("key")
        .agg(
            F.sum("matches").alias("matches"), F.min("first_match").alias("first_match")
        )
    )


def _build_deletion_signatures(
    df: DataFrame, column: str, as_is: int, less_one: int
) -> DataFrame:
    """Build signatures for the original text, each distinct one-character deletion, and each deletion by position."""
    text, position = col(column), col("position")
    deletion_variant = overlay(text, lit(""), position, 1)
    repeats_previous = (position > 1) & (
        substring(text, position, 1) == substring(text, position - 1, 1)
    )
    kinds = when(position == 0, lit([as_is])).when(repeats_previous, array(position))
    return df.withColumn("position", explode(sequence(lit(0), length(text)))).select(
        column,
        when(position == 0, text).otherwise(deletion_variant).alias("text"),
        explode(kinds.otherwise(array(position, lit(less_one)))).alias("kind"),
    )


def find_nearest_text(
    texts: DataFrame, choices: DataFrame, key: str, edge: int = TEXTS_PER_TILE
) -> DataFrame:
    """Find the exact nearest neighbour of each distinct ``(key, text)`` among that key's ``(key, choice, choice_id)`` rows.

    Adds ``distance``, ``choice_id`` and ``choice``; ties are broken by the smallest id. If a key has more
    choices than fit in a tile, a q-gram index prunes most of them. Only texts without a close match
    fall back to an exhaustive search.
    """
    texts = texts.select(key, "text")
    option = struct("choice_id", "choice").alias("option")
    options = stash(
        keep_matches(choices, texts.select(key)).select(
            key, option, _unique_id("option_no")
        )
    )
    hot_keys = (
        options.groupBy(key)
        .agg(count("*").alias("options"))
        .filter(col("options") > edge)
    )
    if hot_keys.isEmpty():
        return _search_tiles(texts, options, key, edge)
    hot_key_texts = stash(
        salted_join(texts, hot_keys, key).select("*", _unique_id("text_no"))
    )
    matches = stash(
        _search_index(
            hot_key_texts, keep_matches(options, hot_keys.select(key), salted_join), key
        )
    )
    return matches.union(
        _search_tiles(
            stash(anti_join(texts, matches.select(key, "text"))), options, key, edge
        )
    )


def _unique_id(name: str) -> Column:
    return monotonically_increasing_id().alias(name)


def _extract_qgrams(df: DataFrame, key: str, text: Column, id_column: str) -> DataFrame:
    """Return ``(id_column, q, gram)`` for each distinct q-gram of a text, hashed with its key."""
    q = col("q")
    starts = sequence(lit(1), length(text) - q + 1)
    grams = array_distinct(
        transform(starts, lambda start: xxhash64(key, substr(text, start, q)))
    )
    with_q = df.withColumn("q", explode(lit(QGRAM_LENGTHS))).filter(q <= length(text))
    return with_q.select(id_column, "q", explode(grams).alias("gram"))


def _search_index(texts: DataFrame, options: DataFrame, key: str) -> DataFrame:
    """Find the nearest option for each text whose candidates can be pruned with an inverted q-gram index.

    Options containing a text's rarest q-grams give an upper bound ``d`` on its distance. An edit changes at
    most ``q`` q-grams, so every option within ``d`` contains one of the text's ``q * d + 1`` rarest.
    """
    postings = stash(_extract_qgrams(options, key, col("option.choice"), "option_no"))
    index = postings.groupBy("gram").agg(
        count("*").alias("holders"), F.min("option_no").alias("option_no")
    )
    rarest_first = sort_array(
        collect_list(
            struct(zeroifnull("holders").alias("holders"), "gram", "option_no")
        )
    )
    probes = skew_join(
        _extract_qgrams(texts, key, col("text"), "text_no"), index, "gram", "left"
    )
    probes = stash(probes.groupBy("text_no", "q").agg(rarest_first.alias("grams")))

    def select_nearest(pairs: DataFrame) -> DataFrame:
        pairs = skew_join(
            pairs.select("text_no", "option_no").distinct(),
            options.drop(key),
            "option_no",
        )
        best = F.min(
            struct(levenshtein("text", "option.choice").alias("distance"), "option")
        )
        return (
            skew_join(pairs, texts, "text_no")
            .groupBy(*texts.columns)
            .agg(best.alias("best"))
        )

    seed_candidates = F.slice(array_compact("grams.option_no"), 1, NUM_SEED_CANDIDATES)
    upper_bounds = select_nearest(
        probes.withColumn("option_no", explode(seed_candidates))
    )
    prefix_length = col("q") * col("best.distance") + 1
    search_plans = (
        probes.join(upper_bounds, "text_no")
        .filter(prefix_length <= size("grams"))
        .withColumn("grams", F.slice("grams", 1, prefix_length))
        .withColumn(
            "cost",
            aggregate("grams.holders", lit(0).cast("bigint"), lambda acc, x: acc + x),
        )
        .filter(col("cost") < col("options"))
    )
    cheapest_plans = first_per_group(search_plans, ["text_no"], ["cost", "q"])
    prefix_grams = cheapest_plans.select("text_no", explode("grams.gram").alias("gram"))
    candidates = salted_join(
        stash(prefix_grams), postings, "gram", right_may_be_hot=True
    )
    return select_nearest(candidates).select(
        key, "text", "best.distance", "best.option.*"
    )


def _search_tiles(
    texts: DataFrame, options: DataFrame, key: str, edge: int
) -> DataFrame:
    """Compare each text with every tile of its options, using the best distance so far as the threshold."""
    options = options.select(key, "option")
    combined = texts.unionByName(options, allowMissingColumns=True)
    tiles = build_tiles(combined, key, ["text", "option"], edge).filter(
        size("option") > 0
    )

    def score_option(option: Column, *threshold: Column) -> Column:
        distance = call_function(
            "levenshtein", col("text"), option["choice"], *threshold
        )
        return struct(distance.alias("distance"), option.alias("option"))

    def update_best(best: Column, option: Column) -> Column:
        candidates = array(best, score_option(option, best["distance"]))
        return array_min(
            F.filter(candidates, lambda candidate: candidate["distance"] >= 0)
        )

    best_in_tile = aggregate(
        F.slice("option", 2, size("option")),
        score_option(col("option")[0]),
        update_best,
    )
    return (
        tiles.withColumn("text", explode("text"))
        .withColumn("best", best_in_tile)
        .groupBy(key, "text")
        .agg(F.min("best").alias("best"))
        .select(key, "text", "best.distance", "best.option.*")
    )
