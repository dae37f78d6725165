"""Learn abbreviations and spelling variants of the words in product names.

A match requires both lexical and contextual similarity: the variant's consonant key must equal or be
a prefix of the full word's, and both must occur next to the same neighbouring words. The context
check prevents false matches such as ``ct`` to ``cat`` or ``pad`` to ``padded``. Only the top-ranked
candidate per consonant key and context is considered, which avoids pairwise word comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    inline,
    least,
    left,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    rtrim,
    sequence,
    struct,
    transform,
    translate,
    upper,
    when,
)

from shelfline.operators.joins import skew_join
from shelfline.operators.ordering import first_per_group
from shelfline.storage.scratch import stash

# Accented Latin letters and their ASCII equivalents.
ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
UNACCENTED_CHARS = "aaaaaaceeeeiiiinooooouuuuyy"

# Matches a word, including a trailing hyphen if it joins the word to the next one.
WORD_PATTERN = r"[\p{L}\p{N}][\p{L}\p{N}']*(?:-(?=\p{L}))?"

# Minimum length of a truncated consonant key.
MIN_ABBREVIATION_LENGTH = 3
MIN_OCCURRENCES = 2
MIN_CONFIDENCE = 0.5
CONTEXT_COLUMNS = ("side", "neighbour")


def learn_synonyms(
    styles: DataFrame,
    staging: DataFrame,
    min_occurrences: int = MIN_OCCURRENCES,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return one row per ``variant``, mapping it to its canonical ``keyword``.

    ``kind`` is ``abbreviation`` or ``spelling``. ``variant_uses`` and ``keyword_uses`` count occurrences
    in distinct names, and ``confidence`` is the fraction of the variant's neighbours that the keyword
    shares. Use ``plans.feed.with_synonyms`` to apply the result to a feed.
    """
    term, full_term = col("term"), col("full")
    names = (
        styles.select("description")
        .union(staging.select("name"))
        .toDF("name")
        .dropna()
        .distinct()
    )
    context_counts = stash(_count_term_contexts(names))
    spelling_counts = (
        context_counts.filter(col("side") == "before")
        .groupBy("term", "spelling")
        .agg(F.sum("uses").alias("uses"))
    )

    contexts = (
        context_counts.filter(col("neighbour") != "")
        .groupBy("term", *CONTEXT_COLUMNS)
        .agg(F.sum("uses").alias("uses"))
    )
    term_totals = context_counts.groupBy("term").agg(
        F.sum(when(col("side") == "before", col("uses"))).alias("variant_uses"),
        F.sum(when(col("neighbour") != "", col("uses"))).alias("neighbours"),
    )
    contexts = skew_join(
        contexts, term_totals.filter(col("variant_uses") >= min_occurrences), "term"
    )

    candidates = first_per_group(
        contexts.withColumn("outline", explode(_abbreviation_keys(term))),
        ["outline", *CONTEXT_COLUMNS],
        [
            _has_vowels(term).desc(),
            _has_accents_or_punctuation(term).desc(),
            desc("variant_uses"),
            "term",
        ],
    ).select("outline", *CONTEXT_COLUMNS, term.alias("full"))
    scored_matches = (
        skew_join(
            contexts.withColumn("outline", _consonant_key(term)),
            candidates,
            ["outline", *CONTEXT_COLUMNS],
        )
        .filter(
            (term != full_term)
            & ~term.contains("-")
            & _is_subsequence(_normalize_term(term), _normalize_term(full_term))
        )
        .groupBy(
            "term",
            "variant_uses",
            "neighbours",
            _normalize_term(full_term).alias("letters"),
        )
        .agg((F.sum("uses") / col("neighbours")).alias("confidence"))
        .filter(col("confidence") > min_confidence)
    )
    best_matches = first_per_group(
        scored_matches, ["term"], [desc("confidence"), "letters"]
    )
    return (
        skew_join(best_matches, _select_canonical_spellings(spelling_counts), "letters")
        .filter(term != lower("keyword"))
        .select(
            term.alias("variant"),
            "keyword",
            when(_normalize_term(term) == col("letters"), "spelling")
            .otherwise("abbreviation")
            .alias("kind"),
            "variant_uses",
            "keyword_uses",
            "confidence",
        )
    )


def _count_term_contexts(names: DataFrame) -> DataFrame:
    """Count how often each word or hyphenated word pair occurs before or after each neighbour."""
    position, word = col("place"), col("word")

    def get_word_at(offset: int) -> Column:
        return lower(coalesce(get("words", position + offset), lit("")))

    def build_term_context(spelling: Column, num_words: int) -> Column:
        spelling = rtrim(spelling, lit("-"))
        return struct(
            spelling.alias("spelling"),
            get_word_at(-1).alias("before"),
            get_word_at(num_words).alias("after"),
        )

    unigram = build_term_context(word, 1)
    bigram = build_term_context(concat(word, get("words", position + 1)), 2)
    return (
        names.select(regexp_extract_all("name", lit(WORD_PATTERN), 0).alias("words"))
        .select("words", posexplode("words").alias("place", "word"))
        .select(
            inline(
                when(word.endswith("-"), array(unigram, bigram)).otherwise(
                    array(unigram)
                )
            )
        )
        .filter(~col("spelling").rlike(r"\p{N}"))
        .unpivot("spelling", ["before", "after"], "side", "neighbour")
        .groupBy(
            lower("spelling").alias("term"),
            "spelling",
            "side",
            _consonant_key(col("neighbour")).alias("neighbour"),
        )
        .agg(count("*").alias("uses"))
    )


def _select_canonical_spellings(spelling_counts: DataFrame) -> DataFrame:
    """Select one spelling per normalized term: prefer accented or punctuated, then not all caps, then most frequent."""
    term, spelling = col("term"), col("spelling")
    sort_keys = [
        _has_accents_or_punctuation(term).desc(),
        spelling == upper(spelling),
        desc("uses"),
        spelling,
    ]
    return first_per_group(
        spelling_counts.withColumn("letters", _normalize_term(term)),
        ["letters"],
        sort_keys,
    ).select("letters", spelling.alias("keyword"), col("uses").alias("keyword_uses"))


def _normalize_term(term: Column) -> Column:
    return translate(term, ACCENTED_CHARS + "-'", UNACCENTED_CHARS)


def _consonant_key(term: Column) -> Column:
    """Reduce a term to its first letter and subsequent consonants, as a typical abbreviation does."""
    return regexp_replace(_normalize_term(term), "(?<=.)[aeiou]", "")


def _abbreviation_keys(term: Column) -> Column:
    """Return prefixes of the consonant key. Hyphenated pairs are not truncated, to avoid matching their first word."""
    consonant_key = _consonant_key(term)
    length = F.length(consonant_key)
    min_length = when(term.contains("-"), length).otherwise(MIN_ABBREVIATION_LENGTH)
    return transform(
        sequence(least(min_length, length), length),
        lambda prefix_length: left(consonant_key, prefix_length),
    )


def _has_accents_or_punctuation(term: Column) -> Column:
    return term != _normalize_term(term)


def _has_vowels(term: Column) -> Column:
    return _normalize_term(term) != _consonant_key(term)


def _is_subsequence(candidate: Column, text: Column) -> Column:
    """Check whether ``candidate`` can be obtained by deleting characters from ``text``."""
    return regexp_like(
        text, concat(lit(r"\A"), regexp_replace(candidate, "(.)", "[^$1]*+$1"))
    )
