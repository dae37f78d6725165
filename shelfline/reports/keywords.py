"""Reports on search keyword selectivity and frequency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lower,
    sort_array,
)

from shelfline.functions.feed import keyword_list
from shelfline.functions.text import name_words, normalize_code
from shelfline.operators.ordering import top_per_group
from shelfline.plans.runs import filter_headers, segment_runs
from shelfline.rules import DEFAULT_RULES, Rules


def build_keyword_postings(
    staging: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build inverted index postings: distinct pairs of lowercase ``keyword`` and matching ``product``."""
    return (
        filter_headers(segment_runs(staging))
        .select(
            explode(keyword_list(rules)).alias("keyword"),
            normalize_code("product").alias("product"),
        )
        .filter(col("product") != "")
        .withColumn("keyword", lower("keyword"))
        .distinct()
    )


def compute_keyword_selectivity(
    postings: DataFrame, max_examples: int = 5
) -> DataFrame:
    """Compute the count and share of products matching each keyword, listing the first ``max_examples``."""
    first_products = (
        top_per_group(postings, ["keyword"], ["product"], max_examples)
        .groupBy("keyword")
        .agg(sort_array(collect_list("product")).alias("first_products"))
    )
    return (
        postings.groupBy("keyword")
        .agg(count("*").alias("products"))
        .withColumn(
            "share", col("products") / postings.agg(count_distinct("product")).scalar()
        )
        .join(first_products, "keyword")
    )


def find_frequent_name_words(
    tickets: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Find words that account for at least ``1 / support_denominator`` of all words in ticket descriptions.

    Tickets repeat their style's description, so each distinct description is tokenized once and
    weighted by its row count. This is cheaper than adding every word to a sketch and gives exact counts.
    """
    description_counts = (
        tickets.dropna(subset=["description"]).groupBy("description").count()
    )
    word_counts = (
        description_counts.select(
            explode(name_words(lower("description"))).alias("word"), "count"
        )
        .groupBy("word")
        .agg(F.sum("count").alias("occurrences"))
    )
    return word_counts.filter(
        col("occurrences") * support_denominator
        >= word_counts.agg(F.sum("occurrences")).scalar()
    )
