"""Suggest storefront categories by clustering style descriptions."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, Normalizer, StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfline.functions.text import fold, fold_or_empty, null_to_empty
from shelfline.learning.examples import fit, build_vectorizer, tokenize_text
from shelfline.operators.ordering import most_frequent_per_group
from shelfline.plans.pos import get_active_styles
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.storage.scratch import stash

NUM_CATEGORIES = 20
# Number of hashed word features. PCA has to decompose their covariance matrix in a single process.
NUM_WORD_FEATURES = 1024
NUM_PCA_COMPONENTS = 10
MAX_ITERATIONS = 15
SEED = 7


def cluster_styles(
    styles: DataFrame,
    tickets: DataFrame,
    num_categories: int = NUM_CATEGORIES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster active styles with non-empty descriptions, using PCA and k-means on hashed word features.

    PCA captures word co-occurrence, so "dog kibble" and "cat stew" end up close together even
    though they share no words. Tokenized descriptions are deduplicated before training.
    Each style's most frequent ``mkt_group`` is included to help reviewers assess and name the
    categories; it is not used as a feature.
    """
    tokenized_styles = (
        get_active_styles(styles, rules)
        .filter(fold("description") != "")
        .select("style_id", tokenize_text(fold("description")).alias("tokens"))
    )
    distinct_descriptions = stash(tokenized_styles.select("tokens").distinct())
    if distinct_descriptions.count() > 1:
        feature_model = Pipeline(
            stages=[
                build_vectorizer(NUM_WORD_FEATURES),
                StandardScaler(inputCol="features", outputCol="scaled"),
                PCA(inputCol="scaled", outputCol="themes", k=NUM_PCA_COMPONENTS),
                Normalizer(inputCol="themes", outputCol="direction"),
            ]
        ).fit(distinct_descriptions)
        # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
        k_means = KMeans(
            featuresCol="direction",
            predictionCol="category",
            k=num_categories,
            maxIter=MAX_ITERATIONS,
            seed=SEED,
            solver="row",
        )
        clustered = fit(
            k_means, feature_model.transform(distinct_descriptions)
        ).transform(feature_model.transform(tokenized_styles))
    else:
        clustered = tokenized_styles.withColumn("category", lit(0))

    market_groups = most_frequent_per_group(
        tickets.withColumn("mkt_group", fold_or_empty("of2")),
        ["style_id"],
        ["mkt_group"],
    )
    return clustered.join(market_groups, "style_id", "left").select(
        "style_id", null_to_empty("mkt_group").alias("mkt_group"), "category"
    )
