"""Score styles by their similarity to those that are already listed."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, log2

from shelfline.functions.text import fold
from shelfline.learning.examples import (
    fit,
    prepare_examples,
    get_training_rows,
    tokenize_categoricals,
)
from shelfline.operators.joins import flag_matches
from shelfline.operators.ordering import most_frequent_per_group
from shelfline.plans.audit import get_listed_codes

CATEGORICAL_COLUMNS = ("of2", "dept", "typ", "brand", "of1")
MAX_ITERATIONS = 20
REGULARIZATION = 0.0005


def score_listing_priority(
    sku_report: DataFrame, listed_styles: DataFrame
) -> DataFrame:
    """Predict the probability that each style is listed, using logistic regression on its attributes and stock.

    Unlisted styles with a high score should be reviewed first.
    """
    stock = sku_report.dropna(subset=["style"]).withColumn("style", fold("style"))
    aggregates = {
        "price": avg("price"),
        "units": F.sum("qoh"),
        "stock_rows": count("*"),
    }
    bucketed_metrics = stock.groupBy("style").agg(
        *(_log2_bucket(expr).alias(name) for name, expr in aggregates.items())
    )
    tokens = tokenize_categoricals(
        **{name: name for name in (*CATEGORICAL_COLUMNS, *aggregates)}
    )
    styles = (
        most_frequent_per_group(stock, ["style"], CATEGORICAL_COLUMNS)
        .join(bucketed_metrics, "style")
        .select("style", tokens.alias("tokens"))
    )
    examples = prepare_examples(
        flag_matches(styles, get_listed_codes(listed_styles), "listed"),
        "style",
        "listed",
    )
    examples = examples.withColumn("target", col("listed").cast("double"))

    train = get_training_rows(examples)
    listed_fraction = train.agg(avg("target")).first()[0] or 0.0
    score = lit(listed_fraction)
    if 0 < listed_fraction < 1:
        regression = LogisticRegression(
            labelCol="target",
            maxIter=MAX_ITERATIONS,
            regParam=REGULARIZATION,
            standardization=False,
        )
        examples = fit(regression, train).transform(examples)
        score = vector_to_array("probability")[1]
    return examples.select("style", "listed", "role", score.alias("score"))


def _log2_bucket(value: Column) -> Column:
    """Return ``floor(log2(value))`` as a string, or null if the value is not positive."""
    return floor(log2(value)).cast("string")
