"""Estimate style prices with a regression model."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, exp, greatest, least, lit, log

from shelfline.learning.examples import (
    fit,
    prepare_examples,
    get_training_rows,
    tokenize_categoricals,
    tokenize_text,
)
from shelfline.operators.medians import lower_median
from shelfline.operators.ordering import most_frequent_per_group

MAX_ITERATIONS = 40
REGULARIZATION = 0.001


def estimate_style_prices(tickets: DataFrame) -> DataFrame:
    """Predict each style's median price from its description, brand, type, market group and size.

    Uses ridge regression on log price, so feature effects are multiplicative. Predictions are clipped
    to the range of the training prices, and are null if there are no training rows.
    """
    tickets_with_style = tickets.dropna(subset=["style_id"])
    labels = lower_median(
        tickets_with_style.filter(col("price") > 0), "style_id", "price", "label"
    )
    style_attributes = most_frequent_per_group(
        tickets_with_style, ["style_id"], ["description", "brand", "typ", "of2", "siz"]
    )
    tokens = concat(
        tokenize_text("description"),
        tokenize_categoricals(brand="brand", typ="typ", group="of2", size="siz"),
    )
    styles = style_attributes.join(labels, "style_id", "left").select(
        "style_id", "label", tokens.alias("tokens")
    )
    examples = prepare_examples(styles, "style_id").withColumn("target", log("label"))

    train = get_training_rows(examples)
    min_log_price, max_log_price = train.agg(F.min("target"), F.max("target")).first()
    predicted_log_price = lit(min_log_price).cast("double")
    if min_log_price != max_log_price:
        regression = LinearRegression(
            labelCol="target",
            solver="l-bfgs",
            maxIter=MAX_ITERATIONS,
            regParam=REGULARIZATION,
            standardization=False,
        )
        examples = fit(regression, train).transform(examples)
        predicted_log_price = least(
            greatest("prediction", lit(min_log_price)), lit(max_log_price)
        )
    return examples.select(
        "style_id", "label", "role", exp(predicted_log_price).alias("predicted")
    )
