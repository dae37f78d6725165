"""Predict missing item types and departments."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, concat, lit

from shelfline.functions.feed import is_known_item_type
from shelfline.functions.text import fold, strip
from shelfline.learning.examples import (
    fit,
    prepare_examples,
    get_training_rows,
    tokenize_categoricals,
    tokenize_text,
)
from shelfline.operators.ordering import most_frequent_per_group
from shelfline.rules import DEFAULT_RULES, Rules

MAX_ITERATIONS = 20
REGULARIZATION = 0.0005


def predict_item_types(staging: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Train a classifier on product names and predict an item type for every distinct name."""
    named_rows = staging.select(strip("name").alias("name"), "item_type").filter(
        col("name") != ""
    )
    labels = most_frequent_per_group(
        named_rows.filter(is_known_item_type(rules)), ["name"], ["item_type"]
    ).toDF("name", "label")
    names = named_rows.select("name").distinct().join(labels, "name", "left")
    return classify(names.withColumn("tokens", tokenize_text("name")), "name")


def predict_departments(sku_report: DataFrame) -> DataFrame:
    """Train a classifier on style descriptions and attributes, and predict a department for every style."""
    stock = sku_report.dropna(subset=["style"]).withColumns(
        {"style": fold("style"), "label": fold("dept")}
    )
    labels = most_frequent_per_group(
        stock.filter(col("label") != ""), ["style"], ["label"]
    )
    style_attributes = most_frequent_per_group(
        stock, ["style"], ["description", "typ", "subtyp_1", "of2", "brand"]
    )
    categorical_tokens = tokenize_categoricals(
        typ="typ", subtype="subtyp_1", group="of2", brand="brand"
    )
    tokens = concat(tokenize_text("description"), categorical_tokens)
    return classify(
        style_attributes.join(labels, "style", "left").withColumn("tokens", tokens),
        "style",
    )


def classify(examples: DataFrame, key_column: str) -> DataFrame:
    """Fit a multinomial logistic regression that predicts ``label`` from ``tokens``, and score all rows.

    Returns ``(<key_column>, label, role, predicted, confidence)``. If there are no training rows,
    ``predicted`` and ``confidence`` are null.
    """
    examples = prepare_examples(
        examples.select(key_column, "label", "tokens"), key_column
    )
    train = get_training_rows(examples)
    indexer = StringIndexer(
        inputCol="label", outputCol="target", stringOrderType="alphabetAsc"
    ).fit(train)
    if len(indexer.labels) < 2:
        only_label, confidence = (
            (indexer.labels[0], 1.0) if indexer.labels else (None, None)
        )
        scored = examples.withColumns(
            {
                "predicted": lit(only_label).cast("string"),
                "confidence": lit(confidence).cast("double"),
            }
        )
    else:
        regression = LogisticRegression(
            labelCol="target",
            family="multinomial",
            maxIter=MAX_ITERATIONS,
            regParam=REGULARIZATION,
            standardization=False,
        )
        model = fit(regression, indexer.transform(train))
        label_converter = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        )
        scored = label_converter.transform(model.transform(examples))
        scored = scored.withColumn(
            "confidence", array_max(vector_to_array("probability"))
        )
    return scored.select(key_column, "label", "role", "predicted", "confidence")
