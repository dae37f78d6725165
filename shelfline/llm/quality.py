"""A document quality classifier that uses attention pooling over all passages of a document."""

import io

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, call_function, col, length, lit, xxhash64

from shelfline.llm.attention import AttentionModel, Weights, fit_attention
from shelfline.llm.batches import lengths_to_offsets, apply_text_udf
from shelfline.llm.passages import PASSAGE_DTYPE, extract_passage_features
from shelfline.storage.folders import read_small_file, write_small_file
from shelfline.storage.scratch import stash

QUALITY_THRESHOLD = 0.3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_passages: int = 80_000,
    steps: int = 1000,
    seed: int = 0,
) -> AttentionModel:
    """Train a classifier on ``(doc_id, text)`` rows with ``(doc_id, quality)`` labels of 0 or 1.

    The network is small, so it is trained on the driver, using a seeded sample of whole documents that
    Spark selects and featurizes. Other labels (including null) and null ids are ignored. Duplicate rows
    count once, and an id with both labels counts as 0. If either class is missing, as with an empty
    table, the model predicts the smoothed positive rate (0.5 without labels) for every text.

    Args:
        max_examples: Maximum number of documents in the sample.
        max_passages: Maximum number of passages in the sample, at about 500 bytes each.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    sample_hash = xxhash64(lit(seed), "doc_id")
    sampled_labels = (
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_hash, "doc_id")
        .limit(max_examples)
    )
    bags = stash(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            xxhash64(sample_hash, "text").alias("draw"),
            "label",
            apply_text_udf(docs.sparkSession, _extract_features, "binary").alias(
                "passages"
            ),
        )
        .withColumn(
            "size",
            call_function("div", length("passages"), lit(PASSAGE_DTYPE.itemsize)),
        )
    )

    sample, slices_by_hash, num_passages = [], {}, 0
    for bag in (
        bags.select("draw", "label", "size")
        .distinct()
        .orderBy("draw")
        .take(max_examples)
    ):
        if num_passages + bag.size <= max_passages:
            sample.append((bag.size, bag.label))
            slices_by_hash[bag.draw] = slice(num_passages, num_passages + bag.size)
            num_passages += bag.size

    passages = np.empty(num_passages, PASSAGE_DTYPE)
    selected_hashes = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(slices_by_hash, pa.int64())})
    )
    for bag in (
        bags.join(broadcast(selected_hashes), "draw")
        .select("draw", "passages")
        .distinct()
        .toLocalIterator()
    ):
        passages[slices_by_hash[bag.draw]] = np.frombuffer(bag.passages, PASSAGE_DTYPE)
    return fit_attention(
        passages, *np.array(sample, np.int64).reshape(-1, 2).T, steps, seed
    )


def save_quality_model(spark: SparkSession, model: AttentionModel, path: str) -> None:
    """Save a model as a new NumPy archive on any file system that Spark can access."""
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, mean=model.mean, spread=model.spread, **model.weights._asdict()
    )
    write_small_file(spark, path, buffer.getvalue())


def load_quality_model(spark: SparkSession, path: str) -> AttentionModel:
    """Load a model saved by ``save_quality_model``."""
    with np.load(io.BytesIO(read_small_file(spark, path))) as arrays:
        return AttentionModel(
            Weights(*(arrays[name] for name in Weights._fields)),
            arrays["mean"],
            arrays["spread"],
        )


def score_quality(
    docs: DataFrame, model: AttentionModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score each ``(doc_id, text)`` row using only its full text, without a shuffle.

    Returns one row per input row (none for an empty table): ``doc_id`` (which may be null or
    duplicated), ``score`` (the probability of label 1), ``predicted`` (1 if ``score >= threshold``, else 0)
    and ``attention`` (the weight of each passage). A null or empty text is scored as one empty passage.
    """
    scored = docs.select(
        "doc_id", _predict_quality(docs.sparkSession, model).alias("verdict")
    )
    predicted = (col("verdict.score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "verdict.score", predicted, "verdict.attention")


def drop_low_quality(
    docs: DataFrame, model: AttentionModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows for which ``score_quality`` predicts 1, preserving all columns."""
    return docs.filter(_predict_quality(docs.sparkSession, model)["score"] >= threshold)


def _extract_features(texts: list[bytes]) -> pa.Array:
    passages, bag_sizes = extract_passage_features(texts)
    return pa.array(
        [
            bag.tobytes()
            for bag in np.split(passages, lengths_to_offsets(bag_sizes)[1:-1])
        ]
    )


def _predict_quality(spark: SparkSession, model: AttentionModel) -> Column:
    def predict_batch(texts: list[bytes]) -> pa.Array:
        passages, bag_sizes = extract_passage_features(texts)
        scores, attention = model.predict(passages, bag_sizes)
        attention_per_text = pa.ListArray.from_arrays(
            lengths_to_offsets(bag_sizes), attention
        )
        return pc.make_struct(
            scores, attention_per_text, field_names=["score", "attention"]
        )

    return apply_text_udf(
        spark, predict_batch, "struct<score: double, attention: array<double>>"
    )
