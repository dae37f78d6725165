"""From raw documents to token ids for training: filter, deduplicate, mix and encode.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages
except the last return input rows with their schema unchanged. Every stage processes the full text,
treats null text as empty, accepts nulls in other columns, and returns no rows for empty input.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfline import build_session
from shelfline.llm.exact_dedup import drop_exact_duplicates
from shelfline.llm.quality import drop_low_quality
from shelfline.llm.queries import (
    build_production_mix,
    encode_production_documents,
    train_production_quality_model,
    read_corpus_table,
)
from shelfline.llm.simhash import drop_near_duplicates
from shelfline.storage.scratch import stash

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on the labelled documents in ``sf_dir``. Duplicate rows get the same result."""
    return drop_low_quality(docs, train_production_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to meet per-source targets, preserving ids. Texts with no words are dropped."""
    return build_production_mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute SentencePiece token ids and round-trip digests for every row, including duplicates."""
    return encode_production_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
