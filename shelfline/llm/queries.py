"""Queries that run each corpus operator with its production settings, given ``(spark, data_dir)``.

``data_dir`` contains the tables ``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lower, lpad, sha2, size

from shelfline.llm.attention import AttentionModel
from shelfline.llm.embedding_dedup import find_similar_vectors
from shelfline.llm.exact_dedup import find_exact_duplicates
from shelfline.llm.html_extraction import extract_main_text
from shelfline.llm.language_model import score_corpus
from shelfline.llm.licenses import scan_licenses
from shelfline.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from shelfline.llm.quality import score_quality, train_quality_model
from shelfline.llm.rows import is_held_out, text_or_empty
from shelfline.llm.simhash import find_near_duplicates
from shelfline.llm.tokenization import encode_documents

QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MIX_EPOCHS = 2
PIECE_MODEL = "piece_bpe_32k.model"


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine similarity >= 0.9), connected component and keep flag."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the production mix."""
    return plan_production_mix(read_corpus_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint, near-duplicate group and keep flag."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    ).drop("row_key")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, keep flag and SHA-256 text digest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_exact_duplicates(
        docs, carried={"text_sha256": sha2(text_or_empty(), 256)}
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license statements in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under models trained on the 90% of the corpus that is not held out."""
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    return _with_held_out_flag(
        score_corpus(read_corpus_table(spark, data_dir, "documents"), trains=~held_out),
        held_out,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scores = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        train_production_quality_model(spark, data_dir),
    )
    return _with_held_out_flag(scores.drop("attention"), is_held_out(QUALITY_FOLDS))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_production_documents(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("ids")


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def train_production_quality_model(
    spark: SparkSession, data_dir: str
) -> AttentionModel:
    """Train the quality classifier on the labelled documents, holding out 20% for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(QUALITY_FOLDS)
    )
    return train_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def plan_production_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with a budget of 150% of the corpus word count, using each document at most twice."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET_SHARE, MIX_EPOCHS
    )


def build_production_mix(docs: DataFrame) -> DataFrame:
    """Return each document as many times as ``plan_production_mix`` specifies."""
    return mix_documents(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET_SHARE, MIX_EPOCHS
    )


def encode_production_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document and return its token count, verification digests and token ids.

    Args:
        tokenizer_dir: Local directory of the model. Defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    model_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL
    ).absolute()
    return encode_documents(docs, f"file:{model_path}", round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _with_held_out_flag(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
