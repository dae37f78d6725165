"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key node first count size length kept score ids bounds block part host wrapper digest cell bits "
    "matches repeats origin target label weight copies component_id verdict a.b"
).split()


def make_df_with_conflicting_columns(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding columns whose names collide with the operators' internal columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    ]
    return (
        spark.createDataFrame(table, schema)
        .repartition(partitions)
        .select("*", *extra_columns)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return make_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows, partitions)


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def generate_prose(num_words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = ["the", "an", "or", "ing", "lo", "mi", "ét", "ster", "ka", "un"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return ". ".join(
        " ".join(words[start : start + 9]).capitalize()
        for start in range(0, num_words, 9)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


# Covers nulls in every column, empty and blank texts, a duplicate row, a duplicate ID, and a text larger than 1 MB.
EDGE_CASE_DOCUMENTS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\r\n\v\f ", "a"),
    (None, "a row without an id", "b"),
    (9004, "Twice the same row", "b"),
    (9004, "Twice the same row", "b"),
    (9005, "One id", None),
    (9005, "with two different texts", None),
    (9006, "Ünïcode İ 漢字 \U0001f9ff \x00 ▁mark  two spaces\n", "é"),
    (9007, generate_prose(190_000, 0), "a"),
]
