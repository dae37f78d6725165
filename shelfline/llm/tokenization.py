"""SentencePiece encoding and decoding, with each token's byte offsets in the original text."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    make_valid_utf8,
)

from shelfline.llm.batches import apply_text_udf, prepare_workers
from shelfline.llm.piece_model import load_model
from shelfline.storage.folders import read_small_file

# Larger chunks contain more repeated words, which only need to be segmented once.
CHUNK_BYTES = 2 << 20


def encode_documents(
    docs: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each ``(doc_id, text)`` row without truncation, BOS/EOS tokens or a shuffle.

    Returns one row per input row (none for an empty table): ``doc_id`` (which may be null or duplicated),
    ``ids`` and ``bounds``. Token ``i`` spans the bytes from ``bounds[i]`` up to ``bounds[i + 1]`` of
    the UTF-8 text. If a character produces several tokens, the last one spans its bytes. A null or empty
    text has no ids. Invalid UTF-8 bytes are replaced with U+FFFD before encoding.

    Args:
        model_path: Path to a SentencePiece model, on any file system that Spark can access.
        round_trip: Also return ``decoded``, the text that the ids decode to.
    """
    model_bytes = _read_model(docs.sparkSession, model_path)
    fields = {"ids": "array<int>", "bounds": "array<int>"} | (
        {"decoded": "string"} if round_trip else {}
    )

    def encode(texts: list[bytes]) -> pa.Array:
        model = load_model(model_bytes)
        ids, bounds = model.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, bounds, model.decode(ids)] if round_trip else [ids, bounds], [*fields]
        )

    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in fields.items()
    )
    return (
        docs.select("doc_id", make_valid_utf8("text").alias("text"))
        .select(
            "doc_id",
            apply_text_udf(docs.sparkSession, encode, result_schema, CHUNK_BYTES).alias(
                "encoded"
            ),
        )
        .select("doc_id", "encoded.*")
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` to ``(doc_id, text)``. Null token ids are skipped, and a null array is treated as empty."""
    prepare_workers(encoded.sparkSession)
    model_bytes = _read_model(encoded.sparkSession, model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(load_model(model_bytes).decode, batches)

    return encoded.select(
        "doc_id", decode(array_compact(coalesce("ids", array()))).alias("text")
    )


def _read_model(spark: SparkSession, path: str) -> bytes:
    """Read the model bytes that are serialized with the tasks. Their size depends only on the vocabulary."""
    model_bytes = read_small_file(spark, path)
    # Fail fast on the driver if the model is unsupported, rather than in every task.
    load_model(model_bytes)
    return model_bytes
