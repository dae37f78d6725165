"""Score documents by code length under a pretrained PPM model, alongside a word-unigram baseline.

Both models are tables that grow with the corpus, so neither is broadcast. Texts are packed into
*blocks* of bounded size. Each block's distinct n-grams and words are joined to the model, and the
results are cogrouped with the block and summed per document. Each word is therefore shuffled only
once per block, regardless of its frequency.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, shiftright

from shelfline.llm.batches import lengths_to_offsets, prepare_workers, chunk_texts
from shelfline.llm.ppm import (
    ALPHABET_SIZE,
    compute_code_lengths,
    iter_ngram_batches,
    grow_trie,
)
from shelfline.llm.rows import text_or_empty
from shelfline.session import get_shuffle_partitions
from shelfline.storage.folders import read_small_file, write_small_file
from shelfline.storage.scratch import stash

ORDER = 4
BLOCK_BYTES = 32 << 20
KEYS_PER_BATCH = 1 << 16
SMOOTHING = 0.1
# Words contain no whitespace, so a newline can serve as both the end-of-text marker and the start padding.
END_OF_TEXT = b"\n"
SCORE_TOTALS_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, bytes bigint, bits double"
)

Tokenizer = Callable[[list[bytes]], Iterator[tuple[pa.Array, np.ndarray]]]


@dataclass(frozen=True)
class LanguageModel:
    """Training corpus counts: ``grams`` is ``(gram, count)`` and ``words`` is ``(word, count)``."""

    order: int
    grams: DataFrame
    words: DataFrame


def train_language_model(
    docs: DataFrame, order: int = ORDER, block_bytes: int = BLOCK_BYTES
) -> LanguageModel:
    """Count all n-grams and words in ``text``, without pruning. Duplicate rows are counted each time.

    Texts are normalized by lowercasing A-Z, collapsing whitespace and appending an end-of-text marker.
    """
    return _train_from_chunks(
        _pack_chunks(
            docs.select(lit(0).alias("doc_id"), "text"), lit(True), block_bytes
        ),
        order,
    )


def save_language_model(model: LanguageModel, path: str) -> None:
    """Write a model to a new directory. Settings are written last so that a partial write cannot be loaded."""
    model.grams.write.parquet(f"{path}/grams")
    model.words.write.parquet(f"{path}/words")
    write_small_file(
        model.grams.sparkSession,
        f"{path}/settings.json",
        json.dumps({"order": model.order}).encode(),
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_language_model``."""
    order = json.loads(read_small_file(spark, f"{path}/settings.json"))["order"]
    return LanguageModel(
        order, spark.read.parquet(f"{path}/grams"), spark.read.parquet(f"{path}/words")
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score each ``(doc_id, text)`` row without truncation. Returns one row per input row (none for empty input).

    - ``doc_id``: passed through unchanged; may be null or duplicated.
    - ``n_tokens``: the number of words plus the end-of-text marker.
    - ``n_known``: how many of those tokens were seen in training.
    - ``train_tokens``: the total number of training tokens.
    - ``base_score``: the log10 probability under the unigram model with additive smoothing.
    - ``score``: the log10 probability under the PPM model.
    - ``bits_per_byte``: the PPM code length per byte.

    Null, empty or blank text is scored as just the end-of-text marker. An untrained model assigns equal
    probability to all bytes.
    """
    return _score_chunks(_pack_chunks(docs, lit(False), block_bytes), model)


def score_corpus(
    docs: DataFrame, trains: Column, order: int = ORDER, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on rows where ``trains`` is true and score all rows as in ``score_documents``, in a single input scan."""
    chunks = _pack_chunks(docs, trains, block_bytes)
    return _score_chunks(chunks, _train_from_chunks(chunks, order))


def _pack_chunks(docs: DataFrame, trains: Column, block_bytes: int) -> DataFrame:
    """Materialize the normalized texts as compressed chunks, one chunk per row, each with its block id."""
    prepare_workers(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        packed_bytes = 0
        for batch in batches:
            for texts in chunk_texts([batch["text"]]):
                rows = batch.slice(0, len(texts))
                batch = batch.slice(len(texts))
                content = b"".join(
                    b" ".join(text.lower().split()) + END_OF_TEXT for text in texts
                )
                yield pa.record_batch(
                    {
                        "block": [first_block_id + packed_bytes // block_bytes],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(texts)], rows["doc_id"]
                        ),
                        "trains": pa.ListArray.from_arrays(
                            [0, len(texts)], rows["trains"]
                        ),
                        "size": [len(content)],
                        "content": [pa.compress(content, "zstd", asbytes=True)],
                    }
                )
                packed_bytes += len(content)

    rows = docs.select(
        "doc_id",
        trains.eqNullSafe(True).alias("trains"),
        text_or_empty().cast("binary").alias("text"),
    )
    id_type = dict(rows.dtypes)["doc_id"]
    schema = f"block bigint, doc_ids array<{id_type}>, trains array<boolean>, size bigint, content binary"
    return stash(rows.mapInArrow(pack_partition, schema))


def _unpack_texts(chunk: dict) -> list[bytes]:
    return pa.decompress(chunk["content"], chunk["size"], "zstd", asbytes=True).split(
        END_OF_TEXT
    )[:-1]


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def _tokenize_ngrams(
    texts: list[bytes], order: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches of n-grams, each with the number of n-grams per text in that batch."""
    lengths = np.array([len(text) + 1 for text in texts], np.int64)
    offsets, start = lengths_to_offsets(lengths), 0
    # Pad each text so its first bytes have a context, then drop the n-grams that end in padding.
    run_lengths = np.column_stack([lengths, np.full_like(lengths, order)]).ravel()
    valid_mask = np.repeat(np.tile([True, False], len(texts)), run_lengths)
    for padded in iter_ngram_batches(
        b"".join(END_OF_TEXT * order + text + END_OF_TEXT for text in texts), order
    ):
        ngrams = padded[valid_mask[: len(padded)]]
        valid_mask = valid_mask[len(padded) :]
        yield pa.array(ngrams), np.diff(np.clip(offsets, start, start + len(ngrams)))
        start += len(ngrams)


def _tokenize_words(texts: list[bytes]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield all words and end-of-text markers, with the number of tokens per text."""
    tokens = pc.split_pattern(
        pa.array(
            [text + b" " + END_OF_TEXT if text else END_OF_TEXT for text in texts],
            pa.binary(),
        ),
        " ",
    )
    yield tokens.flatten(), tokens.value_lengths().to_numpy()


def _count_keys_per_block(
    chunks: DataFrame, tokenize: Tokenizer, key_ddl: str, training_only: bool = False
) -> DataFrame:
    """Return ``(block, key, count)`` for each block's distinct keys. ``key_ddl`` is the key column's name and type."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block_chunks in groupby(
            _iter_chunks(batches), lambda chunk: chunk["block"]
        ):
            partial_counts = []
            for chunk in block_chunks:
                texts = [
                    text
                    for text, is_training in zip(_unpack_texts(chunk), chunk["trains"])
                    if is_training or not training_only
                ]
                partial_counts += [
                    pa.RecordBatch.from_struct_array(keys.value_counts())
                    for keys, _ in tokenize(texts)
                ]
            if partial_counts:
                by_key = pa.Table.from_batches(partial_counts).group_by(
                    "values", use_threads=False
                )
                totals = by_key.aggregate([("counts", "sum")]).select(
                    ["values", "counts_sum"]
                )
                yield from totals.add_column(
                    0, "block", pa.repeat(block_id, len(totals))
                ).to_batches(KEYS_PER_BATCH)
            pa.default_memory_pool().release_unused()

    return chunks.drop("doc_ids").mapInArrow(
        count_keys, f"block bigint, {key_ddl}, count bigint"
    )


def _train_from_chunks(chunks: DataFrame, order: int) -> LanguageModel:
    if not 2 <= order <= 6:
        raise ValueError("the order must be from 2 to 6")
    ngrams = _count_keys_per_block(
        chunks,
        partial(_tokenize_ngrams, order=order),
        "gram bigint",
        training_only=True,
    )
    words = _count_keys_per_block(
        chunks, _tokenize_words, "word binary", training_only=True
    )
    total = F.sum("count").alias("count")
    return LanguageModel(
        order,
        stash(ngrams.groupBy("gram").agg(total)),
        stash(words.groupBy("word").agg(total)),
    )


def _compute_ngram_costs(model: LanguageModel, query_ngrams: DataFrame) -> DataFrame:
    """Return ``(gram, value)`` with the code length of each distinct n-gram in ``query_ngrams``.

    The top two trie levels hold at most 65,536 counts and are sent to every task. The subtree of each
    two-byte context is processed by a single task; at order 4 it holds at most 256 ** 3 n-grams.
    """
    bigram_counts = (
        model.grams.groupBy(col("gram") % ALPHABET_SIZE**2)
        .agg(F.sum("count"))
        .collect()
    )
    order = model.order
    top_levels = grow_trie(
        [], *np.array(bigram_counts, np.int64).reshape(-1, 2).T, order=1
    )

    def compute_subtree_costs(subtree: pa.Table) -> pa.Table:
        ngrams = subtree["gram"].to_numpy()
        counts = subtree["count"].to_numpy()
        trie = grow_trie(top_levels, ngrams[counts > 0], counts[counts > 0], order)
        return pa.table(
            {
                "gram": ngrams[counts == 0],
                "value": compute_code_lengths(trie, ngrams[counts == 0]),
            }
        )

    return (
        model.grams.unionByName(
            query_ngrams.select("gram").distinct().withColumn("count", lit(0))
        )
        .withColumn("subtree", shiftright("gram", 8) % ALPHABET_SIZE**2)
        .groupBy("subtree")
        .applyInArrow(compute_subtree_costs, "gram bigint, value double")
    )


def _score_chunks(chunks: DataFrame, model: LanguageModel) -> DataFrame:
    order = model.order
    ngrams = stash(
        _count_keys_per_block(
            chunks, partial(_tokenize_ngrams, order=order), "gram bigint"
        ).drop("count")
    )
    words = _count_keys_per_block(chunks, _tokenize_words, "word binary").drop("count")
    lookups = ngrams.join(_compute_ngram_costs(model, ngrams), "gram").unionByName(
        words.join(model.words.withColumnRenamed("count", "value"), "word"),
        allowMissingColumns=True,
    )
    train_tokens, vocab_size = model.words.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()

    def compute_block_totals(block: pa.Table, block_lookups: pa.Table) -> pa.Table:
        costs, counts = (
            block_lookups.select([key, "value"]).drop_null().combine_chunks()
            for key in ("gram", "word")
        )
        totals = [
            _compute_chunk_totals(_unpack_texts(chunk), order, costs, counts)
            for chunk in _iter_chunks(block.to_batches())
        ]
        return pa.concat_tables(totals).add_column(
            0, "doc_id", pc.list_flatten(block["doc_ids"])
        )

    num_partitions = get_shuffle_partitions(chunks.sparkSession)
    id_type = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    totals = (
        chunks.drop("trains")
        .repartition(num_partitions, "block")
        .groupBy("block")
        .cogroup(lookups.repartition(num_partitions, "block").groupBy("block"))
        .applyInArrow(compute_block_totals, f"doc_id {id_type}, {SCORE_TOTALS_SCHEMA}")
    )
    log_normalizer = math.log10(train_tokens + SMOOTHING * (vocab_size + 1))
    return totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_normalizer).alias("base_score"),
        (-math.log10(2) * col("bits")).alias("score"),
        (col("bits") / col("bytes")).alias("bits_per_byte"),
    )


def _compute_chunk_totals(
    texts: list[bytes], order: int, costs: pa.Table, counts: pa.Table
) -> pa.Table:
    """Compute one ``SCORE_TOTALS_SCHEMA`` row per text from n-gram costs and in-vocabulary word counts."""

    def lookup_values(keys: pa.Array, lookup_table: pa.Table) -> np.ndarray:
        # Build the hash table on the chunk's keys, since there are far fewer of them than the block's.
        encoded = keys.dictionary_encode()
        values = np.zeros(len(encoded.dictionary) + 1)
        values[
            pc.index_in(lookup_table[0], encoded.dictionary).fill_null(-1).to_numpy()
        ] = lookup_table["value"].to_numpy()
        return values[encoded.indices.to_numpy()]

    def sum_per_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(texts), values.dtype)
        totals[lengths > 0] = np.add.reduceat(
            values, lengths_to_offsets(lengths)[:-1][lengths > 0]
        )
        return totals

    ((words, n_tokens),) = _tokenize_words(texts)
    word_counts = lookup_values(words, counts)
    return pa.table(
        {
            "n_tokens": n_tokens.astype(np.int64),
            "n_known": sum_per_text((word_counts > 0).astype(np.int64), n_tokens),
            "log_counts": sum_per_text(np.log10(word_counts + SMOOTHING), n_tokens),
            "bytes": [len(text) + 1 for text in texts],
            "bits": sum(
                sum_per_text(lookup_values(ngrams, costs), lengths)
                for ngrams, lengths in _tokenize_ngrams(texts, order)
            ),
        }
    )
