"""Test language model scores against reference PPM and unigram implementations."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from shelfline.llm.language_model import score_documents, train_language_model
from shelfline.llm.ppm import compute_code_lengths, iter_ngram_batches, grow_trie
from shelfline.llm.queries import language_model_scores
from tests.llm.corpora import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_prose,
    read_sample_rows,
    split_words,
)
from tests.support import settings


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        self.words = Counter(
            word for text in texts for word in [*split_words(text), None]
        )
        for (context, byte), count in Counter(
            step for text in texts for step in self.steps(text)
        ).items():
            for backoff in range(order + 1):
                self.following[context[backoff:]][byte] += count

    def steps(self, text):
        content = b"\n" * self.order + " ".join(split_words(text)).encode() + b"\n"
        return (
            (content[end - self.order : end], content[end])
            for end in range(self.order, len(content))
        )

    @cache
    def log_probability(self, context, byte):
        probability, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            counts = {
                symbol: count
                for symbol, count in self.following[context[backoff:]].items()
                if symbol not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if byte in counts:
                return math.log10(probability * counts[byte] / denominator)
            probability *= len(counts) / denominator if counts else 1
            excluded |= counts.keys()
        return math.log10(probability / (256 - len(excluded)))

    def scores(self, text):
        counts = [self.words[word] for word in [*split_words(text), None]]
        total = self.words.total()
        unigram_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(self.words) + 1)))
            for count in counts
        )
        ppm_score = sum(self.log_probability(*step) for step in self.steps(text))
        return len(counts), sum(map(bool, counts)), total, unigram_score, ppm_score


def assert_scores(result_df, rows, model):
    actual = result_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ).collect()
    expected = [(doc_id, *model.scores(text)) for doc_id, text, *_ in rows]
    sorted_results = (
        sorted(records, key=lambda row: (row[0] or 0, row[1]))
        for records in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert (actual_row[:4], actual_row[4:]) == (
            expected_row[:4],
            pytest.approx(expected_row[4:], rel=1e-9),
        )


def test_query_matches_reference_models(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(tiny_dir, "documents")
    ]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    result_df = language_model_scores(spark, tiny_dir)
    assert {
        row.doc_id for row in result_df.filter("held_out").collect()
    } == held_out_ids
    assert_scores(
        result_df,
        rows,
        ReferenceModel(
            [text for doc_id, text in rows if doc_id not in held_out_ids], 4
        ),
    )


@pytest.mark.parametrize("order", [2, 6])
def test_pretrained_model_scores_edge_case_rows(spark, order):
    training_rows = [
        *EDGE_CASE_DOCUMENTS[:6],
        *((doc_id, generate_prose(300, doc_id), "a") for doc_id in range(1, 9)),
    ]
    with settings(spark, NO_BROADCAST_SETTINGS):
        model = train_language_model(make_documents_df(spark, training_rows), order)
        result_df = score_documents(
            make_documents_df(spark, EDGE_CASE_DOCUMENTS[::-1], partitions=1),
            model,
            block_bytes=1000,
        )
        assert_scores(
            result_df,
            EDGE_CASE_DOCUMENTS,
            ReferenceModel([text for _, text, _ in training_rows], order),
        )


def test_empty_tables(spark):
    untrained_model = train_language_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), untrained_model).isEmpty()
    (row,) = score_documents(
        make_documents_df(spark, [(1, "ab c")]), untrained_model
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.bits_per_byte) == (
        3,
        0,
        0,
        8,
    )


@pytest.mark.parametrize("context", [b"the", b"xhe", b"qqq"])
def test_next_byte_probabilities_sum_to_one(context):
    trie = grow_trie(
        [],
        *np.unique(
            next(iter_ngram_batches(generate_prose(500, 0).encode(), 3)),
            return_counts=True,
        ),
        order=3
    )
    ngrams = int.from_bytes(context) * 256 + np.arange(256)
    assert np.exp2(-compute_code_lengths(trie, ngrams)).sum() == pytest.approx(1)
