"""Test the quality classifier on held-out documents."""

import zlib

import numpy as np
import pytest

from shelfline.llm.attention import (
    Weights,
    fit_attention,
    forward,
    compute_gradients,
    init_weights,
)
from shelfline.llm.passages import NUM_FEATURES, extract_passage_features
from shelfline.llm.quality import drop_low_quality, score_quality, train_quality_model
from shelfline.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_prose,
    make_df_with_conflicting_columns,
    read_sample_rows,
)
from tests.support import to_multiset, values

LABELS_SCHEMA = "doc_id bigint, quality int"


def spoiled(num_words, seed, offset):
    """Generate prose with one passage replaced by synthetic junk tokens."""
    words = generate_prose(num_words, seed).split()
    return " ".join(words[:offset] + ["###$$$"] * 64 + words[offset + 64 :])


def test_query_is_accurate_on_held_out_labels(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in quality_scores(spark, medium_dir).collect()
    }
    assert len(rows_by_id) == len(read_sample_rows(medium_dir, "documents"))
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for quality in (0, 1):
        rows = [
            rows_by_id[label["doc_id"]]
            for label in read_sample_rows(medium_dir, "labels")
            if label["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in rows if row.held_out]) > 0.97
        )


def test_attention_locates_low_quality_passage_from_document_labels():
    texts = [spoiled(640, seed, 64 * (seed % 10)) for seed in range(60)] + [
        generate_prose(640, seed) for seed in range(60, 120)
    ]
    model = fit_attention(
        *extract_passage_features([text.encode() for text in texts]),
        np.repeat([0, 1], 60),
        300,
        seed=0,
    )
    scores, attention = model.predict(
        *extract_passage_features(
            [spoiled(640, 500, 576).encode(), generate_prose(640, 500).encode()]
        )
    )
    assert scores[0] < 0.1 < 0.9 < scores[1]
    assert attention[9] > 0.5


def test_learns_discriminative_word_at_end_of_document():
    texts = [
        f"{generate_prose(100, seed)} {['molik', 'kalim'][seed % 2]}".encode()
        for seed in range(300)
    ]
    model = fit_attention(
        *extract_passage_features(texts[:200]), np.arange(200) % 2, 300, seed=0
    )
    scores, _ = model.predict(*extract_passage_features(texts[200:]))
    assert np.mean((scores > 0.5) == np.arange(100) % 2) > 0.95


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(
            weight + rng.normal(size=weight.shape) / 4
            for weight in init_weights(0.5, rng)
        )
    )
    passages = rng.normal(size=(7, NUM_FEATURES)) / 4, rng.integers(9, size=(7, 3))
    passage_counts = np.array([1, 4, 2])
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - forward(weights, *passages, passage_counts).scores)
        ).mean()

    for weight, gradient in zip(
        weights, compute_gradients(weights, *passages, passage_counts, labels)
    ):
        perturbation = 1e-7 * rng.normal(size=weight.shape)
        baseline_loss = compute_loss()
        weight += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weight -= perturbation


def test_passage_features_are_independent_of_batching():
    texts = [(text or "").encode() for _, text, _ in EDGE_CASE_DOCUMENTS[:-1]] + [
        generate_prose(200, 1).encode()
    ] * 2
    batch_features, passage_counts = extract_passage_features(texts)
    assert passage_counts.tolist() == [1] * 9 + [4, 4]
    assert np.array_equal(
        batch_features,
        np.concatenate([extract_passage_features([text])[0] for text in texts]),
    )


def test_training_scoring_and_filtering_handle_edge_case_rows(spark):
    examples = [
        (seed, generate_prose(128, seed) if seed % 2 else spoiled(128, seed, 0), "a")
        for seed in range(40)
    ]
    labels = [
        *((seed, seed % 2) for seed in range(40)),
        (0, 1),
        (None, 1),
        (9001, None),
        (9004, 1),
        (9007, 1),
        (77, 0),
    ]
    docs_df = make_documents_df(spark, [*examples, *EDGE_CASE_DOCUMENTS])
    model = train_quality_model(
        docs_df,
        make_df_with_conflicting_columns(spark, LABELS_SCHEMA, labels),
        max_passages=100,
        steps=200,
    )

    scores = score_quality(docs_df, model).collect()
    assert len(scores) == 50 and all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1) for row in scores
    )
    assert all(
        row.predicted == row.doc_id % 2 for row in scores if row.doc_id in range(40)
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(values(filtered_df, "doc_id", "score")) == to_multiset(
        (row.doc_id, "extra") for row in scores if row.predicted
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1)], 2 / 3)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    model = train_quality_model(
        docs_df, make_df_with_conflicting_columns(spark, LABELS_SCHEMA, labels)
    )
    assert values(score_quality(docs_df, model), "score") == pytest.approx(
        [score, score]
    )
    assert score_quality(make_documents_df(spark, []), model).isEmpty()
