"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from shelfline.llm.cross_polytope import hadamard_transform, plan_index, l2_normalize
from shelfline.llm.embedding_dedup import find_similar_vectors
from tests.llm.corpora import NO_BROADCAST_SETTINGS, make_df_with_conflicting_columns
from tests.llm.graphs import reference_connected_components
from tests.support import to_multiset, settings, values

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def make_vectors_at_cosines(vectors, cosines, rng):
    """For each input unit vector, generate a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_dedup(vectors):
    unit_vectors = l2_normalize(vectors.astype(np.float32).astype(np.float64))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    return adjacency.sum(axis=1) - 1, reference_connected_components(
        zip(*np.nonzero(adjacency))
    )


def test_finds_pairs_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(1500, 48)))
    vectors = np.concatenate(
        [
            base_vectors,
            7
            * make_vectors_at_cosines(
                base_vectors, rng.uniform(0.88, 0.92, (1500, 1)), rng
            ),
        ]
    )
    expected, _ = brute_force_dedup(vectors)

    result = find_similar_vectors(
        make_df_with_conflicting_columns(
            spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())
        )
    )
    actual = np.array([n_links for _, n_links in values(result, "vec_id", "n_links")])
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum() > 1000


def test_skewed_bucket_is_tiled_without_double_counting_links(spark):
    rng = np.random.default_rng(2)
    centre = l2_normalize(rng.normal(size=(1, 64)))
    cluster = make_vectors_at_cosines(centre.repeat(150, axis=0), 0.995, rng)
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    vectors = np.concatenate(
        [
            rng.normal(size=(100, 64)),
            chain[::-1],
            cluster,
            cluster[:1].repeat(120, axis=0),
        ]
    )
    link_counts, roots = brute_force_dedup(vectors)

    with settings(spark, NO_BROADCAST_SETTINGS):
        result = find_similar_vectors(
            make_df_with_conflicting_columns(
                spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())
            ),
            tile_size=40,
        )
        assert values(result) == [
            (vec_id, link_counts[vec_id], roots[vec_id], vec_id == roots[vec_id])
            for vec_id in range(len(vectors))
        ]


def test_handles_edge_case_vectors(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, -infinity],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [3e38, 1.0]),
        (21, [1e-44, -0.0]),
    ]
    rows += [
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
        (24, [2.0]),
        (25, [5.0]),
        (None, None),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23, None]]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    expected += [(24, 1, 24, True), (25, 1, 24, False)]
    assert to_multiset(
        find_similar_vectors(
            make_df_with_conflicting_columns(spark, EMBEDDINGS_SCHEMA, rows)
        ).collect()
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(
        make_df_with_conflicting_columns(spark, EMBEDDINGS_SCHEMA, [])
    ).isEmpty()


@pytest.mark.parametrize("count", [10**3, 10**6, 10**9])
def test_recall_holds_across_corpus_sizes(count):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(500, 64)))
    index = plan_index(64, count, threshold=0.9, recall=0.99, probes=4, seed=0)
    base_buckets = index.buckets(base_vectors)
    neighbour_buckets = index.buckets(make_vectors_at_cosines(base_vectors, 0.9, rng))
    assert (
        (base_buckets == neighbour_buckets[:, :, :1])
        | (neighbour_buckets == base_buckets[:, :, :1])
    ).any(axis=(1, 2)).mean() >= 0.97
    assert np.array_equal(index.buckets(base_vectors[7:8]), base_buckets[7:8])


def test_fast_transform_matches_hadamard_matrix():
    rows, columns = np.indices((16, 16))
    assert np.array_equal(
        hadamard_transform(np.eye(16)), (-1.0) ** np.bitwise_count(rows & columns)
    )
