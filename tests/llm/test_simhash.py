"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfline.llm.queries import simhash_near_duplicates
from shelfline.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpora import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_prose,
    make_df_with_conflicting_columns,
    read_sample_rows,
    split_words,
)
from tests.llm.graphs import reference_connected_components
from tests.support import to_multiset, settings


def reference_fingerprint(text):
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    roots = reference_connected_components(
        find_pairs_within_radius({fingerprint for _, fingerprint in fingerprints})
    )
    min_id_by_root = {}
    for doc_id, fingerprint in sorted(
        fingerprints, key=lambda row: (row[0] is None, row[0])
    ):
        min_id_by_root.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_id_by_root[roots[fingerprint]])
        for doc_id, fingerprint in fingerprints
    ]


def test_query_matches_brute_force(spark, small_dir):
    expected = expected_groups(
        (row["doc_id"], row["text"]) for row in read_sample_rows(small_dir, "documents")
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert to_multiset(
        simhash_near_duplicates(spark, small_dir).collect()
    ) == to_multiset(
        (doc_id, f"{fingerprint:016x}", component_id, doc_id == component_id)
        for doc_id, fingerprint, component_id in expected
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    base_text = generate_prose(2000, 1)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, base_text, "a"),
        *((doc_id, f"{base_text} word{doc_id % 7}", "a") for doc_id in range(30)),
    ]
    docs_df = make_documents_df(spark, rows)
    expected = expected_groups(rows)

    actual = find_near_duplicates(docs_df).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == to_multiset(expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id").collect()) == to_multiset(
        zip([0, 9001, None, 9004, 9005, 9005, 9006, 9007])
    )


@pytest.mark.parametrize(
    ("radius", "tile_size", "shard_size"),
    [(3, 8, 10**6), (3, 4, 20), (0, 8, 20), (6, 16, 10)],
)
def test_tiling_and_sharding_preserve_connected_components(
    spark, radius, tile_size, shard_size
):
    rng = random.Random(radius)
    fingerprints = {0, 7, -1, -8}
    for _ in range(150):
        fingerprint = rng.getrandbits(64)
        for _ in range(4):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(fingerprint - 2**63)
    with settings(spark, NO_BROADCAST_SETTINGS):
        edges_df = link_fingerprints(
            make_df_with_conflicting_columns(
                spark, "fingerprint bigint", zip(fingerprints)
            ),
            radius,
            tile_size,
            shard_size,
        )
        assert reference_connected_components(
            [*edges_df.collect(), *zip(fingerprints, fingerprints)]
        ) == reference_connected_components(
            find_pairs_within_radius(fingerprints, radius)
        )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
