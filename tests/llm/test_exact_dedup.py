"""Tests that exact deduplication matches grouping by full text and hashes only duplicate candidates."""

from collections import defaultdict

from pyspark.sql.functions import col

from shelfline.llm.exact_dedup import (
    _hash_duplicate_candidates,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from shelfline.llm.queries import exact_duplicates
from shelfline.llm.sql import EXACT_DUPLICATES_SQL
from tests.llm.corpora import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
)
from tests.support import to_multiset, run_sql, settings, values

COMMON_PREFIX = "the same opening " * 20
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((doc_id, "a hot text", "a") for doc_id in range(100, 400)),
    (None, "a hot text", "a"),
    (1, COMMON_PREFIX + "ends one way", "a"),
    (2, COMMON_PREFIX + "ends another", "a"),
    (3, COMMON_PREFIX + "ends one way", "b"),
    (4, "A hot text", "a"),
    (5, "a hot text ", "a"),
    (6, EDGE_CASE_DOCUMENTS[-1][1], "a"),
    (7, EDGE_CASE_DOCUMENTS[-1][1][:-1] + "#", "a"),
]


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text or ""].append(doc_id)
    return [
        (ids, max((doc_id for doc_id in ids if doc_id is not None), default=None))
        for ids in groups.values()
    ]


def test_duplicate_groups_match_grouping_by_full_text(spark):
    expected = [
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for ids, keep_id in expected_duplicate_groups(ROWS)
        for doc_id in ids
    ]
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert to_multiset(
            find_exact_duplicates(make_documents_df(spark, ROWS)).collect()
        ) == to_multiset(expected)


def test_keeps_one_row_per_text_with_all_columns(spark):
    docs = make_documents_df(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(
        deduplicated.select("doc_id", "digest").collect()
    ) == to_multiset(
        (keep_id, "extra") for _, keep_id in expected_duplicate_groups(ROWS)
    )


def test_hashes_only_texts_with_same_length_and_prefix(spark):
    texts = ["unique length", "abc1", "xyz1", "same-1", "same-2"]
    hashed = _hash_duplicate_candidates(
        make_documents_df(spark, enumerate(texts)),
        col("text").alias("row"),
        prefix_chars=3,
    )
    assert values(hashed.dropna(), "row") == ["same-1", "same-2"]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small_dir):
    columns, expected = run_sql(small_dir, EXACT_DUPLICATES_SQL)
    result = exact_duplicates(spark, small_dir)
    assert result.columns == columns
    assert to_multiset(result.collect()) == to_multiset(expected)
