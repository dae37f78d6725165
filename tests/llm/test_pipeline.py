"""Test that each corpus pipeline stage processes the full output of the previous stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from shelfline.llm.queries import read_corpus_table
from shelfline.llm.simhash import fingerprint
from shelfline.storage.scratch import stash
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_sample_rows,
    split_words,
)
from tests.llm.graphs import reference_connected_components
from tests.support import to_multiset, values


def get_stage_results(spark, docs_df, data_dir):
    results = [docs_df]
    for _, stage in STAGES:
        results.append(stash(stage(spark, results[-1], data_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in results[1:-1])
    return results[1:]


@pytest.fixture
def data_dir(small_dir, tmp_path):
    """Write the sample corpus plus near-duplicates that differ only in whitespace, and return the directory."""
    docs = read_sample_rows(small_dir, "documents")
    near_duplicates = [
        {
            **doc,
            "doc_id": doc["doc_id"] + 10**6,
            "text": doc["text"].replace(" ", "  ", 1),
        }
        for doc in docs[:20]
    ]
    for table, rows in {
        "documents": docs + near_duplicates,
        "labels": read_sample_rows(small_dir, "labels"),
    }.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{table}.parquet")
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, data_dir):
    *results, encoded_df = get_stage_results(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    high_quality, exact_deduped, near_deduped, mixed = (
        values(df, "doc_id", "text") for df in results
    )

    high_quality_ids = {doc_id for doc_id, _ in high_quality}
    labels = read_sample_rows(data_dir, "labels")
    assert sum(
        (label["doc_id"] in high_quality_ids) == label["quality"] for label in labels
    ) > 0.98 * len(labels)

    assert (
        exact_deduped
        == sorted({text: (doc_id, text) for doc_id, text in high_quality}.values())
        != high_quality
    )

    fingerprints = [
        (doc_id, fingerprint(text.encode()) % 2**64) for doc_id, text in exact_deduped
    ]
    roots = reference_connected_components(
        (a, b)
        for a, hash_a in fingerprints
        for b, hash_b in fingerprints
        if (hash_a ^ hash_b).bit_count() <= 3
    )
    assert (
        near_deduped
        == [row for row in exact_deduped if roots[row[0]] == row[0]]
        != exact_deduped
    )

    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows)
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=1e-3)

    assert values(encoded_df, "doc_id") == [doc_id for doc_id, _ in mixed]
    assert to_multiset(run(spark, data_dir).drop("ids").collect()) == to_multiset(
        encoded_df.drop("ids").collect()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_inputs(spark, tiny_dir, rows):
    *_, mixed_df, encoded_df = get_stage_results(
        spark, make_documents_df(spark, rows), tiny_dir
    )
    assert values(encoded_df, "doc_id") == values(mixed_df, "doc_id")
