"""Test that source mixing is deterministic and meets its targets without splitting documents."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from shelfline.llm.knapsack import fit_budget, nearest_subset_sum
from shelfline.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from shelfline.llm.queries import plan_production_mix, source_mix
from shelfline.storage.scratch import stash
from tests.llm.corpora import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_df_with_conflicting_columns,
    read_sample_rows,
    split_words,
)
from tests.support import to_multiset, settings, values

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, budget = targets | capped, budget - sum(capped.values())
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def totals(plan_rows, column):
    sums = Counter()
    for row in plan_rows:
        sums[row.source] += row[column]
    return sums


def test_query_minimizes_target_error_with_whole_documents(spark, small_dir):
    plan_rows = source_mix(spark, small_dir).collect()
    sizes = totals(plan_rows, "size")
    sampled_sizes = totals(plan_rows, "taken")
    targets = reference_targets(sizes)

    docs = read_sample_rows(small_dir, "documents")
    assert {row.doc_id: row.size for row in plan_rows} == {
        doc["doc_id"]: len(split_words(doc["text"])) for doc in docs
    }
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
    for source, target in targets.items():
        reachable_sums = {int(target // sizes[source]) * sizes[source]}
        for size in (row.size for row in plan_rows if row.source == source):
            reachable_sums |= {total + size for total in reachable_sums}
        assert abs(sampled_sizes[source] - round(target)) == min(
            abs(total - round(target)) for total in reachable_sums
        )


def test_plans_and_applies_mix_for_edge_case_rows(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    assert values(assign_cyclic_weights(docs_df, (3, 1, 2))) == [
        (None, 3),
        ("a", 3),
        ("b", 1),
        ("é", 2),
    ]
    plan_df = plan_production_mix(docs_df)
    rows = plan_df.collect()
    assert to_multiset((row.doc_id, row.size) for row in rows) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in EDGE_CASE_DOCUMENTS
    )
    assert {row.source: row.target for row in rows} == pytest.approx(
        reference_targets(totals(rows, "size"))
    )

    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(values(mixed_df, "doc_id")) == {
        None: 2,
        9004: 4,
        9005: 4,
        9006: 2,
        9007: 1,
    }


def test_sampling_skewed_lengths_depends_on_seed_not_partitioning(spark):
    rows = [
        (doc_id, "two words", "hot" if doc_id < 3000 else "unweighted")
        for doc_id in range(3100)
    ]
    weights_df = make_df_with_conflicting_columns(
        spark, WEIGHTS_SCHEMA, [("hot", 1.0), ("absent", 5.0)]
    )

    def sample_doc_ids(partitions, seed):
        plan_df = plan_mix(
            make_documents_df(spark, rows, partitions),
            weights_df,
            budget_share=0.25,
            seed=seed,
        )
        return values(plan_df.filter("repeats = 1"), "doc_id")

    baseline_ids = sample_doc_ids(1, seed=0)
    assert len(baseline_ids) == 775 and max(baseline_ids) < 3000
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert sample_doc_ids(5, seed=0) == baseline_ids
    assert sample_doc_ids(1, seed=1) != baseline_ids


def test_cutoffs_produce_planned_mix_without_shuffling_documents(spark, capsys):
    rows = [
        (doc_id, "word " * (doc_id % 4), [None, "a", "b"][doc_id % 3])
        for doc_id in range(3000)
    ]
    docs_df = stash(make_documents_df(spark, rows))
    weights_df = make_df_with_conflicting_columns(
        spark, WEIGHTS_SCHEMA, [(None, 1.0), ("a", 3.0)]
    )
    mixed_df = mix_documents(docs_df, weights_df, 0.7, max_epochs=2, seed=5)
    mixed_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    planned_repeats = dict(
        values(
            plan_mix(docs_df, weights_df, 0.7, max_epochs=2, seed=5),
            "doc_id",
            "repeats",
        )
    )
    assert set(planned_repeats.values()) == {0, 1, 2}
    assert Counter(values(mixed_df, "doc_id")) == Counter(planned_repeats)


def test_cutoff_splits_duplicate_rows_regardless_of_broadcast_threshold(spark):
    docs_df = stash(
        make_documents_df(
            spark, [*EDGE_CASE_DOCUMENTS[:-1], *[(1, "the same row", "hot")] * 40]
        )
    )
    weights_df = make_df_with_conflicting_columns(
        spark, WEIGHTS_SCHEMA, [("hot", 3.0), ("b", 1.0), (None, 1.0)]
    )
    broadcast_df, no_broadcast_df = (
        mix_documents(docs_df, weights_df, max_epochs=2, broadcast_bytes=threshold)
        for threshold in (10**6, 0)
    )
    assert broadcast_df.columns == docs_df.columns
    assert 0 < values(broadcast_df, "doc_id").count(1) < 40
    assert to_multiset(broadcast_df.collect()) == to_multiset(no_broadcast_df.collect())


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert apply_mix(docs_df, plan_production_mix(docs_df)).isEmpty()
    assert mix_documents(
        docs_df, make_df_with_conflicting_columns(spark, WEIGHTS_SCHEMA, [])
    ).isEmpty()


@pytest.mark.parametrize("seed", range(10))
def test_nearest_subset_sum_is_optimal(seed):
    rng = random.Random(seed)
    lengths = np.array(sorted(rng.sample(range(40), 4)))
    counts = np.array(rng.choices(range(7), k=4))
    reachable_sums = sorted(
        {
            int(lengths @ choice)
            for choice in product(*(range(count + 1) for count in counts))
        }
    )
    for budget in range(reachable_sums[-1] + 3):
        selected_counts = nearest_subset_sum(lengths, counts, budget, seed)
        assert (selected_counts <= counts).all()
        assert selected_counts @ lengths == min(
            reachable_sums, key=lambda total: abs(total - budget)
        )


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(3, 3000)
    counts = 10**10 // lengths
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget, seed=0)
    assert selected_counts @ lengths == budget
    assert np.allclose(selected_counts / counts, 1 / 3, atol=1e-4)
