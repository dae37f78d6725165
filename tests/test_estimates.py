"""Tests that approximate counts, quantiles and similarity searches stay within their error bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from shelfline.queries import insights
from shelfline.queries.sql import build_duckdb_sql
from shelfline.reports.estimates import (
    QUANTILES,
    estimate_catalog_counts,
    compute_price_quantiles,
)
from tests.support import run_sql, table, values


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = {
        row[:2]: row[2:]
        for row in run_sql(data_dir, build_duckdb_sql("exact_catalog_counts"))[1]
    }
    actual = values(insights.approx_catalog_counts(spark, data_dir))

    assert len(actual) == len(exact_counts)
    for store_id, brand, ticket_rows, *estimates in actual:
        expected_row_count, *distinct_counts = exact_counts[store_id, brand]
        assert ticket_rows == expected_row_count
        assert estimates == pytest.approx(distinct_counts, rel=0.05, abs=1)


def test_counts_are_zero_for_empty_input_and_blank_values(spark):
    assert values(estimate_catalog_counts(table(spark, "tickets"))) == [
        (None, None, 0, 0, 0, 0)
    ]
    counts_df = estimate_catalog_counts(
        table(spark, "tickets", {"style": None, "lookup": " "})
    )
    assert values(counts_df, "styles", "skus", "barcodes") == [(0, 1, 0)] * 4


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    prices_by_group = {
        (group, typ): prices
        for group, typ, prices in run_sql(data_dir, build_duckdb_sql("sorted_prices"))[
            1
        ]
    }
    actual = values(insights.approx_price_quantiles(spark, data_dir))

    assert len(actual) == len(prices_by_group)
    for group, typ, count, *estimates in actual:
        prices = prices_by_group[group, typ]
        assert count == len(prices)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            min_rank = bisect_left(prices, estimate) + 1
            max_rank = bisect_right(prices, estimate)
            tolerance = 0.002 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_quantiles_preserve_prices_beyond_double_precision(spark):
    low = Decimal("1234567890123456.78")
    high = Decimal("99999999999999999.99")
    tickets_df = table(spark, "tickets", {"price": low}, {"price": high})
    assert values(compute_price_quantiles(tickets_df)) == [
        ("FOOT", "", 2, low, low, high, high)
    ]


def test_similar_styles_has_high_recall_and_finds_all_duplicates(spark, data_dir):
    styles = run_sql(
        data_dir, "SELECT style_id, lower(coalesce(description, '')) FROM styles"
    )[1]
    tokens_by_style = {
        style_id: set(re.sub("[-/:]", " ", text.replace("&", "")).split())
        for style_id, text in styles
    }
    inverted_index = defaultdict(list)
    for style_id, tokens in tokens_by_style.items():
        for token in tokens:
            inverted_index[token].append(style_id)

    def compute_jaccard(left_id, right_id):
        return len(tokens_by_style[left_id] & tokens_by_style[right_id]) / len(
            tokens_by_style[left_id] | tokens_by_style[right_id]
        )

    def get_max_similarity(left_id):
        overlap_counts = Counter(
            right_id
            for token in tokens_by_style[left_id]
            for right_id in inverted_index[token]
            if right_id != left_id
        )
        return max(
            (
                compute_jaccard(left_id, right_id)
                for right_id in overlap_counts
                if 5 * overlap_counts[right_id] >= 4 * len(tokens_by_style[left_id])
            ),
            default=0,
        )

    actual = {
        left_id: (right_id, score)
        for left_id, right_id, score in values(insights.similar_styles(spark, data_dir))
    }
    expected_scores = {
        left_id: score
        for left_id in tokens_by_style
        if (score := get_max_similarity(left_id)) >= 0.8
    }
    assert all(
        left_id != right_id and score == compute_jaccard(left_id, right_id) >= 0.8
        for left_id, (right_id, score) in actual.items()
    )
    assert all(
        left_id in actual for left_id, score in expected_scores.items() if score == 1
    )
    assert len(actual) >= 0.99 * len(expected_scores)
