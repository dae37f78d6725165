"""Evaluate the models on held-out data."""

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, when

from shelfline.learning.categories import cluster_styles
from shelfline.learning.labels import classify, predict_departments, predict_item_types
from shelfline.learning.pricing import estimate_style_prices
from shelfline.learning.priority import score_listing_priority
from shelfline.learning.synonyms import learn_synonyms
from shelfline.plans.feed import build_feed, with_synonyms
from shelfline.queries import insights
from shelfline.queries.sql import build_duckdb_sql
from shelfline.sources.tables import read_table
from tests.support import (
    to_multiset,
    make_df,
    make_header_row,
    run_sql,
    sheet,
    table,
    values,
)


def split(result):
    train, test = (result[result.role == role] for role in ("train", "test"))
    assert 0.15 < len(test) / (len(train) + len(test)) < 0.25
    return train, test


@pytest.mark.parametrize(
    ("query", "margin"),
    [(insights.learn_item_type, 0.3), (insights.learn_department, 0.7)],
)
def test_classifier_beats_majority_class_baseline(spark, small_dir, query, margin):
    result = query(spark, small_dir).toPandas()
    train, test = split(result)

    assert result.iloc[:, 0].is_unique
    assert ((result.role == "unlabelled") == result.label.isna()).all()
    assert set(result.predicted) <= set(train.label)
    assert result.confidence.between(0, 1).all()
    assert (test.predicted == test.label).mean() > (
        test.label == train.label.mode()[0]
    ).mean() + margin


@pytest.mark.parametrize(
    ("query", "known_values"),
    [
        (insights.learn_item_type, "commonest_item_types"),
        (insights.learn_department, "commonest_departments"),
        (insights.learn_style_price, "median_style_prices"),
        (insights.learn_listing_priority, "stocked_styles"),
        (insights.learn_storefront_categories, "commonest_market_groups"),
    ],
)
def test_dirty_data_yields_expected_labels_and_non_null_predictions(
    spark, awkward_dir, query, known_values
):
    columns, expected = run_sql(awkward_dir, build_duckdb_sql(known_values))
    result = query(spark, awkward_dir).toPandas()
    assert to_multiset(result[columns].itertuples(index=False)) == to_multiset(expected)
    assert result.drop(columns=columns).notna().all(axis=None)


def test_label_is_most_frequent_valid_type_per_trimmed_name(spark):
    items = [
        ("Boot", "3"),
        (" Boot\t", "1"),
        ("Boot", "9"),
        ("Boot", "9"),
        ("boot", "03"),
        (" ", "1"),
        (None, "1"),
    ]
    staging_df = table(
        spark,
        "staging_rows",
        *sheet(
            "a.csv",
            *(
                make_header_row("A", name=name, item_type=item_type)
                for name, item_type in items
            ),
        ),
    )
    assert values(predict_item_types(staging_df), "name", "label") == [
        ("Boot", "1"),
        ("boot", None),
    ]


def test_price_model_beats_median_baseline_without_data_leakage(spark, small_dir):
    result = (
        insights.learn_style_price(spark, small_dir)
        .toPandas()
        .set_index("style_id")
        .sort_index()
    )
    train, test = split(result.astype({"label": float}))
    assert (result.predicted > 0).all()
    error, baseline_error = (
        (pred / test.label - 1).abs().median()
        for pred in (test.predicted, train.label.median())
    )
    assert error < 0.5 * baseline_error

    is_held_out = col("style_id").isin(test.index.tolist())
    repriced_df = read_table(spark, small_dir, "tickets").withColumn(
        "price", when(is_held_out, 999).otherwise(col("price"))
    )
    estimates = [
        estimate
        for _, estimate in values(
            estimate_style_prices(repriced_df), "style_id", "predicted"
        )
    ]
    assert estimates == pytest.approx(result.predicted.tolist(), rel=0.02)


def test_listed_styles_score_higher_than_unlisted_styles(spark, medium_dir):
    # Observing a query makes the session unserializable, so the model must not need to serialize it.
    spark.range(1).observe(Observation(), count("*")).collect()
    result = insights.learn_listing_priority(spark, medium_dir).toPandas()
    _, test = split(result)

    num_listed = test.listed.sum()
    num_unlisted = (~test.listed).sum()
    mann_whitney_u = (
        test.score.rank()[test.listed].sum() - num_listed * (num_listed + 1) / 2
    )
    assert result.score.between(0, 1).all()
    assert mann_whitney_u / (num_listed * num_unlisted) > 0.68


def test_clusters_align_with_market_groups_not_used_in_training(spark, small_dir):
    result = insights.learn_storefront_categories(spark, small_dir).toPandas()
    descriptions = dict(
        run_sql(
            small_dir, "SELECT style_id, upper(rtrim(description, ' ')) FROM styles"
        )[1]
    )

    majority_group_count = (
        result.groupby(["category", "mkt_group"]).size().groupby("category").max().sum()
    )
    assert (
        majority_group_count / len(result)
        > result.mkt_group.value_counts(normalize=True).max() + 0.35
    )
    assert result.category.between(0, 19).all()
    assert result.category.value_counts(normalize=True).max() < 0.25
    assert (
        result.groupby(result.style_id.map(descriptions)).category.nunique() == 1
    ).all()


@pytest.mark.parametrize("rows", [0, 1, 12])
def test_models_handle_empty_or_minimal_training_data(spark, rows):
    records = [
        {"style_id": i, "style": f"S{i}", "description": "!" * (i + 1)}
        for i in range(rows)
    ]
    stock_df = table(spark, "sku_report", *records)
    tickets_df = table(spark, "tickets", *records)

    assert values(predict_departments(stock_df), "predicted") == ["BOOTS"] * rows
    assert values(estimate_style_prices(tickets_df), "predicted") == pytest.approx(
        [10.0] * rows
    )
    assert (
        values(score_listing_priority(stock_df, table(spark, "listed_styles")), "score")
        == [0] * rows
    )
    assert (
        values(cluster_styles(table(spark, "styles", *records), tickets_df), "category")
        == [0] * rows
    )


def test_synonyms_require_similar_spelling_and_shared_context(spark):
    templates = [
        "{} Unscented Wipes",
        "{} Unscnt Wipes",
        "{} Dog Kibble",
        "{} Dog KBBL",
        "{} Pocket T-Shirt",
        "{} Pocket tshirt",
        "{} Salmon Purée",
        "{} Salmon Puree",
        "{} Cat Toy",
        "{} Treats 20 ct",
        "{} Rain Coat",
    ]
    names = [
        template.format(brand) for template in templates for brand in ("Acme", "Zenith")
    ]
    styles_df = table(
        spark,
        "styles",
        *(
            {"style_id": key, "description": name}
            for key, name in enumerate([*names, None, ""])
        ),
    )
    staging_df = table(
        spark, "staging_rows", *sheet("a.csv", make_header_row("A1", name="Dog Kbbl"))
    )
    synonyms_df = learn_synonyms(styles_df, staging_df)

    assert values(synonyms_df, "variant", "keyword", "kind") == [
        ("kbbl", "Kibble", "abbreviation"),
        ("puree", "Purée", "spelling"),
        ("tshirt", "T-Shirt", "spelling"),
        ("unscnt", "Unscented", "abbreviation"),
    ]
    assert values(
        build_feed(with_synonyms(staging_df, synonyms_df)), "search_keywords"
    ) == ["A1, Dog, Kibble"]


def test_feed_applies_all_learned_synonyms_but_prefers_manual_ones(spark):
    pairs = [("tshirt", "Tee"), *((f"w{i}", f"Word{i}") for i in range(2000))]
    headers = [make_header_row(f"A{i}", name=f"W{i} tshirt") for i in range(2000)]
    staging_df = table(spark, "staging_rows", *sheet("a.csv", *headers))
    feed_df = build_feed(
        with_synonyms(
            staging_df, make_df(spark, "variant string, keyword string", pairs)
        )
    )
    assert values(feed_df, "search_keywords") == sorted(
        f"A{i}, Word{i}, T-Shirt" for i in range(2000)
    )


def test_classifier_learns_rare_token_in_large_vocabulary(spark):
    rows = [
        (key, "usual", [f"t{(key * 50 + i) % 33_000}" for i in range(50)])
        for key in range(5940)
    ]
    rows += [(-key, "special" if key > 1 else None, ["rare"]) for key in range(1, 8)]
    result_df = classify(
        make_df(spark, "key int, label string, tokens array<string>", rows), "key"
    )
    (rare,), (common,) = (
        values(result_df.where(col("key") == key), "predicted", "confidence")
        for key in (-1, 1)
    )
    assert rare[0] == "special" or 1 - rare[1] > 3 * (1 - common[1])


def test_learned_abbreviations_match_full_names_in_sheets(spark, medium_dir):
    """The model never sees the mapping of sheet names to styles, so it can serve as ground truth."""
    synonyms = dict(
        values(insights.learn_keyword_synonyms(spark, medium_dir), "variant", "keyword")
    )
    match_flags = [
        synonyms[abbreviation].lower().replace("-", "") == full_word.replace("-", "")
        for description, name in run_sql(
            medium_dir, build_duckdb_sql("master_and_sheet_names")
        )[1]
        if description and len(description.split()) == len(name.split())
        for abbreviation, full_word in zip(description.split(), name.split())
        if abbreviation != full_word and abbreviation in synonyms
    ]
    assert len(match_flags) > 100
    assert sum(match_flags) / len(match_flags) > 0.95
