"""Tests that every stage scales linearly with input size where a naive plan would be quadratic."""

import random
import string
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from shelfline.operators.edits import find_nearest_text
from shelfline.operators.similarity import find_similar_items
from shelfline.plans.extract import filter_requested_tickets
from shelfline.reports.sheets import find_pos_mismatches
from shelfline.sources.stored_table import StoredTable
from shelfline.storage import folders
from shelfline.storage.scratch import stash
from tests.event_log import measured
from tests.support import make_df, settings, sheet, table, values, make_variant_row


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def growth(spark, tmp_path):
    """Return a function that measures the growth factor in records written when a job's input doubles."""

    def measure_growth(job, size):
        with measured(spark, tmp_path) as baseline_metrics:
            job(size)
        with measured(spark, tmp_path) as doubled_metrics:
            job(2 * size)
        return doubled_metrics.written / baseline_metrics.written

    return measure_growth


@pytest.mark.parametrize("hot", ["barcode", "upc"])
def test_reconciliation_scales_linearly_with_skewed_join_key(spark, growth, hot):
    def reconcile(num_skus):
        barcodes = ["B" if hot == "barcode" else f"B{sku}" for sku in range(num_skus)]
        upcs = [
            ["U" if hot == "upc" else f"U{sku}", *(f"U{sku}-{i}" for i in range(8))]
            for sku in range(num_skus)
        ]
        variant_rows = [
            make_variant_row("A1", barcode, upc=sku_upcs[0])
            for barcode, sku_upcs in zip(barcodes, upcs)
        ]
        mismatches_df = find_pos_mismatches(
            table(
                spark,
                "staging_rows",
                *sheet(
                    "a.csv",
                    make_variant_row("A1", barcodes[0], upc="wrong"),
                    *variant_rows,
                ),
            ),
            table(
                spark,
                "tickets",
                *(
                    {"sku_id": sku, "lookup": barcode}
                    for sku, barcode in enumerate(barcodes)
                ),
            ),
            table(
                spark,
                "sku_lookups",
                *(
                    {"sku_id": sku, "lookup": upc}
                    for sku in range(num_skus)
                    for upc in upcs[sku]
                ),
            ),
        )
        assert values(mismatches_df) == [("a.csv", 2, "wrong_upc")]

    assert growth(reconcile, 1000) < 2.2


def test_similarity_search_scales_linearly_with_long_descriptions_from_small_vocabulary(
    spark, growth
):
    def search(num_styles):
        rng = random.Random(1)
        vocabulary = [f"w{i}" for i in range(300)]
        descriptions = [rng.sample(vocabulary, 100) for _ in range(num_styles)]
        items_df = make_df(
            spark, "id bigint, words array<string>", enumerate(descriptions)
        )
        assert values(find_similar_items(items_df, Fraction(4, 5))) == []

    assert growth(search, 500) < 2.2


def test_similarity_search_scales_linearly_with_token_overlap_below_threshold(
    spark, growth
):
    def search(num_styles):
        shared_tokens = [f"s{i}" for i in range(39)]
        descriptions = [
            shared_tokens + [f"o{style}-{i}" for i in range(6)]
            for style in range(num_styles)
        ]
        items_df = make_df(
            spark, "id bigint, words array<string>", enumerate(descriptions)
        )
        assert values(find_similar_items(items_df, Fraction(4, 5))) == []

    assert growth(search, 500) < 2.2


def test_indexed_fuzzy_matching_scales_linearly_within_single_key(spark, growth):
    def search(num_styles):
        rng = random.Random(2)
        master_descriptions = [
            "WORK BOOT " + "".join(rng.choices(string.ascii_uppercase, k=16))
            for _ in range(num_styles)
        ]
        mistyped_df = make_df(
            spark,
            "key int, text string",
            [(1, f"{text[:20]}?{text[21:]}") for text in master_descriptions],
        )
        candidates_df = make_df(
            spark, "choice_id int, choice string", enumerate(master_descriptions)
        ).withColumn("key", lit(1))
        nearest_df = find_nearest_text(mistyped_df, candidates_df, "key", edge=4)
        assert values(nearest_df, "distance", "choice_id") == [
            (1, i) for i in range(num_styles)
        ]

    assert growth(search, 500) < 2.2


def test_extract_scans_tickets_at_most_twice(spark, tmp_path):
    tickets_df = stash(
        table(spark, "tickets", *({"sku_id": sku} for sku in range(5000)))
    )
    with measured(spark, tmp_path) as metrics:
        assert (
            filter_requested_tickets(
                tickets_df, table(spark, "styles", {}), table(spark, "style_keys", "a1")
            ).count()
            == 5000
        )
    assert metrics.read < 2.1 * 5000


def test_stored_table_lookup_reads_only_pages_with_requested_keys(spark, tmp_path):
    amounts_table = StoredTable(
        spark,
        str(tmp_path / "table"),
        "id bigint, amount bigint",
        key=["id"],
        lookup=["id"],
    )
    amounts_table.load(spark.range(0, 500_000, 1, 2).withColumn("amount", lit(1)))
    amounts_table.load(spark.range(7, 8).withColumn("amount", lit(2)))
    with measured(spark, tmp_path) as metrics:
        assert values(amounts_table.read(spark.range(7, 9))) == [(7, 2), (8, 1)]
    assert metrics.read < 5000
    assert amounts_table.read(spark.range(3000)).count() == 3000


def test_incremental_loads_do_not_list_or_rewrite_full_history(
    spark, tmp_path, monkeypatch
):
    log_table = StoredTable(spark, str(tmp_path / "table"), "id bigint", max_changes=1)
    assert not log_table.exists()
    monkeypatch.setattr(folders, "version_numbers", None)
    with measured(spark, tmp_path) as metrics:
        for i in range(15):
            log_table.load(spark.range(i, i + 1, 1, 1))
    assert values(log_table.read()) == list(range(15))
    assert metrics.written <= 15 * 4
