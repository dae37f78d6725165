"""Tests for stored tables and the catalog and price history built on them."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from shelfline.jobs.catalog import merge_into_catalog, update_price_history
from shelfline.plans.history import price_periods
from shelfline.sources.stored_table import StoredTable, read_stored_table
from shelfline.storage.scratch import (
    CHECKPOINT_SETTING,
    scoped_stashes,
    get_checkpoint_folder,
    stash,
)
from tests.support import (
    make_df,
    make_header_row,
    sheet,
    table,
    values,
    make_variant_row,
)

SCHEMA = "name string, amount bigint"


def test_loads_apply_upserts_and_deletes_across_compaction(spark, tmp_path):
    amounts = StoredTable(spark, str(tmp_path), SCHEMA, key=["name"], max_changes=2)
    assert values(amounts.read()) == []

    amounts.replace(make_df(spark, SCHEMA, [("a", 1), ("b", 1), ("c", 1)]))
    snapshot_df = amounts.read()
    amounts.load(
        make_df(spark, SCHEMA, [("a", 2)]),
        remove=make_df(spark, "name string", ["a", "b"]),
        load_id="one",
    )
    assert values(amounts.read()) == [("a", 2), ("c", 1)]
    amounts.load(make_df(spark, SCHEMA, [("a", 3), ("d", 3)]))
    amounts.load(make_df(spark, SCHEMA, [("a", 99)]), load_id="one")

    assert values(amounts.read()) == [("a", 3), ("c", 1), ("d", 3)]
    assert values(amounts.read(make_df(spark, "name string", ["b", "c", "c"]))) == [
        ("c", 1)
    ]
    assert len({Path(file).parent for file in amounts.read().inputFiles()}) == 1
    assert values(snapshot_df) == [("a", 1), ("b", 1), ("c", 1)]


def test_partial_compaction_preserves_deletes(spark, tmp_path):
    amounts = StoredTable(
        spark, str(tmp_path), SCHEMA, key=["name"], lookup=["name"], max_changes=1
    )
    for name in "abcde":
        amounts.load(make_df(spark, SCHEMA, [(name, 1)]))
    amounts.load(
        make_df(spark, SCHEMA, [("b", 2)]), remove=make_df(spark, "name string", ["a"])
    )

    assert len({Path(file).parent for file in amounts.read().inputFiles()}) == 2
    assert values(read_stored_table(spark, str(tmp_path))) == [
        ("b", 2),
        ("c", 1),
        ("d", 1),
        ("e", 1),
    ]


def test_failed_load_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    amounts = StoredTable(spark, str(tmp_path), SCHEMA)
    amounts.load(make_df(spark, SCHEMA, [("a", 1)]))
    failing_df = spark.range(8).select(
        lit("b").alias("name"),
        when(col("id") < 7, col("id")).otherwise(raise_error("lost")).alias("amount"),
    )
    with pytest.raises(SparkRuntimeException):
        amounts.load(failing_df, load_id="two")
    assert values(amounts.read()) == [("a", 1)]

    amounts.load(make_df(spark, SCHEMA, [("a", 1)]), load_id="two")
    assert values(amounts.read()) == [("a", 1), ("a", 1)]


def test_version_without_success_marker_is_ignored(spark, tmp_path):
    amounts = StoredTable(spark, str(tmp_path), SCHEMA)
    amounts.replace(make_df(spark, SCHEMA, [("finished", 1)]))
    writer = make_df(spark, SCHEMA, [("unfinished", 2)]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        str(tmp_path / "v000002")
    )
    assert values(amounts.read(), "name") == ["finished"]


def test_late_or_replayed_file_does_not_overwrite_newer_items(spark, tmp_path):
    newer_df = table(
        spark,
        "staging_rows",
        *sheet(
            "a.csv",
            make_header_row("A1", name=""),
            make_variant_row("A1", " b1"),
            day=9,
        ),
    )
    older_df = table(
        spark,
        "staging_rows",
        *sheet(
            "z.csv",
            make_header_row("a1"),
            make_header_row("K2"),
            make_variant_row("K2", "B1", price="5"),
        ),
    )

    merge_into_catalog(newer_df, str(tmp_path))
    merged_df = merge_into_catalog(older_df, str(tmp_path))

    assert values(merged_df, "sku", "parent_sku", "name", "source_file") == [
        ("A1", None, "", "a.csv"),
        ("B1", "A1", "", "a.csv"),
        ("K2", None, "Work Boot", "z.csv"),
    ]
    assert values(merge_into_catalog(older_df, str(tmp_path))) == values(merged_df)


def test_late_files_split_and_merge_price_periods(spark, tmp_path):
    def load_prices(file_prefix, *prices_by_day):
        rows = [
            row
            for day, price in prices_by_day
            for row in sheet(
                f"{file_prefix}{day}", make_variant_row("A", "B1", price=price), day=day
            )
        ]
        periods = values(
            update_price_history(table(spark, "staging_rows", *rows), str(tmp_path))
        )
        return [(start.day, end and end.day, price) for _, start, end, price in periods]

    assert load_prices("m", (1, "10.5"), (9, "10.50"), (12, "$7")) == [
        (1, None, Decimal("10.50"))
    ]
    assert load_prices("m", (5, "8")) == [
        (1, 5, Decimal("10.50")),
        (5, 9, 8),
        (9, None, Decimal("10.50")),
    ]
    assert load_prices("a", (5, "10.50"))[1] == (5, 9, 8)
    assert load_prices("z", (5, "10.50")) == [(1, None, Decimal("10.50"))]


def test_price_periods_match_sequential_reference_within_and_across_hours(spark):
    rng, rows, expected = random.Random(1), [], []
    for barcode in "ABCDEFGH":
        times = [
            datetime(2025, 3, 9) + timedelta(minutes=minute)
            for minute in sorted(rng.sample(range(600), 60))
        ]
        submissions = [
            (barcode, time, Decimal(rng.choice([1, 1, 2]))) for time in times
        ]
        starts = [
            next(group) for _, group in groupby(submissions, key=lambda row: row[2])
        ]
        ends = [time for _, time, _ in starts[1:]] + [None]
        rows += submissions
        expected += [
            (barcode, time, end, price) for (_, time, price), end in zip(starts, ends)
        ]

    prices_df = make_df(
        spark, "barcode string, saved_at timestamp_ntz, price decimal(19,2)", rows
    )
    assert values(price_periods(prices_df)) == expected


def test_scoped_stashes_are_written_to_checkpoint_folder_and_cleaned_up(spark):
    with scoped_stashes(spark):
        (file,) = stash(spark.range(3).coalesce(1)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert (
            path.is_relative_to(get_checkpoint_folder(spark).removeprefix("file:"))
            and path.exists()
        )
    assert not path.exists()


def test_missing_checkpoint_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
