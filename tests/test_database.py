"""Tests for reading the POS over JDBC. They use the embedded Derby bundled with Spark, so no server is needed."""

import json
import uuid
from dataclasses import asdict, replace
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, sha2, xxhash64

from shelfline.cli import main
from shelfline.jobs.snapshot import compute_control_totals, snapshot_database
from shelfline.layouts import POS_RELATIONS
from shelfline.plans.pos import get_store_tickets
from shelfline.sources.database import DatabaseSettings, read_relation
from shelfline.sources.tables import read_table
from shelfline.storage.scratch import stash
from tests.event_log import measured
from tests.support import (
    to_multiset,
    make_df,
    get_latest_version,
    table,
    read_output_text,
    values,
)


@pytest.fixture(scope="module")
def database(spark, awkward_dir):
    url = f"jdbc:derby:memory:pos{uuid.uuid4().hex};create=true"
    for relation in POS_RELATIONS:
        df = read_table(spark, awkward_dir, relation)
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, f"pos_{relation}")
    return DatabaseSettings(
        url, tables={relation: f"pos_{relation}" for relation in POS_RELATIONS}
    )


@pytest.mark.parametrize("connections", [1, 7])
def test_snapshot_matches_source_regardless_of_connection_count(
    spark, awkward_dir, database, tmp_path, connections
):
    totals_df = snapshot_database(
        spark, replace(database, connections=connections), str(tmp_path)
    )

    row_counts = dict(values(totals_df, "relation", "row_count"))
    for relation in POS_RELATIONS:
        source_df = read_table(spark, awkward_dir, relation)
        snapshot_df = spark.read.parquet(
            str(tmp_path / "v000001" / f"{relation}.parquet")
        )
        assert snapshot_df.dtypes == source_df.dtypes
        assert to_multiset(snapshot_df.collect()) == to_multiset(source_df.collect())
        assert row_counts[relation] == source_df.count()


def test_control_totals(spark):
    df = table(
        spark,
        "sku_lookups",
        {"lookup": "é "},
        {"lookup": "é "},
        {"lookup": ""},
        {"typ": None},
    )
    assert values(compute_control_totals(df, "codes")) == [("codes", 4, 3, 2, 4, None)]
    assert values(
        compute_control_totals(table(spark, "tickets", {}, {}, {"price": None}), "t"),
        "price_sum",
    ) == [Decimal(20)]
    assert values(compute_control_totals(table(spark, "tickets"), "none")) == [
        ("none", 0, 0, 0, 0, None)
    ]


def test_control_totals_do_not_shuffle_text_of_unique_rows(spark, tmp_path):
    df = spark.range(20100).select(
        sha2((col("id") % 20000).cast("string"), 512).alias("description")
    )
    with measured(spark, tmp_path) as metrics:
        assert values(compute_control_totals(df, "names")) == [
            ("names", 20100, 20000, 0, 20100 * 128, None)
        ]
    assert metrics.shuffled_bytes < 20000 * 128 / 4


def test_control_totals_handle_hash_collisions(spark):
    df = make_df(
        spark,
        "size string, color string",
        [("M", None), ("M", None), (None, "M"), *[(None, None)] * 3],
    )
    assert df.select(xxhash64(*df.columns)).distinct().count() == 2
    assert values(compute_control_totals(df, "options")) == [
        ("options", 6, 3, 9, 3, None)
    ]


def test_failed_read_raises_and_preserves_previous_snapshot(spark, database, tmp_path):
    relations = ["styles", "sku_lookups"]
    snapshot_database(spark, database, str(tmp_path), relations)
    with pytest.raises((PySparkException, Py4JJavaError), match="(?i)sku_lookups"):
        snapshot_database(
            spark,
            replace(database, tables={"styles": "pos_styles"}),
            str(tmp_path),
            relations,
        )

    assert all(
        "/v000001/" in file
        for file in read_table(spark, str(tmp_path), "styles").inputFiles()
    )


def test_jdbc_read_is_partitioned_and_pushes_down_store_filter(spark, database, capsys):
    tickets_df = get_store_tickets(read_relation(spark, database, "tickets"))
    tickets_df.explain()
    assert "EqualTo(STORE_ID,1)" in capsys.readouterr().out
    assert tickets_df.rdd.getNumPartitions() == database.connections


def test_extract_from_database_matches_extract_from_snapshot(spark, database, tmp_path):
    settings_path, styles_path, snapshot_dir = (
        str(tmp_path / name) for name in ("pos.json", "styles.txt", "snapshot")
    )
    Path(settings_path).write_text(json.dumps(asdict(database)))
    Path(styles_path).write_text("A1\nA2\n011\n0011\n")

    main(["snapshot", "--database", settings_path, "--output", snapshot_dir], spark)
    main(
        [
            "extract",
            "--tables",
            snapshot_dir,
            "--styles",
            styles_path,
            "--output",
            str(tmp_path / "copied"),
        ],
        spark,
    )
    main(
        [
            "extract",
            "--database",
            settings_path,
            "--styles",
            styles_path,
            "--output",
            str(tmp_path / "direct"),
        ],
        spark,
    )

    assert (
        read_output_text(get_latest_version(tmp_path / "direct"))
        == read_output_text(get_latest_version(tmp_path / "copied"))
        != ""
    )


def test_extract_pushes_down_filters_and_prunes_columns(
    spark, database, tmp_path, monkeypatch, capsys
):
    def explain_and_stash(df):
        df.explain("formatted")
        return stash(df)

    monkeypatch.setattr("shelfline.sources.database.stash", explain_and_stash)
    (tmp_path / "pos.json").write_text(json.dumps(asdict(database)))
    (tmp_path / "styles.txt").write_text("O'X%\n")
    input_args = [
        "--database",
        str(tmp_path / "pos.json"),
        "--styles",
        str(tmp_path / "styles.txt"),
        "--store",
        "2",
    ]
    main(["extract", *input_args, "--output", str(tmp_path / "out")], spark)

    tickets_plan, lookups_plan, styles_plan = capsys.readouterr().out.split(
        "== Physical Plan =="
    )[1:]
    assert "*EqualTo(STORE_ID,2)" in tickets_plan
    assert "*EqualTo(TYP,1)" in lookups_plan
    assert (
        "ReadSchema: struct<STYLE_ID:bigint,STATUS_FINISH:string>".upper()
        in styles_plan.upper()
    )


def test_settings_require_existing_file_and_hide_options_in_repr(tmp_path):
    with pytest.raises(FileNotFoundError):
        DatabaseSettings.from_file(tmp_path / "pos.json")

    # The URL and user are dummy test values.
    (tmp_path / "pos.json").write_text(
        json.dumps({"url": "jdbc:example://pos.invalid", "options": {"user": "reader"}})
    )
    settings = DatabaseSettings.from_file(tmp_path / "pos.json")
    assert settings.options == {"user": "reader"}
    assert "reader" not in repr(settings)
