"""End-to-end tests for the CLI commands, using input and output files on disk."""

import json
from pathlib import Path

import pytest

from shelfline.cli import COMMANDS, EXIT_FILES_REJECTED, main
from tests.support import (
    get_latest_version,
    read_csv_records,
    run_sql,
    read_output_text,
    values,
)

SHEET = (
    "Product,Name,Price,Item Type,Primary Barcode\nA1,Wtrprf Boot,10,1,\nA1,,12,,B1\n"
)
TESTED_IN_DETAIL = {
    "extract",
    "feed",
    "catalog-feed",
    "snapshot",
    "query",
    "table",
    "screen",
    "price-update",
}


@pytest.fixture(scope="module")
def inputs(tiny_dir, tmp_path_factory):
    """Map each CLI input option to a test value."""
    input_dir = tmp_path_factory.mktemp("inputs")
    for name in ("style_keys", "barcode_keys"):
        (input_dir / name).write_text(
            "\n".join(key for (key,) in run_sql(tiny_dir, f"FROM {name}")[1]),
            encoding="utf-8",
        )
    (input_dir / "a.csv").write_text(SHEET)
    return {
        "--tables": tiny_dir,
        "--styles": input_dir / "style_keys",
        "--barcodes": input_dir / "barcode_keys",
        "--input": input_dir / "a.csv",
        "--run-time": "2025-03-04T05:06",
    }


@pytest.fixture
def run(spark, inputs):
    def run_command(command, output, *extra_args):
        input_args = [
            arg
            for option in COMMANDS[command][1]
            if option in inputs
            for arg in (option, inputs[option])
        ]
        return main(
            [command, *map(str, [*input_args, "--output", output, *extra_args])], spark
        )

    return run_command


def get_single_feed(output_dir: Path) -> Path:
    (feed_dir,) = get_latest_version(output_dir / "feeds").glob(
        "feed=NewProducts2025-03-04_0506*"
    )
    return feed_dir


def test_extract_then_feed_matches_catalog_feed(run, tmp_path):
    assert run("extract", tmp_path / "staging.csv") == 0
    assert run("feed", tmp_path / "two steps", "--input", tmp_path / "staging.csv") == 0
    assert run("catalog-feed", tmp_path / "one step") == 0

    assert len(read_csv_records(get_single_feed(tmp_path / "one step"))) > 100
    assert read_output_text(
        get_single_feed(tmp_path / "two steps")
    ) == read_output_text(get_single_feed(tmp_path / "one step"))


def test_limit_splits_feed_at_product_boundaries_with_csv_headers(run, tmp_path):
    run("catalog-feed", tmp_path / "whole")
    run("catalog-feed", tmp_path / "cut", "--limit", 40)

    batches = [
        read_csv_records(batch_dir)
        for batch_dir in sorted(
            get_latest_version(tmp_path / "cut" / "feeds").glob(
                "feed=*_0506_batch*.csv"
            )
        )
    ]
    assert sum(batches, []) == read_csv_records(get_single_feed(tmp_path / "whole"))
    assert len(batches) > 2 and {batch[0]["Item"] for batch in batches} == {"Product"}


def test_price_update_uses_stored_catalog(run, tiny_dir, tmp_path):
    query = "SELECT lookup, min(price) FROM tickets WHERE store_id = 1 AND price > 12 AND lookup ~ '[0-9]+' GROUP BY 1"
    barcode, price = min(run_sql(tiny_dir, query)[1])
    (tmp_path / "a.csv").write_text(SHEET.replace("B1", barcode))
    run("merge-catalog", tmp_path / "catalog", "--input", tmp_path / "a.csv")
    run("price-update", tmp_path / "prices", "--catalog", tmp_path / "catalog")
    assert read_csv_records(get_latest_version(tmp_path / "prices")) == [
        {"SKU": barcode, "Price": str(price)}
    ]


def test_feed_accepts_manually_edited_extract(run, tmp_path):
    run("extract", tmp_path / "staging.csv")
    (part_file,) = get_latest_version(tmp_path / "staging.csv").glob("part-*")
    part_file.write_text(SHEET)

    assert run("feed", tmp_path, "--input", tmp_path / "staging.csv") == 0
    assert [
        record["SKU"] for record in read_csv_records(get_single_feed(tmp_path))
    ] == ["A1", "B1"]


@pytest.mark.parametrize("command", sorted(COMMANDS.keys() - TESTED_IN_DETAIL))
def test_command_publishes_versioned_output(run, tmp_path, command):
    assert run(command, tmp_path) == 0
    assert list(tmp_path.rglob("v000001*/_SUCCESS"))


def test_multiline_feed_applies_rules_file_and_returns_rejected_exit_code(
    run, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.csv").write_text(
        SHEET.replace("Wtrprf Boot", '"Wtrprf\nBoot"')
    )
    (tmp_path / "in" / "orphan.csv").write_text(f"{SHEET}K2,,5,,B2\n")
    rules = {
        "keyword_synonyms": {"wtrprf": "Waterproof"},
        "shipping_profiles": {
            "4": {"tax_class": 0, "weight": 9, "width": 1, "height": 1, "depth": 1}
        },
    }
    (tmp_path / "rules.json").write_text(json.dumps(rules))

    exit_code = run(
        "feed",
        tmp_path / "out",
        "--input",
        tmp_path / "in",
        "--multi-line",
        "--rules",
        tmp_path / "rules.json",
    )

    product, _ = read_csv_records(get_single_feed(tmp_path / "out"))
    assert exit_code == EXIT_FILES_REJECTED
    assert product["Name"] == "Wtrprf\nBoot"
    assert (product["Search Keywords"], product["Weight"]) == (
        "A1, Waterproof, Boot",
        "9",
    )


def test_query_result_can_be_saved(spark, tiny_dir, tmp_path):
    assert (
        main(
            ["query", "upc_validation", "--tables", tiny_dir, "--save", str(tmp_path)],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(get_latest_version(tmp_path))).columns == [
        "sku_id",
        "code",
        "status",
        "usable_code",
    ]


def test_incrementally_loaded_table_can_be_saved_as_plain_parquet(spark, run, tmp_path):
    run("merge-catalog", tmp_path / "catalog")
    run("merge-catalog", tmp_path / "catalog")
    assert (
        main(
            ["table", str(tmp_path / "catalog"), "--save", str(tmp_path / "plain")],
            spark,
        )
        == 0
    )
    assert values(
        spark.read.parquet(str(get_latest_version(tmp_path / "plain"))), "sku", "price"
    ) == [("A1", "10"), ("B1", "12")]


def test_missing_inputs_raise_errors(spark, run, tmp_path):
    with pytest.raises(SystemExit, match="--database"):
        run("snapshot", tmp_path)
    with pytest.raises(FileNotFoundError):
        run("audit", tmp_path, "--listed", tmp_path / "mistyped")
