"""Tests for reading staging sheets and key lists. The malformed CSV here is synthetic."""

import csv
import io
import os
import random
import uuid
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest

from shelfline.plans.line_breaks import merge_multiline_records
from shelfline.plans.sheets import parse_sheets
from shelfline.sources.text_files import (
    read_key_list,
    read_lines,
    read_modification_times,
)
from tests.support import make_staging_lines_df, settings, values


def test_fields_follow_the_quoting_rules(spark):
    cases = {
        '"a,""b""",c': ('a,"b"', "c"),
        '8" boot,9" boot': ('8" boot', '9" boot'),
        ' \t007 ," 007 "': ("007 ", " 007 "),
        ' "a,b"': ('"a', 'b"'),
        "\N{NO-BREAK SPACE}a,   ": ("\N{NO-BREAK SPACE}a", ""),
        '"",""""': ("", '"'),
        "back\\,slash,surplus": ("back\\", "slash"),
        "short": ("short", ""),
        " ": ("", ""),
    }
    parsed_df = parse_sheets(
        make_staging_lines_df(spark, {"a.csv": "\n".join(["Product,Name", *cases])})
    )
    assert [row[1:] for row in values(parsed_df, "row_num", "product", "name")] == list(
        cases.values()
    )


@pytest.mark.parametrize("block_rows", [1, 2, 4096])
def test_columns_are_resolved_by_name_and_empty_lines_are_skipped(spark, block_rows):
    files = {
        "reordered": '\n\n\N{BYTE ORDER MARK}"COLOR",Notes,product\nred,x,A1\n\n\nblue,y,A2',
        "short": "Product,Size\nB1,S",
        "titles only": "Product,Color",
        "nothing": "",
    }
    assert values(
        parse_sheets(make_staging_lines_df(spark, files), block_rows),
        "source_file",
        "row_num",
        "product",
        "color",
    ) == [
        ("reordered", 2, "A1", "red"),
        ("reordered", 3, "A2", "blue"),
        ("short", 2, "B1", ""),
    ]


def test_very_long_field_is_not_truncated(spark):
    name = 'a "long", text ' * 40_000
    escaped_name = name.replace('"', '""')
    parsed_df = parse_sheets(
        make_staging_lines_df(spark, {"a.csv": f'Name,Price\n"{escaped_name}",5'})
    )
    assert values(parsed_df, "name", "price") == [(name, "5")]


@pytest.mark.parametrize("block_rows", [1, 4, 4096])
def test_multiline_record_boundaries_match_sequential_csv_reader(spark, block_rows):
    rng = random.Random(block_rows)
    files = {
        f"f{i}": "".join(rng.choices('""",,\n\na', k=120)) + "a" for i in range(60)
    }
    expected = []
    for name, text in files.items():
        # An unterminated quoted field also consumes the sentinel line; its lines should remain unmerged.
        lines, reader, start = (
            text.split("\n"),
            csv.reader(io.StringIO(f"{text}\nextra")),
            0,
        )
        for _ in reader:
            if reader.line_num <= len(lines):
                expected.append(
                    (name, start + 1, "\n".join(lines[start : reader.line_num]))
                )
                start = reader.line_num
        expected += [
            (name, line_no, line)
            for line_no, line in enumerate(lines[start:], start + 1)
        ]

    assert values(
        merge_multiline_records(make_staging_lines_df(spark, files), block_rows)
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("encoding", "line_end"),
    [("utf-8", "\r\n"), ("utf-16-le", "\r\n"), ("utf-16-be", "\r")],
)
def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, encoding, line_end
):
    lines = [
        f"line {number} é\u0a0d\x85\N{HIKING BOOT}" if number % 7 else ""
        for number in range(1, 3000)
    ]
    (tmp_path / "large.csv").write_bytes(
        f"\N{BYTE ORDER MARK}{line_end.join(lines)}".encode(encoding)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3001"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
        actual = values(read_lines(spark, str(tmp_path / "large.csv")))
    assert actual == [
        ("large.csv", number, line) for number, line in enumerate(lines, 1)
    ]


def test_source_file_names_are_relative_to_input_directory(spark, tmp_path):
    input_dir = tmp_path / "in box+1"
    files = {
        "a+b 5%.csv": "1",
        "desk/a.csv": "2",
        f"x.csv/part-00001-{uuid.uuid4()}-c000.csv": "4",
        f"x.csv/part-00000-{uuid.uuid4()}-c000.csv": "3",
        "x.csv/_SUCCESS": "",
        "empty.csv": "",
    }
    for name, text in files.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(text)

    assert values(read_lines(spark, f"{input_dir}/", keep_empty_files=True)) == [
        ("a+b 5%.csv", 1, "1"),
        ("desk/a.csv", 1, "2"),
        ("empty.csv", 1, ""),
        ("x.csv", 1, "3"),
        ("x.csv", 2, "4"),
    ]


def test_modification_time_is_read_in_session_time_zone(spark, tmp_path):
    saved_at = datetime(2025, 6, 1, 9, 30)
    epoch_seconds = saved_at.replace(
        tzinfo=ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    ).timestamp()
    (tmp_path / "a 1.csv").write_text("Product")
    os.utime(tmp_path / "a 1.csv", (epoch_seconds, epoch_seconds))
    assert values(read_modification_times(spark, str(tmp_path))) == [
        ("a 1.csv", saved_at)
    ]


@pytest.mark.parametrize("encoding", ["utf-8-sig", "utf-16"])
def test_key_list_drops_only_blank_lines(spark, tmp_path, encoding):
    (tmp_path / "keys.txt").write_text(
        "007\r\n\r\n \t\N{NO-BREAK SPACE}\n A1 \n007", encoding=encoding
    )
    assert values(read_key_list(spark, str(tmp_path / "keys.txt"), "key")) == [
        " A1 ",
        "007",
        "007",
    ]
