"""Tests that every file in a drop folder is processed or reported. Malformed files and unusual names are synthetic."""

import codecs
import re

import pyarrow.parquet as pq

from shelfline.cli import EXIT_FILES_REJECTED, main
from shelfline.jobs.batch_export import read_manifest
from shelfline.jobs.feeds import read_feed_lines
from shelfline.jobs.screening import read_records
from shelfline.layouts import STAGING_HEADERS, TABLE_SCHEMAS
from shelfline.queries.feeds import parse_multi_line_csv, screen_incoming_files
from tests.support import to_multiset, make_df, get_latest_version, values

SHEET = "Product,Name,Primary Barcode\r\nA1,Café \N{HIKING BOOT},\r\nA1,,B1\r\n"
LONG_PATH = "/".join(["a folder with a long name = é"] * 9) + "/sheet.csv"
EDGE_CASE_FILE_NAMES = [
    "_spring.csv",
    ".hidden/.csv",
    "part-00001.csv",
    "part-00002.csv",
    "a [1] 5%: x=y",
    LONG_PATH,
]


def reference_parse_file(content):
    """Parse a CSV file character by character and return its encoding, text and records.

    Text and records are both None if decoding fails. Only records is None if a quote is unclosed.
    """
    encoding = {codecs.BOM_UTF16_LE: "UTF-16LE", codecs.BOM_UTF16_BE: "UTF-16BE"}.get(
        content[:2], "UTF-8"
    )
    try:
        text = content.decode(encoding).removeprefix("\N{BYTE ORDER MARK}")
    except UnicodeDecodeError:
        return encoding, None, None
    records, state = [], "between records"
    for character in text:
        if state == "between records" and character not in "\r\n":
            records.append([""])
            state = "at field"
        if state == "quoted":
            records[-1][-1] += character.strip('"')
            state = "after quote" if character == '"' else state
        elif character == '"' and state in ("at field", "after quote"):
            records[-1][-1] += '"' * (state == "after quote")
            state = "quoted"
        elif character == ",":
            records[-1].append("")
            state = "at field"
        elif character in "\r\n":
            state = "between records"
        elif character in " \t" and state in ("at field", "in padding"):
            state = "in padding"
        else:
            records[-1][-1] += character
            state = "unquoted"
    return encoding, text, None if state == "quoted" else records


def test_queries_match_reference_parser(spark, medium_dir):
    expected_summaries, expected_rows = [], []
    for file in pq.read_table(f"{medium_dir}/staging_files.parquet").to_pylist():
        encoding, text, records = reference_parse_file(file["content"])
        counts = None if text is None else len(text), (
            None if records is None else len(records[1:])
        )
        expected_summaries.append(
            (file["file_id"], file["source_file"], encoding, *counts)
        )
        for row_num, record in enumerate((records or [])[1:], 2):
            fields_by_header = dict(zip(map(str.upper, records[0]), record))
            staging_values = (
                fields_by_header.get(header.upper(), "")
                for header in STAGING_HEADERS.values()
            )
            expected_rows.append(
                (file["file_id"], file["source_file"], row_num, *staging_values)
            )

    assert to_multiset(
        screen_incoming_files(spark, medium_dir).drop("status").collect()
    ) == to_multiset(expected_summaries)
    assert to_multiset(
        parse_multi_line_csv(spark, medium_dir).collect()
    ) == to_multiset(expected_rows)


def test_read_records_preserves_line_breaks_and_reports_unreadable_files(
    spark, tmp_path
):
    long_field = "line\r\n" * 200_000
    files = [
        (
            1,
            "a",
            f'name,PRODUCT\r\r\n"x\r\n\n""y"""z", \tq"\n"{long_field}"'.encode(
                "utf-16"
            ),
        ),
        (2, "b", b'Product\nA1\n"cut'),
        (3, "c", b"Product\nCaf\xe9"),
        (4, "d", b""),
    ]
    records_df = read_records(
        make_df(spark, TABLE_SCHEMAS["staging_files"], files), str(tmp_path)
    )
    assert values(records_df, "file_id", "row_num", "name", "product") == [
        (1, 2, 'x\r\n\n"y"z"', 'q"'),
        (1, 3, long_field, ""),
    ]
    unreadable_df = spark.read.parquet(str(get_latest_version(tmp_path / "unreadable")))
    assert values(unreadable_df, "file_id", "status") == [
        (2, "unclosed_quote"),
        (3, "undecodable"),
    ]


def drop(input_dir, files):
    for name, content in files.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(content)
    return str(input_dir)


def test_screening_accepts_or_quarantines_every_file(spark, tmp_path):
    files = {
        name: (SHEET.encode("utf-8-sig"), "ready") for name in EDGE_CASE_FILE_NAMES
    } | {
        "little.csv": (SHEET.encode("utf-16"), "ready"),
        "big.csv.gz": (codecs.BOM_UTF16_BE + SHEET.encode("utf-16-be"), "ready"),
        "half a unit": (SHEET.encode("utf-16")[:-1], "undecodable"),
        "half a pair": (codecs.BOM_UTF16_BE + b"\xd8\x3e\x00a", "undecodable"),
        "legacy": (b'Caf\xe9,"', "undecodable"),
        "cut": (b'Product,"Name', "unclosed_quote"),
        "_SUCCESS": (b"", "empty"),
        "mark": (codecs.BOM_UTF8 + b"\r\n", "empty"),
        "styles.txt": (b"A1\nA2", "missing_titles"),
        "titles": (b'PRODUCT,name,"Primary Barcode"', "no_records"),
    }
    input_dir = drop(
        tmp_path / "in", {name: content for name, (content, _) in files.items()}
    )
    assert (
        main(["screen", "--input", input_dir, "--output", str(tmp_path / "out")], spark)
        == EXIT_FILES_REJECTED
    )

    version_dir = get_latest_version(tmp_path / "out")
    manifest_rows = spark.read.parquet(str(version_dir / "manifest")).collect()
    assert sorted(row.source_file for row in manifest_rows) == sorted(files)
    for row in manifest_rows:
        content, status = files[row.source_file]
        assert row.status == status
        assert re.match(f"(ready|quarantine/{status})/{row.file_id}_", row.stored_as)
        assert (version_dir / row.stored_as).read_bytes() == (
            SHEET.encode() if status == "ready" else content
        )


def test_batch_export_writes_feed_and_manifest_row_per_sheet(spark, tmp_path):
    files = dict.fromkeys(EDGE_CASE_FILE_NAMES, SHEET.encode()) | {
        "wide.csv": SHEET.encode("utf-16")
    }
    input_dir = drop(tmp_path / "in [box]", {**files, "_nothing": b""})
    output_dir = tmp_path / "out"
    assert (
        main(
            [
                "export-batch",
                "--input",
                input_dir,
                "--output",
                str(output_dir),
                "--waves",
                "1",
            ],
            spark,
        )
        == 0
    )

    assert values(read_manifest(spark, str(output_dir))) == sorted(
        [
            ("_nothing", "empty", 0, 0, 0, 0, None),
            *((name, "written", 2, 1, 1, 0, None) for name in files),
        ]
    )
    products_df = read_feed_lines(
        spark, str(get_latest_version(output_dir) / "feeds")
    ).filter("line LIKE 'Product,,Café _,%'")
    assert values(products_df, "source_file") == sorted(files)
