"""Test that license detection tolerates reformatting and edits, and distinguishes similar licenses."""

import random
from itertools import combinations

import pytest

from shelfline.llm.license_templates import DEFAULT_TEMPLATES, LICENSE_NOTICES, Template
from shelfline.llm.licenses import LicenseScanner, scan_licenses
from shelfline.llm.patience import align, longest_increasing_subsequence
from shelfline.llm.queries import document_licenses
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_prose,
    read_sample_rows,
)
from tests.support import to_multiset

SCANNER = LicenseScanner()
SAMPLE_STATEMENTS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "Released under the MIT License",
}


def test_query_detects_licenses_in_sample_documents(spark, small_dir):
    expected = {
        doc["doc_id"]: [
            name
            for name, statement in SAMPLE_STATEMENTS.items()
            if statement in doc["text"]
        ]
        for doc in read_sample_rows(small_dir, "documents")
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.licenses
        for row in document_licenses(spark, small_dir).collect()
    } == expected


def test_each_template_matches_only_its_own_license():
    for template in DEFAULT_TEMPLATES:
        wording = template.wording.replace("[", "").replace("]", "").rstrip(".")
        text = f"İ {generate_prose(50, 1)} the license of the\n{wording}. {generate_prose(50, 2)}"
        (match,) = SCANNER.scan(text)
        assert (match.license, match.coverage, text[match.start : match.end]) == (
            template.license,
            1,
            wording,
        )


def test_edited_and_reflowed_notice_has_partial_coverage():
    # These edits are synthetic.
    edited_notice = (
        LICENSE_NOTICES["MIT"]
        .replace("free of charge, ", "")
        .replace("any person", "any kind soul")
        .upper()
    )
    (match,) = SCANNER.scan(edited_notice.replace(", ", ",\n * "))
    assert match.license == "MIT" and 0.9 < match.coverage < 1


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("Released under the Beerware License.", []),
        ("All our rights to the seats were reserved.", []),
        (" ".join(random.Random(0).sample(LICENSE_NOTICES["MIT"].split(), 80)), []),
        (LICENSE_NOTICES["MIT"][:200], []),
        ("All rights reserved. " * 3, ["LicenseRef-All-Rights-Reserved"] * 3),
        (
            "Published under the MIT licence. Licensed under CC BY 4.0.",
            ["MIT", "CC-BY-4.0"],
        ),
        (LICENSE_NOTICES["ISC"] * 2, ["ISC", "ISC"]),
    ],
)
def test_rejects_near_misses_and_detects_adjacent_notices(text, licenses):
    assert [match.license for match in SCANNER.scan(text)] == licenses


def test_handles_edge_case_rows_and_reports_strictest_category(spark):
    multi_license_row = (
        1,
        f"Released under the MIT License. {EDGE_CASE_DOCUMENTS[-1][1]} All rights reserved.",
    )
    result_df = scan_licenses(
        make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, multi_license_row])
    ).select("doc_id", "licenses", "category")
    expected = [(doc_id, [], None) for doc_id, *_ in EDGE_CASE_DOCUMENTS]
    assert to_multiset(result_df.collect()) == to_multiset(
        [*expected, (1, ["LicenseRef-All-Rights-Reserved", "MIT"], "proprietary")]
    )
    assert scan_licenses(
        make_documents_df(spark, []), [Template("Own", "internal", "for [staff] only")]
    ).isEmpty()


def test_aligns_gaps_on_locally_unique_words():
    template = "x a b y b a z".split()
    text = "x - a - b - y - b - a - z".split()
    assert align(template, text) == [(index, 2 * index) for index in range(7)]


@pytest.mark.parametrize("seed", range(5))
def test_longest_increasing_subsequence_is_optimal(seed):
    positions = random.Random(seed).sample(range(10), 10)
    subsequence = [
        position
        for _, position in longest_increasing_subsequence(list(enumerate(positions)))
    ]
    assert subsequence == sorted(subsequence)
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(positions, len(subsequence) + 1)
    )
