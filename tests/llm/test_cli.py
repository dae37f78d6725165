"""Tests that CLI commands can be chained and saved models behave like freshly trained ones. All rows are synthetic."""

import os
from itertools import count
from pathlib import Path

import pytest

from shelfline.llm.cli import main
from shelfline.llm.queries import PIECE_MODEL
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    generate_prose,
    make_df_with_conflicting_columns,
)
from tests.llm.test_chat import EVENTS_SCHEMA
from tests.llm.test_language_model import ReferenceModel, assert_scores
from tests.llm.test_quality import LABELS_SCHEMA, spoiled
from tests.support import values


class Workspace:
    """Write input tables and run CLI commands, giving each output a unique path under one directory."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.paths = (str(base_dir / str(number)) for number in count())

    def table(self, schema, rows):
        make_df_with_conflicting_columns(
            self.spark, schema, rows, partitions=1
        ).write.parquet(path := next(self.paths))
        return path

    def run(self, command, input_path, *options):
        main(
            [command, input_path, output_path := next(self.paths), *options], self.spark
        )
        return output_path

    def values(self, path, *columns):
        return values(self.spark.read.parquet(path), *columns)


@pytest.fixture
def work(spark, tmp_path):
    return Workspace(spark, tmp_path)


def test_dedup_mix_encode_decode_pipeline(work):
    model_path = str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    rows = [
        (1, "one two", "a=b"),
        (2, "one two", "a=b"),
        (3, "One  Two", "a=b"),
        (4, "left out", "c"),
    ]
    deduplicated_path = work.run(
        "dedup-simhash", work.run("dedup-exact", work.table(DOCUMENTS_SCHEMA, rows))
    )
    assert work.values(deduplicated_path, "doc_id") == [2, 4]
    encoded_path = work.run(
        "encode",
        work.run("mix", deduplicated_path, "--weights", "a=b=1", "--max-epochs", "2"),
        "--model",
        model_path,
    )
    assert (
        work.values(work.run("decode", encoded_path, "--model", model_path))
        == [(2, "one two")] * 2
    )


def test_saved_classifier_filters_held_out_documents(work):
    rows = [
        (seed, generate_prose(64, seed) if seed % 2 else spoiled(64, seed, 0))
        for seed in range(50)
    ]
    labels_path = work.table(LABELS_SCHEMA, [(seed, seed % 2) for seed in range(40)])
    model_path = work.run(
        "train-quality",
        work.table(DOCUMENTS_SCHEMA, rows[:40]),
        "--labels",
        labels_path,
    )
    filtered_path = work.run(
        "filter-quality", work.table(DOCUMENTS_SCHEMA, rows[40:]), "--model", model_path
    )
    assert work.values(filtered_path, "doc_id") == [41, 43, 45, 47, 49]


def test_saved_language_model_preserves_ngram_order(spark, work):
    training_text = generate_prose(300, 0)
    rows = [(1, generate_prose(40, 1)), (2, None)]
    model_path = work.run(
        "train-lm", work.table(DOCUMENTS_SCHEMA, [(0, training_text)]), "--order", "3"
    )
    scores_path = work.run(
        "score-lm", work.table(DOCUMENTS_SCHEMA, rows), "--model", model_path
    )
    assert_scores(
        spark.read.parquet(scores_path), rows, ReferenceModel([training_text], 3)
    )


@pytest.mark.parametrize(
    ("name", "schema", "row", "column", "expected"),
    [
        (
            "extract-html",
            "page_id bigint, url string, html string",
            (1, None, "<nav>no</nav><p>yes"),
            "text",
            "yes",
        ),
        (
            "scan-licenses",
            DOCUMENTS_SCHEMA,
            (1, "Released under the MIT License."),
            "license",
            "MIT",
        ),
        (
            "link-embeddings",
            "vec_id bigint, embedding array<float>",
            (7, [1.0, 2.0]),
            "component_id",
            7,
        ),
        (
            "format-chats",
            EVENTS_SCHEMA,
            (1, 1, 0, 1, "message", "user", "hi"),
            "text",
            "<|im_start|>user\nhi<|im_end|>\n",
        ),
    ],
)
def test_commands_without_a_model(work, name, schema, row, column, expected):
    assert work.values(work.run(name, work.table(schema, [row])), column) == [expected]


def test_fails_fast_when_output_exists(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["dedup-exact", "no such table", str(tmp_path)], spark)
    assert "exists already" in capsys.readouterr().err
