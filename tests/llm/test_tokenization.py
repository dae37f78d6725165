"""Test token IDs, spans and decoded text against the sentencepiece library."""

import hashlib
import os
import random
from importlib.resources import files
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from shelfline.llm.piece_model import PieceModel
from shelfline.llm.queries import PIECE_MODEL, piece_round_trips
from shelfline.llm.tokenization import decode_documents, encode_documents
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_df_with_conflicting_columns,
    read_sample_rows,
)
from tests.support import to_multiset, values

# Ligatures, full-width and combining forms, unusual whitespace, and control and out-of-vocabulary characters.
EDGE_CASE_FRAGMENTS = [
    *"  aAe.ﬁ\xbd㍿Ａｶﾞ가각̣́\xa8",
    *"\xa0　​\t\n\0\x01▁�\U0001f9ff",
    "<s>",
    "the",
]


@pytest.fixture(scope="module")
def model_path():
    return str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protobuf field, using a four-byte varint for the length."""
    length_bytes = [
        len(payload) >> shift & 0x7F | 0x80 * (shift < 21) for shift in (0, 7, 14, 21)
    ]
    return bytes([field_number << 3 | 2, *length_bytes]) + payload


@pytest.mark.parametrize("collapses_spaces", [False, True])
@pytest.mark.parametrize("adds_leading_space", [False, True])
@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nfkc_cf"])
def test_ids_and_spans_match_sentencepiece_across_normalizers(
    model_path, rules, adds_leading_space, collapses_spaces
):
    character_map = (
        (files("sentencepiece") / "package_data" / f"{rules}.bin").read_bytes()
        if rules
        else b""
    )
    normalizer_spec = encode_protobuf_field(2, character_map) + bytes(
        [3 << 3, adds_leading_space, 4 << 3, collapses_spaces]
    )
    model_proto = Path(model_path).read_bytes() + encode_protobuf_field(
        3, normalizer_spec
    )
    processor = SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 10))).encode()
        for _ in range(1500)
    ]

    for text, ids, bounds in zip(
        texts, *(column.to_pylist() for column in PieceModel(model_proto).encode(texts))
    ):
        expected = processor.encode_as_offset_mapping(text)
        assert (ids, list(zip(bounds, bounds[1:]))) == (
            expected["ids"],
            expected["offsets"],
        ), text


def test_query_matches_sentencepiece(spark, small_dir, model_path):
    processor = SentencePieceProcessor(model_file=model_path)

    def build_expected_row(doc):
        ids = processor.encode(doc["text"])
        texts = ",".join(map(str, ids)), processor.decode(ids)
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    assert to_multiset(piece_round_trips(spark, small_dir).collect()) == to_multiset(
        map(build_expected_row, read_sample_rows(small_dir, "documents"))
    )


def test_round_trips_edge_case_rows(spark, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    expected = [
        (doc_id, processor.encode(text or ""))
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    encoded_df = encode_documents(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), model_path
    )
    assert to_multiset(encoded_df.select("doc_id", "ids").collect()) == to_multiset(
        expected
    )
    assert to_multiset(
        decode_documents(encoded_df, model_path).collect()
    ) == to_multiset(
        (doc_id, processor.decode(ids) if ids else "") for doc_id, ids in expected
    )


def test_handles_null_token_ids_null_text_and_empty_input(spark, model_path):
    encoded_df = make_df_with_conflicting_columns(
        spark, "doc_id bigint, ids array<int>", [(1, None), (2, [264, None, 287])]
    )
    assert values(decode_documents(encoded_df, model_path)) == [(1, ""), (2, "a b")]
    assert values(
        encode_documents(
            make_documents_df(spark, [(1, None)]), model_path, round_trip=True
        )
    ) == [(1, [], [0], "")]
    assert decode_documents(
        encode_documents(make_documents_df(spark, []), model_path), model_path
    ).isEmpty()
