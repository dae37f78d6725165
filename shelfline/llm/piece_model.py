"""A SentencePiece model that maps every piece to its byte offsets in the original text."""

from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from shelfline.llm.batches import lengths_to_offsets
from shelfline.llm.normalizer import SPACE_MARK, CharacterMap, Normalizer

# Protobuf field numbers and enum values used in the model file.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT, PIECE_TYPE = 1, 3
USER_DEFINED, BYTE = 4, 6
MODEL_TYPE, SPACE_AS_SUFFIX = 3, 24
BYTE_PAIR_ENCODING = 2
CHARACTER_MAP = 2
ADDS_LEADING_SPACE = 3
COLLAPSES_SPACES = 4
MARKS_SPACES = 5
VARINT, DELIMITED = 0, 2
WIRE_TYPE_WIDTHS = {1: 8, 5: 4}


class PieceModel:
    """Normalises text, segments it with SentencePiece, and maps the pieces back to source offsets."""

    def __init__(self, model_file: bytes) -> None:
        model = _fields(model_file)
        trainer_spec, normalizer_spec = (
            _fields(b"".join(model[field])) for field in (TRAINER_SPEC, NORMALIZER_SPEC)
        )
        pieces = [
            (
                _get_last_field_value(piece, PIECE_TEXT, b""),
                _get_last_field_value(piece, PIECE_TYPE, 1),
            )
            for piece in map(_fields, model[PIECES])
        ]
        character_map = _get_last_field_value(normalizer_spec, CHARACTER_MAP, b"")
        if _get_last_field_value(
            trainer_spec, SPACE_AS_SUFFIX, 0
        ) or not _get_last_field_value(normalizer_spec, MARKS_SPACES, 1):
            raise ValueError(
                "only models that mark the space before a word are supported"
            )
        if character_map and any(
            piece_type == USER_DEFINED for _, piece_type in pieces
        ):
            raise ValueError(
                "user-defined symbols are not supported together with a character map"
            )

        whitespace_flags = (
            bool(_get_last_field_value(normalizer_spec, field, 1))
            for field in (ADDS_LEADING_SPACE, COLLAPSES_SPACES)
        )
        self.normalizer = Normalizer(CharacterMap(character_map), *whitespace_flags)
        self.decoder = SentencePieceProcessor(model_proto=model_file)
        # Fields appended to a protobuf message override earlier values; these disable normalisation.
        overrides = bytes(
            [
                CHARACTER_MAP << 3 | DELIMITED,
                0,
                ADDS_LEADING_SPACE << 3,
                0,
                COLLAPSES_SPACES << 3,
                0,
            ]
        )
        self.segmenter = SentencePieceProcessor(
            model_proto=model_file
            + bytes([NORMALIZER_SPEC << 3 | DELIMITED, len(overrides)])
            + overrides
        )
        self.piece_bytes = np.array(
            [1 if piece_type == BYTE else len(text) for text, piece_type in pieces],
            np.int32,
        )
        # If no piece crosses a word boundary, no BPE merge can either, so words can be segmented independently.
        self.words_are_independent = (
            _get_last_field_value(trainer_spec, MODEL_TYPE, 1) == BYTE_PAIR_ENCODING
            and any(text == SPACE_MARK for text, _ in pieces)
            and not any(
                SPACE_MARK.decode() in text.decode().lstrip(SPACE_MARK.decode())
                for text, _ in pieces
            )
        )

    def encode(self, texts: list[bytes]) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's piece ids and byte offsets: piece ``i`` covers bytes ``bounds[i]:bounds[i + 1]``."""
        normalized, source_offsets = zip(*map(self.normalizer.normalize, texts))
        text_starts = lengths_to_offsets([len(text) for text in normalized])
        ids, lengths = self._segment(b"".join(normalized), text_starts)
        piece_starts = lengths_to_offsets(lengths)
        list_offsets = np.searchsorted(piece_starts, text_starts)
        bounds = [
            offsets[piece_starts[first : last + 1] - start]
            for offsets, start, first, last in zip(
                source_offsets, text_starts, list_offsets, list_offsets[1:]
            )
        ]
        return (
            pa.ListArray.from_arrays(list_offsets, ids),
            pa.ListArray.from_arrays(
                list_offsets + np.arange(len(list_offsets)), np.concatenate(bounds)
            ),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        return pa.array(
            [
                self.decoder.decode(row.values.to_numpy()) if len(row) else ""
                for row in ids
            ],
            pa.string(),
        )

    def _segment(
        self, content: bytes, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids and byte lengths for normalised texts. Each distinct word is segmented once."""
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_starts] = True
        if self.words_are_independent:
            is_boundary[_find_word_starts(content)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
        )
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_pylist()

        ids = pa.array(
            self.segmenter.encode(distinct_words, num_threads=1), pa.list_(pa.int32())
        )
        lengths = self.piece_bytes[ids.values.to_numpy()]
        list_offsets = ids.offsets.to_numpy()
        # An unknown piece takes its length from the text it covers.
        unk_word_indices = pc.list_parent_indices(ids).filter(
            pc.equal(ids.values, self.segmenter.unk_id())
        )
        for word_idx in unk_word_indices.unique().to_pylist():
            pieces = self.segmenter.encode(distinct_words[word_idx], out_type=str)
            lengths[list_offsets[word_idx] : list_offsets[word_idx + 1]] = [
                len(piece.encode()) for piece in pieces
            ]
        per_word = (ids, pa.ListArray.from_arrays(ids.offsets, lengths))
        return tuple(
            values.take(words.indices).flatten().to_numpy() for values in per_word
        )


@lru_cache(maxsize=2)
def load_model(model_file: bytes) -> PieceModel:
    """Parse a serialised model, caching the result per process."""
    return PieceModel(model_file)


def _find_word_starts(content: bytes) -> np.ndarray:
    """Return the start offset of each run of space markers."""
    byte_values = np.frombuffer(content, np.uint8)
    marker_offsets = np.flatnonzero(byte_values == SPACE_MARK[0])
    marker_offsets = marker_offsets[
        (byte_values[marker_offsets + 1] == SPACE_MARK[1])
        & (byte_values[marker_offsets + 2] == SPACE_MARK[2])
    ]
    return marker_offsets[
        np.diff(marker_offsets, prepend=marker_offsets[:1]) != len(SPACE_MARK)
    ]


def _fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        value, offset = (
            (WIRE_TYPE_WIDTHS[wire_type], offset)
            if wire_type in WIRE_TYPE_WIDTHS
            else _read_varint(message, offset)
        )
        if wire_type != VARINT:
            value, offset = message[offset : offset + value], offset + value
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = offset + 1
    while message[end - 1] & 0x80:
        end += 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[offset:end])),
        end,
    )


def _get_last_field_value(
    fields: dict[int, list[int | bytes]], field_number: int, default: int | bytes
) -> int | bytes:
    return fields[field_number][-1] if fields[field_number] else default
