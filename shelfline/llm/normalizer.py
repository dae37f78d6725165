"""SentencePiece text normalisation that tracks the source offset of every output byte.

A model's rules are stored as a *compiled character map*: a double-array trie over the byte strings to be
replaced, followed by their null-terminated replacements. At each position the longest matching rule
applies; if none matches, one character is copied.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfline.llm.batches import concat_ranges

SPACE = ord(" ")
# The marker that represents a space in pieces.
SPACE_MARK = "▁".encode()


class RewriteResult(NamedTuple):
    """The output bytes, the source offset of each byte's rule or character, and offsets that produced no output."""

    content: np.ndarray
    sources: np.ndarray
    vanished: np.ndarray


class CharacterMap:
    """A compiled character map. Each 32-bit unit of its trie packs a label, a leaf flag and an offset."""

    def __init__(self, compiled: bytes) -> None:
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        self.labels = units & 0x800000FF
        self.ends_rule = units & 0x100 > 0
        self.children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self.values = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(compiled[4 + trie_bytes :], np.uint8)
        self.terminators = np.flatnonzero(self.replacements == 0)

    def longest_matches(
        self, text: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest matching rule's length (0 if none) and replacement offset for each start.

        The trie traversal is vectorised over all starts and advances one byte at a time.
        """
        lengths, values = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        depth = 0
        # No rule contains a null byte, so this sentinel ends every traversal.
        text = np.append(text, np.uint8(0))
        while len(active):
            labels = text[starts[active] + depth]
            nodes = self.children[nodes] ^ labels
            has_transition = (self.labels[nodes] == labels) & (labels > 0)
            active = active[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            matched = self.ends_rule[nodes]
            lengths[active[matched]] = depth
            values[active[matched]] = self.values[self.children[nodes[matched]]]
        return lengths, values

    def apply(self, text: np.ndarray) -> RewriteResult:
        """Apply the replacement rules to a text from left to right."""
        is_char_start = text & 0xC0 != 0x80
        if not len(self.labels):
            source_offsets = np.maximum.accumulate(
                np.arange(len(text), dtype=np.int32) * is_char_start
            )
            return RewriteResult(text, source_offsets, source_offsets[:0])

        starts = np.flatnonzero(is_char_start)
        widths = np.diff(starts, append=len(text))
        lengths, values = self.longest_matches(text, starts)
        output_lengths = np.where(
            lengths > 0,
            self.terminators[np.searchsorted(self.terminators, values)] - values,
            widths,
        )
        # A multi-character match consumes its remaining characters, unless it starts inside an earlier match.
        consumed_to = 0
        for char_idx in np.flatnonzero(lengths > widths):
            if char_idx >= consumed_to:
                consumed_to = np.searchsorted(
                    starts, starts[char_idx] + lengths[char_idx]
                )
                output_lengths[char_idx + 1 : consumed_to] = 0
        buffer = np.concatenate([text, self.replacements])
        rewritten = buffer[
            concat_ranges(
                np.where(lengths > 0, len(text) + values, starts), output_lengths
            )
        ]
        return RewriteResult(
            rewritten,
            np.repeat(starts.astype(np.int32), output_lengths),
            starts[output_lengths == 0],
        )


@dataclass(frozen=True)
class Normalizer:
    """A model's character map and whitespace settings."""

    character_map: CharacterMap
    adds_leading_space: bool
    collapses_spaces: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text with spaces escaped, and the source offset of each byte plus the end offset."""
        content, source_offsets, deleted_offsets = self.character_map.apply(
            np.frombuffer(text, np.uint8)
        )
        content_start = 0
        if self.collapses_spaces:
            keep_mask = _get_byte_keep_mask(content, source_offsets)
            content = content[keep_mask]
            source_offsets = source_offsets[keep_mask]
            content_start = min([*source_offsets[:1], *deleted_offsets[:1]], default=0)
        prefix = b" " if self.adds_leading_space and text else b""
        prefixed = prefix + content.tobytes()
        source_offsets = np.concatenate(
            [np.full(len(prefix), content_start), source_offsets, [len(text)]],
            dtype=np.int32,
        )
        widths = 1 + (len(SPACE_MARK) - 1) * (
            np.frombuffer(prefixed + b"\0", np.uint8) == SPACE
        )
        escaped = prefixed.replace(b" ", SPACE_MARK)
        if self.collapses_spaces:
            escaped = escaped.decode().rstrip(SPACE_MARK.decode()).encode()
        return escaped, np.repeat(source_offsets, widths)[: len(escaped) + 1]


def _get_byte_keep_mask(content: np.ndarray, source_offsets: np.ndarray) -> np.ndarray:
    """Return a mask that drops a replacement's leading spaces if it starts the text or follows a space."""
    positions = np.arange(len(content))
    last_non_space = np.maximum.accumulate(np.where(content != SPACE, positions, -2))
    replacement_start = np.searchsorted(source_offsets, source_offsets)
    return last_non_space >= replacement_start - 1
