"""Split texts into passages and extract numeric features that depend only on each passage's source text."""

import numpy as np

from shelfline.llm.batches import sliding_uint64, lengths_to_offsets

PASSAGE_WORDS = 64

# Byte classes, numbered from 1: space, line break, lowercase, uppercase, digit, sentence punctuation and
# non-ASCII. Any other byte is a symbol, class 0.
BYTE_CLASSES = [
    b" \t",
    b"\n\v\f\r",
    range(97, 123),
    range(65, 91),
    range(48, 58),
    b".,;:?'\"()-",
    range(128, 256),
]
NUM_BYTE_CLASSES = len(BYTE_CLASSES) + 1
BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)

WORD_LENGTH_BINS = 16
REPEAT_NGRAM_SIZES = (1, 2, 5)
NUM_FEATURES = NUM_BYTE_CLASSES**2 + WORD_LENGTH_BINS + 2 * len(REPEAT_NGRAM_SIZES) + 3

# Words are hashed to ids below this value. Id 0 is reserved for padding short passages.
WORD_HASH_BUCKETS = 1 << 16
PASSAGE_DTYPE = np.dtype(
    [("features", np.float32, NUM_FEATURES), ("words", np.uint16, PASSAGE_WORDS)]
)

# Fibonacci hashing multiplier, an odd constant with well-distributed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``PASSAGE_DTYPE`` records for all texts and the number of passages per text.

    Each text's words are split evenly into non-overlapping passages. A text with no words yields one
    empty passage. Features are based on the relative frequencies of byte-class bigrams, word lengths and
    repeated word n-grams, plus the lengths of the passage and its text.
    """
    content = b"".join(b"\n" + text for text in texts) + b"\n"
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    byte_classes = np.frombuffer(content.translate(BYTE_CLASS_TABLE), np.uint8)
    boundaries = np.flatnonzero(np.diff((byte_classes == 1) | (byte_classes == 2))) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    word_offsets = np.searchsorted(starts, text_starts)
    words_per_text = np.diff(word_offsets)
    passages_per_text = np.maximum(-(-words_per_text // PASSAGE_WORDS), 1)
    passage_offsets = lengths_to_offsets(passages_per_text)
    text_ids = np.repeat(np.arange(len(texts)), words_per_text)
    passage_ids = (
        passage_offsets[text_ids]
        + (np.arange(len(starts)) - word_offsets[text_ids])
        * passages_per_text[text_ids]
        // words_per_text[text_ids]
    )
    num_passages = passage_offsets[-1]
    words_per_passage = np.bincount(passage_ids, minlength=num_passages)
    passage_starts = np.append(starts, len(content) - 1)[
        lengths_to_offsets(words_per_passage)
    ]
    passage_starts[passage_offsets] = text_starts

    def compute_sqrt_frequencies(
        group_ids: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            group_ids * num_bins + values, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    word_hashes = _hash_words(content.lower(), starts, lengths)
    features = [
        compute_sqrt_frequencies(
            np.repeat(np.arange(num_passages), np.diff(passage_starts)),
            byte_classes[:-1] * NUM_BYTE_CLASSES + byte_classes[1:],
            NUM_BYTE_CLASSES**2,
        ),
        compute_sqrt_frequencies(
            passage_ids, np.minimum(lengths, WORD_LENGTH_BINS) - 1, WORD_LENGTH_BINS
        ),
        np.log1p(words_per_passage),
        np.log1p(np.repeat(words_per_text, passages_per_text)),
    ]
    for ngram_size in REPEAT_NGRAM_SIZES:
        prev_positions = _find_previous_occurrences(
            word_hashes,
            np.arange(len(word_hashes)) - word_offsets[text_ids],
            ngram_size,
        )
        is_repeat = prev_positions >= word_offsets[text_ids]
        flags = [is_repeat, is_repeat & (passage_ids[prev_positions] == passage_ids)]
        if ngram_size == 1:
            flags.append(
                is_repeat & (prev_positions == np.arange(len(word_hashes)) - 1)
            )
        features += [
            compute_sqrt_frequencies(passage_ids, flag, 2)[:, 1] for flag in flags
        ]

    passages = np.zeros(num_passages, PASSAGE_DTYPE)
    passages["features"] = np.column_stack(features)
    passages["words"][
        passage_ids,
        np.arange(len(word_hashes))
        - lengths_to_offsets(words_per_passage)[passage_ids],
    ] = (
        word_hashes % (WORD_HASH_BUCKETS - 1) + 1
    )
    return passages, passages_per_text


def _hash_words(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes."""
    windows = sliding_uint64(content)
    num_bytes = np.minimum(lengths, 8)
    shift_bits = (8 * (8 - num_bytes)).astype(np.uint64)
    prefix = windows[starts] >> shift_bits
    suffix = windows[starts + lengths - num_bytes] >> shift_bits
    return _mix_hash_bits(_mix_hash_bits(prefix + lengths.astype(np.uint64)) + suffix)


def _find_previous_occurrences(
    word_hashes: np.ndarray, positions_in_text: np.ndarray, ngram_size: int
) -> np.ndarray:
    """For the n-gram ending at each word, return the end index of its previous occurrence, or -1 if none."""
    ends = np.flatnonzero(positions_in_text >= ngram_size - 1)
    ngram_hashes = word_hashes[ends]
    for lag in range(1, ngram_size):
        ngram_hashes = _mix_hash_bits(ngram_hashes) + word_hashes[ends - lag]
    order = np.argsort(ngram_hashes, kind="stable")
    is_repeat = ngram_hashes[order[1:]] == ngram_hashes[order[:-1]]
    prev_positions = np.full(len(word_hashes), -1)
    prev_positions[ends[order[1:][is_repeat]]] = ends[order[:-1][is_repeat]]
    return prev_positions


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = values * HASH_MULTIPLIER
    return values ^ (values >> 32)
