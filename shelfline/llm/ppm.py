"""Prediction by partial matching (PPM) over bytes, with escape method C and symbol exclusion (Moffat, 1990).

Each n-gram is a byte and its ``order`` preceding bytes, packed into one integer with the most recent
byte in the least significant position. Masking an n-gram's high bytes therefore walks up the context
trie. Each trie level is stored as a few sorted arrays.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from shelfline.llm.batches import CHUNK_BYTES, sliding_uint64

ALPHABET_SIZE = 256


@dataclass(frozen=True)
class TrieLevel:
    """The contexts at one trie depth, with counts of the bytes that followed each."""

    order: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    # Total count of the same bytes in the next shorter context, where they are excluded after an escape.
    totals_in_parent: np.ndarray


def iter_ngram_batches(content: bytes, order: int) -> Iterator[np.ndarray]:
    """Yield the n-grams ending at each byte after the first ``order`` bytes, in batches of bounded size."""
    windows = sliding_uint64(content)[: len(content) - order]
    for start in range(0, len(windows), CHUNK_BYTES):
        yield (windows[start : start + CHUNK_BYTES] >> 8 * (7 - order)).view(np.int64)


def grow_trie(
    trie: Sequence[TrieLevel], ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[TrieLevel]:
    """Extend the trie to depth ``order``. ``ngrams`` must include every n-gram seen in the new contexts."""
    levels = list(trie)
    for depth in range(len(levels), order + 1):
        level_ngrams, ngram_indices = np.unique(
            _truncate_ngrams(ngrams, depth), return_inverse=True
        )
        level_counts = np.bincount(ngram_indices, counts)
        contexts, context_indices, num_distinct = np.unique(
            level_ngrams >> 8, return_inverse=True, return_counts=True
        )
        parent_counts = np.zeros(len(level_ngrams))
        if levels:
            (parent_counts,) = _look_up(
                levels[-1].grams,
                _truncate_ngrams(level_ngrams, depth - 1),
                levels[-1].counts,
            )
        totals = np.bincount(context_indices, level_counts)
        totals_in_parent = np.bincount(context_indices, parent_counts)
        levels.append(
            TrieLevel(
                depth,
                level_ngrams,
                level_counts,
                contexts,
                totals,
                num_distinct,
                totals_in_parent,
            )
        )
    return levels


def compute_code_lengths(trie: Sequence[TrieLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given its context.

    The longest known context is tried first. A context with ``d`` distinct bytes and a total count of ``n``
    escapes to the next shorter one with probability ``d / (n + d)``. Bytes ruled out by a longer context
    are excluded. After escaping the empty context, all remaining bytes are equally likely.
    """
    probability = np.ones(len(ngrams))
    pending = np.ones(len(ngrams), bool)
    excluded_total = num_excluded = np.zeros(len(ngrams))
    for level in reversed(trie):
        truncated = _truncate_ngrams(ngrams, level.order)
        (count,) = _look_up(level.grams, truncated, level.counts)
        total, num_distinct, total_in_parent = _look_up(
            level.contexts,
            truncated >> 8,
            level.totals,
            level.distinct,
            level.totals_in_parent,
        )
        num_candidates = num_distinct - num_excluded
        is_active = pending & (num_candidates > 0)
        denominator = total - excluded_total + num_candidates
        probability[is_active] *= (
            np.where(count > 0, count, num_candidates)[is_active]
            / denominator[is_active]
        )
        pending &= count == 0
        excluded_total = total_in_parent
        num_excluded = num_distinct
    probability[pending] /= ALPHABET_SIZE - num_excluded[pending]
    return -np.log2(probability)


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (ALPHABET_SIZE ** (order + 1) - 1)


def _look_up(
    keys: np.ndarray, query_keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Return each column's values for ``query_keys``, with zero for any missing from the sorted ``keys``."""
    indices = np.searchsorted(keys, query_keys)
    indices[np.append(keys, -1)[indices] != query_keys] = len(keys)
    return [np.append(column, 0)[indices] for column in columns]
