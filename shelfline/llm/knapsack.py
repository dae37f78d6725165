"""Fit whole documents to a token budget, using only a histogram of document lengths."""

import numpy as np

# Portion of the budget solved by dynamic programming. Regardless of corpus size, the DP table is
# bounded by twice this value plus twice the maximum document length.
EXACT_TOKENS = 1 << 16


def fit_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    seed: int,
    exact_tokens: int = EXACT_TOKENS,
) -> np.ndarray:
    """Return how many documents of each length to select to get as close to the budget as possible.

    ``lengths`` must be in ascending order. All but ``exact_tokens`` of the budget is allocated
    proportionally, which preserves the length distribution. The remainder is solved as a bounded
    knapsack over the unselected documents.
    """
    selected = _allocate_proportionally(lengths, counts, max(budget - exact_tokens, 0))
    return selected + nearest_subset_sum(
        lengths, counts - selected, budget - int(selected @ lengths), seed
    )


def nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return counts, capped by ``counts``, whose total length is closest to the budget. Ties go to the lower total."""
    max_sum = budget + min(budget, int(lengths.max(initial=0)))
    items = [
        (length_index, quantity)
        for length_index in np.random.default_rng(seed).permutation(
            np.flatnonzero(lengths)
        )
        for quantity in _binary_split(
            int(min(counts[length_index], max_sum // lengths[length_index]))
        )
    ]

    # Recording the first item to reach each sum is enough to backtrack, and avoids one DP row per item.
    reachable = np.arange(max_sum + 1) == 0
    backpointers = np.zeros(max_sum + 1, np.int32)
    for item_index, (length_index, quantity) in enumerate(items):
        if reachable[budget]:
            break
        weight = quantity * lengths[length_index]
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        length_index, quantity = items[backpointers[total]]
        selected[length_index] += quantity
        total -= quantity * lengths[length_index]
    return selected


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate the budget proportionally, longest first, rounding down and carrying the remainder forward."""
    selected = np.zeros_like(counts)
    total_tokens = int(lengths @ counts)
    cumulative_tokens = 0
    allocated_tokens = 0
    for length_index in np.flatnonzero(lengths)[::-1]:
        length = int(lengths[length_index])
        count = int(counts[length_index])
        cumulative_tokens += length * count
        selected[length_index] = quota = min(
            count,
            (budget * cumulative_tokens // total_tokens - allocated_tokens) // length,
        )
        allocated_tokens += quota * length
    return selected


def _binary_split(count: int) -> list[int]:
    """Split ``count`` into powers of two and a remainder, whose subset sums cover 0 to ``count``."""
    powers = [1 << exponent for exponent in range(count.bit_length() - 1)]
    return [*powers, count - sum(powers)] if count else []
