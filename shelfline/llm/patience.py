"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

Pair = tuple[int, int]


def align(template: Sequence[str], text: Sequence[str]) -> list[Pair]:
    """Return the (template, text) positions of the aligned words, in ascending order.

    Words that occur exactly once in each sequence are anchors, and the longest subsequence of anchors in the
    same order on both sides is kept. Each gap is then aligned the same way, since more words are unique there.
    """
    pairs: list[Pair] = []
    gaps = [(0, len(template), 0, len(text))]
    while gaps:
        start, end, text_start, text_end = gaps.pop()
        # Extend matches outwards from anchors. The text boundaries are arbitrary, so they are not used as anchors.
        while (
            start
            and start < end
            and text_start < text_end
            and template[start] == text[text_start]
        ):
            pairs.append((start, text_start))
            start, text_start = start + 1, text_start + 1
        while (
            start < end < len(template)
            and text_start < text_end
            and template[end - 1] == text[text_end - 1]
        ):
            end, text_end = end - 1, text_end - 1
            pairs.append((end, text_end))
        if start == end or text_start == text_end:
            continue

        template_positions, text_positions = _index_unique_words(
            template, start, end
        ), _index_unique_words(text, text_start, text_end)
        anchors = longest_increasing_subsequence(
            [
                (pos, text_positions[word])
                for word, pos in template_positions.items()
                if word in text_positions
            ]
        )
        pairs += anchors
        if anchors:
            boundaries = [(start - 1, text_start - 1), *anchors, (end, text_end)]
            gaps += [
                (left[0] + 1, right[0], left[1] + 1, right[1])
                for left, right in zip(boundaries, boundaries[1:])
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _index_unique_words(words: Sequence[str], start: int, end: int) -> dict[str, int]:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}
