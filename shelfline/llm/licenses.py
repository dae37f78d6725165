"""Detect license statements in documents by aligning them with known license templates."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfline.llm.batches import apply_text_udf
from shelfline.llm.license_templates import CATEGORIES, DEFAULT_TEMPLATES, Template
from shelfline.llm.patience import align

MIN_COVERAGE = 0.8
# Maximum ratio of the words a match spans to the words aligned with its template.
MAX_SPAN_RATIO = 1.5

WORD_PATTERN = re.compile(r"[^\W_]+")
MATCHES_SCHEMA = "array<struct<license: string, category: string, coverage: double, start: bigint, end: bigint>>"


class LicenseMatch(NamedTuple):
    """A template match, with the fraction of template words aligned and their span in code points."""

    license: str
    category: str
    coverage: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan the full text of each ``(doc_id, text)`` row for licenses, without a shuffle.

    Matching ignores case, punctuation and line breaks. Returns one row per input row (none for empty input):

    - ``doc_id``: passed through unchanged; may be null or duplicated;
    - ``licenses``: the distinct identifiers found, sorted;
    - ``license``, ``category`` and ``coverage`` of the most restrictive match, or nulls if there is none;
    - ``matches``: a ``LicenseMatch`` for every statement, in text order.

    A null or empty text has no matches. Overlapping matches are resolved by score (matched words minus
    missing words), with ties going to the earlier template. A category outside ``CATEGORIES`` ranks lowest.

    Args:
        min_coverage: Minimum fraction of a template's words that must align.
    """
    scanner = LicenseScanner(templates, min_coverage)
    arrow_type = to_arrow_type(DataType.fromDDL(MATCHES_SCHEMA))

    def scan_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [scanner.scan(text.decode(errors="replace")) for text in texts], arrow_type
        )

    def build_sort_key(match: Column) -> Column:
        return struct(
            array_position(lit(CATEGORIES), match["category"]),
            match["coverage"],
            match.alias("match"),
        )

    return (
        docs.select(
            "doc_id",
            apply_text_udf(docs.sparkSession, scan_batch, MATCHES_SCHEMA).alias(
                "matches"
            ),
        )
        .withColumn("licenses", sort_array(array_distinct("matches.license")))
        .withColumn(
            "strictest", array_max(transform("matches", build_sort_key))["match"]
        )
        .select(
            "doc_id",
            "licenses",
            "strictest.license",
            "strictest.category",
            "strictest.coverage",
            "matches",
        )
    )


class LicenseScanner:
    """Aligns each template with the text windows that contain enough of its words to match."""

    def __init__(
        self,
        templates: Sequence[Template] = DEFAULT_TEMPLATES,
        min_coverage: float = MIN_COVERAGE,
    ) -> None:
        self.templates = list(templates)
        self.words = [_tokenize(template.wording) for template in templates]
        if not (0 < min_coverage <= 1 and all(self.words)):
            raise ValueError(
                "the coverage must be in (0, 1], and every template must have a word"
            )
        self.required = [
            _get_required_positions(template.wording) for template in templates
        ]
        self.needed = np.array(
            [math.ceil(round(min_coverage * len(words), 9)) for words in self.words]
        )
        self.vocabulary = frozenset(word for words in self.words for word in words)
        self.counts = {
            word: np.array([words.count(word) for words in self.words])
            for word in self.vocabulary
        }

    def scan(self, text: str) -> list[LicenseMatch]:
        """Return the best non-overlapping matches, in text order."""
        words = _tokenize(text)
        present_words = self.vocabulary.intersection(words)
        alignments = {
            alignment
            for template_idx in np.flatnonzero(
                sum(map(self.counts.get, present_words)) >= self.needed
            )
            if all(
                self.words[template_idx][pos] in present_words
                for pos in self.required[template_idx]
            )
            for alignment in self._alignments(template_idx, words)
        }
        spans = (
            [word.span() for word in WORD_PATTERN.finditer(text)] if alignments else []
        )
        is_covered, matches = bytearray(len(spans)), []
        for _, _, template_idx, first, last, coverage in sorted(alignments):
            if not any(is_covered[first : last + 1]):
                is_covered[first : last + 1] = [1] * (last + 1 - first)
                template = self.templates[template_idx]
                matches.append(
                    LicenseMatch(
                        template.license,
                        template.category,
                        coverage,
                        spans[first][0],
                        spans[last][1],
                    )
                )
        return sorted(matches, key=lambda match: match.start)

    def _alignments(self, template_idx: int, words: list[str]) -> Iterator[tuple]:
        """Yield a template's matches as tuples that sort from best to worst."""
        template = self.words[template_idx]
        min_words = self.needed[template_idx]
        for start, end in _find_candidate_windows(template, words, min_words):
            pairs = align(template, words[start:end])
            if len(pairs) >= min_words and self.required[template_idx] <= {
                pos for pos, _ in pairs
            }:
                first = start + pairs[0][1]
                last = start + pairs[-1][1]
                if last - first + 1 <= MAX_SPAN_RATIO * len(pairs):
                    yield len(template) - 2 * len(
                        pairs
                    ), last - first, template_idx, first, last, len(pairs) / len(
                        template
                    )


def _find_candidate_windows(
    template: list[str], words: list[str], min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield overlapping windows with at least ``min_words`` template words. Every match lies within one.

    Words are far more likely to be unique in a window than in a whole document. A narrow window is also
    tried, so that a statement still has anchors when it is adjacent to another statement.
    """
    template_counts = Counter(template)
    positions = [pos for pos, word in enumerate(words) if word in template_counts]
    step, covered_to = len(template) // 8, -1
    window_size = int(MAX_SPAN_RATIO * len(template)) + step
    for start, min_end in zip(positions, positions[min_words - 1 :]):
        if start > covered_to and min_end < start + window_size:
            covered_to = start + step
            for end in (start + len(template), start + window_size):
                if (Counter(words[start:end]) & template_counts).total() >= min_words:
                    yield start, end


def _tokenize(text: str) -> list[str]:
    # Dotted capital I is the only character that expands when lowercased, which would misalign words and spans.
    return WORD_PATTERN.findall(
        text.replace("İ", "I").lower().replace("licence", "license")
    )


def _get_required_positions(template_text: str) -> set[int]:
    segments = re.split(r"[\[\]]", template_text)
    is_required = [
        i % 2 == 1 for i, segment in enumerate(segments) for _ in _tokenize(segment)
    ]
    return {pos for pos, required in enumerate(is_required) if required}
