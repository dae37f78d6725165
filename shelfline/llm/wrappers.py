"""Infer a site's template as a union-free regular expression (after Crescenzi et al., "RoadRunner").

A *wrapper* is a tree of terms: elements, text slots, and groups of consecutive terms. Any term may
be optional or repeated, but there is no alternation. A single page yields a wrapper specific to that
page, and ``merge`` generalises two wrappers by aligning them and resolving each mismatch:

- different texts at the same position become a variable slot;
- an unmatched term that resembles its neighbour marks that neighbour as repeated;
- any other term that is missing from one side becomes optional.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import groupby
from typing import NamedTuple

from xxhash import xxh64_intdigest

from shelfline.llm.html_tokens import ARTICLE, END_TAG, Tag, Text

ROOT, TEXT, LINKS = Tag("#page"), Tag("#text"), Tag("#links")
GROUP_TAG = "#group"

# Without a class, a short run of these tags may just be the fixed columns of a layout. They count as
# repeated only in a longer run, or after a mismatch with another page.
LAYOUT_TAGS = {"div", "table", "td", "tr"}
MIN_REPEAT_RUN = 5
MAX_GROUP_LENGTH = 4


class Term(NamedTuple):
    """A node in a wrapper tree, with statistics from the pages that it was inferred from."""

    tag: Tag
    children: tuple["Term", ...] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 0
    occurrences: int = 1
    chars: int = 0
    # Hash of the slot's content if it is identical on every page seen so far, otherwise None.
    constant: int | None = None
    # Indices of the current page's tokens that the term matches. Empty in a stored wrapper.
    tokens: tuple[int, ...] = ()


def infer_page_wrapper(tokens: Iterable[Tag | Text]) -> Term:
    """Infer a wrapper from one page's token stream, collapsing obvious repeats."""
    stack: list[tuple[Tag, int, list[Term]]] = []
    siblings: list[Term] = []
    for index, token in enumerate(tokens):
        if isinstance(token, Text):
            tag = LINKS if token.is_mostly_links else TEXT
            digest = xxh64_intdigest(token.content.encode())
            siblings.append(
                Term(tag, chars=len(token.content), constant=digest, tokens=(index,))
            )
        elif token is END_TAG:
            children = _collapse_repeats(siblings)
            tag, start_index, siblings = stack.pop()
            siblings.append(Term(tag, children, tokens=(start_index,)))
        else:
            stack.append((token, index, siblings))
            siblings = []
    return Term(ROOT, _collapse_repeats(siblings), tokens=(-1,))


def merge(ours: Term, theirs: Term) -> Term:
    """Merge two terms with the same tag into one that matches everything either of them does."""
    constant = ours.constant if ours.constant == theirs.constant else None
    if ours.constant and not (ours.pages or theirs.pages):
        # Repeats within one page do not indicate whether the content varies across pages.
        constant = (ours.constant + theirs.constant) % 2**64
    return Term(
        ours.tag,
        _align(ours.children, theirs.children),
        ours.optional or theirs.optional,
        ours.repeated or theirs.repeated,
        ours.pages + theirs.pages,
        ours.occurrences + theirs.occurrences,
        ours.chars + theirs.chars,
        constant,
        ours.tokens + theirs.tokens,
    )


def expression(term: Term) -> str:
    """Format a term as a regular expression, such as ``ul(li(#links)+)?``."""
    name = "" if term.tag.name == GROUP_TAG else ".".join(filter(None, term.tag))
    inner = f"({' '.join(map(expression, term.children))})" if term.children else ""
    return name + inner + ["", "?", "+", "*"][term.optional + 2 * term.repeated]


def iter_subtree(term: Term) -> Iterator[Term]:
    """Yield a term and all its descendants."""
    stack = [term]
    while stack:
        yield (term := stack.pop())
        stack += term.children


def get_page_skeleton(page: Term) -> list[Tag]:
    """Return a page's outermost tags, down to the first level with siblings or to its article."""
    tags = [child.tag for child in page.children]
    return (
        tags + get_page_skeleton(page.children[0])
        if len(tags) == 1 and tags[0].cue != ARTICLE
        else tags
    )


def as_evidence(page: Term) -> Term:
    """Prepare a page wrapper for merging into a site wrapper: set each term's page count to 1 and clear its tokens."""
    return page._replace(
        children=tuple(map(as_evidence, page.children)), pages=1, tokens=()
    )


def to_json(wrapper: Term) -> str:
    """Serialize a site's wrapper to JSON."""
    return json.dumps(wrapper, separators=(",", ":"))


def from_json(stored: str) -> Term:
    """Deserialize a wrapper produced by ``to_json``."""

    def parse_term(fields: list) -> Term:
        tag, children, *attributes, tokens = fields
        return Term(
            Tag(*tag), tuple(map(parse_term, children)), *attributes, tuple(tokens)
        )

    return parse_term(json.loads(stored))


def _get_prefix_tags(term: Term) -> tuple[Tag, ...]:
    """Return the tags that every match of a term begins with."""
    tags = []
    while term:
        tags.append(term.tag)
        term = next((child for child in term.children if not child.optional), None)
    return tuple(tags)


def _repeat_key(term: Term) -> Hashable:
    """Return the key that terms must share to count as repeats of each other."""
    return _get_prefix_tags(term) if _is_layout(term) else term.tag


def _is_layout(term: Term) -> bool:
    return term.tag.name in LAYOUT_TAGS and not term.tag.style


def _merge_repeated_terms(terms: Sequence[Term]) -> Term:
    """Merge a run of terms into one, marking it as repeated if the run has more than one term."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return merge(
        _merge_repeated_terms(terms[:mid]), _merge_repeated_terms(terms[mid:])
    )._replace(repeated=True)


def _collapse_repeats(terms: list[Term]) -> tuple[Term, ...]:
    """Collapse runs of a single term, then repeats of short patterns, such as a heading and its paragraphs."""
    if len(terms) < 2:
        return tuple(terms)
    collapsed: Sequence[Term] = []
    for _, (*run,) in groupby(terms, _repeat_key):
        collapsed += (
            run
            if _is_layout(run[0]) and len(run) < MIN_REPEAT_RUN
            else [_merge_repeated_terms(run)]
        )
    tags = [term.tag for term in collapsed]
    repeated_patterns = (
        tuple(tags[start : start + size])
        for size in range(2, MAX_GROUP_LENGTH + 1)
        for start in range(len(tags) - 2 * size + 1)
        if tags[start : start + size] == tags[start + size : start + 2 * size]
    )
    return _group_matching_runs(
        collapsed,
        {pattern for pattern in repeated_patterns if len(set(pattern)) == len(pattern)},
    )


def _group_matching_runs(
    terms: Sequence[Term], patterns: set[tuple[Tag, ...]]
) -> tuple[Term, ...]:
    """Group each run of terms whose tags match one of the patterns one or more times."""
    if not patterns:
        return tuple(terms)
    tags, grouped, start = tuple(term.tag for term in terms), [], 0
    while start < len(terms):
        windows = (
            tags[start : start + size] for size in range(2, MAX_GROUP_LENGTH + 1)
        )
        pattern, matches = (
            next((window for window in windows if window in patterns), ()),
            [],
        )
        tag = Tag(GROUP_TAG, " ".join(".".join(member) for member in pattern))
        while pattern and tags[start : start + len(pattern)] == pattern:
            members = tuple(terms[start : start + len(pattern)])
            matches.append(
                Term(tag, members, pages=members[0].pages, tokens=members[0].tokens[:1])
            )
            start += len(pattern)
        grouped.append(_merge_repeated_terms(matches) if matches else terms[start])
        start += not matches
    return tuple(grouped)


def _get_group_patterns(terms: Sequence[Term]) -> set[tuple[Tag, ...]]:
    return {
        tuple(child.tag for child in term.children)
        for term in terms
        if term.tag.name == GROUP_TAG
    }


def _align(ours: tuple[Term, ...], theirs: tuple[Term, ...]) -> tuple[Term, ...]:
    if [term.tag for term in ours] == [term.tag for term in theirs]:
        return tuple(map(merge, ours, theirs))
    patterns = _get_group_patterns(ours) | _get_group_patterns(theirs)
    ours, theirs = _group_matching_runs(ours, patterns), _group_matching_runs(
        theirs, patterns
    )
    aligned: list[Term] = []
    previous_unmatched = False
    for pair in _pair_unmatched_terms(
        [*_pair_terms_by_keys(ours, theirs, [_get_prefix_tags, lambda term: term.tag])],
        theirs,
    ):
        is_unmatched = len(pair) == 1
        term = pair[0]._replace(optional=True) if is_unmatched else merge(*pair)
        if (
            aligned
            and (is_unmatched or previous_unmatched)
            and _repeat_key(aligned[-1]) == _repeat_key(term)
        ):
            previous = aligned.pop()
            term = _merge_repeated_terms([previous, term])._replace(
                optional=previous.optional and term.optional
            )
            is_unmatched &= previous_unmatched
        aligned.append(term)
        previous_unmatched = is_unmatched
    return tuple(aligned)


def _pair_unmatched_terms(
    pairs: list[tuple[Term, ...]], theirs: Sequence[Term]
) -> Iterator[tuple[Term, ...]]:
    """Pair unmatched terms whose styled tag occurs on both sides at different positions, if either is optional.

    Terms from different layouts appear in the order they were seen. Leaving them unpaired would split their statistics.
    """
    their_term_ids = set(map(id, theirs))
    unmatched_by_tag: dict[Tag, tuple[list[int], list[int]]] = defaultdict(
        lambda: ([], [])
    )
    for index, (term, *counterpart) in enumerate(pairs):
        if term.tag.style and not counterpart:
            unmatched_by_tag[term.tag][id(term) in their_term_ids].append(index)
    for our_indices, their_indices in unmatched_by_tag.values():
        for our_index, their_index in zip(our_indices, their_indices):
            pair = pairs[our_index] + pairs[their_index]
            if any(term.optional for term in pair):
                pairs[our_index], pairs[their_index] = pair, ()
    return filter(None, pairs)


def _pair_terms_by_keys(
    ours: Sequence[Term],
    theirs: Sequence[Term],
    keys: Sequence[Callable[[Term], Hashable]],
) -> Iterator[tuple[Term, ...]]:
    """Yield terms in order, pairing them by the first key and falling back to later keys for unmatched spans."""
    if not (ours and theirs and keys):
        yield from zip([*ours, *theirs])
        return
    matcher = SequenceMatcher(None, [*map(keys[0], ours)], [*map(keys[0], theirs)])
    for opcode, our_start, our_end, their_start, their_end in matcher.get_opcodes():
        spans = ours[our_start:our_end], theirs[their_start:their_end]
        yield from (
            zip(*spans) if opcode == "equal" else _pair_terms_by_keys(*spans, keys[1:])
        )
