"""Identify the wrapper slots that contain a page's main article.

The primary signals come from the wrapper: how much text a slot holds across the site, and whether it varies.
Markup cues supplement these, and are the only signal for a single-page site.
"""

from collections.abc import Iterator
from operator import itemgetter

from shelfline.llm.html_tokens import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    MAIN,
    SUSPECT,
)
from shelfline.llm.wrappers import GROUP_TAG, LINKS, TEXT, Term, iter_subtree

PARAGRAPH_TAGS = {"p", "pre", "blockquote", *HEADING_TAGS}
# Elements treated as part of a larger article unless they have their own headline.
ARTICLE_PART_TAGS = {
    "section",
    "figure",
    "figcaption",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
}
# Text that is constant across this many different articles is template text, even inside the article.
MIN_TEMPLATE_PAGES = 3
HEADLINE_BONUS = 4

Path = tuple[Term, ...]


def find_article_tokens(page: Term, keep_template: bool = False) -> list[int]:
    """Return the token indices of the article text, given a page merged with its wrapper.

    Args:
        keep_template: Include text inside the article that appears to be template text.
    """
    paths = list(_iter_content_paths((page,)))
    path = _expand_to_article(max(paths, key=_score_candidate))
    min_template_pages = (
        float("inf") if keep_template else max(MIN_TEMPLATE_PAGES, path[-1].pages / 2)
    )
    # If most of the article is constant, the pages are duplicates of one article.
    if (
        sum(
            term.chars if _is_template_text(term, min_template_pages) else -term.chars
            for term in iter_subtree(path[-1])
        )
        > 0
    ):
        min_template_pages = float("inf")
    tokens = sorted(_iter_content_tokens(path[-1], min_template_pages))
    if tokens and not _contains_headline(path[-1]):
        return _find_intro_tokens(paths, before=tokens[0]) + tokens
    return tokens


def find_candidate_tokens(page: Term) -> set[int]:
    """Return the content token indices in elements marked as article or main, falling back to the whole page."""
    elements = (path[-1] for path in _iter_content_paths((page,)))
    marked_elements = [
        element
        for element in elements
        if element.tag.cue in (ARTICLE, MAIN) and not element.repeated
    ]
    return {
        token
        for element in marked_elements or [page]
        for token in _iter_content_tokens(element, float("inf"))
    }


def _find_intro_tokens(paths: list[Path], before: int) -> list[int]:
    """Return the token indices of the last headline before the body and of any sibling paragraphs in between."""
    headlines = [
        (token, path[-2])
        for path in paths
        if _is_headline(path[-1])
        for token in _iter_content_tokens(path[-1], MIN_TEMPLATE_PAGES)
        if token < before
    ]
    if not headlines:
        return []
    headline, parent = max(headlines, key=itemgetter(0))
    sibling_tokens = (
        token
        for slot in _iter_text_slots(parent)
        if not _is_template_text(slot)
        for token in slot.tokens
    )
    return [
        headline,
        *sorted(token for token in sibling_tokens if headline < token < before),
    ]


def _iter_children(term: Term) -> Iterator[Term]:
    """Yield an element's slots and child elements, flattening any groups."""
    for child in term.children:
        if child.tag.name == GROUP_TAG:
            yield from (
                member._replace(repeated=member.repeated or child.repeated)
                for member in _iter_children(child)
            )
        else:
            yield child


def _iter_content_paths(path: Path) -> Iterator[Path]:
    """Yield the paths to this page's non-boilerplate elements."""
    yield path
    for child in _iter_children(path[-1]):
        if (
            child.tokens
            and child.tag not in (TEXT, LINKS)
            and not _is_boilerplate(child)
        ):
            yield from _iter_content_paths((*path, child))


def _is_boilerplate(term: Term) -> bool:
    if term.tag.cue not in (SUSPECT, HEADER):
        return term.tag.cue == FURNITURE
    # An element that contains the main content is a layout container, regardless of its name.
    subtree_tags = {node.tag for node in iter_subtree(term)}
    cues = {tag.cue for tag in subtree_tags}
    has_h1 = any(tag.name == "h1" for tag in subtree_tags)
    return not (
        MAIN in cues or (has_h1 and (term.tag.cue == SUSPECT or ARTICLE in cues))
    )


def _is_template_text(slot: Term, pages: float = 2) -> bool:
    return slot.constant is not None and slot.pages >= pages


def _is_headline(term: Term) -> bool:
    """Return whether a term is an ``h1`` that is not just template text, such as the site name."""
    return term.tag.name == "h1" and not all(map(_is_template_text, term.children))


def _contains_headline(term: Term) -> bool:
    return any(node.tokens and _is_headline(node) for node in iter_subtree(term))


def _iter_text_slots(term: Term) -> Iterator[Term]:
    """Yield the text slots of an element and of its paragraphs."""
    for child in _iter_children(term):
        is_paragraph = child.tag.name in PARAGRAPH_TAGS or (
            child.repeated and [c.tag for c in child.children] == [TEXT]
        )
        if child.tag == TEXT:
            yield child
        elif is_paragraph and not child.tag.cue:
            yield from _iter_text_slots(child)


def _score_candidate(path: Path) -> tuple:
    """Score an element by non-repeated article or main cues, then by its average amount of variable text."""
    element = path[-1]
    slots = list(_iter_text_slots(path[-1]))
    content_cues = {term.tag.cue for term in path if not term.repeated} & {
        ARTICLE,
        MAIN,
    }
    weight = (
        HEADLINE_BONUS if any(map(_is_headline, _iter_children(element))) else 1
    ) / element.occurrences
    variable_chars = sum(slot.chars for slot in slots if not _is_template_text(slot))
    return (
        bool(content_cues),
        weight * variable_chars,
        weight * sum(slot.chars for slot in slots),
    )


def _expand_to_article(path: Path) -> Path:
    """Walk up from the best-scoring element to the article root, which may be the element itself."""
    for cue in (ARTICLE, MAIN):
        cue_depths = [
            depth for depth, term in enumerate(path, 1) if term.tag.cue == cue
        ]
        if cue_depths and (cue == ARTICLE or not _contains_headline(path[-1])):
            return path[: cue_depths[-1]]
    while len(path) > 1 and _is_part_of(path[-1], path[-2]):
        path = path[:-1]
    return path


def _is_part_of(element: Term, parent: Term) -> bool:
    has_matching_sibling = (
        element.tag.style
        and [child.tag for child in _iter_children(parent) if child.tokens].count(
            element.tag
        )
        > 1
    )
    if element.tag.name in PARAGRAPH_TAGS or has_matching_sibling:
        return True
    continues_parent = element.tag == parent.tag and not all(
        map(_is_template_text, _iter_text_slots(parent))
    )
    return (
        element.tag.name in ARTICLE_PART_TAGS or element.repeated or continues_parent
    ) and not _contains_headline(element)


def _iter_content_tokens(element: Term, min_template_pages: float) -> Iterator[int]:
    """Yield the text token indices under an element, excluding boilerplate, menus and template text."""
    is_label = element.tag.name in HEADING_TAGS or element.tag.name in ("th", "dt")
    for child in _iter_children(element):
        if not child.tokens:
            continue
        if child.tag in (TEXT, LINKS):
            is_menu = element.tag.name not in PARAGRAPH_TAGS and all(
                slot.tag != TEXT for slot in _iter_children(element)
            )
            if is_label or not (
                is_menu or _is_template_text(child, min_template_pages)
            ):
                yield from child.tokens
        elif not _is_boilerplate(child):
            yield from _iter_content_tokens(child, min_template_pages)
        elif child.tag.cue == HEADER and element.tag.cue in (ARTICLE, MAIN):
            for headline in (
                node for node in iter_subtree(child) if node.tag.name == "h1"
            ):
                yield from _iter_content_tokens(headline, min_template_pages)
