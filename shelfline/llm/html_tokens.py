"""Tokenize possibly malformed HTML into a balanced stream of block-level tags and text runs."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
# Matches a comment, a declaration, an element that never contains page text, or a tag. Any may be truncated.
MARKUP_RE = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?"
    r"|(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({ATTRIBUTES_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# References this long are not valid code points, and can exceed Python's limit for parsing integers.
OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{20,};?")
HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
# Tags that separate text runs but are not emitted as tokens.
BREAK_TAGS = set(
    "area base body col embed head hr html input link meta param track".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "option": {"option"},
}
# As in browsers, elements beyond a maximum depth are flattened. Their text is preserved.
MAX_DEPTH = 80

# Markup cues for an element's role in the page. Boilerplate hints in classes and ids only yield SUSPECT,
# because they also appear on page-level containers, e.g. "has-sidebar".
ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
SUSPECT = "suspect"
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer iframe menu nav noscript object select svg template video".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog complementary contentinfo dialog menu menubar navigation search".split()
)
HEADER_NAMES = {"header", "masthead"}
BOILERPLATE_HINT_NAMES = set(
    "ad adbox ads adsbygoogle adslot alert aside foot gdpr login modal navbar navigation pager promo related replies "
    "reply respond share sharing side signup social subscribe toolbar topbar widget".split()
)
# Hints that also match as substrings, e.g. in "commentlist" or "topnav".
BOILERPLATE_HINT_RE = re.compile(
    "advert|banner|breadcrumb|comment(?!ar)|consent|cookie|copyright|disclaimer|disqus|footer|menu$|nav$|newsletter"
    "|notice|pagination|popup|sidebar|sponsor"
)


class Tag(NamedTuple):
    """A start tag: its name, its first class or its id with numeric identifiers removed, and its role cue."""

    name: str
    style: str = ""
    cue: str = ""


class Text(NamedTuple):
    """A text run with character references decoded and whitespace collapsed."""

    content: str
    is_mostly_links: bool


END_TAG = Tag("/")


def tokenize(html: str) -> Iterator[Tag | Text]:
    """Yield start tags, text runs and one ``END_TAG`` per start tag. Inline markup is flattened into the text."""
    tag_stack: list[str] = []
    open_counts: Counter[str] = Counter()
    parts = MARKUP_RE.split(html)
    text_buffer = [_decode_entities(parts[0].removeprefix("\ufeff"))]
    link_chars = 0
    in_link = False

    def close_tag() -> Tag:
        open_counts[tag_stack.pop()] -= 1
        return END_TAG

    for closing_slash, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if name:
            tag = _parse_tag(name, attributes)
            name = tag.name
            if name == "a":
                in_link = not closing_slash
            if name == "br":
                text_buffer.append(" ")
            elif (
                name not in INLINE_TAGS
                or open_counts[name]
                or (tag.cue and not open_counts["pre"] and name != "img")
            ):
                yield from _to_text_tokens(text_buffer, link_chars)
                text_buffer, link_chars = [], 0
                if closing_slash:
                    remaining_open = max(open_counts[name] - 1, 0)
                    while open_counts[name] > remaining_open:
                        in_link = False
                        yield close_tag()
                elif name not in BREAK_TAGS and not (
                    tag.cue and attributes.endswith("/")
                ):
                    while tag_stack and _is_implicitly_closed_by(tag_stack[-1], name):
                        yield close_tag()
                    if len(tag_stack) < MAX_DEPTH:
                        tag_stack.append(name)
                        open_counts[name] += 1
                        yield tag
        if text:
            text_buffer.append(_decode_entities(text))
            link_chars += len(text_buffer[-1].strip()) if in_link else 0
    yield from _to_text_tokens(text_buffer, link_chars)
    yield from [END_TAG] * len(tag_stack)


def _decode_entities(text: str) -> str:
    return unescape(OVERLONG_CHAR_REF_RE.sub("\ufffd", text)) if "&" in text else text


def _to_text_tokens(text_buffer: list[str], link_chars: int) -> list[Text]:
    content = " ".join("".join(text_buffer).split())
    return [Text(content, 2 * link_chars > len(content))] if content else []


def _is_implicitly_closed_by(open_name: str, name: str) -> bool:
    return (
        open_name == "p" and name not in INLINE_TAGS
    ) or open_name in IMPLIED_END_TAGS.get(name, ())


@lru_cache(maxsize=4096)
def _parse_tag(name: str, attributes: str) -> Tag:
    name = name.lower()
    attrs = {
        key: value.strip("\"'")
        for key, value in ATTRIBUTE_RE.findall(attributes.lower())
    }
    class_and_id = f"{attrs.get('class', '')} {attrs.get('id', '')}"
    keywords = set(re.findall("[a-z]+", class_and_id))
    role = attrs.get("role")
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    )

    if name in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or is_hidden:
        cue = FURNITURE
    elif MAIN in (name, role):
        cue = MAIN
    elif name in HEADING_TAGS:
        cue = ""
    elif name == "header" or role == "banner" or keywords & HEADER_NAMES:
        cue = HEADER
    elif (
        name == "form"
        or keywords & BOILERPLATE_HINT_NAMES
        or any(map(BOILERPLATE_HINT_RE.search, keywords))
    ):
        cue = SUSPECT
    else:
        cue = (
            ARTICLE
            if ARTICLE in (name, role) or attrs.get("itemprop") == "articlebody"
            else ""
        )
    # Strip numeric identifiers, e.g. in "post-1234": they are page-specific and not part of the template.
    return Tag(
        name, re.sub(r"[-_]\d+|\d{3,}", "", "".join(class_and_id.split()[:1])), cue
    )
