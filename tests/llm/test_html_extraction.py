"""Tests for per-host wrapper induction and main text extraction. All pages are synthetic."""

import html
import random
import re
from functools import reduce

import pytest

from shelfline.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from shelfline.llm.html_tokens import tokenize
from shelfline.llm.queries import page_main_texts
from shelfline.llm.wrappers import (
    as_evidence,
    iter_subtree,
    expression,
    from_json,
    merge,
    infer_page_wrapper,
    to_json,
)
from tests.llm.corpora import (
    NO_BROADCAST_SETTINGS,
    generate_prose,
    make_df_with_conflicting_columns,
    read_sample_rows,
)
from tests.support import to_multiset, settings, values

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Page layouts with varying markup hints: semantic tags, descriptive class names, or no hints at all.
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
        '<div class="ad">{advert}</div><form><label>Mail</label></form><section id="comments">{comments}</section>'
        "</article></main><aside><article><p>{advert}</p></article></aside><footer>{fixed}</footer>"
    ),
    "named": (
        '<form><div class="page has-sidebar"><div id="menu">{menu}</div><div class="cookie-notice">{fixed}</div>'
        '<div class="post"><h1>{title}</h1>{body}</div><div class="sidebar"><p>{advert}</p></div>'
        '<div class="comments">{comments}</div></div></form>'
    ),
    "opaque": (
        '<div class="x1">{menu}</div><div class="x2"><p>{fixed}</p></div><div class="x3"><h1>{title}</h1>{body}'
        '<div class="x4">Tell a friend</div></div><div class="x5"><p>{advert}</p></div><div class="x6">{comments}</div>'
    ),
    "split": "<div class=a><h1>{title}</h1><div class=b>{body}</div><div class=c>{comments}</div></div><p>{fixed}",
    "bare": "<div>{menu}</div><div>{fixed}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div><div>{fixed}",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}<tr><td>{fixed}</table>",
}


def make_page(layout, seed):
    """Generate a page and return its HTML and expected main text."""
    rng = random.Random(seed)
    tags = ["p", "p", "p", "h2", "blockquote"]
    blocks = [
        (rng.choice(tags), generate_prose(30, seed * 99 + n))
        for n in range(1 + seed % 9)
    ]
    title = generate_prose(5, seed)
    content = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
        menu=" | ".join(
            f'<a href="/{n}">Section {n}</a>' for n in range(rng.randint(2, 5))
        ),
        advert=generate_prose(12, seed + 1000),
        fixed=generate_prose(400, 5),
        comments="".join(
            f"<div><div>Reader {n}</div><p>{generate_prose(40, seed + n)}</p></div>"
            for n in range(seed % 7)
        ),
    )
    return content, " ".join([title, *(text for _, text in blocks)])


def infer_wrapper(*pages):
    return reduce(
        merge, (as_evidence(infer_page_wrapper(tokenize(content))) for content in pages)
    )


def make_single_host_df(spark, cases):
    return make_df_with_conflicting_columns(
        spark,
        PAGES_SCHEMA,
        [
            (n, f"https://example.com/{n}", content)
            for n, (content, _) in enumerate(cases)
        ],
    )


def count_extraction_errors(spark, cases, wrappers=None):
    """Count the pages of a single host whose extracted text differs from the expected main text."""
    actual = values(
        extract_main_text(make_single_host_df(spark, cases), wrappers),
        "page_id",
        "text",
    )
    return sum(
        text != expected for (_, text), (_, expected) in zip(actual, cases, strict=True)
    )


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<ul><li>a</ul>", "<ul><li>b<li>c</ul>"], "ul(li(#text)+)"),
        (
            ["<h1>a</h1><p>b", "<h1>a</h1><h2>c</h2><p>d"],
            "h1(#text) h2(#text)? p(#text)",
        ),
        (["<div>a</div>", "<div>b</div><div>c</div>"], "div(#text)+"),
        (["<div>a</div><div>b</div>"] * 2, "div(#text) div(#text)"),
        (
            ["<dl><dt>a<dd>b</dl>", "<dl><dt>a<dd>b<dt>c<dd>d<dd>e</dl>", "<dl></dl>"],
            "dl((dt(#text) dd(#text)+)*)",
        ),
    ],
)
def test_mismatches_become_optional_and_repeated_terms(pages, expected):
    assert expression(infer_wrapper(*pages)) == f"#page({expected})"


def test_extracts_main_text_from_every_layout(spark):
    cases = [
        (f"https://{layout}.example.com/{seed}", *make_page(layout, seed))
        for layout in LAYOUTS
        for seed in range(40)
    ]
    rows = [(page_id, url, content) for page_id, (url, content, _) in enumerate(cases)]
    with settings(spark, NO_BROADCAST_SETTINGS):
        actual = dict(
            values(
                extract_main_text(
                    make_df_with_conflicting_columns(spark, PAGES_SCHEMA, rows)
                ),
                "url",
                "text",
            )
        )
    assert actual == {url: text for url, _, text in cases}
    single_partition_wrappers, multi_partition_wrappers = (
        values(
            infer_wrappers(
                make_df_with_conflicting_columns(spark, PAGES_SCHEMA, rows, partitions)
            )
        )
        for partitions in (1, 7)
    )
    assert single_partition_wrappers == multi_partition_wrappers


def test_opaque_layout_requires_multi_page_wrapper():
    content, text = make_page("opaque", 0)
    assert extract_page_text(content.encode()) != text
    assert (
        extract_page_text(
            content.encode(),
            to_json(
                infer_wrapper(*(make_page("opaque", seed)[0] for seed in range(1, 4)))
            ),
        )
        == text
    )


def test_duplicate_pages_are_not_treated_as_boilerplate():
    content, text = make_page("semantic", 3)
    assert (
        extract_page_text(content.encode(), to_json(infer_wrapper(*[content] * 5)))
        == text
    )


@pytest.mark.parametrize("adverts", [1, 20])
@pytest.mark.parametrize("layout", ["semantic", "named", "opaque"])
def test_preserves_text_when_most_pages_are_duplicates(spark, layout, adverts):
    """Only the duplicated article has a blockquote, a list and a code block. Its duplicates may have different adverts."""
    cases, boilerplate = [], generate_prose(400, 5)
    for page_index, article_id in enumerate([0] * 17 + [1, 2, 3]):
        title = generate_prose(5, article_id)
        lead = generate_prose(60, article_id + 10)
        advert = generate_prose(12, 1000 + page_index % adverts)
        body = f"<p>{lead}</p>" + (
            ""
            if article_id
            else "<blockquote>quote</blockquote><ul><li>item</ul><pre>code</pre>"
        )
        content = LAYOUTS[layout].format(
            title=title,
            body=body,
            advert=advert,
            fixed=boilerplate,
            menu="",
            comments="",
        )
        cases.append(
            (content, f"{title} {lead}" + ("" if article_id else " quote item code"))
        )
    assert count_extraction_errors(spark, cases) == 0


def test_preserves_blockquote_when_three_of_four_pages_are_duplicates(spark):
    duplicate = (
        "<article><h1>A</h1><p>long text</p><blockquote>quote</blockquote></article>",
        "A long text quote",
    )
    assert (
        count_extraction_errors(
            spark,
            [duplicate] * 3
            + [("<article><h1>B</h1><p>other text</p></article>", "B other text")],
        )
        == 0
    )


def test_extracts_articles_duplicated_across_two_layouts(spark):
    assert (
        count_extraction_errors(
            spark,
            [
                make_page(layout, seed)
                for layout in ("semantic", "opaque")
                for seed in range(8)
            ],
        )
        == 0
    )


def test_oversized_wrapper_preserves_terms_and_text(spark):
    pages = [
        f'<article><h1>t{n}</h1><p class="{"x" * n}">own {n}</p></article>'
        for n in range(1, 30)
    ]
    cases = [(content, f"t{n} own {n}") for n, content in enumerate(pages, 1)]
    wrappers = infer_wrappers(make_single_host_df(spark, cases), max_terms=10)
    for wrapper_json in values(wrappers.select("wrapper")):
        assert sum(
            term.tag.name == "p" for term in iter_subtree(from_json(wrapper_json))
        ) == len(pages)
    assert count_extraction_errors(spark, cases, wrappers) == 0


def test_detects_template_with_over_1000_terms(spark):
    links = "".join(
        f'<div class="k{n // 30}k{n % 30}"><a href="/{n}">Link {n}</a></div>'
        for n in range(600)
    )
    cases = [
        (content + links, text)
        for content, text in (make_page("opaque", seed) for seed in range(12))
    ]
    assert count_extraction_errors(spark, cases) == 0


@pytest.mark.parametrize(
    "frame", ["{0}", "<nav>Home</nav><div>{0}</div>", '{0}<div class="u{1}u{2}"></div>']
)
def test_extracts_text_from_rare_layouts_on_large_host(spark, frame):
    """Cover page skeletons that are unique per layout, shared by all layouts, or unique per page."""
    cases = []
    for layout_id in range(60):
        for page_index in range(8 if layout_id < 20 else 4):
            content, text = make_page("opaque", len(cases))
            cases.append(
                (
                    frame.format(
                        content.replace('class="x', f'class="l{layout_id}x'),
                        layout_id,
                        page_index,
                    ),
                    text,
                )
            )
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert count_extraction_errors(spark, cases) == 0


@pytest.mark.parametrize(
    ("content", "text"),
    [
        ("no  markup\n at all", "no markup at all"),
        ("<P>a&nbsp;&amp;lt; &#x1F9FF;&copy 1 < 2</P>", "a &lt; \U0001f9ff© 1 < 2"),
        (
            "<p>un<b>bro</b>ken<br>next<!-- <p>no --> line<p><i>open</p></div><p>last",
            "unbroken next line open last",
        ),
        (
            '<title>no</title><script>x="</p><p>no"</script><p title="a>b">yes</p><style>p{}',
            "yes",
        ),
        (
            '<p>a <span class="ad"><span>no</span> no</span>b <span hidden>no</span><a href=/>link</a></p>',
            "a b link",
        ),
        (
            '<article><pre>x <span class="comment"># kept</span></pre><ul><li>a<li><a>b</a></ul>',
            "x # kept a b",
        ),
        (
            "<article><h1>t</h1><table><tr><th>a<th>b<tr><td>1<td>2</table></article><div>no</div>",
            "t a b 1 2",
        ),
        (
            "<div><section><p>one</section><section><p>and two</section></div>",
            "one and two",
        ),
        (
            "<div><div class=b><p>one</div><div class=cookieBox>no</div><div class=b><p>and two</div>",
            "one and two",
        ),
        (
            f"<div><h1>t</h1><p>lead</p><div class=b>{'a' * 50}</div><div class=c>no</div>",
            f"t lead {'a' * 50}",
        ),
        ("<nav>no</nav><article></article><div>no</div>", ""),
        ("<div>a " * 5000, " ".join("a" * 5000)),
        (f"&#{'9' * 5000};", "\ufffd"),
        ("<p>cut off <a href='", "cut off"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_valid_and_malformed_markup(content, text):
    assert extract_page_text(content.encode()) == text


def test_handles_edge_case_rows(spark):
    long_page_lines = [generate_prose(20, seed) for seed in range(10_000)]
    rows = [
        (1, "http://a.example.com/", None, ""),
        (2, "http://a.example.com/", "", ""),
        (3, None, "<p>no url", "no url"),
        (None, "not a url %", "<p>\U0001f9ff", "\U0001f9ff"),
        *[(4, "http://b.example.com/", "<p>thrice", "thrice")] * 3,
        (
            5,
            "http://a.example.com/",
            "".join(f"<div>{line}</div>" for line in long_page_lines),
            " ".join(long_page_lines),
        ),
    ]
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert to_multiset(
        extract_main_text(
            make_df_with_conflicting_columns(spark, PAGES_SCHEMA, rows)
        ).collect()
    ) == to_multiset(expected)
    assert extract_main_text(
        make_df_with_conflicting_columns(spark, PAGES_SCHEMA, [])
    ).isEmpty()


def test_query_extracts_articles_from_sample_pages(spark, small_dir):
    def extract_article_text(content):
        article_html = re.search("(?s)<article>.*</article>", content)[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_sample_rows(small_dir, "pages")
    }
    assert (
        dict(values(page_main_texts(spark, small_dir), "page_id", "text")) == expected
    )
