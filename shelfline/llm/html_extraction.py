"""Extract the main text of web pages using a wrapper inferred from all pages of each host.

No task processes an entire host. Duplicates of an article are merged into one page, and pages with the same
shape are merged. Each host's shapes are then aligned within buckets, and finally across buckets. Processing
order depends only on the pages, so the wrappers are deterministic regardless of input partitioning.

Wrappers are never pruned. If a host's wrapper grows large, each of its layouts also gets a smaller one.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    col,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)
from xxhash import xxh64_intdigest, xxh128_hexdigest

from shelfline.llm.batches import prepare_workers
from shelfline.llm.html_tokens import Tag, Text, tokenize
from shelfline.llm.main_content import (
    MIN_TEMPLATE_PAGES,
    find_article_tokens,
    find_candidate_tokens,
)
from shelfline.llm.rows import text_or_empty
from shelfline.llm.wrappers import (
    Term,
    as_evidence,
    iter_subtree,
    expression,
    from_json,
    merge,
    infer_page_wrapper,
    get_page_skeleton,
    to_json,
)
from shelfline.operators.joins import anti_join, flag_matches, keep_matches, salted_join
from shelfline.storage.scratch import stash

NUM_ALIGNMENT_BUCKETS = 256
MAX_TERMS = 1000
MAX_SHAPES_IN_MEMORY = 2000
EVIDENCE_SCHEMA = "host string, layout bigint, article string, shape bigint, is_sure boolean, wrapper string"
SHAPES_SCHEMA = "host string, layout bigint, shape bigint, pages bigint, terms bigint, wrapper string"
ANY_LAYOUT = -1

_cached_wrapper = lru_cache(maxsize=256)(from_json)


def infer_wrappers(pages: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Infer ``(host, layout, wrapper)`` rows from ``(url, html)`` rows, with wrappers serialized as JSON.

    Every host gets a wrapper covering all its pages, keyed by ``ANY_LAYOUT``. Pages with the same article
    text are counted once, regardless of the surrounding content.

    Args:
        max_terms: Wrapper size above which a host also gets per-layout wrappers, which are faster to match.
            Layouts with too few pages to infer a template fall back to the host-level wrapper.
    """
    prepare_workers(pages.sparkSession)
    pages_with_host = pages.select(_host(), _html_bytes()).filter(isnotnull("host"))
    evidence = _build_evidence(
        pages_with_host.withColumn("wrapper", lit(None).cast("string"))
    )
    wrappers = _build_wrappers(evidence, max_terms)
    ambiguous_hosts = evidence.filter(~col("is_sure")).select("host")
    if ambiguous_hosts.isEmpty():
        return wrappers
    # If the markup does not delimit the article, a wrapper is needed to detect duplicates with different ads.
    ambiguous_hosts = stash(ambiguous_hosts.distinct())
    evidence = _build_evidence(
        _join_wrappers(
            keep_matches(pages_with_host, ambiguous_hosts, salted_join), wrappers
        )
    )
    return stash(
        anti_join(wrappers, ambiguous_hosts).union(_build_wrappers(evidence, max_terms))
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the article from each ``(page_id, url, html)`` row, excluding boilerplate and user comments.

    Returns one row per input row (none for empty input): ``page_id``, ``url``, ``text`` (the blocks in
    page order, joined by spaces) and ``n_chars``. Pages are parsed in full regardless of length or depth,
    and null or empty HTML yields empty text. A page whose URL is null or has no host is processed without
    a host wrapper. Ids are passed through. Duplicates of an article each get a row, but count only once
    toward template inference.

    Args:
        wrappers: Output of ``infer_wrappers`` for an earlier crawl. Inferred from ``pages`` by default.
    """
    prepare_workers(pages.sparkSession)

    @arrow_udf("string")
    def extract(htmls: pa.Array, wrapper_jsons: pa.Array) -> pa.Array:
        texts = (
            extract_page_text(html.as_py(), wrapper_json.as_py())
            for html, wrapper_json in zip(htmls, wrapper_jsons)
        )
        return pa.array(texts, pa.string())

    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    return (
        _join_wrappers(pages.select("page_id", "url", _host(), _html_bytes()), wrappers)
        .select("page_id", "url", extract("html", "wrapper").alias("text"))
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def extract_page_text(html: bytes, wrapper_json: str | None = None) -> str:
    """Match a page against its host's wrapper and concatenate the article's text tokens."""
    tokens = _tokenize_html(html)
    matched = _match_wrapper(infer_page_wrapper(tokens), wrapper_json)
    return " ".join(tokens[index].content for index in find_article_tokens(matched))


def _match_wrapper(page: Term, wrapper_json: str | None) -> Term:
    return merge(_cached_wrapper(wrapper_json), page) if wrapper_json else page


def _host() -> Column:
    host = regexp_extract("url", r"^\s*(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1)
    return nullif(lower(host), lit("")).alias("host")


def _html_bytes() -> Column:
    return text_or_empty("html").cast("binary").alias("html")


def _tokenize_html(html: bytes) -> list[Tag | Text]:
    return list(tokenize(html.decode(errors="replace")))


def _layout_hash(page: Term) -> int:
    return (
        xxh64_intdigest(" ".join(map(".".join, get_page_skeleton(page))).encode()) >> 1
    )


def _shape_hash(page: Term) -> int:
    return xxh64_intdigest(expression(page).encode()) >> 1


def _with_any_layout(df: DataFrame) -> DataFrame:
    return df.withColumn("layout", lit(ANY_LAYOUT).cast("bigint"))


def _build_evidence(pages: DataFrame) -> DataFrame:
    """Deduplicate ``(host, html, wrapper)`` rows to one page wrapper per host, layout, article and shape."""
    grouped = pages.mapInArrow(_describe_pages, EVIDENCE_SCHEMA).groupBy(
        "host", "layout", "article", "shape"
    )
    return stash(
        grouped.agg(
            bool_and("is_sure").alias("is_sure"), F.min("wrapper").alias("wrapper")
        )
    )


def _describe_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield pa.RecordBatch.from_pylist(
            [_describe_page(**row) for row in batch.to_pylist()]
        )


def _describe_page(host: str, html: bytes, wrapper: str | None) -> dict:
    """Build the evidence row for a page.

    Without a wrapper, the article hash covers all candidate text so that distinct articles are not merged.
    """
    tokens = _tokenize_html(html)
    page = infer_page_wrapper(tokens)
    article_indices = set(
        find_article_tokens(_match_wrapper(page, wrapper), keep_template=True)
    )
    candidate_indices = (
        article_indices if wrapper else article_indices | find_candidate_tokens(page)
    )
    return {
        "host": host,
        "layout": _layout_hash(page),
        "article": xxh128_hexdigest(
            " ".join(
                tokens[index].content for index in sorted(candidate_indices)
            ).encode()
        ),
        "shape": _shape_hash(page),
        "is_sure": candidate_indices == article_indices,
        "wrapper": to_json(as_evidence(page)),
    }


def _build_wrappers(evidence: DataFrame, max_terms: int) -> DataFrame:
    wrappers = stash(_align_layouts(_with_any_layout(evidence)))
    oversized_hosts = wrappers.filter(col("terms") > max_terms).select("host")
    if not oversized_hosts.isEmpty():
        layouts = _align_layouts(keep_matches(evidence, oversized_hosts, salted_join))
        wrappers = wrappers.union(
            stash(layouts.filter(col("pages") >= MIN_TEMPLATE_PAGES))
        )
    return wrappers.select("host", "layout", "wrapper")


def _join_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Join each page to its layout's ``wrapper``, falling back to the host-level wrapper."""

    @arrow_udf("bigint")
    def hash_layouts(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (
                _layout_hash(infer_page_wrapper(_tokenize_html(html.as_py() or b"")))
                for html in htmls
            ),
            pa.int64(),
        )

    wrappers = (
        wrappers if "layout" in wrappers.columns else _with_any_layout(wrappers)
    ).select("host", "layout", "wrapper")
    layouts = wrappers.filter(col("layout") != ANY_LAYOUT).select("host", "layout")
    keyed_pages = _with_any_layout(pages)
    if not layouts.isEmpty():
        flagged_pages = flag_matches(pages, layouts.select("host"), "is_split")
        pages_with_layout = flagged_pages.withColumn(
            "layout", hash_layouts(when(col("is_split"), col("html")))
        )
        layout = when(col("is_known"), col("layout")).otherwise(ANY_LAYOUT)
        keyed_pages = flag_matches(pages_with_layout, layouts, "is_known").select(
            *pages.columns, layout.alias("layout")
        )
    return salted_join(keyed_pages, wrappers, ["host", "layout"], "left").drop("layout")


def _merge_equal_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge pages with the same shape. This only accumulates their evidence, so it is order-independent."""
    shapes: dict[tuple[str, int, int], Term] = {}
    rows = (row for batch in batches for row in batch.to_pylist())
    for (host, layout, _), duplicates in groupby(
        rows, itemgetter("host", "layout", "article")
    ):
        # Keep the terms from all duplicates, but count each term as a single page.
        page = reduce(
            lambda *pair: as_evidence(merge(*pair)),
            (from_json(row["wrapper"]) for row in duplicates),
        )
        key = host, layout, _shape_hash(page)
        shapes[key] = merge(shapes[key], page) if key in shapes else page
        if len(shapes) == MAX_SHAPES_IN_MEMORY:
            yield _to_record_batch(shapes)
            shapes = {}
    if shapes:
        yield _to_record_batch(shapes)


def _align_layouts(evidence: DataFrame) -> DataFrame:
    keys = ["host", "layout", "article"]
    shapes = (
        evidence.repartition(*keys)
        .sortWithinPartitions(*keys, "shape")
        .mapInArrow(_merge_equal_shapes, SHAPES_SCHEMA)
    )
    buckets = _align_groups(
        shapes.withColumn("lane", col("shape") % NUM_ALIGNMENT_BUCKETS),
        ["host", "layout", "lane"],
    )
    return _align_groups(buckets, ["host", "layout"])


def _align_groups(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge shapes into one wrapper per key, identified by its first shape. Groups are streamed, not buffered."""
    sorted_shapes = shapes.repartition(*keys).sortWithinPartitions(*keys, "shape")
    return sorted_shapes.mapInArrow(partial(_align_sorted, keys=keys), SHAPES_SCHEMA)


def _align_sorted(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, itemgetter(*keys)):
        shapes = (
            (key, reduce(merge, (from_json(row["wrapper"]) for row in shape_rows)))
            for key, shape_rows in groupby(group, itemgetter("host", "layout", "shape"))
        )
        first_key, wrapper = next(shapes)
        for _, shape in shapes:
            wrapper = merge(wrapper, shape)
        yield _to_record_batch({first_key: wrapper})


def _to_record_batch(shapes: dict[tuple[str, int, int], Term]) -> pa.RecordBatch:
    hosts, layouts, shape_hashes = zip(*shapes)
    return pa.record_batch(
        {
            "host": hosts,
            "layout": layouts,
            "shape": shape_hashes,
            "pages": [wrapper.pages for wrapper in shapes.values()],
            "terms": [
                sum(1 for _ in iter_subtree(wrapper)) for wrapper in shapes.values()
            ],
            "wrapper": [*map(to_json, shapes.values())],
        }
    )
