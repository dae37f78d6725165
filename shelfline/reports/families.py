"""Entity resolution for styles and codes that refer to the same product."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lower, struct, upper

from shelfline.functions.barcodes import normalize_barcode
from shelfline.functions.text import split_on_commas, name_words, normalize_code
from shelfline.operators.graphs import connected_components, resolve_link_chains
from shelfline.operators.joins import keep_matches, salted_join
from shelfline.operators.ordering import first_per_group
from shelfline.operators.similarity import find_similar_items
from shelfline.plans.history import SUBMISSION_ORDER, latest_first_order
from shelfline.plans.packs import parse_pack_size
from shelfline.plans.pos import get_active_styles, get_upcs
from shelfline.plans.runs import filter_headers, segment_runs
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.storage.scratch import stash

SIMILARITY_THRESHOLD = Fraction(4, 5)


def pack_size_families(styles: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Group active styles that differ only in pack size. The largest pack is the family's lead style."""
    packs = stash(
        get_active_styles(styles, rules)
        .withColumns(parse_pack_size("description"))
        .select("style_id", "family", "unit", "amount")
        .filter(col("family") != "")
    )
    families = (
        packs.groupBy("family", "unit")
        .agg(
            count("*").alias("members"),
            F.min(struct(-col("amount"), "style_id"))["style_id"].alias(
                "lead_style_id"
            ),
            (F.min("amount") != F.max("amount")).alias("has_sizes"),
        )
        .filter("has_sizes")
    )
    return salted_join(packs, families, ["family", "unit"]).select(
        *packs.columns, "members", "lead_style_id"
    )


def find_similar_styles(
    styles: DataFrame, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find styles with near-duplicate descriptions by token similarity, returning one match for each."""
    tokenized_styles = styles.select(
        col("style_id").alias("id"), name_words(lower("description")).alias("words")
    )
    return find_similar_items(tokenized_styles, threshold).withColumnRenamed(
        "id", "style_id"
    )


def find_barcode_linked_styles(
    tickets: DataFrame, sku_lookups: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group styles into families using connected components over shared barcodes and UPCs.

    Styles sharing a code are linked only to the minimum style ID, which gives the same components
    with one edge per style and code. Likewise, a SKU's UPCs are assigned only to its minimum style ID.
    """
    code = col("code")
    style_tickets = tickets.dropna(subset=["style_id"]).withColumnRenamed(
        "style_id", "node"
    )
    sku_upcs = (
        get_upcs(sku_lookups, rules)
        .select("sku_id", normalize_barcode("upc").alias("code"))
        .filter(code != "")
    )
    sku_styles = stash(
        keep_matches(
            style_tickets.select("sku_id", "node").distinct(), sku_upcs.select("sku_id")
        )
    )
    upc_styles = salted_join(
        sku_upcs,
        sku_styles.groupBy("sku_id").agg(F.min("node").alias("node")),
        "sku_id",
    )
    barcode_styles = style_tickets.select(
        normalize_barcode("lookup").alias("code"), "node"
    ).filter(code != "")
    code_styles = stash(
        barcode_styles.union(upc_styles.select("code", "node")).distinct()
    )

    edges = _build_edges_to_min_node(code_styles, "code").union(
        _build_edges_to_min_node(sku_styles, "sku_id")
    )
    components = stash(
        connected_components(style_tickets.select("node").distinct(), edges).toDF(
            "style_id", "family_id"
        )
    )
    family_sizes = components.groupBy("family_id").agg(count("*").alias("family_size"))
    return salted_join(components, family_sizes, "family_id").select(
        "style_id", "family_id", "family_size"
    )


def resolve_superseded_codes(staging: DataFrame) -> DataFrame:
    """Resolve each superseded product code to the current product.

    A product supersedes any product code listed in its seed keywords. If several products list the
    same code, the most recently submitted one takes precedence.
    """
    products = stash(
        filter_headers(segment_runs(staging))
        .select(
            normalize_code("product").alias("target"),
            "search_keywords",
            *SUBMISSION_ORDER
        )
        .filter(col("target") != "")
    )
    seed_keywords = products.withColumn(
        "node", explode(split_on_commas(upper("search_keywords")))
    )
    candidate_links = first_per_group(
        seed_keywords.filter(col("node") != col("target")),
        ["node"],
        latest_first_order(),
    )
    links = stash(
        keep_matches(
            candidate_links.select("node", "target"),
            products.select(col("target").alias("node")),
        )
    )
    return links.join(resolve_link_chains(links), "node").toDF(
        "code", "successor", "current_code", "hops"
    )


def _build_edges_to_min_node(nodes: DataFrame, join_key: str) -> DataFrame:
    """Build an edge from each ``node`` to the minimum node with the same key, for shared keys only."""
    min_nodes = nodes.groupBy(join_key).agg(
        F.min("node").alias("neighbour"), count("*").alias("holders")
    )
    return salted_join(nodes, min_nodes.filter(col("holders") > 1), join_key).select(
        "node", "neighbour"
    )
