"""Chain resolution and connected components, in a number of iterations logarithmic in the path length.

Every iteration is materialized in the shared scratch directory. This truncates the lineage, so losing
an executor requires recomputing one iteration instead of all of them.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from shelfline.operators.joins import JoinFunction, salted_join, skew_join
from shelfline.storage.scratch import stash


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Follow ``(node, target)`` links, one per node, to the end of each chain.

    Returns ``(node, end, hops)``; ``end`` and ``hops`` are null if the chain leads into a cycle.
    Uses pointer jumping: each iteration doubles the distance covered by the unresolved nodes.
    """
    unresolved = stash(
        links.select(
            "node", col("target").alias("end"), lit(1).cast("bigint").alias("hops")
        )
    ).withColumn("arrived", lit(False))
    resolved_dfs: list[DataFrame] = []
    unresolved_count = None
    while True:
        successors = reduce(DataFrame.union, resolved_dfs, unresolved).toDF(
            "end", "next_end", "next_hops", "next_arrived"
        )
        updated = stash(
            salted_join(unresolved, successors, "end", "left").select(
                "node",
                coalesce("next_end", "end").alias("end"),
                (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
                coalesce("next_arrived", lit(True)).alias("arrived"),
            )
        )
        resolved_dfs.append(updated.filter("arrived"))
        unresolved = updated.filter(~col("arrived"))
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        # Each iteration resolves at least one node of every unfinished chain, so only cycles make no progress.
        if unresolved_count in (0, previous_count):
            break
    resolved = reduce(DataFrame.union, resolved_dfs).drop("arrived")
    return resolved.unionByName(unresolved.select("node"), allowMissingColumns=True)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every ``node`` with the smallest node that ``(node, neighbour)`` edges connect it to.

    Returns ``(node, component)``. Each iteration links every node to its smallest neighbour, contracts
    the resulting trees into their roots, and continues with the remaining edges between roots. The
    number of roots at least halves every two iterations.
    """
    edges = _canonicalize_edges(edges)
    root_mapping = edges.toDF("node", "root").limit(0)
    while not edges.isEmpty():
        parent_links = edges.groupBy("node").agg(F.min("neighbour").alias("target"))
        roots = stash(
            resolve_link_chains(parent_links).select("node", col("end").alias("root"))
        )
        root_mapping = _replace_with_roots(
            root_mapping, "root", roots, salted_join
        ).union(roots)
        # Edges point to the smaller node, so the hub of a large component is a hot key in ``neighbour``.
        edges = _replace_with_roots(edges, "neighbour", roots, salted_join)
        edges = _canonicalize_edges(_replace_with_roots(edges, "node", roots))
    return _replace_with_roots(
        nodes.select("node", col("node").alias("component")), "component", root_mapping
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger node to its smaller one, dropping self-loops and duplicates."""
    return stash(
        edges.filter(col("node") != col("neighbour"))
        .select(
            greatest("node", "neighbour").alias("node"),
            least("node", "neighbour").alias("neighbour"),
        )
        .distinct()
    )


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, join: JoinFunction = skew_join
) -> DataFrame:
    joined = join(df, roots.toDF(column, "_root"), [column], "left")
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)
