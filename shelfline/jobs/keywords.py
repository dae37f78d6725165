"""Publish the inverted index of search keywords."""

from pyspark.sql import DataFrame

from shelfline.reports.keywords import (
    build_keyword_postings,
    compute_keyword_selectivity,
)
from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.sources.stored_table import StoredTable


def build_keyword_index(
    staging: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the ``(keyword, product)`` postings table at ``path`` and return each keyword's selectivity."""
    postings = StoredTable(staging.sparkSession, path, "keyword string, product string")
    postings.replace(build_keyword_postings(staging, rules))
    return compute_keyword_selectivity(postings.read())
