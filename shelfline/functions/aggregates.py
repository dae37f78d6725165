"""Aggregate expressions that support partial (map-side) aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

from shelfline.functions.text import ColumnOrName


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def has_multiple_values(*columns: ColumnOrName) -> Column:
    """Check whether any of the columns varies within a group. Null counts as a distinct value."""
    return F.min(struct(*columns)) != F.max(struct(*columns))
