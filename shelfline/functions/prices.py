"""Price parsing, formatting and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    ltrim,
    regexp_replace,
    regexp_substr,
    replace,
    when,
)

from shelfline.functions.text import ColumnOrName, strip

PRICE_TYPE = "decimal(19,2)"
TOTAL_TYPE = "decimal(38,2)"
WELL_FORMED_PRICE = r"\A[0-9]{1,15}(\.[0-9]{1,2})?\z"
GROUPED_THOUSANDS = r"\A[1-9][0-9]{0,2}(,[0-9]{3})+(\.[0-9]+)?\z"


def format_price(column: str) -> Column:
    """Format a numeric price as a string with two decimal places, preserving nulls."""
    return col(column).cast(PRICE_TYPE).cast("string")


def parse_price(text: ColumnOrName) -> Column:
    """Parse a string of digits with up to two decimal places as a price. Any other input returns null."""
    return regexp_substr(text, lit(WELL_FORMED_PRICE)).cast(PRICE_TYPE)


def repair_price(text: ColumnOrName) -> Column:
    """Normalize a price like ``$1,050``, ``10,50``, ``10.5`` or ``.99`` to ``0.00`` format, or null if invalid."""
    amount = strip(ltrim(strip(text), lit("$")))
    comma_replacement = when(amount.rlike(GROUPED_THOUSANDS), "").otherwise(".")
    normalized = replace(amount, lit(","), comma_replacement)
    return parse_price(regexp_replace(normalized, r"\A\.", "0.")).cast("string")
