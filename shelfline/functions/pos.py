"""Predicates on POS rows, and expressions that clean POS values for staging."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    lit,
    rtrim,
    substring,
    to_date,
    translate,
    upper,
    when,
)

from shelfline.functions.text import ColumnOrName, fold, null_to_empty
from shelfline.rules import DEFAULT_RULES, ItemTypeRule, Rules

# The POS sentinel for an option that does not apply, and the size displayed instead.
NOT_APPLICABLE = "NA"
ONE_SIZE = "One Size"

# Worksheet date format and the placeholder for missing dates.
DATE_PATTERN = "MM/dd/yyyy"
MISSING_DATE_PLACEHOLDER = "########"


def is_source_store(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a row belongs to the storefront's source store."""
    return col("store_id") == rules.store_id


def is_active(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a ``styles`` row has the active status."""
    return fold("status_finish").eqNullSafe(fold(lit(rules.active_status)))


def is_upc(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a ``sku_lookups`` row holds a UPC rather than a vendor code."""
    return col("typ") == rules.upc_lookup_type


def in_sellable_season(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a row's season is non-null and sellable online."""
    unsellable_seasons = [fold(lit(season)) for season in rules.unsellable_seasons]
    return col("of1").isNotNull() & ~fold("of1").isin(unsellable_seasons)


def in_audited_department(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a stock row's department is non-null and not excluded from the storefront."""
    return col("dept").isNotNull() & ~upper("dept").contains(
        rules.excluded_department.upper()
    )


def item_type(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the storefront item type of a ticket."""
    return _first_matching_rule(
        rules, lambda rule: rule.item_type, rules.default_item_type
    )


def item_type_rule(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the name of the rule that determines a ticket's item type."""
    return _first_matching_rule(rules, lambda rule: rule.name, "default")


def _first_matching_rule(
    rules: Rules, get_value: Callable[[ItemTypeRule], str], default: str
) -> Column:
    def matches(rule: ItemTypeRule) -> Column:
        return reduce(
            or_, (fold(rule.column).like(pattern.upper()) for pattern in rule.patterns)
        )

    return coalesce(
        *(when(matches(rule), get_value(rule)) for rule in rules.item_type_rules),
        lit(default)
    )


def clean_size(size: ColumnOrName) -> Column:
    """Normalize a POS size for display on the storefront."""
    return _clean_option(size, ONE_SIZE)


def clean_color(color: ColumnOrName) -> Column:
    """Normalize a POS color for display on the storefront."""
    return _clean_option(color, "")


def _clean_option(value: ColumnOrName, default: str) -> Column:
    cleaned = translate(upper(value), "/_", "")
    return when(rtrim(cleaned) != NOT_APPLICABLE, cleaned).otherwise(default)


def clean_barcode(code: ColumnOrName, rules: Rules = DEFAULT_RULES) -> Column:
    """Right-trim a barcode or UPC and truncate it to the staging field length. Null becomes ''."""
    return null_to_empty(substring(rtrim(code), 1, rules.barcode_length))


def format_received_date(first_received: ColumnOrName) -> Column:
    """Format the first-received date for the worksheet, using a placeholder if it is missing."""
    return coalesce(
        date_format(to_date(first_received), DATE_PATTERN),
        lit(MISSING_DATE_PLACEHOLDER),
    )


def style_literal(style: ColumnOrName) -> Column:
    """Format a style code as a quoted literal with a trailing comma, for pasting into a SQL list."""
    return concat(lit("'"), null_to_empty(style), lit("',"))
