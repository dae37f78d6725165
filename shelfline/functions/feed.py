"""Derived columns of the import feed, as expressions over segmented staging records."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    map_from_arrays,
    transform,
    try_element_at,
    upper,
    when,
)

from shelfline.functions.text import (
    ColumnOrName,
    split_on_commas,
    is_blank,
    name_words,
    strip,
)
from shelfline.rules import DEFAULT_RULES, Rules, ShippingProfile

# Storefront syntax: the prefix before an option's value, and the keyword list delimiter.
OPTION_PREFIX = "Type=Rectangle|Name={label}|Value="
KEYWORD_SEPARATOR = ", "

# Option columns in feed order, mapped to (default label, trouser label).
OPTION_LABELS = {
    "color": ("Color", "Color"),
    "size": ("Size", "Waist"),
    "width": ("Width", "Length"),
}


def name_keywords(
    name: ColumnOrName,
    rules: Rules = DEFAULT_RULES,
    learned_synonyms: Column | None = None,
) -> Column:
    """Tokenize a product name and apply keyword synonyms.

    Args:
        learned_synonyms: A map of additional synonyms keyed by lowercase word. Synonyms in
            ``rules`` take precedence.
    """
    rule_synonyms = {
        word.lower(): lit(keyword) for word, keyword in rules.keyword_synonyms.items()
    }
    synonym_maps = ([_literal_map(rule_synonyms)] if rule_synonyms else []) + (
        [] if learned_synonyms is None else [learned_synonyms]
    )

    def resolve_synonym(word: Column) -> Column:
        return coalesce(
            *(try_element_at(synonyms, lower(word)) for synonyms in synonym_maps), word
        )

    return transform(name_words(name), resolve_synonym)


def keyword_list(
    rules: Rules = DEFAULT_RULES, learned_synonyms: Column | None = None
) -> Column:
    """Combine a header's seed keywords, product code and name keywords in that order, dropping exact duplicates."""
    name_tokens = name_keywords("name", rules, learned_synonyms)
    keywords = concat(
        split_on_commas("search_keywords"), array(strip("product")), name_tokens
    )
    return array_distinct(array_remove(keywords, ""))


def search_keywords(
    rules: Rules = DEFAULT_RULES, learned_synonyms: Column | None = None
) -> Column:
    """Join a header's keywords into a single feed field."""
    return array_join(keyword_list(rules, learned_synonyms), KEYWORD_SEPARATOR)


def is_known_item_type(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a header's item type exactly matches a shipping profile key."""
    return col("item_type").isin(list(rules.shipping_profiles))


def shipping_profile(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return a header's shipping values by field name. Unknown item types fall back to the default profile."""
    profiles = rules.shipping_profiles

    def lookup_field(field: str) -> Column:
        values = {
            item_type: lit(getattr(profile, field))
            for item_type, profile in profiles.items()
        }
        return coalesce(
            try_element_at(_literal_map(values), col("item_type")),
            values[rules.default_item_type],
        )

    return {field: lookup_field(field) for field in ShippingProfile._fields}


def option_string(rules: Rules = DEFAULT_RULES) -> Column:
    """Concatenate a variant's non-blank options. The storefront expects no separator between them."""
    is_trousers = col("header_item_type") == rules.trouser_item_type

    def format_option(column: str, default_label: str, trouser_label: str) -> Column:
        prefix = when(is_trousers, OPTION_PREFIX.format(label=trouser_label))
        return when(
            ~is_blank(column),
            concat(prefix.otherwise(OPTION_PREFIX.format(label=default_label)), column),
        )

    return concat_ws(
        "",
        *(format_option(column, *labels) for column, labels in OPTION_LABELS.items())
    )


def price_override() -> Column:
    """Return a variant's price, or '' if it matches the header's price as a case-insensitive string."""
    return when(upper("price") == upper("header_price"), "").otherwise(col("price"))


def _literal_map(entries: Mapping[str, Column]) -> Column:
    return map_from_arrays(lit(list(entries)), array(*entries.values()))
