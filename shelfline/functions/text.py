"""Text normalization and tokenization.

The catalog normalizes text for comparison in two ways. ``fold`` matches the POS database, which
ignores case and trailing spaces. ``normalize_code`` handles codes entered manually in sheets,
which may be padded with any Unicode whitespace.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    rtrim,
    translate,
    upper,
    url_decode,
)

ColumnOrName = Column | str

# Every character with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def fold(text: ColumnOrName) -> Column:
    """Uppercase text and trim trailing spaces to match POS comparison semantics."""
    return upper(rtrim(text))


def fold_or_empty(text: ColumnOrName) -> Column:
    """Apply ``fold``, treating null as ''."""
    return null_to_empty(fold(text))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a manually entered code for comparison. Null becomes ''."""
    return null_to_empty(upper(strip(text)))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is null, empty or only whitespace."""
    return ltrim(null_to_empty(text), lit(WHITE_SPACE)) == ""


def wrap_in_quotes(text: ColumnOrName) -> Column:
    """Wrap text in literal double quotes, treating null as ''."""
    return concat(lit('"'), null_to_empty(text), lit('"'))


def double_quotes(text: ColumnOrName) -> Column:
    """Escape double quotes by doubling them."""
    return replace(text, lit('"'), lit('""'))


def percent_decode(path: ColumnOrName) -> Column:
    """Decode a percent-encoded path. Plus signs are preserved because they do not encode spaces in paths."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def clean_name(name: ColumnOrName) -> Column:
    """Replace slashes, hyphens and colons in a product name with spaces, and remove ampersands."""
    return translate(name, "/-:&", "   ")


def words(text: ColumnOrName) -> Column:
    """Split text on whitespace into non-empty tokens, preserving order."""
    return regexp_extract_all(null_to_empty(text), lit(f"[^{WHITE_SPACE_CLASS}]+"), 0)


def name_words(name: ColumnOrName) -> Column:
    """Tokenize a product name, preserving order and duplicates."""
    return words(clean_name(name))


def split_on_commas(text: ColumnOrName) -> Column:
    """Split text on commas into trimmed, non-empty values, preserving order."""
    boundary_char = f"[^,{WHITE_SPACE_CLASS}]"
    return regexp_extract_all(
        null_to_empty(text), lit(f"{boundary_char}(?:[^,]*{boundary_char})?"), 0
    )
