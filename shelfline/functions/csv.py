"""Column expressions for parsing and serializing CSV lines.

Lines are split with a regex because ``from_csv`` binds fields by position and treats a quote after
leading whitespace as an opening quote. Manually maintained sheets have no fixed column order and
use such quotes as inch marks.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    element_at,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring,
    to_csv,
    when,
)

from shelfline.functions.text import ColumnOrName

# Writer options for standard CSV: quotes are escaped by doubling and whitespace is preserved.
QUOTE_AS_NEEDED = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
QUOTE_ALL = {**QUOTE_AS_NEEDED, "quoteAll": "true"}

BYTE_ORDER_MARK = chr(0xFEFF)

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD_AFTER_COMMA = rf',((?:"{QUOTED_TEXT})?+[^,]*+)'
RECORD_FIELD = rf'(?:"{QUOTED_TEXT})?+[^,\r\n]*+'
RECORD = rf"(?=[^\r\n]){RECORD_FIELD}(?:,{RECORD_FIELD})*+"
QUOTED_AND_REST = rf'(?s)\A"({QUOTED_TEXT})"?(.*)'


def split_records(text: ColumnOrName) -> Column:
    """Split file contents into non-empty records without line terminators, preserving quoted line breaks."""
    return regexp_extract_all(text, lit(RECORD), 0)


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into raw fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), line), lit(FIELD_AFTER_COMMA), 1)


def parse_field(field: Column) -> Column:
    """Unquote and unescape a field, keeping any text after the closing quote. Unquoted fields are left-trimmed."""
    inner = substring(field, 2, length(field) - 2)
    quoted, suffix = (regexp_extract(field, QUOTED_AND_REST, group) for group in (1, 2))
    return (
        when(~field.startswith('"'), ltrim(field, lit(" \t")))
        .when(field.endswith('"') & ~inner.contains('"'), inner)
        .otherwise(concat(replace(quoted, lit('""'), lit('"')), suffix))
    )


def ends_inside_quotes(line: ColumnOrName) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return element_at(split_fields(line), -1).rlike(rf'\A"{QUOTED_TEXT}\z')


def to_csv_line(columns: Iterable[str], csv_options: Mapping[str, str]) -> Column:
    """Serialize columns as Spark's CSV writer would, without the line terminator."""
    return to_csv(struct(*columns), dict(csv_options))
