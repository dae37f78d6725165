"""UPC and EAN barcode normalization and validation."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, lpad, ltrim, substring, when

from shelfline.functions.text import ColumnOrName, fold_or_empty

# Lengths of EAN-8, UPC-A, EAN-13 and GTIN-14 codes.
VALID_LENGTHS = (8, 12, 13, 14)
UPC_LENGTH = 12


def normalize_barcode(code: ColumnOrName) -> Column:
    """Uppercase a code and trim trailing spaces and leading zeros. Nulls and all-zero placeholders become ''."""
    return ltrim(fold_or_empty(code), lit("0"))


def has_valid_check_digit(code: Column) -> Column:
    """Validate the mod-10 checksum of a code of up to 14 digits, using weights 1, 3, 1, ... from the right."""
    width = max(VALID_LENGTHS)
    padded = lpad(code, width, "0")
    reversed_digits = [
        substring(padded, -position, 1).try_cast("int")
        for position in range(1, width + 1)
    ]
    return (sum(reversed_digits[0::2]) + 3 * sum(reversed_digits[1::2])) % 10 == 0


def upc_status(code: Column) -> Column:
    """Return the first validation failure for a trimmed, non-null code, or ``valid``."""
    checksum_valid = has_valid_check_digit(code)
    return (
        when(code == "", "blank")
        .when(code.rlike("[^0-9]"), "not_numeric")
        .when(normalize_barcode(code) == "", "placeholder")
        .when((length(code) == UPC_LENGTH - 1) & checksum_valid, "lost_zero")
        .when(~length(code).isin(*VALID_LENGTHS), "bad_length")
        .when(~checksum_valid, "bad_check_digit")
        .otherwise("valid")
    )
