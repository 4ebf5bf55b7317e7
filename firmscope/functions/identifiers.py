"""Column expressions for establishment IDs (CNPJ) and activity codes (CNAE)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    regexp_replace,
    substring,
    when,
)

from firmscope.functions.columns import ColumnOrName, to_column

ID_LENGTH = 14
ROOT_LENGTH = 8
ACTIVITY_LENGTH = 7

# Accepted ID formats. The last pattern covers all cases; the first two are fast paths.
_ID_PATTERNS = (r"\d{14}", r"\d\d\.\d{3}\.\d{3}/\d{4}-\d\d", r"\D*+(?:\d\D*+){14}")


def digits(value: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(value, r"\D+", "")


def is_digits(value: ColumnOrName, length: int) -> Column:
    """Check whether a string consists of exactly ``length`` ASCII digits."""
    return to_column(value).rlike(rf"\A[0-9]{{{length}}}\z")


def is_valid_id(value: ColumnOrName = "cnpj") -> Column:
    """Check whether a string contains exactly 14 ASCII digits, ignoring other characters."""
    return to_column(value).rlike(rf"\A(?:{'|'.join(_ID_PATTERNS)})\z")


def normalize_valid_id(value: ColumnOrName = "cnpj") -> Column:
    """Normalize an already validated ID to its 14 digits.

    The result is non-nullable, so Spark does not evaluate it again for a join key null check.
    """
    text = coalesce(value, lit(""))
    return coalesce(when(octet_length(text) > ID_LENGTH, digits(text)), text)


def valid_id(value: ColumnOrName = "cnpj") -> Column:
    """Return the digits of an ID if there are exactly 14, otherwise null. No padding is applied."""
    return when(is_valid_id(value), normalize_valid_id(value))


def company_root(normalized_id: ColumnOrName = "cnpj") -> Column:
    """Return the first eight digits of a valid ID, shared by all establishments of a company."""
    return substring(normalized_id, 1, ROOT_LENGTH)


def activity_division(code: ColumnOrName = "cnae_principal") -> Column:
    """Extract the division (first two characters) from an activity code."""
    return substring(code, 1, 2)


def activity_class(code: ColumnOrName = "cnae_principal") -> Column:
    """Extract the class (first four characters) from an activity code."""
    return substring(code, 1, 4)
