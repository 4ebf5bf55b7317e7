"""Parse raw filing and CSV fields into typed values. Malformed input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    unix_seconds,
    when,
)

from firmscope.domain import MEI, NORMAL, SIMPLES
from firmscope.functions.columns import MONEY, ColumnOrName, to_column

SECONDS_PER_DAY = 86_400
QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def tax_regime(
    mei: ColumnOrName = "opcao_mei", simples: ColumnOrName = "opcao_simples"
) -> Column:
    """Derive the tax regime from the MEI and Simples opt-in flags, defaulting to Normal."""
    return when(to_column(mei), MEI).when(to_column(simples), SIMPLES).otherwise(NORMAL)


def parse_money(text: ColumnOrName) -> Column:
    """Parse an unsigned amount with a decimal comma, such as ``1500,00``."""
    is_well_formed = to_column(text).rlike(r"\A[0-9]{1,16},[0-9]{2}\z")
    return when(is_well_formed, replace(text, lit(","), lit(".")).try_cast(MONEY))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in ``yyyymmdd`` format."""
    is_well_formed = to_column(text).rlike(r"\A(?!0000)[0-9]{8}\z")
    parts = substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    return when(is_well_formed, concat_ws("-", *parts).try_cast("date"))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def split_csv_line(line: ColumnOrName, delimiter: str) -> Column:
    """Split a CSV line into fields, preserving quotes.

    Unlike ``from_csv``, this needs no schema and distinguishes an empty trailing field from a
    missing one, so files with different column counts can be read in one scan.
    """
    field_pattern = f"((?:{QUOTED_FIELD_PATTERN})?+[^{delimiter}]*+){delimiter}"
    return regexp_extract_all(concat(line, lit(delimiter)), lit(field_pattern), 1)


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    content = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
