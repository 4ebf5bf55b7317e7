"""Text normalization for matching names regardless of case, accents and surrounding whitespace."""

import unicodedata
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    translate,
    when,
)
from pyspark.sql.types import StringType

from firmscope.functions.columns import ColumnOrName, to_column, is_true

COMBINING_MARKS_PATTERN = r"\p{M}"

# Characters with the Unicode White_Space property: six control characters and all separators.
WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    char
    for char in map(chr, range(0x3001))
    if unicodedata.category(char).startswith("Z")
)


def trim_whitespace(value: ColumnOrName) -> Column:
    """Strip surrounding whitespace, including the tabs and no-break spaces ``trim`` ignores."""
    return btrim(value, lit(WHITE_SPACE))


def has_text(value: ColumnOrName) -> Column:
    """Check whether a string contains non-whitespace characters. Returns false for null."""
    return is_true(trim_whitespace(value) != "")


def fold(value: ColumnOrName) -> Column:
    """Apply NFKD, strip combining marks, lowercase and trim. Null becomes an empty string.

    Spark has no Unicode normalization function, so this uses a vectorized Arrow UDF. The UDF is
    deterministic, so other filters can be pushed down past it. ASCII text is not sent to the UDF.
    """

    @arrow_udf(StringType())
    def nfkd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFKD")

    text = to_column(value)
    non_ascii_text = when(octet_length(text) > length(text), text)
    return _lower_and_trim(
        coalesce(
            regexp_replace(nfkd(non_ascii_text), COMBINING_MARKS_PATTERN, ""), text
        )
    )


def normalize_keyword(value: ColumnOrName) -> Column:
    """Normalize Latin-script words like ``fold``, using only built-in Spark expressions."""
    return _lower_and_trim(
        translate(
            regexp_replace(value, COMBINING_MARKS_PATTERN, ""), *_build_accent_mapping()
        )
    )


def normalize_string(text: str) -> str:
    """Apply the same normalization as ``fold`` to a Python string, such as a search term."""
    decomposed = unicodedata.normalize("NFKD", text)
    marks = {
        ord(char): None
        for char in decomposed
        if unicodedata.category(char).startswith("M")
    }
    return decomposed.translate(marks).lower().strip(WHITE_SPACE)


def _lower_and_trim(text: Column) -> Column:
    return coalesce(trim_whitespace(lower(text)), lit(""))


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return accented Latin letters and their lowercase ASCII replacements for ``F.translate``."""
    normalized = {char: normalize_string(char) for char in map(chr, range(0x80, 0x250))}
    accent_map = {
        char: base
        for char, base in normalized.items()
        if len(base) == 1 and "a" <= base <= "z"
    }
    return "".join(accent_map), "".join(accent_map.values())
