"""Normalization of the IDs, names and phone numbers used for matching and outreach."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    count,
    explode,
    lit,
    nullif,
)

from firmscope.functions.columns import is_true
from firmscope.functions.identifiers import (
    company_root,
    digits,
    is_valid_id,
    normalize_valid_id,
    valid_id,
)
from firmscope.functions.text import fold

COUNTRY_CALLING_CODE = "55"


def normalize_ids(
    df: DataFrame, col: str = "cnpj", output_col: str = "digits"
) -> DataFrame:
    """Extract the ASCII digits of ``col`` into ``output_col``; no padding or checksum validation."""
    return df.withColumn(output_col, digits(col))


def normalize_text_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Case-fold the given text columns and strip accents and surrounding whitespace."""
    return df.withColumns({name: fold(name) for name in cols})


def filter_valid_ids(df: DataFrame, col: str = "cnpj") -> DataFrame:
    """Keep rows with a valid ID and normalize the ID to 14 digits."""
    return df.filter(is_valid_id(col)).withColumn(col, normalize_valid_id(col))


def distinct_valid_ids(df: DataFrame, col: str = "cnpj") -> DataFrame:
    """Return the distinct valid IDs in ``col`` as a single ``cnpj`` column."""
    return filter_valid_ids(df.select(F.col(col).alias("cnpj"))).distinct()


def distinct_company_roots(df: DataFrame) -> DataFrame:
    """Return the distinct company roots of valid IDs as a single ``root`` column."""
    return filter_valid_ids(df).select(company_root().alias("root")).distinct()


def count_company_establishments(registry: DataFrame) -> DataFrame:
    """Count distinct valid IDs per company ``root`` as ``n_establishments``."""
    by_company = distinct_valid_ids(registry).groupBy(company_root().alias("root"))
    return by_company.agg(count("*").alias("n_establishments"))


def distinct_names(df: DataFrame, col: str) -> DataFrame:
    """Return the distinct non-blank normalized names in ``col`` as a single ``name`` column."""
    return df.select(explode_non_blank(fold(col))).distinct()


def explode_non_blank(name: Column) -> Column:
    """Drop rows with an empty ``name`` via explode; a filter would evaluate the expression twice."""
    return explode(array_remove(array(name), "")).alias("name")


def filter_invalid_ids(df: DataFrame) -> DataFrame:
    """Return the rows with a null or invalid ID, unchanged."""
    return df.filter(~is_true(is_valid_id()))


def add_match_keys(registry: DataFrame) -> DataFrame:
    """Add ``digits``, the company ``root`` (null for an invalid ID) and ``folded_name``."""
    match_keys = {"root": company_root(valid_id()), "folded_name": fold("razao_social")}
    return normalize_ids(registry).withColumns(match_keys)


def normalize_contacts(registry: DataFrame) -> DataFrame:
    """Add ``phone_digits`` and ``phone_international``, both null if the number has no digits."""
    phone_digits = nullif(digits("telefone"), lit(""))
    phone_international = concat(lit(COUNTRY_CALLING_CODE), "phone_digits")
    with_phone = registry.withColumn("phone_digits", phone_digits)
    return with_phone.withColumn("phone_international", phone_international)
