"""Data quality checks for registry rows, IDs, names and contacts that affect downstream jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    lower,
    nullif,
    when,
)

from firmscope.domain import REGIMES, SIZES, STATUSES
from firmscope.functions.columns import MONEY_TOTAL, is_true
from firmscope.functions.identifiers import (
    ACTIVITY_LENGTH,
    company_root,
    digits,
    is_digits,
    is_valid_id,
)
from firmscope.functions.text import fold, trim_whitespace
from firmscope.operators.cleaning import (
    distinct_names,
    explode_non_blank,
    filter_valid_ids,
    filter_invalid_ids,
)
from firmscope.operators.joins import flag_members
from firmscope.storage.scratch import materialize


def invalid_rows(registry: DataFrame) -> DataFrame:
    """Return rows that would silently fail matching, classification or scoring, with ``reasons``."""
    checks = {
        "id": is_valid_id(),
        "activity": is_digits("cnae_principal", ACTIVITY_LENGTH),
        "regime": col("regime_tributario").isin(*REGIMES),
        "status": col("situacao").isin(*STATUSES),
        "size": col("porte").isin(*SIZES),
        "capital": col("capital_social") >= 0,
    }
    failures = (when(~is_true(condition), name) for name, condition in checks.items())
    return registry.withColumn("reasons", concat_ws(",", *failures)).filter(
        "reasons != ''"
    )


def duplicate_ids(registry: DataFrame) -> DataFrame:
    """Return duplicate IDs with their row count, distinct version count and overcounted debt."""
    versions = (
        filter_valid_ids(registry)
        .groupBy(registry.columns)
        .agg(count("*").alias("_rows"))
    )
    overcount = F.sum(col("divida") * col("_rows")) - F.max("divida")
    return (
        versions.groupBy("cnpj")
        .agg(
            F.sum("_rows").alias("n_rows"),
            count("*").alias("n_versions"),
            coalesce(overcount, lit(0)).cast(MONEY_TOTAL).alias("debt_overcount"),
        )
        .filter("n_rows > 1")
    )


def ambiguous_names(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Find legal names shared across companies, flagging those matched by an entry with no valid ID."""
    normalized_names = filter_valid_ids(registry).select(
        "cnpj", explode_non_blank(fold("razao_social"))
    )
    shared_names = _shared(
        normalized_names.toDF("cnpj", "folded_name"), ["folded_name"], min_companies=2
    )
    fallback_names = distinct_names(filter_invalid_ids(entries), "nome")
    return flag_members(
        shared_names, "folded_name", {"used_in_matching": fallback_names}
    )


def shared_contacts(registry: DataFrame, min_companies: int = 5) -> DataFrame:
    """Find phones and emails shared by at least ``min_companies`` companies, likely a bookkeeper's."""
    contact_cols = _contacts()
    with_contacts = filter_valid_ids(registry).withColumns(contact_cols)
    unpivoted_df = with_contacts.unpivot(
        "cnpj", list(contact_cols), "kind", "contact"
    ).filter("contact IS NOT NULL")
    return _shared(unpivoted_df, ["kind", "contact"], min_companies)


def with_direct_contacts(df: DataFrame, shared_contacts_df: DataFrame) -> DataFrame:
    """Add ``direct_phone`` and ``direct_email``: the normalized contact, or null if it is shared."""
    shared_contacts_df = materialize(shared_contacts_df)
    for kind, contact in _contacts().items():
        shared_values = shared_contacts_df.filter(col("kind") == kind).select("contact")
        flagged_df = flag_members(df, contact, {"_shared": shared_values})
        df = flagged_df.withColumn(f"direct_{kind}", when(~col("_shared"), contact))
    return df.drop("_shared")


def _contacts() -> dict[str, Column]:
    email = when(col("email").contains("@"), trim_whitespace(lower("email")))
    return {"phone": nullif(digits("telefone"), lit("")), "email": email}


def _shared(df: DataFrame, keys: list[str], min_companies: int) -> DataFrame:
    counts = df.groupBy(keys).agg(
        count_distinct(company_root()).alias("n_companies"),
        count_distinct("cnpj").alias("n_establishments"),
    )
    return counts.filter(col("n_companies") >= min_companies)
