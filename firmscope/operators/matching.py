"""Match the registry against public lists and lookup tables.

Lists may contain duplicates and IDs in any format. Only ``exclude_beneficiaries`` and
``lookup_records`` change the registry's row count, and no function reformats its ``cnpj``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from firmscope.domain import REGISTER_LISTS
from firmscope.functions.columns import ColumnOrName, is_true
from firmscope.functions.identifiers import activity_division, company_root, valid_id
from firmscope.functions.text import fold
from firmscope.operators.cleaning import (
    distinct_names,
    distinct_company_roots,
    distinct_valid_ids,
    filter_valid_ids,
    filter_invalid_ids,
)
from firmscope.operators.joins import flag_members, lookup, lookup_by_id, union_all

REGISTER_MARKERS = {f"flag_{name.lower()}": name for name in REGISTER_LISTS}


def filter_list_entries(entries: DataFrame, *names: str) -> DataFrame:
    """Return the entries of the named public lists."""
    return entries.filter(col("lista").isin(*names))


def union_id_lists(*lists: DataFrame) -> DataFrame:
    """Return the distinct valid IDs across all lists."""
    return distinct_valid_ids(union_all(entries.select("cnpj") for entries in lists))


def flag_registers(df: DataFrame, lists: Mapping[str, DataFrame | None]) -> DataFrame:
    """Set one flag per list, true if the row's full ID is on it. A ``None`` list flags no rows."""
    provided = {flag: entries for flag, entries in lists.items() if entries is not None}
    ids = {
        flag: filter_valid_ids(entries.select("cnpj"))
        for flag, entries in provided.items()
    }
    return flag_members(
        df.withColumns(dict.fromkeys(lists, lit(False))), valid_id(), ids
    )


def flag_beneficiaries(df: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Set ``flag_lei_do_bem`` for establishments that already use the incentive."""
    return flag_registers(df, {"flag_lei_do_bem": ids})


def flag_innovators(df: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Set ``flag_inova`` for establishments that hold patents or receive research funding."""
    return flag_registers(df, {"flag_inova": ids})


def register_markers(entries: DataFrame) -> DataFrame:
    """Compute the six register markers for each valid ID on any register, in a single pass."""
    markers = (
        bool_or(col("lista") == name).alias(f) for f, name in REGISTER_MARKERS.items()
    )
    return (
        filter_valid_ids(filter_list_entries(entries, *REGISTER_LISTS))
        .groupBy("cnpj")
        .agg(*markers)
    )


def refresh_markers(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Recompute the six register markers from the current list entries."""
    joined = lookup_by_id(registry.drop(*REGISTER_MARKERS), register_markers(entries))
    filled = joined.withColumns({flag: is_true(flag) for flag in REGISTER_MARKERS})
    return filled.select(*dict.fromkeys([*registry.columns, *REGISTER_MARKERS]))


def flag_by_root(df: DataFrame, entries: DataFrame, flag: str) -> DataFrame:
    """Set ``flag`` on every establishment of a company that has any establishment listed."""
    return flag_members(
        df, company_root(valid_id()), {flag: distinct_company_roots(entries)}
    )


def flag_by_name(
    df: DataFrame, entries: DataFrame, flag: str, name_col: str = "nome"
) -> DataFrame:
    """Set ``flag`` where the legal name matches an entry that has no valid ID.

    All establishments with a matching name are flagged. Blank names never match.
    """
    names = distinct_names(filter_invalid_ids(entries), name_col)
    return flag_members(df, fold("razao_social"), {flag: names})


def match_by_root(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``match_kind``: 'id' if the ID is listed, else 'root' if its company is, else null."""
    return _match_kind(flag_by_root(df, ids, "_fallback"), ids, "root")


def match_by_name(
    df: DataFrame, entries: DataFrame, name_col: str = "nome"
) -> DataFrame:
    """Add ``match_kind``: 'id' if the ID is listed, else 'name' if the name is, else null."""
    return _match_kind(
        flag_by_name(df, entries, "_fallback", name_col), entries, "name"
    )


def exclude_beneficiaries(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ID is not in ``ids``, including rows without a valid ID."""
    return lookup_by_id(df, distinct_valid_ids(ids), how="left_anti")


def lookup_records(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the full rows for a batch of IDs of any size."""
    return lookup_by_id(df, distinct_valid_ids(ids), how="left_semi")


def attach_labels(
    df: DataFrame, dim: DataFrame, on: ColumnOrName, **labels: str
) -> DataFrame:
    """Add label columns from a dimension table with one row per ``codigo``.

    ``labels`` maps output column names to columns of ``dim``. Unmatched codes get null labels.
    """
    table = dim.select(
        "codigo", *(col(source).alias(name) for name, source in labels.items())
    )
    return lookup(df.drop(*labels), on, table, on="codigo")


def attach_section(df: DataFrame, activities: DataFrame) -> DataFrame:
    """Add ``secao``, the section to which the activity's division belongs."""
    return attach_labels(df, activities, activity_division(), secao="secao")


def attach_description(df: DataFrame, activities: DataFrame) -> DataFrame:
    """Add ``descricao``, the label of the exact activity code."""
    return attach_labels(df, activities, "cnae_principal", descricao="descricao")


def revenue_by_id(revenues: DataFrame) -> DataFrame:
    """Return each valid ID's maximum revenue and maximum headcount across years and suppliers."""
    max_exprs = (F.max(name).alias(name) for name in ("receita_anual", "empregados"))
    return filter_valid_ids(revenues).groupBy("cnpj").agg(*max_exprs)


def attach_revenue(df: DataFrame, revenues: DataFrame) -> DataFrame:
    """Add ``receita_anual`` and ``empregados``; null for IDs with no purchased revenue data."""
    return lookup_by_id(df.drop("receita_anual", "empregados"), revenue_by_id(revenues))


def _match_kind(df: DataFrame, entries: DataFrame, fallback: str) -> DataFrame:
    kind = when(col("_listed"), "id").when(col("_fallback"), fallback)
    flagged = flag_registers(df, {"_listed": entries})
    return flagged.withColumn("match_kind", kind).drop("_listed", "_fallback")
