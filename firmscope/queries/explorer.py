"""Typical explorer requests."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmscope.domain import (
    ACTIVE,
    MARKER_LABELS,
    NORMAL,
    SANCTION_LISTS,
    SIMPLES,
    SIZES,
)
from firmscope.operators import explorer, matching, saved_searches
from firmscope.operators.explorer import SearchFilters, explore
from firmscope.operators.filters import filter_id, filter_name
from firmscope.operators.joins import union_all
from firmscope.plans.publish import export_csv
from firmscope.queries import sql
from firmscope.queries.inputs import Inputs, new_output_path
from firmscope.sources.schemas import SCHEMAS


def explore_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return the second page of a search by regime, status, size, capital and opening year."""
    search = SearchFilters(
        regimes=[NORMAL, SIMPLES],
        statuses=[ACTIVE, "Inapta"],
        sizes=SIZES[1:],
        min_capital=10_000,
        opened_since=2000,
    )
    columns = ["situacao", "razao_social", "cnpj", "municipio_nome", "capital_social"]
    return explorer.explore_page(
        Inputs(spark, folder).registry, search, page=1, columns=columns
    )


EXPLORE_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY situacao, razao_social, cnpj, municipio_nome, capital_social)
           AS position,
       situacao, razao_social, cnpj, municipio_nome, capital_social,
       count(*) OVER () AS total_matches
FROM establishments
WHERE regime_tributario IN ('Normal (Presumido/Real)', 'Simples Nacional')
  AND situacao IN ('Ativa', 'Inapta') AND porte IN ('Demais', 'Empresa de Pequeno Porte (EPP)')
  AND capital_social >= 10000 AND year(data_abertura) >= 2000
QUALIFY position BETWEEN 51 AND 100
"""


def export_niche_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export active Normal-regime establishments with email and phone, then read the CSV back."""
    search = SearchFilters(
        statuses=ACTIVE, regimes=NORMAL, has_email=True, has_phone=True
    )
    return export_csv(
        Inputs(spark, folder).registry, search, new_output_path(spark, "niche")
    )


EXPORT_NICHE_CSV_SQL = f"""
SELECT nullif(cnpj, '') AS cnpj, nullif(razao_social, '') AS razao_social,
       nullif(cnae_principal, '') AS cnae_principal, nullif(municipio_nome, '') AS municipio_nome,
       nullif(porte, '') AS porte, capital_social, data_abertura, telefone, email, divida
FROM establishments
WHERE {sql.ACTIVE_NORMAL} AND {sql.has_text("email")} AND {sql.has_text("telefone")}
"""

_EXACT_MATCH_COLUMNS = "secao natureza matriz_filial regime_tributario situacao porte municipio_nome".split()
_EXACT_MATCH_PREDICATE = " AND ".join(
    f"(s.{name} IS NULL OR s.{name} = r.{name})" for name in _EXACT_MATCH_COLUMNS
)
_MARKER_PREDICATE = " AND ".join(
    f"(s.{flag} IS NULL OR s.{flag} = (r.{flag} IS TRUE))" for flag in MARKER_LABELS
)
_WITH_HITS = f"""{sql.WITH_VIEWS}, searches AS MATERIALIZED (
    SELECT *, {sql.folded("nome")} AS name, coalesce({sql.digits("cnpj_trecho")}, '') AS fragment
    FROM saved_searches
), searchable AS MATERIALIZED (
    SELECT *, {sql.folded("razao_social")} AS name, translate(cnpj, './-', '') AS bare_id,
           {sql.has_text("email")} AS tem_email, {sql.has_text("telefone")} AS tem_telefone
    FROM registry
), hits AS (
    SELECT search_id, ordem_coluna, ordem_desc, pagina, r.*
    FROM searches s JOIN searchable r ON {_EXACT_MATCH_PREDICATE} AND {_MARKER_PREDICATE}
        AND contains(r.name, s.name) AND (fragment = '' OR contains(bare_id, fragment))
        AND (cnae_prefixo IS NULL OR starts_with(cnae_principal, cnae_prefixo))
        AND (socios_min IS NULL OR qtd_socios >= socios_min)
        AND (socios_max IS NULL OR qtd_socios <= socios_max)
        AND (capital_min IS NULL OR capital_social >= capital_min)
        AND (ano_min IS NULL OR year(data_abertura) >= ano_min)
        AND (s.flag_pgfn IS FALSE OR divida_min IS NULL OR divida >= divida_min)
        AND (s.flag_pgfn IS FALSE OR divida_max IS NULL OR divida < divida_max)
        AND (s.tem_email IS NULL OR s.tem_email = r.tem_email)
        AND (s.tem_telefone IS NULL OR s.tem_telefone = r.tem_telefone)
)"""


def saved_search_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the matches for each saved search."""
    inputs = Inputs(spark, folder)
    return saved_searches.saved_search_counts(
        inputs.registry, inputs["saved_searches"], inputs["activities"]
    )


SAVED_SEARCH_COUNTS_SQL = f"""{_WITH_HITS}
SELECT search_id, count(hits.search_id) AS n
FROM saved_searches LEFT JOIN hits USING (search_id) GROUP BY search_id
"""


def saved_search_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved search's results for its stored page number and sort order."""
    inputs = Inputs(spark, folder)
    return saved_searches.saved_search_pages(
        inputs.registry, inputs["saved_searches"], inputs["activities"]
    )


_SORTABLE_COLUMNS = SCHEMAS["establishments"].names
_SAVED_ORDER_BY = ", ".join(
    f"CASE WHEN sort_column = '{name}' AND ordem_desc IS {truth_value} THEN {name} END {direction}"
    for name in _SORTABLE_COLUMNS
    for truth_value, direction in (("TRUE", "DESC"), ("NOT TRUE", "ASC"))
)
SAVED_SEARCH_PAGES_SQL = f"""{_WITH_HITS}
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY {_SAVED_ORDER_BY}, cnpj, razao_social)
           AS position,
       cnpj, razao_social
FROM (
    SELECT *, if(ordem_coluna IN {tuple(_SORTABLE_COLUMNS)}, ordem_coluna, 'razao_social') AS sort_column
    FROM hits
)
QUALIFY (position - 1) // 50 = greatest(pagina, 0)
"""


def search_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments whose legal name contains "industria de", ignoring case and accents."""
    matches = filter_name(Inputs(spark, folder).registry, " Indústria de ")
    return matches.select("cnpj", "razao_social", "situacao", "municipio_nome")


SEARCH_BY_NAME_SQL = f"""
SELECT cnpj, razao_social, situacao, municipio_nome
FROM establishments WHERE contains({sql.folded("razao_social")}, 'industria de')
"""


def search_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Search by a punctuated partial ID and by a string with no digits, which matches all rows."""
    registry = Inputs(spark, folder).registry
    return union_all(
        filter_id(registry, text).select(
            lit(text).alias("search_text"), "cnpj", "razao_social"
        )
        for text in ("7/0002-", "abc")
    )


SEARCH_BY_ID_SQL = """
SELECT '7/0002-' AS search_text, cnpj, razao_social
FROM establishments WHERE contains(translate(cnpj, './-', ''), '70002')
UNION ALL SELECT 'abc', cnpj, razao_social FROM establishments
"""


def niche_by_activity_and_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return head offices of closely held companies in sections F and H with activity prefix 4."""
    inputs = Inputs(spark, folder)
    search = SearchFilters(
        sections=["F", "H"],
        activity_prefix="4",
        legal_forms=["Sociedade por Cotas", "Companhia Fechada"],
        office_kind="Matriz",
        min_partners=2,
        max_partners=5,
    )
    matches = explore(
        matching.attach_section(inputs.registry, inputs["activities"]), search
    )
    return matches.select(
        "cnpj", "razao_social", "cnae_principal", "secao", "natureza", "qtd_socios"
    )


NICHE_BY_ACTIVITY_AND_FORM_SQL = f"""{sql.WITH_VIEWS}
SELECT cnpj, razao_social, cnae_principal, secao, natureza, qtd_socios
FROM registry
WHERE secao IN ('F', 'H') AND cnae_principal LIKE '4%' AND matriz_filial = 'Matriz'
  AND natureza IN ('Sociedade por Cotas', 'Companhia Fechada') AND qtd_socios BETWEEN 2 AND 5
"""


def niche_by_markers_and_debt(spark: SparkSession, folder: str) -> DataFrame:
    """Return unsanctioned importers and exporters with moderate debt or no debt."""
    registry = Inputs(spark, folder).registry
    base_markers = {"flag_comex": True, "flag_ceis": False, "flag_cnep": False}
    debt_filter = SearchFilters(min_debt=10_000, max_debt=1_000_000)
    return union_all(
        explore(
            registry,
            replace(debt_filter, markers={**base_markers, "flag_pgfn": has_debt}),
        ).select(lit(niche).alias("niche"), "cnpj", "razao_social", "divida")
        for niche, has_debt in (("with_debt", True), ("without_debt", False))
    )


NICHE_BY_MARKERS_AND_DEBT_SQL = """
SELECT if(flag_pgfn, 'with_debt', 'without_debt') AS niche, cnpj, razao_social, divida
FROM establishments
WHERE flag_comex AND flag_ceis IS NOT TRUE AND flag_cnep IS NOT TRUE
  AND (flag_pgfn IS NOT TRUE OR divida >= 10000 AND divida < 1000000)
"""


def sort_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Number and paginate all registry rows in the explorer's default sort order."""
    return explorer.sort_default(
        Inputs(spark, folder).registry.select(*explorer.DEFAULT_ORDER)
    )


SORT_REGISTRY_SQL = """
SELECT row_number() OVER (ORDER BY situacao, razao_social, cnpj) AS position,
       (position - 1) // 50 AS pagina, situacao, razao_social, cnpj
FROM establishments
"""


def sort_by(spark: SparkSession, folder: str) -> DataFrame:
    """Number and paginate all registry rows in descending order of share capital."""
    registry = Inputs(spark, folder).registry.select(
        "capital_social", "cnpj", "razao_social"
    )
    return explorer.sort_by(registry, "capital_social", descending=True)


SORT_BY_SQL = """
SELECT row_number() OVER (ORDER BY capital_social DESC, cnpj, razao_social) AS position,
       (position - 1) // 50 AS pagina, capital_social, cnpj, razao_social
FROM establishments
"""


def lookup_records(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the full registry records of establishments on a sanction list."""
    inputs = Inputs(spark, folder)
    return matching.lookup_records(inputs.registry, inputs.listed(*SANCTION_LISTS))


LOOKUP_RECORDS_SQL = f"""{sql.WITH_VIEWS}
SELECT * EXCLUDE (id, root, secao) FROM registry WHERE {sql.listed("'CEIS', 'CNEP'")}
"""
