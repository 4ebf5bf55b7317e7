"""Queries that exercise the individual explorer filters."""

from pyspark.sql import DataFrame, SparkSession

from firmscope.domain import HIGH, HIGH_CAPITAL, LARGE, MEDIUM, MEI, SIMPLES
from firmscope.operators import filters
from firmscope.operators.matching import attach_section
from firmscope.operators.overview import top_municipalities
from firmscope.queries import sql
from firmscope.queries.inputs import Inputs

_IDENTITY_COLUMNS = ("cnpj", "razao_social")


def _filter_sql(columns: str, condition: str) -> str:
    return f"""{sql.WITH_VIEWS}
        SELECT cnpj, razao_social, {columns} FROM classified WHERE {condition}"""


def filter_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments in sections A and C."""
    inputs = Inputs(spark, folder)
    with_section = attach_section(inputs.registry, inputs["activities"])
    return filters.filter_sector(with_section, ["A", "C"]).select(
        *_IDENTITY_COLUMNS, "secao"
    )


FILTER_SECTOR_SQL = _filter_sql("secao", "secao IN ('A', 'C')")


def filter_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments in activity division 64 (finance)."""
    registry = Inputs(spark, folder).registry
    return filters.filter_activity(registry, "64").select(
        *_IDENTITY_COLUMNS, "cnae_principal"
    )


FILTER_ACTIVITY_SQL = _filter_sql("cnae_principal", "cnae_principal LIKE '64%'")


def filter_legal_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments of privately held corporations."""
    registry = Inputs(spark, folder).registry
    return filters.filter_legal_form(registry, "Companhia Fechada").select(
        *_IDENTITY_COLUMNS, "natureza"
    )


FILTER_LEGAL_FORM_SQL = _filter_sql("natureza", "natureza = 'Companhia Fechada'")


def filter_head_office(spark: SparkSession, folder: str) -> DataFrame:
    """Return head offices, excluding branches."""
    registry = Inputs(spark, folder).registry
    return filters.filter_head_office(registry, "Matriz").select(
        *_IDENTITY_COLUMNS, "matriz_filial"
    )


FILTER_HEAD_OFFICE_SQL = _filter_sql("matriz_filial", "matriz_filial = 'Matriz'")


def filter_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments with two to five partners."""
    return filters.filter_partners(Inputs(spark, folder).registry, 2, 5).select(
        *_IDENTITY_COLUMNS, "qtd_socios"
    )


FILTER_PARTNERS_SQL = _filter_sql("qtd_socios", "qtd_socios BETWEEN 2 AND 5")


def filter_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments with a phone number but no email address."""
    phone_only = filters.filter_contact(
        Inputs(spark, folder).registry, email=False, phone=True
    )
    return phone_only.select(*_IDENTITY_COLUMNS, "telefone")


FILTER_CONTACT_SQL = _filter_sql(
    "telefone", f"{sql.has_text('telefone')} AND NOT {sql.has_text('email')}"
)


def filter_regime(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments under the MEI or Simples Nacional tax regime."""
    registry = Inputs(spark, folder).registry
    return filters.filter_regime(registry, [MEI, SIMPLES]).select(
        *_IDENTITY_COLUMNS, "regime_tributario"
    )


FILTER_REGIME_SQL = _filter_sql(
    "regime_tributario", "regime_tributario IN ('MEI', 'Simples Nacional')"
)


def filter_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments whose registration status is unfit (Inapta) or suspended."""
    registry = Inputs(spark, folder).registry
    return filters.filter_status(registry, ["Inapta", "Suspensa"]).select(
        *_IDENTITY_COLUMNS, "situacao"
    )


FILTER_STATUS_SQL = _filter_sql("situacao", "situacao IN ('Inapta', 'Suspensa')")


def filter_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments in the largest size class."""
    return filters.filter_size(Inputs(spark, folder).registry, LARGE).select(
        *_IDENTITY_COLUMNS, "porte"
    )


FILTER_SIZE_SQL = _filter_sql("porte", "porte = 'Demais'")


def filter_min_capital(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments with share capital of at least R$ 1 million."""
    registry = Inputs(spark, folder).registry
    return filters.filter_min_capital(registry, HIGH_CAPITAL).select(
        *_IDENTITY_COLUMNS, "capital_social"
    )


FILTER_MIN_CAPITAL_SQL = _filter_sql("capital_social", "capital_social >= 1000000")


def filter_opened_since(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments opened in 2020 or later."""
    registry = Inputs(spark, folder).registry
    return filters.filter_opened_since(registry, 2020).select(
        *_IDENTITY_COLUMNS, "data_abertura"
    )


FILTER_OPENED_SINCE_SQL = _filter_sql("data_abertura", "year(data_abertura) >= 2020")


def filter_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Return all establishments in the top three municipalities by active establishment count."""
    registry = Inputs(spark, folder).registry
    names = [row.municipio for row in top_municipalities(registry, k=3).collect()]
    return filters.filter_municipality(registry, names).select(
        *_IDENTITY_COLUMNS, "municipio_nome"
    )


FILTER_MUNICIPALITY_SQL = _filter_sql(
    "municipio_nome",
    """municipio_nome IN (
        SELECT municipio_nome FROM establishments WHERE situacao = 'Ativa'
        GROUP BY ALL ORDER BY count(*) DESC, municipio_nome LIMIT 3)""",
)


def filter_debt(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments with debt of at least R$ 100,000."""
    return filters.filter_debt(Inputs(spark, folder).registry, 100_000).select(
        *_IDENTITY_COLUMNS, "divida"
    )


FILTER_DEBT_SQL = _filter_sql("divida", "divida >= 100000")


def filter_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments licensed by the health agency (ANVISA) that have no federal debt."""
    registry = Inputs(spark, folder).registry
    licensed = filters.filter_markers(registry, flag_anvisa=True, flag_pgfn=False)
    return licensed.select(*_IDENTITY_COLUMNS, "situacao")


FILTER_MARKERS_SQL = _filter_sql("situacao", "flag_anvisa AND flag_pgfn IS NOT TRUE")


def filter_rd_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments in sectors with medium R&D intensity."""
    classified = Inputs(spark, folder).classified()
    return filters.filter_rd_intensity(classified, MEDIUM).select(
        *_IDENTITY_COLUMNS, "pd_nivel"
    )


FILTER_RD_INTENSITY_SQL = _filter_sql("pd_nivel", "pd_nivel = 'Media'")


def filter_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Return establishments potentially eligible for the incentive in high R&D intensity sectors."""
    candidates = filters.filter_potential(Inputs(spark, folder).classified())
    high_intensity = filters.filter_rd_intensity(candidates, HIGH)
    return high_intensity.select(
        *_IDENTITY_COLUMNS, "cnae_principal", "porte", "capital_social", "pd_nivel"
    )


FILTER_POTENTIAL_SQL = _filter_sql(
    "cnae_principal, porte, capital_social, pd_nivel",
    f"{sql.ACTIVE_NORMAL} AND pd_nivel = 'Alta' AND ({sql.ACTUAL_PROFIT_PROXY})",
)
