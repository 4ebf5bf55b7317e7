"""Reports that build, update and audit the registry."""

from pyspark.sql import DataFrame, SparkSession

from firmscope.domain import DEBT_CATEGORIES
from firmscope.operators import cleaning, filings, history, quality
from firmscope.operators.matching import (
    REGISTER_MARKERS,
    attach_description,
    attach_section,
)
from firmscope.plans import registry as jobs
from firmscope.plans.release import ReleaseSources, run_release
from firmscope.queries import sql
from firmscope.queries.inputs import SNAPSHOT_DATE, Inputs, new_output_path
from firmscope.sources import tables
from firmscope.sources.tables import table_path
from firmscope.storage.versions import VersionedTable

_MARKERS_SQL = ", ".join(
    f"{sql.listed(repr(name))} AS {flag}" for flag, name in REGISTER_MARKERS.items()
)


def scan_registry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the full registry after validating its required columns."""
    return tables.read_registry(spark, table_path(input_dir, "establishments"))


SCAN_REGISTRY_SQL = "SELECT * FROM establishments"


def build_registry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a typed, labelled and cross-matched registry from the raw sources."""
    outputs = new_output_path(spark, "registry"), new_output_path(spark, "quarantine")
    return jobs.run_build(spark, jobs.RawSources.in_folder(input_dir), *outputs).select(
        *(
            "cnpj",
            "razao_social",
            "cnae_principal",
            "situacao",
            "porte",
            "regime_tributario",
        ),
        *(
            "capital_social",
            "data_abertura",
            "municipio_nome",
            "natureza",
            "qtd_socios",
        ),
        *("flag_pgfn", "qtd_inscricoes_uniao", "divida", *REGISTER_MARKERS),
    )


BUILD_REGISTRY_SQL = f"""{sql.WITH_VIEWS}
SELECT id AS cnpj, razao_social, cnae_principal, situacao, porte, regime_tributario,
       capital_social, data_abertura,
       (SELECT nome FROM municipalities WHERE codigo = municipio_codigo) AS municipio_nome,
       (SELECT nome FROM legal_forms WHERE codigo = natureza_codigo) AS natureza,
       (SELECT count(DISTINCT socio_id) FROM partners WHERE cnpj_raiz = left(id, 8))::INT
           AS qtd_socios,
       n IS NOT NULL AS flag_pgfn, n AS qtd_inscricoes_uniao, divida, {_MARKERS_SQL}
FROM latest
LEFT JOIN (SELECT id, count(*) AS n, {sql.total("valor")} AS divida FROM debts GROUP BY id)
    USING (id)
"""


def refresh_end_to_end(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run a full release (registry, enrichment and overview) and return its control totals."""
    sources = ReleaseSources.in_folder(input_dir)
    return run_release(spark, sources, new_output_path(spark, "release"), SNAPSHOT_DATE)


REFRESH_END_TO_END_SQL = f"""
WITH built AS ({BUILD_REGISTRY_SQL}), establishments AS (FROM built)
FROM ({sql.WITH_VIEWS}
    SELECT count(*) AS total,
           count(*) FILTER (WHERE situacao = 'Ativa') AS total_ativas,
           count(pd_nivel) AS com_pd,
           count(nullif(flag_lei_do_bem, false)) AS ja_usam,
           count(score_lei_do_bem) FILTER (WHERE {sql.CANDIDATE}) AS potenciais,
           coalesce(sum(score_lei_do_bem), 0)::BIGINT AS score_total,
           count(divida) AS cnpjs_com_divida,
           {sql.total("divida")} AS divida_total
    FROM enriched
)
"""


def upsert_registry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert new filings into the stored snapshot and return the merged registry."""
    inputs = Inputs(spark, input_dir)
    table = VersionedTable(spark, new_output_path(spark, "registry"))
    table.publish(inputs.registry, "snapshot")
    merged = jobs.run_upsert(
        table, inputs["filings"], "filings", new_output_path(spark, "quarantine")
    )
    return merged.select(
        "cnpj",
        "razao_social",
        "cnae_principal",
        "situacao",
        "porte",
        "regime_tributario",
        "action",
    )


UPSERT_REGISTRY_SQL = f"""{sql.WITH_VIEWS}
SELECT cnpj, razao_social, cnae_principal, situacao, porte, regime_tributario, 'kept' AS action
FROM registry ANTI JOIN latest USING (id)
UNION ALL
SELECT id, razao_social, cnae_principal, situacao, porte, regime_tributario,
       CASE WHEN id IN (SELECT id FROM registry) THEN 'updated' ELSE 'inserted' END
FROM latest
"""


def derive_closing_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive each establishment's status after new filings and the date it became inactive."""
    paths = table_path(input_dir, "establishments"), table_path(input_dir, "filings")
    return jobs.run_closing_dates(spark, *paths, new_output_path(spark, "registry"))


DERIVE_CLOSING_DATES_SQL = f"""{sql.WITH_VIEWS}, states AS (
    SELECT id, NULL::TIMESTAMPTZ AS filed_at, situacao, data_situacao AS day
    FROM registry WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY data_situacao DESC, situacao) = 1
    UNION ALL
    SELECT id, filed_at, situacao, make_timestamp(epoch_us(filed_at))::DATE FROM filed
    QUALIFY row_number() OVER (PARTITION BY id, filed_at ORDER BY filing_id DESC) = 1
), histories AS (
    SELECT *, row_number() OVER backwards AS age,
           count(*) FILTER (WHERE situacao = 'Ativa') OVER backwards AS reopenings
    FROM states WINDOW backwards AS (PARTITION BY id ORDER BY filed_at DESC NULLS LAST)
)
SELECT id AS cnpj, first(situacao ORDER BY age) AS situacao,
       CASE WHEN first(situacao ORDER BY age) <> 'Ativa' THEN
           last(day ORDER BY age) FILTER (WHERE reopenings = 0 AND situacao IS NOT NULL)
       END AS data_situacao
FROM histories GROUP BY id
"""


def refresh_register_markers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recompute each row's six register flags from the current lists."""
    paths = table_path(input_dir, "establishments"), table_path(
        input_dir, "list_entries"
    )
    refreshed = jobs.run_marker_refresh(
        spark, *paths, new_output_path(spark, "registry")
    )
    return refreshed.select("cnpj", *REGISTER_MARKERS)


REFRESH_REGISTER_MARKERS_SQL = (
    f"{sql.WITH_VIEWS} SELECT cnpj, {_MARKERS_SQL} FROM registry"
)


def refresh_registry_debt(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recompute each row's federal debt from the current release."""
    paths = table_path(input_dir, "establishments"), table_path(
        input_dir, "debt_entries"
    )
    refreshed = jobs.run_debt_refresh(spark, *paths, new_output_path(spark, "registry"))
    return refreshed.select(
        "cnpj", "flag_pgfn", "qtd_inscricoes_uniao", "divida", *DEBT_CATEGORIES
    )


REFRESH_REGISTRY_DEBT_SQL = f"""{sql.WITH_VIEWS}
SELECT cnpj, owed.id IS NOT NULL AS flag_pgfn, owed.* EXCLUDE (id)
FROM registry LEFT JOIN (
    SELECT id, count(*) AS qtd_inscricoes_uniao, {sql.total("valor")} AS divida,
           {sql.total("valor", "categoria = 'previdenciario'")} AS previdenciario,
           {sql.total("valor", "categoria = 'nao_previdenciario'")} AS nao_previdenciario,
           {sql.total("valor", "categoria = 'fgts'")} AS fgts
    FROM debts GROUP BY id
) owed ON owed.id = registry.id
"""


def attach_activity_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the activity description and section to each row."""
    inputs = Inputs(spark, input_dir)
    codes = inputs.registry.select("cnpj", "cnae_principal")
    activities = inputs["activities"]
    return attach_section(attach_description(codes, activities), activities)


ATTACH_ACTIVITY_LABELS_SQL = f"""{sql.WITH_VIEWS}
SELECT cnpj, cnae_principal,
       (SELECT descricao FROM activities WHERE codigo = cnae_principal) AS descricao, secao
FROM registry
"""


def infer_tax_regime(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each filing's tax regime from its MEI and Simples opt-in flags."""
    tax_options = Inputs(spark, input_dir)["filings"].select(
        "filing_id", "opcao_mei", "opcao_simples"
    )
    return filings.infer_tax_regime(tax_options)


INFER_TAX_REGIME_SQL = f"""
SELECT filing_id, opcao_mei, opcao_simples, {sql.REGIME} AS regime_tributario FROM filings
"""


def tax_regime_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each establishment's tax regime history as validity intervals (SCD Type 2)."""
    return history.tax_regime_history(Inputs(spark, input_dir)["filings"])


TAX_REGIME_HISTORY_SQL = f"""{sql.WITH_VIEWS}, instants AS (
    SELECT id, filed_at, arg_max(regime_tributario, filing_id) AS regime FROM filed GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY filed_at)
              - row_number() OVER (PARTITION BY id, regime ORDER BY filed_at) AS run
    FROM instants
)
SELECT id AS cnpj, min(filed_at) AS valid_from,
       lead(min(filed_at)) OVER (PARTITION BY id ORDER BY min(filed_at)) AS valid_to,
       regime AS regime_tributario, count(*) AS n_filings
FROM runs GROUP BY id, regime, run
"""


def validate_registry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return rows that cannot be matched, classified or scored, with the failure reasons."""
    paths = table_path(input_dir, "establishments"), new_output_path(
        spark, "invalid_rows"
    )
    return jobs.run_validation(spark, *paths).select("cnpj", "razao_social", "reasons")


VALIDATE_REGISTRY_SQL = f"""{sql.WITH_VIEWS}
SELECT cnpj, razao_social, concat_ws(',',
    if(id IS NOT NULL, NULL, 'id'),
    if(regexp_full_match(cnae_principal, '[0-9]{{7}}'), NULL, 'activity'),
    if(regime_tributario IN ('MEI', 'Simples Nacional', 'Normal (Presumido/Real)'), NULL, 'regime'),
    if(situacao IN ('Ativa', 'Baixada', 'Inapta', 'Suspensa', 'Nula'), NULL, 'status'),
    if(porte IN ('Microempresa (ME)', 'Empresa de Pequeno Porte (EPP)', 'Demais'), NULL, 'size'),
    if(capital_social >= 0, NULL, 'capital')) AS reasons
FROM registry WHERE reasons <> ''
"""


def duplicate_id_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate registry IDs and the debt they would overcount."""
    return quality.duplicate_ids(Inputs(spark, input_dir).registry)


DUPLICATE_ID_AUDIT_SQL = f"""{sql.WITH_VIEWS}
SELECT id AS cnpj, count(*) AS n_rows, count(DISTINCT content) AS n_versions,
       coalesce(sum(divida) - max(divida), 0)::DECIMAL(28, 2) AS debt_overcount
FROM (SELECT * EXCLUDE (cnpj) FROM registry WHERE id IS NOT NULL) content
GROUP BY id HAVING count(*) > 1
"""


def registry_match_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive each row's match keys: cleaned ID, company root and normalized legal name."""
    return cleaning.add_match_keys(
        Inputs(spark, input_dir).registry.select("cnpj", "razao_social")
    )


REGISTRY_MATCH_KEYS_SQL = f"""{sql.WITH_VIEWS}
SELECT cnpj, razao_social, {sql.digits("cnpj")} AS digits, root,
       {sql.folded("razao_social")} AS folded_name
FROM registry
"""


def normalize_contacts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize each row's phone number to digits-only and international formats."""
    return cleaning.normalize_contacts(
        Inputs(spark, input_dir).registry.select("cnpj", "telefone")
    )


NORMALIZE_CONTACTS_SQL = f"""
SELECT cnpj, telefone, nullif({sql.digits("telefone")}, '') AS phone_digits,
       '55' || phone_digits AS phone_international
FROM establishments
"""
