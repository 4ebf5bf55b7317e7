"""Reports that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from firmscope.domain import DEBT_CATEGORIES
from firmscope.queries import sql
from firmscope.storage.scratch import create_scratch_dir
from firmscope.streaming import jobs


def stream_registry_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert the filings stream and return each establishment's current state."""
    states = jobs.registry_upsert(spark, input_dir, create_scratch_dir(spark)).result()
    state_columns = ("razao_social", "situacao", "cnae_principal", "regime_tributario")
    return states.select("cnpj", "filing_id", "filed_at", *state_columns)


STREAM_REGISTRY_UPSERT_SQL = f"""{sql.WITH_VIEWS}
SELECT id AS cnpj, filing_id, filed_at, razao_social, situacao, cnae_principal, regime_tributario
FROM latest
"""


def stream_score_filings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify and score each filing as it arrives."""
    return jobs.score_filings(spark, input_dir, create_scratch_dir(spark)).result()


STREAM_SCORE_FILINGS_SQL = f"""
WITH arrivals AS (
    {sql.WITH_VIEWS}
    SELECT filing_id, id AS cnpj, cnae_principal, porte, regime_tributario, capital_social,
           id IN (SELECT id FROM debts) AS flag_pgfn
    FROM filed
), establishments AS (FROM arrivals)
FROM (
    {sql.WITH_VIEWS}
    SELECT filing_id, cnpj, pd_nivel, flag_lei_do_bem, flag_inova, score_lei_do_bem FROM enriched
)
"""


def stream_debt_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the debt stream into each debtor's total, category totals and compliance flag."""
    job = jobs.debt_totals(spark, input_dir, create_scratch_dir(spark))
    return job.result().select(
        "cnpj", "n_entries", "divida", *DEBT_CATEGORIES, "regular"
    )


STREAM_DEBT_TOTALS_SQL = f"""{sql.WITH_VIEWS}
SELECT id AS cnpj, count(*) AS n_entries, {sql.total("valor")} AS divida,
       {sql.total("valor", "categoria = 'previdenciario'")} AS previdenciario,
       {sql.total("valor", "categoria = 'nao_previdenciario'")} AS nao_previdenciario,
       {sql.total("valor", "categoria = 'fgts'")} AS fgts, NOT bool_or(blocks) AS regular
FROM debts GROUP BY id
"""


def stream_daily_filings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count total and late-arriving filings per day and status."""
    return jobs.daily_filings(spark, input_dir, create_scratch_dir(spark)).result()


STREAM_DAILY_FILINGS_SQL = """
SELECT make_timestamp(epoch_us(filed_at))::DATE AS dia, situacao, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(filed_at) > 86400000000) AS n_late
FROM (SELECT DISTINCT * FROM filings) GROUP BY ALL
"""


def stream_list_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream list entries into a registry enriched without lists; return its flags and scores."""
    job = jobs.list_flags(spark, input_dir, create_scratch_dir(spark))
    return job.result().select(
        "cnpj", "flag_lei_do_bem", "flag_inova", "score_lei_do_bem", "flagged_since"
    )


STREAM_LIST_FLAGS_SQL = f"""{sql.WITH_VIEWS}
SELECT cnpj, flag_lei_do_bem, flag_inova, score_lei_do_bem,
       (SELECT min(published_at) FROM entries
        WHERE entries.id = enriched.id AND lista IN ('MCTI', 'INPI')) AS flagged_since
FROM enriched
"""


def stream_closed_debtors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect closed establishments with enforceable debt from the filings and debt streams."""
    return jobs.closed_debtors(spark, input_dir, create_scratch_dir(spark)).result()


STREAM_CLOSED_DEBTORS_SQL = f"""{sql.WITH_VIEWS}
SELECT id AS cnpj, filed_at AS closed_at, count(*) AS n_blocking,
       {sql.total("valor")} AS blocking_total
FROM latest JOIN debts USING (id) WHERE situacao = 'Baixada' AND blocks GROUP BY ALL
"""
