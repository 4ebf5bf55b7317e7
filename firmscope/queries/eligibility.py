"""Reports on eligibility for the R&D tax incentive."""

from pyspark.sql import DataFrame, SparkSession

from firmscope.domain import BENEFICIARY_LIST
from firmscope.functions.conditions import is_candidate
from firmscope.operators import eligibility, filings, matching, quality, targeting
from firmscope.queries import sql
from firmscope.queries.inputs import Inputs, new_output_path
from firmscope.queries.matching import SHARED_CONTACTS_SQL
from firmscope.storage.sinks import write_table

_WITH_STAGES = f"""{sql.WITH_VIEWS}, screened AS (
    SELECT *, coalesce(id IN (SELECT id FROM bought WHERE receita_anual > 78000000), false) AS rich,
           coalesce(id IN (SELECT id FROM debts WHERE blocks), false) AS blocked,
           {sql.listed("'MCTI'")} AS flag_lei_do_bem,
           {sql.listed(sql.INNOVATION_LISTS)} AS flag_inova
    FROM classified
), staged AS (
    SELECT *, {sql.SCORE} AS score_lei_do_bem,
           CASE WHEN ({sql.ACTIVE_NORMAL}) IS NOT TRUE THEN 1
                WHEN (rich OR {sql.ACTUAL_PROFIT_PROXY}) IS NOT TRUE THEN 2
                WHEN pd_nivel IS NULL THEN 3
                WHEN blocked THEN 4
                WHEN flag_lei_do_bem THEN 5
                ELSE 6 END AS reached
    FROM screened
)"""


def eligibility_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the establishments remaining after each of the six eligibility stages."""
    inputs = Inputs(spark, folder)
    return eligibility.eligibility_funnel(inputs.registry, inputs.evidence())


ELIGIBILITY_FUNNEL_SQL = f"""{_WITH_STAGES}
SELECT stage::INT AS stage, {list(eligibility.STAGE_LABELS)}[stage] AS label,
       (SELECT count(*) FROM staged WHERE reached >= stage) AS n
FROM range(1, 7) stages(stage)
"""


def rank_prospects(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return all prospects, ranking those with innovation signals first."""
    inputs = Inputs(spark, folder)
    ranked_df = eligibility.rank_prospects(
        eligibility.prospects(inputs.registry, inputs.evidence())
    )
    return write_table(ranked_df, new_output_path(spark, "prospects"))


RANK_PROSPECTS_SQL = f"""{_WITH_STAGES}
SELECT row_number() OVER (
           ORDER BY flag_inova DESC, score_lei_do_bem DESC, cnpj, razao_social, pd_nivel
       ) AS position, cnpj, razao_social, pd_nivel, flag_inova, score_lei_do_bem
FROM staged WHERE reached = 6
"""


def prospect_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Return IDs whose prospect status changed with the new filings, and their old and new stages."""
    inputs = Inputs(spark, folder)
    states = filings.get_current_states(inputs["filings"])
    return eligibility.prospect_movements(inputs.registry, states, inputs.evidence())


_MAX_STAGE_SQL = (
    f"{_WITH_STAGES} SELECT id AS cnpj, max(reached) AS stage FROM staged GROUP BY id"
)
PROSPECT_MOVEMENTS_SQL = f"""
SELECT cnpj, if(later.stage = 6, 'entered', 'left') AS movement,
       coalesce(earlier.stage, 0) AS stage_before, later.stage AS stage_after
FROM (
    WITH filed_states AS ({sql.WITH_VIEWS} SELECT * EXCLUDE (id), false AS flag_pgfn FROM latest),
         establishments AS (FROM filed_states)
    FROM ({_MAX_STAGE_SQL})
) later LEFT JOIN ({_MAX_STAGE_SQL}) earlier USING (cnpj)
WHERE (stage_before = 6) <> (stage_after = 6)
"""


def prospect_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each prospect's direct phone and email, excluding shared ones such as a bookkeeper's."""
    inputs = Inputs(spark, folder)
    prospects = eligibility.prospects(inputs.registry, inputs.evidence())
    contacts_df = quality.with_direct_contacts(
        prospects, quality.shared_contacts(inputs.registry)
    )
    return contacts_df.select(
        "cnpj", "razao_social", "score_lei_do_bem", "direct_phone", "direct_email"
    )


PROSPECT_CONTACTS_SQL = f"""{_WITH_STAGES}, shared AS ({SHARED_CONTACTS_SQL})
SELECT cnpj, razao_social, score_lei_do_bem,
       if(phone <> '' AND phone NOT IN (SELECT contact FROM shared), phone, NULL) AS direct_phone,
       if(address LIKE '%@%' AND address NOT IN (SELECT contact FROM shared), address, NULL)
           AS direct_email
FROM (
    SELECT *, {sql.digits("telefone")} AS phone, {sql.trimmed("lower(email)")} AS address
    FROM staged WHERE reached = 6
)
"""


def company_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Return potentially eligible companies with no establishment using the incentive."""
    inputs = Inputs(spark, folder)
    return eligibility.company_potential(inputs.registry, inputs.evidence())


COMPANY_POTENTIAL_SQL = f"""{_WITH_STAGES}
SELECT root, count(DISTINCT id) AS n_establishments,
       count(DISTINCT id) FILTER (WHERE reached = 6) AS n_prospects,
       max(score_lei_do_bem) FILTER (WHERE reached = 6) AS best_score,
       bool_or(flag_inova) FILTER (WHERE reached = 6) AS flag_inova
FROM staged ANTI JOIN (FROM entries WHERE lista = 'MCTI') USING (root)
GROUP BY root HAVING n_prospects > 0
"""


def proxy_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how sensitive the prospect count is to the proxy for actual-profit taxation."""
    inputs = Inputs(spark, folder)
    return eligibility.proxy_sensitivity(inputs.registry, inputs.evidence())


PROXY_SENSITIVITY_SQL = f"""{_WITH_STAGES}
SELECT min_capital::BIGINT AS min_capital, use_porte, count(reached) AS n_likely,
       count(pd_nivel) FILTER (WHERE NOT blocked AND NOT flag_lei_do_bem) AS n_potential
FROM (
    SELECT min_capital, unnest([true, false]) AS use_porte
    FROM unnest([100000, 1000000, 10000000, 100000000]) capitals(min_capital)
)
LEFT JOIN staged ON reached >= 2 AND (rich OR capital_social >= min_capital
    OR cnae_principal LIKE '64%' OR use_porte AND porte = 'Demais')
GROUP BY ALL
"""


def likely_actual_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Join purchased revenue and headcount data, and flag rows likely taxed on actual profit."""
    inputs = Inputs(spark, folder)
    with_revenue_df = matching.attach_revenue(inputs.registry, inputs["revenues"])
    flagged_df = eligibility.flag_likely_actual_profit(with_revenue_df)
    return flagged_df.select(
        "cnpj", "receita_anual", "empregados", "likely_actual_profit"
    )


LIKELY_ACTUAL_PROFIT_SQL = f"""{sql.WITH_VIEWS}
SELECT cnpj, receita_anual, empregados,
       (receita_anual > 78000000 OR {sql.ACTUAL_PROFIT_PROXY}) IS TRUE AS likely_actual_profit
FROM registry LEFT JOIN (
    SELECT id, max(receita_anual) AS receita_anual, max(empregados) AS empregados
    FROM bought GROUP BY id
) USING (id)
"""


def flag_likely_actual_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag rows likely taxed on actual profit, without using purchased revenue data."""
    flagged_df = eligibility.flag_likely_actual_profit(Inputs(spark, folder).registry)
    return flagged_df.select("cnpj", "likely_actual_profit")


FLAG_LIKELY_ACTUAL_PROFIT_SQL = f"""
SELECT cnpj, ({sql.ACTUAL_PROFIT_PROXY}) IS TRUE AS likely_actual_profit FROM establishments
"""


def exclude_beneficiaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candidate establishments that are not yet using the incentive."""
    inputs = Inputs(spark, folder)
    candidates = inputs.classified().filter(is_candidate())
    unmatched_df = matching.exclude_beneficiaries(
        candidates, inputs.listed(BENEFICIARY_LIST)
    )
    return unmatched_df.select("cnpj", "razao_social", "municipio_nome", "pd_nivel")


EXCLUDE_BENEFICIARIES_SQL = f"""{sql.WITH_VIEWS}
SELECT cnpj, razao_social, municipio_nome, pd_nivel
FROM enriched WHERE {sql.CANDIDATE} AND NOT flag_lei_do_bem
"""


def annual_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Return IDs above the revenue threshold in each reported year, flagging incentive use."""
    inputs = Inputs(spark, folder)
    return targeting.annual_potential(
        inputs.classified(), inputs["revenues"], inputs.listed(BENEFICIARY_LIST)
    )


ANNUAL_POTENTIAL_SQL = f"""{sql.WITH_VIEWS}, standing AS (
    SELECT years.ano, id, bought.ano AS ano_receita, receita_anual
    FROM (SELECT DISTINCT ano FROM entries WHERE lista = 'MCTI') years
    JOIN bought ON bought.ano <= years.ano AND receita_anual IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY years.ano, id ORDER BY bought.ano DESC, receita_anual DESC) = 1
)
SELECT ano, id AS cnpj, ano_receita, receita_anual,
       EXISTS (FROM entries e WHERE lista = 'MCTI' AND e.id = s.id AND e.ano = s.ano) AS used
FROM standing s
WHERE receita_anual > 78000000 AND EXISTS (
    FROM classified c WHERE c.id = s.id AND pd_nivel IS NOT NULL AND year(data_abertura) <= s.ano)
"""


def top_prospects_per_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-scoring active non-beneficiaries in each municipality."""
    return targeting.top_prospects_per_municipality(Inputs(spark, folder).enriched())


TOP_PROSPECTS_PER_MUNICIPALITY_SQL = f"""{sql.WITH_VIEWS}
SELECT municipio_nome,
       row_number() OVER (PARTITION BY municipio_nome ORDER BY best DESC, id)::INT AS position,
       id AS cnpj, best AS score_lei_do_bem
FROM (
    SELECT municipio_nome, id, max(score_lei_do_bem) AS best FROM enriched
    WHERE situacao = 'Ativa' AND id IS NOT NULL AND NOT flag_lei_do_bem GROUP BY ALL
)
QUALIFY position <= 10
"""


def uptake_by_place_and_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate candidates, beneficiaries and uptake by municipality and section, with subtotals."""
    inputs = Inputs(spark, folder)
    flagged_df = matching.flag_beneficiaries(
        inputs.classified(), inputs.listed(BENEFICIARY_LIST)
    )
    return targeting.uptake_by_place_and_sector(flagged_df, inputs["activities"])


UPTAKE_BY_PLACE_AND_SECTOR_SQL = f"""{sql.WITH_VIEWS}
SELECT ['cell', 'municipio', 'secao', 'total'][grouping(municipio_nome, secao) + 1] AS scope,
       municipio_nome, secao, count(*) AS candidatas,
       count(nullif(flag_lei_do_bem, false)) AS ja_usam,
       count(score_lei_do_bem) AS potenciais, avg(flag_lei_do_bem::INT) AS uptake
FROM enriched WHERE {sql.CANDIDATE}
GROUP BY CUBE (municipio_nome, secao) HAVING count(*) > 0
"""


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the active establishments and companies at or above each score threshold."""
    return targeting.score_distribution(Inputs(spark, folder).enriched())


SCORE_DISTRIBUTION_SQL = f"""{sql.WITH_VIEWS}, scored AS (
    SELECT root, score_lei_do_bem AS score FROM enriched WHERE situacao = 'Ativa'
)
SELECT cutoff AS score_lei_do_bem, count(*) FILTER (WHERE score = cutoff) AS n,
       count(*) AS n_at_least, count(DISTINCT root) AS companies_at_least
FROM (SELECT DISTINCT score AS cutoff FROM scored) JOIN scored ON score >= cutoff
GROUP BY cutoff
"""


def prospect_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic stratified sample of 20 candidates per activity division."""
    return targeting.review_sample(Inputs(spark, folder).classified())
