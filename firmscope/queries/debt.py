"""Reports on federal debt."""

from pyspark.sql import DataFrame, SparkSession

from firmscope.operators import debt
from firmscope.operators.outliers import score_debtors
from firmscope.operators.sketches import frequent_debtors
from firmscope.queries import sql
from firmscope.queries.inputs import Inputs


def debt_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the registry's stored debt and its components, deduplicated by debtor."""
    return debt.debt_totals(Inputs(spark, folder).registry)


DEBT_TOTALS_SQL = f"""{sql.WITH_VIEWS}
SELECT count(*) AS cnpjs_com_divida, {sql.total("divida")} AS total,
       {sql.total("previdenciario")} AS previdenciario,
       {sql.total("nao_previdenciario")} AS nao_previdenciario, {sql.total("fgts")} AS fgts
FROM (
    FROM registry WHERE flag_pgfn AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY divida DESC, previdenciario DESC, nao_previdenciario DESC, fgts DESC) = 1
)
"""


def top_debtors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 largest debtors in the registry, deduplicated by ID."""
    return debt.top_debtors(Inputs(spark, folder).registry)


TOP_DEBTORS_SQL = f"""{sql.WITH_VIEWS}
SELECT row_number() OVER (ORDER BY divida DESC, id)::INT AS position, id AS cnpj,
       razao_social, municipio_nome, divida, qtd_inscricoes_uniao
FROM (
    FROM registry WHERE flag_pgfn AND id IS NOT NULL AND divida IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY divida DESC, razao_social, municipio_nome, qtd_inscricoes_uniao) = 1
)
QUALIFY position <= 20
"""


def tax_regularity(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each debtor's debts block the incentive or are all suspended or guaranteed."""
    return debt.tax_regularity(Inputs(spark, folder)["debt_entries"])


TAX_REGULARITY_SQL = f"""{sql.WITH_VIEWS}
SELECT id AS cnpj, count(*) AS n_entries, count(*) FILTER (WHERE blocks) AS n_blocking,
       NOT bool_or(blocks) AS regular
FROM debts GROUP BY id
"""


def debt_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the registry's current debt by category and collection status."""
    inputs = Inputs(spark, folder)
    return debt.debt_composition(inputs.registry, inputs["debt_entries"])


DEBT_COMPOSITION_SQL = f"""{sql.WITH_VIEWS}
SELECT *, total::DOUBLE / nullif(sum(total) OVER (), 0) AS share
FROM (
    SELECT categoria, situacao_debito, count(*) AS n_entries, count(DISTINCT id) AS n_debtors,
           {sql.total("valor")} AS total
    FROM debts SEMI JOIN registry USING (id) GROUP BY ALL
)
"""


def company_debt(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate debt by company, including the amount that blocks the incentive."""
    inputs = Inputs(spark, folder)
    return debt.company_debt(inputs.registry, inputs["debt_entries"])


COMPANY_DEBT_SQL = f"""{sql.WITH_VIEWS}
SELECT root, count(DISTINCT id) AS n_debtor_ids, count(*) AS n_entries,
       {sql.total("valor")} AS total, {sql.total("valor", "blocks")} AS blocking_total,
       first(id ORDER BY owed DESC, id) AS main_debtor
FROM (
    SELECT *, left(id, 8) AS root, sum(coalesce(valor, 0)) OVER (PARTITION BY id) AS owed FROM debts
) SEMI JOIN registry USING (root)
GROUP BY root
"""


def debt_release_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the debt release against the registry: new, cleared, increased and decreased debts."""
    inputs = Inputs(spark, folder)
    return debt.debt_release_changes(inputs.registry, inputs["debt_entries"])


DEBT_RELEASE_CHANGES_SQL = f"""{sql.WITH_VIEWS}
SELECT id AS cnpj, old_divida, new_divida,
       CASE WHEN old_divida IS NULL THEN 'new' WHEN new_divida IS NULL THEN 'cleared'
            WHEN new_divida > old_divida THEN 'up' ELSE 'down' END AS change
FROM (SELECT id, max(divida) AS old_divida FROM registry WHERE id IS NOT NULL GROUP BY id)
LEFT JOIN (SELECT id, {sql.total("valor")} AS new_divida FROM debts GROUP BY id) USING (id)
WHERE old_divida IS DISTINCT FROM new_divida
"""


def debt_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all debtors by amount owed, with their cumulative share of total debt."""
    return debt.debt_concentration(Inputs(spark, folder)["debt_entries"])


DEBT_CONCENTRATION_SQL = f"""{sql.WITH_VIEWS}
SELECT row_number() OVER ranking AS position, id AS cnpj, divida,
       sum(divida) OVER ranking::DECIMAL(28, 2) AS cumulative,
       sum(divida) OVER ranking::DOUBLE / sum(divida) OVER () AS cumulative_share
FROM (SELECT id, {sql.total("valor")} AS divida FROM debts GROUP BY id) WHERE divida > 0
WINDOW ranking AS (ORDER BY divida DESC, id)
"""


def approx_frequent_debtors(spark: SparkSession, folder: str) -> DataFrame:
    """Use a sketch to estimate which companies have at least 0.1% of the debt register's rows."""
    return frequent_debtors(Inputs(spark, folder)["debt_entries"])


def unusual_debtors(spark: SparkSession, folder: str) -> DataFrame:
    """Return all registry debtors, flagging high outliers among their peers as ``unusual``."""
    inputs = Inputs(spark, folder)
    return score_debtors(inputs.registry, inputs["debt_entries"], inputs["revenues"])
