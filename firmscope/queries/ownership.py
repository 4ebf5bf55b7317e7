"""Reports on the ownership and partner graph."""

from pyspark.sql import DataFrame, SparkSession

from firmscope.domain import BENEFICIARY_LIST
from firmscope.operators import ownership
from firmscope.operators.eligibility import company_potential
from firmscope.queries import sql
from firmscope.queries.eligibility import COMPANY_POTENTIAL_SQL
from firmscope.queries.inputs import Inputs

# Edges between linked companies in both directions, plus a self-loop for each company.
_WITH_LINKS = f"""{sql.WITH_VIEWS}, ties AS (
    SELECT DISTINCT [socio_id] AS tie, cnpj_raiz AS company
    FROM partners WHERE tipo_socio = 'PF' AND socio_id IS NOT NULL
    UNION
    SELECT [socio_id, cnpj_raiz], unnest([socio_id, cnpj_raiz])
    FROM partners WHERE tipo_socio = 'PJ' AND socio_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT a.company AS src, b.company AS dst FROM ties a JOIN ties b USING (tie)
)"""


def economic_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group companies into connected components by ownership and shared partners."""
    return ownership.economic_groups(Inputs(spark, folder)["partners"])


ECONOMIC_GROUPS_SQL = f"""{_WITH_LINKS}, grouped(root, group_id) USING KEY (root) AS (
    SELECT DISTINCT src, src FROM links
    UNION ALL
    SELECT dst, min(changed.group_id)
    FROM grouped changed JOIN links ON src = changed.root
    JOIN recurring.grouped known ON known.root = dst AND changed.group_id < known.group_id
    GROUP BY dst
)
SELECT root, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
"""


def ultimate_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ultimate parent companies of each company with a corporate owner."""
    return ownership.ultimate_owners(Inputs(spark, folder)["partners"])


ULTIMATE_OWNERS_SQL = """
WITH RECURSIVE holdings AS (
    SELECT DISTINCT socio_id AS owner, cnpj_raiz AS company
    FROM partners WHERE tipo_socio = 'PJ' AND socio_id <> cnpj_raiz
), owned(root, owner_root, depth) USING KEY (root, owner_root) AS (
    SELECT company, owner, 1 FROM holdings WHERE owner NOT IN (SELECT company FROM holdings)
    UNION ALL
    SELECT DISTINCT company, found.owner_root, found.depth + 1
    FROM owned found JOIN holdings ON owner = found.root
    ANTI JOIN recurring.owned known ON known.root = company AND known.owner_root = found.owner_root
)
FROM owned
"""


def beneficiary_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's shortest-path distance to an incentive beneficiary."""
    inputs = Inputs(spark, folder)
    return ownership.beneficiary_distance(
        inputs["partners"], inputs.listed(BENEFICIARY_LIST)
    )


BENEFICIARY_DISTANCE_SQL = f"""{_WITH_LINKS},
reached(root, distance, nearest_user) USING KEY (root) AS (
    SELECT DISTINCT src, 0, src FROM links
    WHERE src IN (SELECT root FROM entries WHERE lista = 'MCTI')
    UNION ALL
    SELECT dst, min(found.distance) + 1, min(found.nearest_user)
    FROM reached found JOIN links ON src = found.root
    ANTI JOIN recurring.reached known ON known.root = dst
    GROUP BY dst
)
FROM reached
"""


def group_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Return economic groups with incentive prospects and their count of existing beneficiaries."""
    inputs = Inputs(spark, folder)
    companies = company_potential(inputs.registry, inputs.evidence())
    groups = ownership.economic_groups(inputs["partners"])
    return ownership.group_potential(groups, companies, inputs.listed(BENEFICIARY_LIST))


GROUP_POTENTIAL_SQL = f"""
WITH membership AS MATERIALIZED ({ECONOMIC_GROUPS_SQL}), potential AS (
    SELECT coalesce(group_id, root) AS group_id, coalesce(group_size, 1) AS group_size,
           count(*) AS n_companies, sum(n_prospects)::BIGINT AS n_prospects,
           max(best_score) AS best_score
    FROM ({COMPANY_POTENTIAL_SQL}) LEFT JOIN membership USING (root) GROUP BY ALL
), users AS (
    SELECT coalesce(group_id, root) AS group_id, count(DISTINCT root) AS n
    FROM ({sql.WITH_VIEWS} FROM entries WHERE lista = 'MCTI')
    LEFT JOIN membership USING (root) GROUP BY ALL
)
SELECT potential.*, coalesce(n, 0) AS n_users FROM potential LEFT JOIN users USING (group_id)
"""
