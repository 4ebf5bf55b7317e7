"""Economic groups: companies connected by ownership and shared partners."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    substr,
    when,
)

from firmscope.operators.cleaning import distinct_company_roots
from firmscope.operators.graphs import (
    symmetrize_edges,
    connected_components,
    shortest_paths,
)
from firmscope.operators.joins import lookup, union_all
from firmscope.storage.scratch import drop_materialized, held_briefly, materialize

# Partner kinds. They also prefix node IDs, since person and company IDs can collide.
PERSON = "PF"
COMPANY = "PJ"

# Weight of a company-to-company edge. A person-to-company edge has half this weight.
LINK_WEIGHT = 2


def economic_groups(partners: DataFrame) -> DataFrame:
    """Return each company with its group ID (the smallest root in its component) and group size."""
    edges = _materialize_edges(partners)
    components = connected_components(edges)
    node_id = _encode_node_id(COMPANY, "root")
    with_components = lookup(_companies(partners), node_id, components, on="node")
    members = materialize(
        with_components.withColumn("component", coalesce("component", node_id))
    )
    drop_materialized(edges, components)
    groups = members.groupBy("component").agg(
        F.min("root").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(members, "component", groups, on="component").drop("component")


def ultimate_owners(partners: DataFrame) -> DataFrame:
    """Pair each subsidiary with its ultimate parent companies and the shortest-path depth to each."""
    ownership_edges = materialize(
        _filter_partners_by_kind(partners, COMPANY)
        .filter("socio_id != cnpj_raiz")
        .selectExpr("socio_id AS src", "cnpj_raiz AS dst", "1 AS length")
        .distinct()
    )
    subsidiaries = ownership_edges.select(col("dst").alias("src")).distinct()
    ultimate_parents = (
        ownership_edges.select("src").distinct().join(subsidiaries, "src", "left_anti")
    )
    paths = shortest_paths(ownership_edges, ultimate_parents).filter("distance > 0")
    drop_materialized(ownership_edges)
    return paths.selectExpr(
        "node AS root", "source AS owner_root", "int(distance) AS depth"
    )


def beneficiary_distance(partners: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Return each company's nearest incentive beneficiary and the distance to it in company hops."""
    beneficiary_roots = _companies(partners).join(
        distinct_company_roots(beneficiaries), "root", "left_semi"
    )
    sources = beneficiary_roots.select(_encode_node_id(COMPANY, "root"))
    edges = _materialize_edges(partners)
    paths = shortest_paths(symmetrize_edges(edges), sources, nearest_only=True)
    drop_materialized(edges)
    return paths.filter(col("node").startswith(COMPANY)).select(
        _decode_node_id("node").alias("root"),
        (col("distance") / LINK_WEIGHT).cast("int").alias("distance"),
        _decode_node_id("source").alias("nearest_user"),
    )


def group_potential(
    groups: DataFrame, companies: DataFrame, beneficiaries: DataFrame
) -> DataFrame:
    """Roll ``company_potential`` up to ``economic_groups`` and count each group's beneficiaries.

    A company without known partners forms its own group. ``n_users`` is 0 when no member of the
    group uses the incentive yet.
    """
    beneficiary_roots = distinct_company_roots(beneficiaries).withColumn(
        "uses", lit(True)
    )
    return (
        companies.unionByName(beneficiary_roots, allowMissingColumns=True)
        .join(groups, "root", "left")
        .groupBy(coalesce("group_id", "root").alias("group_id"))
        .agg(
            coalesce(F.max("group_size"), lit(1)).alias("group_size"),
            count("n_prospects").alias("n_companies"),
            F.sum("n_prospects").alias("n_prospects"),
            F.max("best_score").alias("best_score"),
            count("uses").alias("n_users"),
        )
        .filter("n_companies > 0")
    )


def _materialize_edges(partners: DataFrame) -> DataFrame:
    """Materialize undirected edges that preserve the distances between companies.

    A person in one company adds no edge, and a person in two is collapsed into a direct edge.
    A person in more remains a hub node, which avoids an edge for every pair of their companies.
    """
    person_partners = _filter_partners_by_kind(partners, PERSON)
    min_max_roots = F.min("cnpj_raiz").alias("first"), F.max("cnpj_raiz").alias("last")
    person_stats = (
        person_partners.distinct()
        .groupBy("socio_id")
        .agg(count("*").alias("n"), *min_max_roots)
    )

    def build_edges(df: DataFrame, src: Column, dst: str, weight: int) -> DataFrame:
        return df.select(src, _encode_node_id(COMPANY, dst), lit(weight)).toDF(
            "src", "dst", "length"
        )

    with held_briefly(person_stats.filter("n > 1")) as shared_partners:
        hub_partners = lookup(
            person_partners,
            "socio_id",
            shared_partners.filter("n > 2"),
            on="socio_id",
            how="left_semi",
        )
        edge_dfs = [
            build_edges(
                _filter_partners_by_kind(partners, COMPANY),
                _encode_node_id(COMPANY, "socio_id"),
                "cnpj_raiz",
                LINK_WEIGHT,
            ),
            build_edges(
                shared_partners.filter("n = 2"),
                _encode_node_id(COMPANY, "first"),
                "last",
                LINK_WEIGHT,
            ),
            build_edges(
                hub_partners,
                _encode_node_id(PERSON, "socio_id"),
                "cnpj_raiz",
                LINK_WEIGHT // 2,
            ),
        ]
        return materialize(union_all(edge_dfs).distinct())


def _filter_partners_by_kind(partners: DataFrame, kind: str) -> DataFrame:
    is_known_partner = (col("tipo_socio") == kind) & col("socio_id").isNotNull()
    return partners.filter(is_known_partner).select("socio_id", "cnpj_raiz")


def _companies(partners: DataFrame) -> DataFrame:
    """Return the distinct companies that have a known partner or are a partner themselves."""
    is_known_partner = (
        col("tipo_socio").isin(PERSON, COMPANY) & col("socio_id").isNotNull()
    )
    owner_root = when(col("tipo_socio") == COMPANY, col("socio_id"))
    roots = partners.filter(is_known_partner).select(
        explode(array("cnpj_raiz", owner_root)).alias("root")
    )
    return roots.dropna().distinct()


def _encode_node_id(kind: str, id_col: str) -> Column:
    return concat(lit(kind), id_col)


def _decode_node_id(node_col: str) -> Column:
    return substr(node_col, lit(len(COMPANY) + 1))
