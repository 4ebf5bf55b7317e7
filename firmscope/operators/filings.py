"""Build a registry from tax-office filings and incrementally update a stored registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, max_by, struct, when

from firmscope.functions.columns import is_true
from firmscope.functions.fields import parse_date, parse_money, tax_regime
from firmscope.functions.identifiers import company_root, valid_id
from firmscope.operators.cleaning import filter_valid_ids
from firmscope.operators.debt import registry_debt
from firmscope.operators.joins import lookup
from firmscope.operators.matching import (
    REGISTER_MARKERS,
    attach_labels,
    register_markers,
)

# Ordering key for the filings of one ID; the greatest value identifies the latest state.
RECENCY_COLUMNS = ("filed_at", "filing_id")

# Registry columns derived from a filing alone, without joining other tables.
FILING_STATE_COLUMNS = (
    "razao_social",
    "cnae_principal",
    "situacao",
    "porte",
    "regime_tributario",
    "capital_social",
    "data_abertura",
    "matriz_filial",
    "telefone",
    "email",
)


def infer_tax_regime(df: DataFrame) -> DataFrame:
    """Set ``regime_tributario`` from the MEI and Simples options; MEI takes precedence."""
    return df.withColumn("regime_tributario", tax_regime())


def parse_filings(filings: DataFrame) -> DataFrame:
    """Add the tax regime, share capital and opening date. Unparseable values become null."""
    parsed_columns = {
        "capital_social": parse_money("capital_texto"),
        "data_abertura": parse_date("abertura_texto"),
    }
    return infer_tax_regime(filings).withColumns(parsed_columns)


def get_latest_filings(filings: DataFrame) -> DataFrame:
    """Return the latest filing for each valid ID. Also supports streaming DataFrames.

    Partial aggregation limits the shuffle to one row per ID and task, however many filings exist.
    """
    payload = struct(*(name for name in filings.columns if name != "cnpj"))
    latest = max_by(payload, struct(*RECENCY_COLUMNS)).alias("latest")
    return (
        filter_valid_ids(filings).groupBy("cnpj").agg(latest).select("cnpj", "latest.*")
    )


def get_current_states(
    filings: DataFrame,
    municipalities: DataFrame | None = None,
    legal_forms: DataFrame | None = None,
) -> DataFrame:
    """Return the latest ``FILING_STATE_COLUMNS`` and ``RECENCY_COLUMNS`` for each ID.

    A label column is added for each dimension table provided.
    """
    states = parse_filings(get_latest_filings(filings.drop("received_at")))
    label_columns = []
    for label_col, code_col, dim in (
        ("municipio_nome", "municipio_codigo", municipalities),
        ("natureza", "natureza_codigo", legal_forms),
    ):
        if dim is not None:
            states = attach_labels(states, dim, code_col, **{label_col: "nome"})
            label_columns.append(label_col)
    return states.select(
        "cnpj", *FILING_STATE_COLUMNS, *label_columns, *RECENCY_COLUMNS
    )


def assemble_registry(
    states: DataFrame, debts: DataFrame, list_entries: DataFrame, partners: DataFrame
) -> DataFrame:
    """Join the output of ``get_current_states`` with federal debt, public registers and partners.

    The states, debt totals and register markers are unique per ID and already partitioned by it,
    so joining them needs no extra shuffle and has no key skew.
    """
    partner_counts = partners.groupBy("cnpj_raiz").agg(
        count_distinct("socio_id").cast("int").alias("qtd_socios")
    )
    joined = (
        states.join(registry_debt(debts), "cnpj", "left")
        .withColumn("flag_pgfn", col("qtd_inscricoes_uniao").isNotNull())
        .join(register_markers(list_entries), "cnpj", "left")
    )
    with_partners = lookup(joined, company_root(), partner_counts, on="cnpj_raiz")
    return with_partners.fillna(
        {"qtd_socios": 0, **dict.fromkeys(REGISTER_MARKERS, False)}
    )


def upsert_states(registry: DataFrame, states: DataFrame) -> DataFrame:
    """Upsert the output of ``get_current_states`` into the registry.

    A newer state replaces all rows of its ID, and a new ID is inserted. Columns that do not come
    from a filing, such as debts, are carried over from a replaced row. Each row records its source
    filing, and ``action`` ('kept', 'updated' or 'inserted') is relative to the initial snapshot.
    The upsert is therefore idempotent, and batches may be applied in any order.

    ``states`` is read three times, so callers should materialize it first.
    """
    target = _ensure_audit_columns(registry)
    preserved_columns = [name for name in target.columns if name not in states.columns]
    incoming = states.select("cnpj", struct(*RECENCY_COLUMNS).alias("_incoming"))
    joined = lookup(target, valid_id(), incoming, on="cnpj")
    unchanged = joined.filter(~is_true(col("_incoming") > struct(*RECENCY_COLUMNS)))

    latest_row = F.max(
        struct(struct(*RECENCY_COLUMNS).alias("_stored"), *preserved_columns)
    )
    previous = (
        filter_valid_ids(joined.filter("_incoming IS NOT NULL"))
        .groupBy("cnpj")
        .agg(latest_row.alias("row"))
        .select("cnpj", "row.*")
    )
    action = when(col("action") != "inserted", "updated").otherwise("inserted")
    upserts = (
        states.join(previous, "cnpj", "left")
        .filter(~is_true(col("_stored") >= struct(*RECENCY_COLUMNS)))
        .withColumn("action", action)
    )
    return unchanged.select(target.columns).unionByName(upserts.select(target.columns))


def _ensure_audit_columns(snapshot: DataFrame) -> DataFrame:
    """Add any missing audit columns required by ``upsert_states``."""
    defaults = {
        "filed_at": lit(None).cast("timestamp"),
        "filing_id": lit(None).cast("long"),
        "action": lit("kept"),
    }
    missing = {
        name: value for name, value in defaults.items() if name not in snapshot.columns
    }
    return snapshot.withColumns(missing)
