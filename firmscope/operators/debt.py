"""Federal debt (PGFN) aggregations over registry columns and debt register entries.

Entries are deduplicated by entry ID before grouping by debtor. That shuffle is evenly
distributed, and the subsequent sums use map-side partial aggregation, so a debtor with a large
share of the entries does not cause task skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    try_divide,
    when,
)

from firmscope.domain import DEBT_CATEGORIES
from firmscope.functions.columns import MONEY_TOTAL, ColumnOrName, ascending, money_sum
from firmscope.functions.conditions import is_blocking
from firmscope.functions.identifiers import company_root
from firmscope.operators.cleaning import (
    distinct_company_roots,
    distinct_valid_ids,
    filter_valid_ids,
)
from firmscope.operators.joins import lookup_by_id
from firmscope.operators.ordering import add_running_total, top_k, top_k_per_group

DEBT_COLUMNS = ("divida", *DEBT_CATEGORIES, "qtd_inscricoes_uniao")


def deduplicate_entries(
    debts: DataFrame, *columns: ColumnOrName, id_type: str = "string"
) -> DataFrame:
    """Return the entry ID, valid debtor ID and ``columns``, deduplicated. Supports streaming."""
    entries = filter_valid_ids(debts).select(
        "inscricao_id", col("cnpj").cast(id_type), *columns
    )
    # Duplicates are identical, and keying on string columns lets Spark hash instead of sort.
    string_cols = [
        name for name, dtype in entries.dtypes if dtype == "string" and name != "cnpj"
    ]
    return entries.dropDuplicates(["inscricao_id", "cnpj", *string_cols])


def debt_by_id(debts: DataFrame, id_type: str = "string") -> DataFrame:
    """Aggregate entry counts and total, per-category and incentive-blocking debt by debtor.

    Supports streaming. ``cnpj`` is cast to ``id_type``: 'long' reduces shuffle size, while
    'string' can be used directly as a join key.
    """

    def sum_debt_if(condition: Column) -> Column:
        # Partial sums of zero compress better in the shuffle than null partial sums.
        return money_sum(when(condition, col("valor")).otherwise(0))

    category = array_position(lit(list(DEBT_CATEGORIES)), col("categoria")).alias(
        "category"
    )
    category_totals = (
        sum_debt_if(col("category") == position).alias(name)
        for position, name in enumerate(DEBT_CATEGORIES, start=1)
    )
    return (
        deduplicate_entries(
            debts, "valor", is_blocking().alias("blocks"), category, id_type=id_type
        )
        .groupBy("cnpj")
        .agg(
            count("*").alias("n_entries"),
            money_sum("valor").alias("divida"),
            *category_totals,
            count_if("blocks").alias("n_blocking"),
            sum_debt_if(col("blocks")).alias("blocking_total"),
        )
        .withColumn("regular", col("n_blocking") == 0)
    )


def registry_debt(debts: DataFrame) -> DataFrame:
    """Compute the registry's ``DEBT_COLUMNS`` for each debtor."""
    totals = debt_by_id(debts).withColumnRenamed("n_entries", "qtd_inscricoes_uniao")
    return totals.select("cnpj", *DEBT_COLUMNS)


def attach_debt(df: DataFrame, debts: DataFrame) -> DataFrame:
    """Set ``flag_pgfn`` and the ``DEBT_COLUMNS`` (null for non-debtors) from a debt release."""
    joined = lookup_by_id(df.drop(*DEBT_COLUMNS), registry_debt(debts))
    flagged = joined.withColumn("flag_pgfn", col("qtd_inscricoes_uniao").isNotNull())
    return flagged.select(*dict.fromkeys([*df.columns, "flag_pgfn", *DEBT_COLUMNS]))


def tax_regularity(debts: DataFrame) -> DataFrame:
    """Return whether each debtor's entries are all suspended or guaranteed."""
    return debt_by_id(debts).select("cnpj", "n_entries", "n_blocking", "regular")


def debt_totals(registry: DataFrame) -> DataFrame:
    """Return the debtor count, total debt and category totals, using each ID's highest-debt row."""
    max_debt = F.max(struct("divida", *DEBT_CATEGORIES)).alias("debt")
    debtors = (
        filter_valid_ids(registry.filter("flag_pgfn")).groupBy("cnpj").agg(max_debt)
    )
    return debtors.agg(
        count("*").alias("cnpjs_com_divida"),
        money_sum("debt.divida").alias("total"),
        *(
            money_sum(f"debt.{category}").alias(category)
            for category in DEBT_CATEGORIES
        ),
    )


def top_debtors(registry: DataFrame, k: int = 20, distinct: bool = True) -> DataFrame:
    """Return the top ``k`` registry rows by debt, deduplicated by ID if ``distinct`` is true."""
    tiebreakers = ascending("razao_social", "municipio_nome", "qtd_inscricoes_uniao")
    debtors = filter_valid_ids(
        registry.filter("flag_pgfn AND divida IS NOT NULL")
    ).select("cnpj", "razao_social", "municipio_nome", "divida", "qtd_inscricoes_uniao")
    if distinct:
        debtors = top_k_per_group(
            debtors, ["cnpj"], [desc("divida"), *tiebreakers], 1
        ).drop("position")
    return top_k(debtors, [desc("divida"), asc("cnpj"), *tiebreakers], k)


def debt_composition(registry: DataFrame, debts: DataFrame) -> DataFrame:
    """Aggregate the debt of registry establishments by category and collection status."""
    group_cols = ["categoria", "situacao_debito"]
    per_debtor = (
        deduplicate_entries(debts, *group_cols, "valor")
        .groupBy("cnpj", *group_cols)
        .agg(count("*").alias("n"), F.sum("valor").alias("valor"))
    )
    group_totals = (
        per_debtor.join(distinct_valid_ids(registry), "cnpj", "left_semi")
        .groupBy(group_cols)
        .agg(
            F.sum("n").alias("n_entries"),
            count("*").alias("n_debtors"),
            money_sum("valor").alias("total"),
        )
    )
    # An unpartitioned window is safe here because there are only a few aggregated rows.
    grand_total = F.sum("total").over(Window.partitionBy())
    return group_totals.withColumn(
        "share", try_divide(col("total").cast("double"), grand_total)
    )


def company_debt(registry: DataFrame, debts: DataFrame) -> DataFrame:
    """Aggregate debt per company in the registry, including establishments registered elsewhere."""
    debt_desc_key = struct(-col("divida"), "cnpj")
    companies = (
        debt_by_id(debts)
        .groupBy(company_root().alias("root"))
        .agg(
            count("*").alias("n_debtor_ids"),
            F.sum("n_entries").alias("n_entries"),
            money_sum("divida").alias("total"),
            money_sum("blocking_total").alias("blocking_total"),
            F.min(debt_desc_key)["cnpj"].alias("main_debtor"),
        )
    )
    return companies.join(distinct_company_roots(registry), "root", "left_semi")


def debt_release_changes(registry: DataFrame, debts: DataFrame) -> DataFrame:
    """Return the registry IDs whose debt in a new release differs from the stored amount."""
    old_totals = (
        filter_valid_ids(registry)
        .groupBy("cnpj")
        .agg(F.max("divida").alias("old_divida"))
    )
    new_totals = debt_by_id(debts).select("cnpj", col("divida").alias("new_divida"))
    old = col("old_divida")
    new = col("new_divida")
    change_type = (
        when(old.isNull(), "new").when(new.isNull(), "cleared").when(new > old, "up")
    )
    changed = old_totals.join(new_totals, "cnpj", "left").filter(~old.eqNullSafe(new))
    return changed.withColumn("change", change_type.otherwise("down"))


def debt_concentration(debts: DataFrame) -> DataFrame:
    """Rank debtors with positive debt, largest first, and add the cumulative share of all debt."""
    debtors = debt_by_id(debts).select("cnpj", "divida").filter("divida > 0")
    ranked = add_running_total(debtors, [desc("divida"), asc("cnpj")], "divida")
    cumulative = col("cumulative")
    return ranked.withColumns(
        {
            "cumulative": cumulative.cast(MONEY_TOTAL),
            "cumulative_share": cumulative.cast("double") / col("overall"),
        }
    ).drop("overall")
