"""All overview panels as one nested document, with every count computed in a single scan."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, year

from firmscope.domain import MARKER_LABELS
from firmscope.functions.columns import MONEY_TOTAL
from firmscope.functions.conditions import is_active
from firmscope.operators import overview
from firmscope.operators.debt import debt_totals, top_debtors
from firmscope.operators.matching import attach_description


@dataclass(frozen=True)
class Panel:
    """A panel definition: counts grouped by ``keys``, largest first, with an optional ``limit``."""

    keys: tuple[str, ...]
    active_only: bool = True
    limit: int | None = None
    labels: tuple[str, ...] = ()


PANELS = {
    "por_situacao": Panel(("situacao",), active_only=False),
    "por_regime": Panel(("regime",)),
    "por_porte": Panel(("porte",)),
    "por_natureza": Panel(("natureza",), limit=overview.TOP_LEGAL_FORMS),
    "top_cnae": Panel(
        ("cnae_principal",), limit=overview.TOP_ACTIVITIES, labels=("descricao",)
    ),
    "top_municipio": Panel(("municipio",), limit=overview.TOP_MUNICIPALITIES),
    "por_ano": Panel(("ano",), active_only=False),
    "regime_x_porte": Panel(("regime", "porte")),
    "capital_buckets": Panel(("faixa",)),
}
DIMENSIONS = list(dict.fromkeys(key for panel in PANELS.values() for key in panel.keys))


def overview_document(
    registry: DataFrame, activities: DataFrame, as_of: date
) -> DataFrame:
    """Build a single row with one column per panel and the ``as_of`` date in ``gerado_em``."""
    panel_exprs = (
        _collect_sorted_sql([*panel.keys, *panel.labels, "n"], f"panel = '{name}'")
        + f" AS {name}"
        for name, panel in PANELS.items()
    )
    markers_sql = ", ".join(
        f"{_grand_total_sql(flag)} AS `{label}`"
        for flag, label in MARKER_LABELS.items()
    )
    counts = attach_description(_ranked_counts(registry), activities).selectExpr(
        f"{_grand_total_sql('n')} AS total",
        f"{_grand_total_sql('active')} AS total_ativas",
        f"'{as_of:%d/%m/%Y}' AS gerado_em",
        *panel_exprs,
        f"struct({markers_sql}) AS flags",
    )
    debtors = top_debtors(registry)
    return counts.withColumns(
        {
            "pgfn": debt_totals(registry).selectExpr("struct(*)").scalar(),
            "pgfn_top": debtors.selectExpr(
                _collect_sorted_sql(debtors.drop("position").columns)
            ).scalar(),
        }
    )


def flatten_overview_document(document: DataFrame) -> DataFrame:
    """Flatten an overview document to one row per metric: panel, up to two labels, ``valor``."""
    scalar_exprs = [
        _metric_struct_sql(name, name) for name in ("total", "total_ativas")
    ]
    for name in ("flags", "pgfn"):
        struct_fields = document.schema[name].dataType.names
        scalar_exprs += [
            _metric_struct_sql(name, f"{name}.`{field}`", f"'{field}'")
            for field in struct_fields
        ]
    panel_fields = {name: ("n", *panel.keys) for name, panel in PANELS.items()}
    array_exprs = (
        f"transform({name}, item -> {_metric_struct_sql(name, *(f'item.{field}' for field in fields))})"
        for name, fields in {**panel_fields, "pgfn_top": ("divida", "cnpj")}.items()
    )
    return document.selectExpr(
        f"inline(concat(array({', '.join(scalar_exprs)}), {', '.join(array_exprs)}))"
    )


def _ranked_counts(registry: DataFrame) -> DataFrame:
    """Return one row per panel item, with ``panel``, its keys, the count ``n`` and ``position``."""
    with_dimensions = registry.withColumns(
        {
            "regime": col("regime_tributario"),
            "municipio": col("municipio_nome"),
            "ano": year("data_abertura"),
            "faixa": overview.capital_band(),
            "active": is_active(),
        }
    )
    counts = with_dimensions.groupingSets(
        [panel.keys for panel in PANELS.values()], *DIMENSIONS
    ).agg(
        expr(f"{_panel_from_grouping_id()} AS panel"),
        count("*").alias("rows"),
        *(count_if(flag).alias(flag) for flag in ("active", *MARKER_LABELS)),
    )
    # Keys are null outside their own panel, so the year panel sorts by year and the rest by count.
    order_by = ", ".join(
        ["ano", "n DESC", *(f"{key} NULLS LAST" for key in DIMENSIONS)]
    )
    return (
        counts.withColumn("n", expr("if(panel.active_only, active, rows)"))
        .filter(f"n > 0 AND (panel.name != 'por_ano' OR ano >= {overview.FIRST_YEAR})")
        .withColumn(
            "position",
            expr(f"row_number() OVER (PARTITION BY panel ORDER BY {order_by})"),
        )
        .filter("panel.limit IS NULL OR position <= panel.limit")
        .withColumn("panel", col("panel.name"))
    )


def _panel_from_grouping_id() -> str:
    """Build SQL that maps ``grouping_id()``, a bitmask of the omitted dimensions, to its panel."""
    cases = []
    for name, panel in PANELS.items():
        bits = "".join("0" if key in panel.keys else "1" for key in DIMENSIONS)
        cases.append(
            f"WHEN {int(bits, 2)} THEN struct('{name}' AS name, "
            f"{panel.active_only} AS active_only, {panel.limit or 'NULL'} AS limit)"
        )
    return f"CASE grouping_id() {' '.join(cases)} END"


def _grand_total_sql(column: str) -> str:
    """Build SQL for a registry-wide total from the status panel, which counts every row once."""
    return f"coalesce(sum({column}) FILTER (WHERE panel = 'por_situacao'), 0)"


def _collect_sorted_sql(fields: Sequence[str], condition: str = "true") -> str:
    """Build SQL that collects matching rows into an array of structs ordered by ``position``."""
    sortable_struct = f"struct(position, struct({', '.join(fields)}) AS item)"
    return (
        f"sort_array(collect_list({sortable_struct}) FILTER (WHERE {condition})).item"
    )


def _metric_struct_sql(
    panel: str, value: str, label: str = "NULL", label2: str = "NULL"
) -> str:
    return (
        f"struct('{panel}' AS panel, string({label}) AS label, string({label2}) AS label2, "
        f"CAST({value} AS {MONEY_TOTAL}) AS valor)"
    )
