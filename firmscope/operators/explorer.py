"""The niche explorer: composable filters, sorting and pagination over the registry."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from operator import ge, le, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, translate

from firmscope.domain import MARKER_LABELS
from firmscope.functions.columns import all_of, ascending
from firmscope.functions.conditions import is_candidate, opened_since
from firmscope.functions.text import fold, normalize_string, has_text
from firmscope.operators.eligibility import ProfitProxy
from firmscope.operators.ordering import add_row_numbers
from firmscope.operators.paging import PAGE_SIZE, SortKey, paginate

Choice = str | Sequence[str] | None
Amount = Decimal | int | None

DEFAULT_ORDER = ("situacao", "razao_social", "cnpj")
TIE_BREAKERS = ("cnpj", "razao_social")


@dataclass(frozen=True)
class SearchFilters:
    """The explorer's filters, combined with AND. ``None`` disables a filter.

    A ``Choice`` takes one or more values. Bounds are inclusive, except ``max_debt``. A null value
    fails its filter, but a null marker is treated as false. ``sections`` requires the ``secao``
    column (see ``attach_section``); ``rd_levels`` and ``potential`` require ``pd_nivel``.
    """

    name: str | None = None
    id_fragment: str | None = None
    sections: Choice = None
    activity_prefix: str | None = None
    legal_forms: Choice = None
    office_kind: Choice = None
    min_partners: int | None = None
    max_partners: int | None = None
    has_email: bool | None = None
    has_phone: bool | None = None
    regimes: Choice = None
    statuses: Choice = None
    sizes: Choice = None
    min_capital: Amount = None
    opened_since: int | None = None
    municipalities: Choice = None
    min_debt: Amount = None
    max_debt: Amount = None
    markers: Mapping[str, bool | None] = field(default_factory=dict)
    rd_levels: Choice = None
    potential: bool = False

    def __post_init__(self) -> None:
        unknown = sorted(set(self.markers) - set(MARKER_LABELS))
        if unknown:
            raise ValueError(f"unknown markers: {', '.join(unknown)}")

    @property
    def folded_name(self) -> str:
        """The normalized search term for legal names. An empty string disables the filter."""
        return normalize_string(self.name or "")

    @property
    def id_digits(self) -> str:
        """The digits to search for in unpunctuated IDs. An empty string disables the filter."""
        return "".join(re.findall("[0-9]", self.id_fragment or ""))

    def derived_columns(self, stored_columns: Sequence[str]) -> dict[str, Column]:
        """Return the derived columns used by ``text_conditions``, so searches can share them.

        Reuses ``folded_name`` if it is in ``stored_columns``, to avoid normalizing names again.
        """
        derived = {}
        if self.folded_name:
            is_stored = "folded_name" in stored_columns
            derived["_name"] = (
                F.col("folded_name") if is_stored else fold("razao_social")
            )
        if self.id_digits:
            derived["_id"] = translate("cnpj", "./-", "")
        if self.has_email is not None:
            derived["_has_email"] = has_text("email")
        if self.has_phone is not None:
            derived["_has_phone"] = has_text("telefone")
        return derived

    def text_conditions(self) -> Iterator[Column]:
        """Yield the predicates on ``derived_columns``."""
        for column, fragment in (("_name", self.folded_name), ("_id", self.id_digits)):
            if fragment:
                yield F.col(column).contains(fragment)
        for column, expected in (
            ("_has_email", self.has_email),
            ("_has_phone", self.has_phone),
        ):
            if expected is not None:
                yield F.col(column) == expected

    def stored_conditions(self) -> Iterator[Column]:
        """Yield the predicates on stored columns, written to allow Parquet predicate pushdown."""
        yield from self._choices()
        yield from self._bounds()
        if self.activity_prefix is not None:
            yield F.col("cnae_principal").startswith(self.activity_prefix)
        if self.opened_since is not None:
            yield opened_since(self.opened_since)
        for marker, expected in self.markers.items():
            if expected is not None:
                yield (
                    F.col(marker)
                    if expected
                    else F.col(marker).isNull() | ~F.col(marker)
                )
        if self.potential:
            yield is_candidate() & ProfitProxy().by_registry()

    def _choices(self) -> Iterator[Column]:
        choices = {
            "secao": self.sections,
            "natureza": self.legal_forms,
            "matriz_filial": self.office_kind,
            "regime_tributario": self.regimes,
            "situacao": self.statuses,
            "porte": self.sizes,
            "municipio_nome": self.municipalities,
            "pd_nivel": self.rd_levels,
        }
        for column, allowed in choices.items():
            if allowed is not None:
                yield F.col(column).isin(
                    [allowed] if isinstance(allowed, str) else list(allowed)
                )

    def _bounds(self) -> Iterator[Column]:
        bounds = [
            ("qtd_socios", ge, self.min_partners),
            ("qtd_socios", le, self.max_partners),
            ("capital_social", ge, self.min_capital),
        ]
        # Ignore the debt range when filtering for establishments without debt.
        if self.markers.get("flag_pgfn") is not False:
            bounds += [("divida", ge, self.min_debt), ("divida", lt, self.max_debt)]
        for column, compare, bound in bounds:
            if bound is not None:
                yield compare(F.col(column), bound)


def explore(df: DataFrame, filters: SearchFilters) -> DataFrame:
    """Return the matching rows, unchanged. Text predicates run only on rows that pass the rest."""
    if filters.sections is not None and "secao" not in df.columns:
        raise ValueError(
            "filtering by section needs a registry with activity sections attached"
        )
    if (
        filters.rd_levels is not None or filters.potential
    ) and "pd_nivel" not in df.columns:
        raise ValueError(
            "filtering by research intensity or potential needs an enriched registry"
        )
    derived = filters.derived_columns(df.columns)
    filtered = df.filter(all_of(filters.stored_conditions()))
    return (
        filtered.withColumns(derived)
        .filter(all_of(filters.text_conditions()))
        .drop(*derived)
    )


def sort_order(col: str, descending: bool = False) -> list[SortKey]:
    """Return the sort keys for ``col``, with ID and then name as tie-breakers."""
    return [
        SortKey(col, descending),
        *(SortKey(name) for name in TIE_BREAKERS if name != col),
    ]


def sort_default(df: DataFrame) -> DataFrame:
    """Add row numbers and page numbers (``pagina``), ordered by status, name and ID."""
    return _add_page_number(add_row_numbers(df, ascending(*DEFAULT_ORDER)))


def sort_by(
    df: DataFrame, col: str = "razao_social", descending: bool = False
) -> DataFrame:
    """Add row numbers and page numbers (``pagina``), ordered by ``col``."""
    return _add_page_number(
        add_row_numbers(df, [key.ordering() for key in sort_order(col, descending)])
    )


def explore_page(
    df: DataFrame,
    filters: SearchFilters = SearchFilters(),
    order: Sequence[SortKey] | None = None,
    page: int = 0,
    page_size: int = PAGE_SIZE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one page of matching rows with ``position`` and ``total_matches``.

    The output ``columns`` break any ties left by ``order``, so successive pages neither repeat
    nor skip a row.
    """
    matches = explore(df, filters)
    output_columns = columns or df.columns
    sort_keys = {key.column: key for key in order or map(SortKey, DEFAULT_ORDER)}
    sort_keys |= {
        name: SortKey(name) for name in output_columns if name not in sort_keys
    }
    page_df = paginate(
        matches.select(*sort_keys), list(sort_keys.values()), page, page_size
    )
    total = matches.agg(count("*")).scalar()
    return page_df.select("position", *output_columns, total.alias("total_matches"))


def _add_page_number(numbered: DataFrame) -> DataFrame:
    page = expr(f"(position - 1) DIV {PAGE_SIZE}").alias("pagina")
    return numbered.select("position", page, *numbered.columns[1:])
