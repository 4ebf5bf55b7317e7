"""Answering many stored explorer states with shared scans of the registry.

A stored state is a query definition. The definitions are fetched a batch at a time and turned
into conditions, so a registry row is never paired with a search that it does not match.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from firmscope.domain import MARKER_LABELS
from firmscope.functions.columns import all_of, any_of, ascending
from firmscope.operators.explorer import TIE_BREAKERS, SearchFilters, sort_order
from firmscope.operators.joins import create_empty_df, union_all
from firmscope.operators.matching import attach_section
from firmscope.operators.ordering import top_k_per_group
from firmscope.operators.paging import PAGE_SIZE, Cursor, read_pages

SEARCHES_PER_SCAN = 64
DEFAULT_SORT_COLUMN = "razao_social"
PAGE_SCHEMA = "search_id long, position long, cnpj string, razao_social string"

# The column of the saved-searches table that holds each field of a Search.
FIELD_TO_COLUMN = {
    "name": "nome",
    "id_fragment": "cnpj_trecho",
    "sections": "secao",
    "activity_prefix": "cnae_prefixo",
    "legal_forms": "natureza",
    "office_kind": "matriz_filial",
    "min_partners": "socios_min",
    "max_partners": "socios_max",
    "has_email": "tem_email",
    "has_phone": "tem_telefone",
    "regimes": "regime_tributario",
    "statuses": "situacao",
    "sizes": "porte",
    "min_capital": "capital_min",
    "opened_since": "ano_min",
    "municipalities": "municipio_nome",
    "min_debt": "divida_min",
    "max_debt": "divida_max",
}


@dataclass(frozen=True)
class SavedSearch:
    """One stored explorer state: filters, order and page."""

    search_id: int
    search: SearchFilters
    sort_column: str
    descending: bool
    page: int

    @classmethod
    def from_row(cls, row: Row, sortable: Sequence[str]) -> "SavedSearch":
        """Read a stored state. An unknown sort column or page falls back to the default."""
        filters = {name: row[column] for name, column in FIELD_TO_COLUMN.items()}
        return cls(
            search_id=row.search_id,
            search=SearchFilters(
                **filters, markers={marker: row[marker] for marker in MARKER_LABELS}
            ),
            sort_column=(
                row.ordem_coluna
                if row.ordem_coluna in sortable
                else DEFAULT_SORT_COLUMN
            ),
            descending=bool(row.ordem_desc),
            page=max(row.pagina or 0, 0),
        )

    def cursor(self) -> Cursor:
        """The request for the stored page."""
        order = sort_order(self.sort_column, self.descending)
        offset = self.page * PAGE_SIZE
        return Cursor(self.search_id, self.matches(), order, offset, offset + PAGE_SIZE)

    def matches(self) -> Column:
        """Whether a row that has the search's derived columns passes all its filters."""
        return all_of(
            [*self.search.stored_conditions(), *self.search.text_conditions()]
        )


def saved_search_counts(
    registry: DataFrame, saved: DataFrame, activities: DataFrame
) -> DataFrame:
    """The number ``n`` of registry rows that each stored search matches."""
    rows = attach_section(registry, activities)
    answers = [create_empty_df(saved.sparkSession, "search_id long, n long")]
    for batch in _iter_search_batches(saved, registry.columns):
        counts = [
            count_if(state.matches()).alias(str(state.search_id)) for state in batch
        ]
        per_search = (
            _with_derived_columns(rows, batch)
            .agg(*counts)
            .unpivot([], None, "search_id", "n")
        )
        answers.append(
            per_search.withColumn("search_id", col("search_id").cast("long"))
        )
    return union_all(answers)


def saved_search_pages(
    registry: DataFrame, saved: DataFrame, activities: DataFrame
) -> DataFrame:
    """The stored page of each stored search: ``position``, ``cnpj`` and ``razao_social``."""
    rows = attach_section(registry, activities)
    answers = [create_empty_df(saved.sparkSession, PAGE_SCHEMA)]
    for batch in _iter_search_batches(saved, registry.columns):
        cursors = [state.cursor() for state in batch]
        pages = read_pages(_with_derived_columns(rows, batch), cursors, _fetch_batched)
        answers.append(pages.withColumnRenamed("_listing", "search_id"))
    return union_all(answer.select(answers[0].columns) for answer in answers)


def _fetch_batched(rows: DataFrame, cursors: Sequence[Cursor]) -> DataFrame:
    """The rows in reach of each cursor, ranked among those that one scan puts forward."""
    order = [*_shared_sort_keys(rows, cursors), *ascending(*TIE_BREAKERS)]
    furthest = max(cursor.reach for cursor in cursors)
    return top_k_per_group(
        _top_rows_per_partition(rows, cursors), ["_cursor"], order, furthest
    )


def _top_rows_per_partition(rows: DataFrame, cursors: Sequence[Cursor]) -> DataFrame:
    """Each task's first rows ahead of each ``_cursor``, as many as it can need.

    A ranking window would sort a copy of every row for every search that it matches. Selecting
    on Arrow batches holds only the best rows so far, and is several times faster.
    """
    directions = [
        {
            name: "descending" if descending else "ascending"
            for name, descending in cursor.order
        }
        for cursor in cursors
    ]
    wanted = list(zip(directions, (cursor.reach for cursor in cursors)))
    shown = list(dict.fromkeys(name for keys in directions for name in keys))

    def best_rows(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for chunk in chunks:
            for index, (keys, k) in enumerate(wanted):
                flag = f"_in_{index}"
                hits = chunk.select([flag, *keys]).filter(chunk[flag])
                if hits.num_rows:
                    pool = (
                        pa.concat_batches([best[index], hits])
                        if index in best
                        else hits
                    )
                    # Arrow skips nulls in the first sort key and puts them last in the others.
                    order = [(flag, "ascending"), *keys.items()]
                    best[index] = pool.take(pc.select_k_unstable(pool, k, order))
        for index, kept in best.items():
            absent = {name: pa.nulls(len(kept), chunk[name].type) for name in shown}
            values = {name: kept[name] for name in wanted[index][0]}
            yield pa.record_batch({"_cursor": [index] * len(kept), **absent, **values})

    flags = {f"_in_{index}": cursor.ahead for index, cursor in enumerate(cursors)}
    # Filters are not pushed through a generator, so each condition is evaluated only once.
    flagged = inline(array(struct(*(flag.alias(name) for name, flag in flags.items()))))
    matching = rows.select(*shown, flagged).filter(any_of(map(col, flags)))
    schema = rows.select(
        lit(0).cast("long").alias("_cursor"), *shown
    ).schema.toNullable()
    return matching.mapInArrow(best_rows, schema)


def _shared_sort_keys(rows: DataFrame, cursors: Sequence[Cursor]) -> Iterator[Column]:
    """One sort key per data type and direction. Each cursor fills one and leaves the rest null."""
    slots = defaultdict(lambda: defaultdict(list))
    types = dict(rows.dtypes)
    for index, cursor in enumerate(cursors):
        name, descending = cursor.order[0]
        slots[types[name], descending][name].append(index)
    for (_, descending), columns in slots.items():
        key = coalesce(
            *(
                when(col("_cursor").isin(users), col(name))
                for name, users in columns.items()
            )
        )
        yield key.desc_nulls_last() if descending else key.asc_nulls_last()


def _iter_search_batches(
    saved: DataFrame, sortable: Sequence[str]
) -> Iterator[list[SavedSearch]]:
    states = (SavedSearch.from_row(row, sortable) for row in saved.toLocalIterator())
    while batch := list(islice(states, SEARCHES_PER_SCAN)):
        yield batch


def _with_derived_columns(rows: DataFrame, batch: Sequence[SavedSearch]) -> DataFrame:
    derived = {}
    for state in batch:
        derived |= state.search.derived_columns(rows.columns)
    return rows.withColumns(derived)
