"""Two-way crosstabs with marginal totals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, grouping_id, lit


def aggregate_with_margins(
    df: DataFrame, dimensions: Mapping[str, str], *measures: Column
) -> DataFrame:
    """Aggregate by two columns, with subtotals for each and a grand total.

    ``dimensions`` maps each margin name to its column. ``scope`` holds the margin name, 'cell' or
    'total', which distinguishes nulls in the data from nulls in a rolled-up column.
    """
    (row_scope, row_key), (column_scope, column_key) = dimensions.items()
    scopes = lit(["cell", row_scope, column_scope, "total"])
    scope = get(scopes, grouping_id().cast("int")).alias("scope")
    crosstab = df.cube(row_key, column_key).agg(*measures, scope)
    return crosstab.select("scope", *crosstab.columns[:-1])
