"""Feature engineering for registry data and the company-level train/holdout split."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    log,
    log1p,
    struct,
    substring,
    when,
    year,
)

from firmscope.domain import MARKER_LABELS
from firmscope.functions.columns import ColumnOrName, is_true
from firmscope.functions.identifiers import ROOT_LENGTH, activity_division, company_root
from firmscope.operators.cleaning import count_company_establishments, filter_valid_ids
from firmscope.operators.joins import lookup
from firmscope.storage.scratch import materialize

CATEGORICAL_COLUMNS = (
    "porte",
    "regime_tributario",
    "situacao",
    "natureza",
    "matriz_filial",
)
PREDICTOR_INPUT_COLUMNS = (
    *("capital_social", "cnae_principal", "data_abertura", "divida", "qtd_socios"),
    *CATEGORICAL_COLUMNS,
    *MARKER_LABELS,
)

# Feature hashing keeps the model size fixed regardless of category cardinality.
NUM_HASH_BUCKETS = 1024

# Spline knots for share capital, in R$. The slope of its effect can change at each knot.
CAPITAL_KNOTS = (10_000, 100_000, 1_000_000, 10_000_000)

# L2 penalty weight relative to the summed loss, so regularization weakens as the training set grows.
PRIOR_STRENGTH = 10

# Each optimizer iteration launches one task per partition of the training set.
ROWS_PER_TASK = 50_000
MAX_TASKS = 4096


def is_held_out() -> Column:
    """Flag 20% of companies as holdout by the root's last digit, keeping branches together."""
    return substring("cnpj", ROOT_LENGTH, 1).isin("0", "1")


def log_scale(amount: ColumnOrName) -> Column:
    """Return ln(1 + amount), treating null and negative amounts as 0."""
    return log1p(greatest(amount, lit(0)))


def build_profiles(
    registry: DataFrame, attributes: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Build one row per valid ID with ``held_out``, predictors and any matching ``attributes``.

    Duplicate IDs keep the row with the highest capital. ``extra`` columns are passed through.
    """
    max_capital_row = F.max(struct(*PREDICTOR_INPUT_COLUMNS, *extra)).alias("row")
    deduplicated = (
        filter_valid_ids(registry)
        .groupBy("cnpj")
        .agg(max_capital_row)
        .select("cnpj", "row.*")
    )
    joined = deduplicated.join(attributes, "cnpj", "left")
    profiles = materialize(
        lookup(
            joined, company_root(), count_company_establishments(registry), on="root"
        )
    )
    predictors = (expr.alias(name) for name, expr in _build_predictors().items())
    return profiles.select(
        *attributes.columns, is_held_out().alias("held_out"), *predictors, *extra
    )


def with_features(examples: DataFrame, target: str) -> DataFrame:
    """Add a ``features`` vector built from all columns except the ID, ``held_out`` and the target."""
    dtypes = dict(examples.drop("cnpj", "held_out", target).dtypes)
    categorical_cols = [name for name, dtype in dtypes.items() if dtype == "string"]
    numeric_cols = [name for name in dtypes if name not in categorical_cols]
    hasher = FeatureHasher(
        inputCols=categorical_cols, outputCol="hashed", numFeatures=NUM_HASH_BUCKETS
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "hashed"], outputCol="features"
    )
    return assembler.transform(hasher.transform(examples))


def repartition_deterministically(train_df: DataFrame, num_rows: int) -> DataFrame:
    """Repartition and sort training rows by ID, deriving the partition count from ``num_rows``.

    Floating-point sums are order-dependent, so the held-out rows must not affect the row order.
    """
    num_partitions = min(math.ceil(num_rows / ROWS_PER_TASK), MAX_TASKS)
    return train_df.repartition(num_partitions, "cnpj").sortWithinPartitions("cnpj")


def _build_predictors() -> dict[str, Column]:
    capital = col("capital_social").cast("double")
    has_no_capital = ~is_true(capital > 0)
    return {
        "capital": log_scale(capital),
        **{
            f"capital_over_{k}": log(greatest(capital / k, lit(1)))
            for k in CAPITAL_KNOTS
        },
        "no_capital": has_no_capital,
        # Interaction term: the size class matters more when no capital is declared.
        "size_without_capital": when(has_no_capital, col("porte")),
        **{name: col(name) for name in CATEGORICAL_COLUMNS},
        "division": activity_division(),
        "opening_decade": floor(year("data_abertura") / 10).cast("string"),
        "debt": log_scale("divida"),
        "partners": log_scale("qtd_socios"),
        "branches": log("n_establishments"),
        **{marker: is_true(marker) for marker in MARKER_LABELS},
    }
