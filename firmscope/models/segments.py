"""Market segmentation of active establishments using k-means."""

import logging
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, datediff, get, lit

from firmscope.functions.conditions import is_active
from firmscope.models.features import log_scale

logger = logging.getLogger(__name__)

MAX_FIT_ATTEMPTS = 3
MAX_ITERATIONS = 50


def segment_establishments(
    registry: DataFrame, as_of: date, k: int = 8, seed: int = 1
) -> DataFrame:
    """Return active rows with a ``segment`` from 0 to ``k`` - 1, numbered by ascending capital.

    Rows are clustered on standardized, log-scaled share capital, debt, partner count and age.
    """
    active = registry.filter(is_active())
    if active.isEmpty():
        return active.withColumn("segment", lit(0))
    feature_cols = [
        "capital_social",
        "divida",
        "qtd_socios",
        datediff(lit(as_of), "data_abertura"),
    ]
    points = active.withColumn(
        "_point", array_to_vector(array(*map(log_scale, feature_cols)))
    )
    scaler = StandardScaler(inputCol="_point", outputCol="_scaled", withMean=True)
    scaled = scaler.fit(points).transform(points)
    model = _fit_kmeans(scaled.select("_scaled"), k, seed)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    segment = get(lit(segment_ids), "_cluster").alias("segment")
    return model.transform(scaled).select(*registry.columns, segment)


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more initialization steps if a cluster is empty.

    Empty clusters occur when most points are identical and are unavoidable with fewer than ``k``
    distinct points. Logs a warning if no attempt yields ``k`` non-empty clusters.
    """
    for attempt in range(MAX_FIT_ATTEMPTS):
        estimator = KMeans(
            featuresCol="_scaled",
            predictionCol="_cluster",
            k=k,
            seed=seed + attempt,
            initSteps=2 + attempt * k,
            maxIter=MAX_ITERATIONS,
            tol=0.01,
        )
        model = estimator.fit(points)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_non_empty == k:
            break
    else:
        logger.warning("only %d of %d segments could be filled", num_non_empty, k)
    if model.summary.numIter >= MAX_ITERATIONS:
        logger.warning(
            "the segments had not settled after %d iterations", MAX_ITERATIONS
        )
    return model
