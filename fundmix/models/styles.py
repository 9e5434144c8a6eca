"""Investment style analysis of fund weight vectors, using k-means clustering and PCA."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.columns import FUND, TYPE
from fundmix.operators.mixes import WeightVectors, build_weight_vectors
from fundmix.storage.scratch import Saved
from fundmix.storage.warehouse import Warehouse

CLUSTER_MEANS_TABLE = "cluster_mean_mixes"

_VARIANCE_EPSILON = 1e-12
_COMPONENTS_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        TYPE: pa.string(),
        "loading": pa.float64(),
        "explained_ratio": pa.float64(),
    }
)


def allocation_clusters(
    positions: DataFrame, warehouse: Warehouse, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return each fund's style cluster and distance to its centroid, and publish the centroids to the warehouse."""
    vectors = build_weight_vectors(positions)
    assigned = _assign_clusters(vectors, num_clusters, seed)
    mean = vector_to_array(Summarizer.mean(F.col("features")))
    clusters = Saved(
        assigned.groupBy("cluster_id").agg(
            F.count("*").alias("cluster_size"), mean.alias("mean")
        )
    ).rows
    by_type = F.explode(
        F.map_from_arrays(F.lit(vectors.labels).cast("array<string>"), "mean")
    )
    means = clusters.select(
        "cluster_id", "cluster_size", by_type.alias(TYPE, "mean_weight")
    )
    warehouse.publish({CLUSTER_MEANS_TABLE: means}, "overwrite")

    squared_diffs = F.zip_with(
        "mix",
        "mean",
        lambda weight, centroid: (weight - centroid) * (weight - centroid),
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one row per cluster.
    joined = assigned.join(F.broadcast(clusters), "cluster_id")
    return joined.select(FUND, "cluster_id", "cluster_size", distance.alias("distance"))


def _assign_clusters(vectors: WeightVectors, num_clusters: int, seed: int) -> DataFrame:
    funds = vectors.rows.withColumn("features", array_to_vector(F.col("mix")))
    if not vectors.fund_count:
        return funds.withColumn("cluster_id", F.lit(0))
    return (
        KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster_id"
        )
        .fit(funds)
        .transform(funds)
    )


def allocation_components(positions: DataFrame, count: int = 3) -> DataFrame:
    """Return the top principal components, with each type's loading and the explained variance ratio.

    Weight vectors are centred but not scaled. Each component's sign is chosen so that its largest-magnitude
    loading is positive. Zero-variance components are dropped.
    """
    vectors = build_weight_vectors(positions)
    rows = [
        {
            "component": component_id,
            TYPE: label,
            "loading": loading,
            "explained_ratio": explained,
        }
        for component_id, (loadings, explained) in enumerate(
            _principal_components(vectors, count), 1
        )
        for label, loading in zip(
            vectors.labels,
            loadings * np.sign(loadings[np.abs(loadings).argmax()]) + 0.0,
        )
    ]
    return positions.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _COMPONENTS_SCHEMA)
    )


def _principal_components(
    vectors: WeightVectors, count: int
) -> list[tuple[np.ndarray, float]]:
    if vectors.fund_count < 2:
        return []
    funds = vectors.rows.select(array_to_vector(F.col("mix")).alias("features"))
    variance = (
        funds.select(Summarizer.variance(F.col("features"))).first()[0].toArray().sum()
    )
    model = PCA(k=min(count, len(vectors.labels)), inputCol="features").fit(funds)
    components = zip(model.pc.toArray().T, model.explainedVariance.toArray())
    return [
        (loadings, explained)
        for loadings, explained in components
        if explained * variance >= _VARIANCE_EPSILON
    ]
