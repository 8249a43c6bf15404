"""K-means clustering on unscaled columns, with missing values imputed as 0."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.columns import column, finite_or_null, quoted
from rooftree.operators.relational import align_columns, fill_missing
from rooftree.stages import Fitted, DataclassEstimator
from rooftree.workspace import run_concurrently, materialize, create_local_df

MAX_ITERATIONS = 300


@dataclass(eq=False)
class Clusterer(DataclassEstimator):
    """Run MLlib k-means with `n_starts` seeds and keep the model with the lowest inertia.

    Duplicate points are first aggregated into weighted points, so iterations never scan raw rows.
    There are fewer than `n_clusters` clusters only if there are fewer distinct points.
    """

    columns: Sequence[str]
    n_clusters: int = 5
    n_starts: int = 3
    seed: int = 42

    def _fit(self, dataset: DataFrame) -> ClusterModel:
        df = fill_missing(align_columns(dataset, self.columns))
        points = materialize(
            df.groupBy(*map(column, self.columns)).agg(F.count("*").alias("_weight"))
        )
        coordinates = F.array(*(column(name).cast("double") for name in self.columns))
        points_df = points.frame.withColumn("_point", coordinates)
        if points.n_rows <= self.n_clusters:
            return self._measure(
                points_df, [row["_point"] for row in points_df.collect()]
            )
        jobs = [
            partial(self._fit_from, points_df, self.seed + i)
            for i in range(self.n_starts)
        ]
        models = run_concurrently(dataset.sparkSession, jobs)
        return min(models, key=lambda model: sum(model.squared_distances))

    def _fit_from(self, points_df: DataFrame, seed: int) -> ClusterModel:
        kmeans = KMeans(
            k=self.n_clusters, weightCol="_weight", maxIter=MAX_ITERATIONS, seed=seed
        )
        fitted = kmeans.fit(
            points_df.select(array_to_vector("_point").alias("features"), "_weight")
        )
        model = self._measure(
            points_df, [centroid.tolist() for centroid in fitted.clusterCenters()]
        )
        # MLlib can return empty clusters. Reseed each with the point farthest from its centroid.
        while len(model.centres) < self.n_clusters:
            farthest = (
                model.transform(points_df)
                .agg(F.max_by("_point", "squared_distance"))
                .first()
            )
            model = self._settle(points_df, [*model.centres, farthest[0]])
        return model

    def _settle(
        self, points_df: DataFrame, centroids: list[list[float]]
    ) -> ClusterModel:
        """Run Lloyd's algorithm from the given centroids until the cluster sizes stop changing."""
        means = [
            f"sum(_point[{i}] * _weight) / sum(_weight)"
            for i in range(len(self.columns))
        ]
        model = self._measure(points_df, centroids)
        for _ in range(MAX_ITERATIONS):
            means_df = (
                model.transform(points_df)
                .groupBy("cluster_no")
                .agg(*map(F.expr, means))
            )
            previous = model
            model = self._measure(points_df, [list(r[1:]) for r in means_df.collect()])
            if model.sizes == previous.sizes:
                break
        return model

    def _measure(
        self, points_df: DataFrame, centroids: list[list[float]]
    ) -> ClusterModel:
        """Build a model with sorted centroids and per-cluster stats, dropping empty clusters."""
        if not centroids:
            return ClusterModel(self.columns, [], [], [])
        centroids = sorted(centroids)
        assigned_df = ClusterModel(self.columns, centroids, [], []).transform(points_df)
        aggs = F.sum("_weight"), F.expr("sum(_weight * squared_distance)")
        cluster_ids, sizes, inertias = zip(
            *sorted(assigned_df.groupBy("cluster_no").agg(*aggs).collect())
        )
        return ClusterModel(
            self.columns, [centroids[i] for i in cluster_ids], sizes, inertias
        )


@dataclass(eq=False)
class ClusterModel(Fitted):
    """Assign each row to its nearest centroid, adding `cluster_no` and `squared_distance`."""

    columns: Sequence[str]
    centres: Sequence[Sequence[float]]
    sizes: Sequence[int]
    squared_distances: Sequence[float]

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return each cluster's centroid, training row count and sum of squared distances."""
        stats = zip(self.centres, self.sizes, self.squared_distances)
        rows = [
            (i, *centroid, size, inertia)
            for i, (centroid, size, inertia) in enumerate(stats)
        ]
        coordinate_ddl = ", ".join(f"{quoted(name)} double" for name in self.columns)
        schema = (
            f"cluster_no int, {coordinate_ddl}, n_rows bigint, squared_distance double"
        )
        return create_local_df(spark, rows, schema)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        coordinates = {
            f"_axis_{i}": F.coalesce(
                finite_or_null(column(name).cast("double")), F.lit(0.0)
            )
            for i, name in enumerate(self.columns)
        }
        squared_diff = "({0} - {1!r}D) * ({0} - {1!r}D)"
        distances = [
            " + ".join(map(squared_diff.format, coordinates, centroid))
            for centroid in self.centres
        ]
        distance_array = F.expr(f"array({', '.join(distances)})").cast("array<double>")
        distances_df = dataset.withColumns(coordinates).withColumn(
            "_distances", distance_array
        )
        return distances_df.selectExpr(
            *map(quoted, dataset.columns),
            "int(array_position(_distances, array_min(_distances)) - 1) AS cluster_no",
            "array_min(_distances) AS squared_distance",
        )
