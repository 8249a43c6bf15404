import numpy as np
import pytest

from rooftree.learning import clustering
from rooftree.plans import segments
from rooftree.sources.tables import read_table
from rooftree.workspace import create_local_df


def assert_converged(points, labels, centroids):
    """Assert that points are assigned to the nearest centroid and centroids equal cluster means."""
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    means = np.array(
        [
            points[labels == cluster_id].mean(axis=0)
            for cluster_id in range(len(centroids))
        ]
    )
    assert centroids == pytest.approx(means, abs=0.01)
    return squared_distances.min(axis=1)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_kmeans_converges_and_writes_cluster_statistics(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    feature_cols = list(segments.CLUSTERING_FEATURES)
    assignments = segments.kmeans_cluster(spark, data_dir, str(tmp_path)).toPandas()
    centroids = (
        read_table(spark, str(tmp_path), "centres").toPandas().sort_values("cluster_no")
    )
    points = assignments[feature_cols].to_numpy()
    labels = assignments["cluster_no"].to_numpy()
    squared_distances = assert_converged(
        points, labels, centroids[feature_cols].to_numpy()
    )
    assert list(centroids["cluster_no"]) == [0, 1, 2, 3, 4]
    assert list(centroids["n_rows"]) == list(np.bincount(labels))
    assert list(centroids["squared_distance"]) == pytest.approx(
        np.bincount(labels, squared_distances)
    )
    assert squared_distances.sum() <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum()


def test_cluster_count_does_not_exceed_distinct_points(spark, constant_dir, empty_dir):
    centroids = segments.kmeans_centroids(spark, constant_dir).collect()
    assert sorted((row.n_rows, row.squared_distance) for row in centroids) == [
        (1, 0),
        (11, 0),
    ]
    assert segments.kmeans_cluster(spark, empty_dir).count() == 0


def test_reinitializes_empty_clusters(spark, monkeypatch):
    def make_two_cluster_kmeans(k, **kwargs):
        return original_kmeans(k=2, **kwargs)

    original_kmeans = clustering.KMeans
    monkeypatch.setattr(clustering, "KMeans", make_two_cluster_kmeans)
    values = [0.0, None, 1.0, 10.0, 11.0, 50.0, 51.0, 90.0, 92.0]
    df = create_local_df(spark, [(value,) for value in values], "x double")
    model = clustering.Clusterer(["x"], n_clusters=4, n_starts=1).fit(df)
    assignments = model.transform(df).fillna(0).toPandas()
    assert len(model.centres) == 4
    assert_converged(
        assignments[["x"]].to_numpy(),
        assignments["cluster_no"].to_numpy(),
        np.array(model.centres),
    )
