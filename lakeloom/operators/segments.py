"""Segmentation by k-means clustering on log-scaled count columns."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, expr, log1p

from lakeloom.frames import map_concurrently, create_local_df

CENTRES_SCHEMA = "segment int, centre array<double>"

# k-means finds only a local optimum, so try several initializations. The random one always has k distinct centroids.
KMEANS_INITIALIZATIONS = (
    ("k-means||", 1),
    ("k-means||", 2),
    ("k-means||", 3),
    ("random", 4),
)


def fit_centres(
    df: DataFrame, count_columns: Sequence[str], num_segments: int
) -> DataFrame:
    """Fit k-means and return the `centre` of each `segment`, numbered from least to most active.

    Rows with identical counts are aggregated into one weighted point, so each iteration processes far fewer rows.
    """
    spark = df.sparkSession
    points = (
        df.groupBy(*count_columns)
        .agg(count("*").alias("weight"))
        # Initial centroids are sampled by position, so fix the partitioning and sort order for reproducible results.
        .repartition(spark.sparkContext.defaultParallelism, *count_columns)
        .sortWithinPartitions(*count_columns)
        .select(
            array_to_vector(array(*map(log1p, count_columns))).alias("features"),
            "weight",
        )
        .persist()
    )

    def fit_kmeans(
        init_params: tuple[str, int],
    ) -> tuple[int, float, list[list[float]]]:
        model = KMeans(
            k=num_segments,
            initMode=init_params[0],
            seed=init_params[1],
            weightCol="weight",
        ).fit(points)
        num_empty_clusters = num_segments - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        centroids = sorted(
            (centroid.round(9).tolist() for centroid in model.clusterCenters()),
            key=lambda c: (sum(c), c),
        )
        return num_empty_clusters, float(f"{model.summary.trainingCost:.9g}"), centroids

    try:
        best_centroids = (
            min(map_concurrently(spark, fit_kmeans, KMEANS_INITIALIZATIONS))[-1]
            if points.count()
            else []
        )
    finally:
        points.unpersist()
    return create_local_df(spark, enumerate(best_centroids), CENTRES_SCHEMA)


def nearest_segment(centroids: DataFrame, count_columns: Sequence[str]) -> Column:
    """Build an expression that assigns each row to the segment with the nearest centroid."""
    candidates = []
    for segment, centroid in centroids.collect():
        distance = " + ".join(
            f"pow(log1p({column}) - {coord!r}D, 2)"
            for column, coord in zip(count_columns, centroid, strict=True)
        )
        candidates.append(f"struct({distance} AS distance, {segment} AS segment)")
    return expr(
        f"array_min(array({', '.join(candidates)})).segment"
        if candidates
        else "int(NULL)"
    )
