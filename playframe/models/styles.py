"""Player similarity search and clustering based on role counts."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, transform, zip_with

from playframe.analytics.roles import ROLES
from playframe.functions.numbers import l2_norm
from playframe.operators.columns import rename_project
from playframe.operators.neighbours import (
    DEFAULT_PROBES,
    DEFAULT_RADIUS_FACTOR,
    find_cosine_neighbours,
)
from playframe.storage.parquet import materialize_measured, write_table

# K-means can converge to a poor local optimum, so run several seeds and keep the lowest-cost model.
_KMEANS_RESTARTS = 6


def find_similar_players(
    role_counts: DataFrame,
    count: int = 5,
    reach: float = DEFAULT_RADIUS_FACTOR,
    probes: int = DEFAULT_PROBES,
) -> DataFrame:
    """Find each player's nearest neighbours by cosine similarity of role counts.

    See `find_cosine_neighbours` for the accuracy of the search.
    """
    vectors = rename_project(
        role_counts, id="player_id", vector=col("counts").cast("array<double>")
    )
    return find_cosine_neighbours(vectors, count, reach, probes).withColumnRenamed(
        "id", "player_id"
    )


def cluster_player_archetypes(
    role_counts: DataFrame, clusters: int = 5, output: str | None = None
) -> DataFrame:
    """Cluster players by role shares, write the centroids, and return each player's `cluster` and centroid `distance`."""
    shares = transform("counts", lambda count: count / col("mentions"))
    players, metrics = materialize_measured(
        rename_project(role_counts, "player_id", "mentions", shares=shares),
        players=F.count("*"),
    )
    if metrics["players"]:
        features_df = players.withColumn("features", array_to_vector("shares"))
        assignments = _fit_best_kmeans(features_df, clusters).transform(features_df)
    else:
        assignments = players.withColumn("cluster", lit(0))

    mean_shares = (avg(col("shares")[i]).alias(role) for i, role in enumerate(ROLES))
    centroids = write_table(
        assignments.groupBy("cluster").agg(F.count("*").alias("players"), *mean_shares),
        output,
    )
    deviations = zip_with("shares", array(*ROLES), lambda share, mean: share - mean)
    # There is one row per cluster, so the broadcast size is bounded.
    with_centroids = assignments.join(broadcast(centroids), "cluster")
    return rename_project(
        with_centroids, "player_id", "mentions", "cluster", distance=l2_norm(deviations)
    )


def _fit_best_kmeans(players: DataFrame, clusters: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        params = {"k": clusters, "seed": seed, "initSteps": 4, "maxIter": 100}
        return KMeans(predictionCol="cluster", **params).fit(players)

    with ThreadPoolExecutor(_KMEANS_RESTARTS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(players.sparkSession)(fit), seed)
            for seed in range(_KMEANS_RESTARTS)
        ]
    return min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
