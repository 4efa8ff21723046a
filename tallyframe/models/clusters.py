"""K-means clustering of sections by their first-round presidential vote shares."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.models.features import section_votes, with_features
from tallyframe.models.learners import MAX_ITERATIONS, warn_if_not_converged
from tallyframe.operators.ballots import select_presidential_votes
from tallyframe.operators.skew import broadcast_if_small
from tallyframe.schema import SECTION_KEY
from tallyframe.workspace import run_concurrently


@dataclass(frozen=True)
class Clustering:
    """Section assignments (cluster_no, squared_distance) and cluster sizes and mean profiles."""

    sections: DataFrame
    clusters: DataFrame


def _assign_clusters(
    features_df: DataFrame, k_means: KMeans, restarts: int
) -> DataFrame:
    """Fit k-means with several seeds concurrently and assign clusters with the lowest-cost model."""
    if features_df.isEmpty():
        return features_df.withColumn("cluster_no", F.lit(0))
    param_maps = (
        {k_means.seed: k_means.getSeed() + restart} for restart in range(restarts)
    )
    fit_tasks = [partial(k_means.fit, features_df, params) for params in param_maps]
    best_model = min(
        run_concurrently(features_df.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    warn_if_not_converged("k-means", best_model.summary.numIter, k_means.getMaxIter())
    return best_model.transform(features_df)


def _mean_profiles(assignments: DataFrame) -> DataFrame:
    """Compute section_count and mean_profile per cluster, counting each section at its first entry."""
    return (
        assignments.selectExpr(
            "cluster_no", "posexplode(profile) AS (entry_no, number, share)"
        )
        .groupBy("cluster_no", "number")
        .agg(
            F.expr("count_if(entry_no = 0) AS sections"), F.expr("sum(share) AS shares")
        )
        .groupBy("cluster_no")
        .agg(
            F.expr("sum(sections) AS section_count"),
            F.expr(
                "map_from_entries(sort_array(collect_list(struct(number, shares)))) AS sums"
            ),
        )
        .selectExpr(
            "cluster_no",
            "section_count",
            "transform_values(sums, (_, total) -> total / section_count) AS mean_profile",
        )
    )


def cluster_profiles(
    df: DataFrame,
    num_clusters: int = 6,
    restarts: int = 3,
    seed: int = 1,
    max_iterations: int = MAX_ITERATIONS,
) -> Clustering:
    """Cluster sections by their round-1 vote share for each ballot number."""
    profiles = section_votes(select_presidential_votes(df, rounds=[1])).selectExpr(
        *SECTION_KEY, "transform_values(votes_1t, (_, n) -> n / total_1t) AS signals"
    )
    k_means = KMeans(
        k=num_clusters,
        maxIter=max_iterations,
        tol=2e-3,
        seed=seed,
        predictionCol="cluster_no",
    )
    assignments = _assign_clusters(with_features(profiles), k_means, restarts)
    assignments = assignments.withColumnRenamed("signals", "profile")
    centroids = broadcast_if_small(_mean_profiles(assignments))
    diffs = "map_zip_with(profile, mean_profile, (_, a, b) -> zeroifnull(a) - zeroifnull(b))"
    distance = f"aggregate(map_values({diffs}), 0d, (total, gap) -> total + gap * gap)"
    joined_df = assignments.join(centroids, "cluster_no")
    return Clustering(
        joined_df.selectExpr(
            *SECTION_KEY, "cluster_no", f"{distance} AS squared_distance"
        ),
        centroids,
    )
