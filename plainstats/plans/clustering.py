"""k-means reports over the ``points``, ``seed_centroids`` and ``point_lines`` tables.

Each centre set (``model``) of ``seed_centroids`` is used separately with its
cluster indexes as given. Only valid points are used: a non-null vector of
exactly 8 finite, non-null values, each point once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plainstats.functions.dates import monday
from plainstats.functions.vectors import POINT_WIDTH
from plainstats.operators import cluster_fit, kmeans
from plainstats.sources.points import clean_points, parse_points, point_rejects
from plainstats.sources.tables import read_table
from plainstats.storage import landed

CONVERGENCE_THRESHOLD = 1e-6
MAX_PASSES = 100
SEED_SAMPLE_K = 6
SEED = 1

OUTLIER_SET = "k6"

#: Points that arrived before this day, a Monday, are the base that later weeks are compared with.
BASE_END = "2026-11-02"


def valid_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid points, one row per point_id: ``point_id, features``."""
    return clean_points(read_table(spark, tables_dir, "points"), columns=())


def centre_sets(spark: SparkSession, tables_dir: str) -> dict[str, list[list[float]]]:
    """The given centre sets, ``{model: [centre, ...]}`` in cluster order."""
    return kmeans.load_centre_sets(read_table(spark, tables_dir, "seed_centroids"))


def cluster_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest centre of every valid point in every set: ``point_id, model, cluster, sq_distance``."""
    return kmeans.assign(valid_points(spark, tables_dir), centre_sets(spark, tables_dir))


def cluster_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and element-wise coordinate sums per set and non-empty cluster."""
    return kmeans.cluster_sums(valid_points(spark, tables_dir), centre_sets(spark, tables_dir))


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid points and total squared distance to the nearest given centre, per set."""
    return kmeans.cost(valid_points(spark, tables_dir), centre_sets(spark, tables_dir))


def _one_pass(spark: SparkSession, tables_dir: str) -> dict[str, kmeans.ModelResult]:
    return kmeans.lloyd(
        valid_points(spark, tables_dir), centre_sets(spark, tables_dir), threshold=float("inf"), max_iter=1
    )


def kmeans_one_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every given centre after one pass, with the points it received: ``model, cluster, centroid, n``."""
    frame = kmeans.results_frame(spark, _one_pass(spark, tables_dir))
    return frame.select("model", "cluster", "centroid", F.col("size").alias("n"))


def centroid_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift of one pass from the given centres, and how many centres moved, per set."""
    rows = [(m, float(r.shift), int(r.moved)) for m, r in _one_pass(spark, tables_dir).items()]
    return spark.createDataFrame(rows, "model string, shift double, moved int")


def _converged(points: DataFrame, sets: kmeans.CentreSets) -> dict[str, kmeans.ModelResult]:
    return kmeans.lloyd(points, sets, threshold=CONVERGENCE_THRESHOLD, max_iter=MAX_PASSES)


def _final_centres(points: DataFrame, sets: kmeans.CentreSets) -> kmeans.CentreSets:
    return {model: result.centres for model, result in _converged(points, sets).items()}


def kmeans_from_seed_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means from every given set to convergence: ``model, cluster, centroid, size, passes``."""
    results = _converged(valid_points(spark, tables_dir), centre_sets(spark, tables_dir))
    return kmeans.results_frame(spark, results)


def kmeans_cost_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of the converged centres of every set: ``model, k, cost, passes``."""
    with kmeans.cached_points(valid_points(spark, tables_dir), POINT_WIDTH) as points:
        results = _converged(points, centre_sets(spark, tables_dir))
        final = {model: result.centres for model, result in results.items()}
        costs = {row["model"]: row["cost"] for row in kmeans.cost(points, final).collect()}
    rows = [(model, len(result.centres), costs[model], result.passes) for model, result in results.items() if model in costs]
    return spark.createDataFrame(rows, "model string, k int, cost double, passes int")


def kmeans_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well separated the converged clusters of every set are: ``model, k, silhouette``."""
    with kmeans.cached_points(valid_points(spark, tables_dir), POINT_WIDTH) as points:
        return cluster_fit.silhouette(points, _final_centres(points, centre_sets(spark, tables_dir)))


def point_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point's distance from its converged k6 cluster, and whether it is an outlier there."""
    sets = {OUTLIER_SET: centre_sets(spark, tables_dir)[OUTLIER_SET]}
    with kmeans.cached_points(valid_points(spark, tables_dir), POINT_WIDTH, keep=["point_id"]) as points:
        centres = _final_centres(points, sets)[OUTLIER_SET]
        return landed(cluster_fit.outliers(points, centres), "point_outliers")


def cluster_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the points of each new week fit the clusters of the earlier ones.

    Returns ``model, week_start, n_points, fit_ratio, share_shift``.
    """
    base_end = F.datediff(F.lit(BASE_END).cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    week = monday("arrived_at")
    # All points of the base share one value.
    dated = clean_points(read_table(spark, tables_dir, "points")).withColumn("week", F.when(week >= base_end, week).otherwise(0))
    with kmeans.cached_points(dated, POINT_WIDTH, keep=["week"]) as points:
        centres = _final_centres(points.where("week = 0"), centre_sets(spark, tables_dir))
        rows = cluster_fit.drift(points, centres, "week", base_period=0)
    found = spark.createDataFrame(rows, "model string, week bigint, n_points bigint, fit_ratio double, share_shift double")
    return found.select(
        "model", F.date_from_unix_date(F.col("week").cast("int")).alias("week_start"), "n_points", "fit_ratio", "share_shift"
    )


def kmeans_seed_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six distinct valid points drawn repeatably with seed 1: ``cluster, point_id, centroid``."""
    return kmeans.seed_sample(valid_points(spark, tables_dir), SEED_SAMPLE_K, SEED)


def points_csv_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines of the comma-separated point files: ``file, line_no, features``."""
    return parse_points(read_table(spark, tables_dir, "point_lines"), ".csv")


def points_space_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines of the space-separated point files: ``file, line_no, features``."""
    return parse_points(read_table(spark, tables_dir, "point_lines"), ".txt")


def points_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point ids unfit for clustering, with the first reason that applies."""
    return point_rejects(read_table(spark, tables_dir, "points"))


def cluster_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and mean and largest squared distance to their given centre, per cluster."""
    return kmeans.cluster_spread(valid_points(spark, tables_dir), centre_sets(spark, tables_dir))
