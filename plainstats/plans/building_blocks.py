"""The individual steps behind the reports, each runnable over a tables folder.

Each function shows one operator on the project's tables: token rows, the
length filter, the initial-and-length projection, column selection,
nearest-centre labels, cluster means, sorting, the SQL forms over a cached
view, and k-means from sampled seeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plainstats.functions.text import initial, word_length
from plainstats.functions.vectors import POINT_WIDTH
from plainstats.operators import kmeans, reports, words
from plainstats.plans import clustering
from plainstats.sources.staff import register_view
from plainstats.sources.tables import read_table
from plainstats.sources.text_lines import tokens

EMPLOYEES_VIEW = "employees"
SAMPLED_K = 4
SAMPLED_THRESHOLD = 0.001
NEAREST_SET = "k4"


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens(read_table(spark, tables_dir, "text_lines"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence: ``source, word``."""
    return _tokens(spark, tables_dir)


def short_word_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences of at most five code points: ``source, word``."""
    return _tokens(spark, tables_dir).where(word_length("word") <= words.SHORT_WORD_MAX_LENGTH)


def initial_and_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence as its first code point and length."""
    return _tokens(spark, tables_dir).select(
        "source", initial("word").alias("initial"), word_length("word").alias("word_length")
    )


def _staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff")


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The names of every employee: ``fname, lname``."""
    return _staff(spark, tables_dir).select("fname", "lname")


def multi_key_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee's names sorted by last name, then first name, nulls first."""
    return _staff(spark, tables_dir).select("fname", "lname").orderBy(
        F.col("lname").asc_nulls_first(), F.col("fname").asc_nulls_first()
    )


def cached_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee table cached and registered as the view ``employees``."""
    register_view(_staff(spark, tables_dir), EMPLOYEES_VIEW)
    return spark.table(EMPLOYEES_VIEW)


def sql_first_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL over the view: the first five employees by last, then first name."""
    cached_view(spark, tables_dir)
    return reports.first_n_sql(spark, EMPLOYEES_VIEW)


def sql_distinct_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL over the view: distinct job titles, null counted."""
    cached_view(spark, tables_dir)
    return reports.distinct_count_sql(spark, EMPLOYEES_VIEW)


def sql_group_count_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL over the view: headcount and mean salary per job title."""
    cached_view(spark, tables_dir)
    return reports.count_and_mean_sql(spark, EMPLOYEES_VIEW)


def nearest_centre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest centre of the k4 set for every valid point: ``point_id, cluster``."""
    sets = {NEAREST_SET: clustering.centre_sets(spark, tables_dir)[NEAREST_SET]}
    return kmeans.assign(clustering.valid_points(spark, tables_dir), sets).select("point_id", "cluster")


def cluster_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean vector of the points of each non-empty cluster, per given set."""
    stats = clustering.cluster_stats(spark, tables_dir)
    return stats.select("model", "cluster", F.transform("total", lambda t: t / F.col("n")).alias("centroid"))


def kmeans_from_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means with four seeds drawn repeatably from the valid points: ``cluster, centroid``."""
    with kmeans.cached_points(clustering.valid_points(spark, tables_dir), POINT_WIDTH, keep=["point_id"]) as points:
        seeds = kmeans.seed_sample(points, SAMPLED_K, clustering.SEED, width=POINT_WIDTH).collect()
        centres = [list(row["centroid"]) for row in sorted(seeds, key=lambda row: row["cluster"])]
        result = kmeans.lloyd(points, {"sampled": centres}, threshold=SAMPLED_THRESHOLD)["sampled"]
    return spark.createDataFrame(
        [(j, [float(x) for x in c]) for j, c in enumerate(result.centres)], "cluster int, centroid array<double>"
    )
