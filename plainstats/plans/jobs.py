"""Batch jobs that write their results, and their runs over a tables folder.

Each ``run_*`` function takes DataFrames and output paths and writes; each
``*_job`` function runs one job over the tables of a folder, writing into a new
folder under the cluster's shared folder (``spark.checkpoint.dir``), and
returns the written result read back.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plainstats.functions.vectors import POINT_WIDTH
from plainstats.operators import kmeans, reports, staff_merge, words
from plainstats.plans import clustering, staff_reports
from plainstats.storage import job_dir
from plainstats.sources.files import (
    read_by_source,
    read_numbered_lines,
    replace_by_source,
    write_by_source,
    write_table,
    write_text_dir,
)
from plainstats.sources.points import clean_points, parse_point_lines, point_rejects
from plainstats.sources.staff import (
    STAFF_COLUMNS,
    check_staff_lines,
    parse_staff_lines,
    register_view,
    staff_line_rejects,
)
from plainstats.sources.tables import read_table
from plainstats.sources.text_lines import distinct_lines, token_occurrences, tokens
from plainstats.versions import create_table, replace_table, stored_table

WORD_COUNT_SCHEMA = "word string, n bigint, source string"
AVG_LENGTH_SCHEMA = "initial string, avg_length double, source string"
TOKEN_SCHEMA = "line_no bigint, pos int, word string, initial string, word_length int, source string"
LINE_SCHEMA = "line_no bigint, text string, written_at timestamp, arrived_at timestamp, source string"

# File names of the per-source results inside a job's output folder.
WORD_COUNTS = "counts"
SHORT_WORD_COUNTS = "counts_at_most_5"
AVERAGES = "averages"

KMEANS_JOB_K = 6
KMEANS_JOB_THRESHOLD = 0.001
KMEANS_JOB_SEED = 1
MERGE_CUTOFFS = ("2026-11-15T00:00:00Z", "2027-02-01T00:00:00Z")


# Per-source text results -----------------------------------------------------


def run_word_count(lines: DataFrame, output: str, max_length: int | None = None, dedup: bool = True) -> None:
    """Count tokens per source and write them partitioned by source."""
    counts = words.word_counts(tokens(lines, dedup=dedup), max_length=max_length)
    replace_by_source(counts, lines, output, order=("word",))


def run_avg_word_length(lines: DataFrame, output: str, dedup: bool = True) -> None:
    """Mean token length by initial per source, written partitioned by source."""
    averages = words.avg_length_by_initial(tokens(lines, dedup=dedup))
    replace_by_source(averages, lines, output, order=("initial",))


def _text_job(spark: SparkSession, tables_dir: str, name: str) -> tuple[DataFrame, str]:
    return read_table(spark, tables_dir, "text_lines"), job_dir(spark, name)


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write per-source token counts and read them back: ``source, word, n``."""
    lines, out = _text_job(spark, tables_dir, "word_count")
    path = os.path.join(out, WORD_COUNTS)
    run_word_count(lines, path)
    return read_by_source(spark, path, WORD_COUNT_SCHEMA).select("source", "word", "n")


def short_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write per-source counts of tokens of at most five code points; read them back."""
    lines, out = _text_job(spark, tables_dir, "short_word_count")
    path = os.path.join(out, SHORT_WORD_COUNTS)
    run_word_count(lines, path, max_length=words.SHORT_WORD_MAX_LENGTH)
    return read_by_source(spark, path, WORD_COUNT_SCHEMA).select("source", "word", "n")


def avg_word_length_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write per-source mean token length by initial; read it back."""
    lines, out = _text_job(spark, tables_dir, "avg_word_length")
    path = os.path.join(out, AVERAGES)
    run_avg_word_length(lines, path)
    return read_by_source(spark, path, AVG_LENGTH_SCHEMA).select("source", "initial", "avg_length")


def token_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every token occurrence partitioned by source; read it back."""
    lines, out = _text_job(spark, tables_dir, "token_table")
    path = os.path.join(out, "tokens")
    write_by_source(token_occurrences(lines), path, order=("line_no", "pos"))
    return read_by_source(spark, path, TOKEN_SCHEMA).select(
        "source", "line_no", "pos", "word", "initial", "word_length"
    )


def text_lines_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every line once, partitioned by source; read it back."""
    lines, out = _text_job(spark, tables_dir, "text_lines")
    path = os.path.join(out, "lines")
    write_by_source(distinct_lines(lines, ("text", "written_at", "arrived_at")), path, order=("line_no",))
    return read_by_source(spark, path, LINE_SCHEMA).select(
        "source", "line_no", "text", "written_at", "arrived_at"
    )


# Incremental word counts -------------------------------------------------------

# Cutoffs are kept as microseconds since the epoch, free of any time zone.
_PROGRESS_SCHEMA = "version int, cutoff_us bigint, counts string"


def _epoch_us(value: str | datetime) -> int:
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return int(round(value.timestamp() * 1_000_000))


def create_word_count_store(spark: SparkSession, store: str) -> None:
    """Start a new, empty store of merged word counts: no counts, no cutoff reached."""
    spark.createDataFrame([], _PROGRESS_SCHEMA).write.parquet(os.path.join(store, "progress"))


def _progress(spark: SparkSession, store: str) -> tuple[int, int | None, str | None]:
    """Version, cutoff (epoch microseconds) and counts folder of the last completed run."""
    path = os.path.join(store, "progress")
    rows = spark.read.schema(_PROGRESS_SCHEMA).parquet(path).orderBy(F.desc("version")).limit(1).collect()
    if not rows:
        return 0, None, None
    return int(rows[0]["version"]), int(rows[0]["cutoff_us"]), rows[0]["counts"]


def stored_word_counts(spark: SparkSession, store: str) -> DataFrame:
    """The counts of the last completed run in ``store``: ``source, word, n``."""
    _, _, counts = _progress(spark, store)
    if counts is None:
        return spark.createDataFrame([], "source string, word string, n bigint")
    return spark.read.schema(WORD_COUNT_SCHEMA).parquet(counts).select("source", "word", "n")


def merge_word_counts(lines: DataFrame, store: str, cutoff: str | datetime) -> bool:
    """Add the counts of lines that arrived up to ``cutoff`` to the counts in ``store``.

    ``store`` is a folder made by ``create_word_count_store``. Lines are
    those with ``arrived_at`` after the cutoff of the last completed run and at
    or before ``cutoff``. The merged counts go to a new folder, and only then
    is the run recorded with its cutoff and that folder, so a run that stops
    half-way is simply redone and no line is counted twice. Returns False when
    ``cutoff`` was already reached.
    """
    spark = lines.sparkSession
    version, previous, _ = _progress(spark, store)
    cutoff_us = _epoch_us(cutoff)
    if previous is not None and cutoff_us <= previous:
        return False
    new = lines.where(F.col("arrived_at") <= F.timestamp_micros(F.lit(cutoff_us)))
    if previous is not None:
        new = new.where(F.col("arrived_at") > F.timestamp_micros(F.lit(previous)))
    merged = (
        stored_word_counts(spark, store)
        .unionByName(words.word_counts(tokens(new)))
        .groupBy("source", "word")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )
    counts = os.path.join(store, "counts", f"version={version + 1}-{uuid.uuid4().hex}")
    write_table(merged.select("word", "n", "source"), counts)
    spark.createDataFrame([(version + 1, cutoff_us, counts)], _PROGRESS_SCHEMA).write.mode("append").parquet(
        os.path.join(store, "progress")
    )
    return True


def word_count_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge token counts run by run at two arrival cutoffs; return the stored counts."""
    lines, store = _text_job(spark, tables_dir, "word_count_merge")
    create_word_count_store(spark, store)
    for cutoff in MERGE_CUTOFFS:
        merge_word_counts(lines, store, cutoff)
    return stored_word_counts(spark, store)


# Employee extract ------------------------------------------------------------------

STAFF_TABLE_SCHEMA = (
    "file string, line_no bigint, emp_id string, fname string, lname string, address string, "
    "city string, state string, zipcode string, job_title string, email string, active string, salary int"
)


def run_staff_parse(lines: DataFrame, output: str, rejects: str | None = None) -> None:
    """Write the typed employee table and, apart from it, the imperfect lines."""
    write_table(parse_staff_lines(lines), output)
    if rejects is not None:
        write_table(staff_line_rejects(lines), rejects)


def staff_tsv_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed rows of the raw extract; read them back."""
    out = job_dir(spark, "staff")
    run_staff_parse(read_table(spark, tables_dir, "staff_lines"), os.path.join(out, "staff"))
    return spark.read.schema(STAFF_TABLE_SCHEMA).parquet(os.path.join(out, "staff"))


def staff_tsv_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the imperfect extract lines apart from the parsed table; read them back."""
    out = job_dir(spark, "staff")
    run_staff_parse(
        read_table(spark, tables_dir, "staff_lines"), os.path.join(out, "staff"), os.path.join(out, "rejects")
    )
    return spark.read.schema("file string, line_no bigint, reason string").parquet(os.path.join(out, "rejects"))


def run_staff_merge(extract: DataFrame, store: str, rejects: str) -> None:
    """Merge the extract lines ``file, line_no, line`` into the employee table stored in ``store``.

    Rejected lines are written to the new folder ``rejects`` first; the stored
    table changes only once its new version is complete.
    """
    records = check_staff_lines(extract)
    write_table(records.where("reason IS NOT NULL").select("file", "line_no", "reason"), rejects)
    replace_table(staff_merge.merged(stored_table(extract.sparkSession, store), records), store)


def staff_extract_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee table after merging the raw extract into it."""
    out = job_dir(spark, "staff_merge")
    store = os.path.join(out, "staff")
    create_table(read_table(spark, tables_dir, "staff").select(*STAFF_COLUMNS), store)
    run_staff_merge(read_table(spark, tables_dir, "staff_lines"), store, os.path.join(out, "rejects"))
    return stored_table(spark, store)


def staff_extract_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What merging the raw extract would change; rejected lines are written apart.

    Returns ``emp_id, change, changed_columns``.
    """
    records = check_staff_lines(read_table(spark, tables_dir, "staff_lines"))
    rejected = records.where("reason IS NOT NULL").select("file", "line_no", "reason")
    write_table(rejected, os.path.join(job_dir(spark, "staff_changes"), "rejects"))
    return staff_merge.changes(read_table(spark, tables_dir, "staff"), records)


STAFF_REPORTS_SCHEMA = (
    "report string, pos int, fname string, lname string, job_title string, n bigint, avg_salary double"
)


def run_staff_reports(spark: SparkSession, extract: str, output: str, first: int = staff_reports.FIRST_N) -> None:
    """The three employee reports over raw extract files, each written under ``output``.

    ``extract`` is a path or pattern. The files are read and parsed once; each
    report is answered through the DataFrame API and through SQL, which must
    agree.
    """
    lines = spark.read.option("lineSep", "\n").text(extract).select(F.col("value").alias("line"))
    view = f"extract_{uuid.uuid4().hex}"
    staff = register_view(parse_staff_lines(lines, keep=()), view)
    try:
        answers = {
            "first_five": (reports.first_n(staff, n=first), reports.first_n_sql(spark, view, n=first)),
            "title_count": (reports.distinct_count(staff), reports.distinct_count_sql(spark, view)),
            "title_stats": (reports.count_and_mean(staff), reports.count_and_mean_sql(spark, view)),
        }
        for name, (answer, sql_answer) in answers.items():
            write_table(staff_reports.agreed(answer, sql_answer), os.path.join(output, name), mode="overwrite")
    finally:
        staff.unpersist()
        spark.catalog.dropTempView(view)


def written_staff_reports(spark: SparkSession, output: str) -> DataFrame:
    """The reports written by ``run_staff_reports`` as one table; columns a report lacks are null."""
    found = spark.createDataFrame([], STAFF_REPORTS_SCHEMA)
    for name in ("first_five", "title_count", "title_stats"):
        report = spark.read.parquet(os.path.join(output, name)).withColumn("report", F.lit(name))
        found = found.unionByName(report, allowMissingColumns=True)
    return found


def staff_reports_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw extract as files, run the three employee reports over them, and read those back."""
    out = job_dir(spark, "staff_reports")
    files = os.path.join(out, "extract")
    write_text_dir(read_table(spark, tables_dir, "staff_lines"), files, source="file", text="line")
    run_staff_reports(spark, files, os.path.join(out, "reports"))
    return written_staff_reports(spark, os.path.join(out, "reports"))


# Points and k-means --------------------------------------------------------------


def points_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid points once each and, apart, the rejected ids; read the points back."""
    out = job_dir(spark, "points")
    points = read_table(spark, tables_dir, "points")
    write_table(clean_points(points), os.path.join(out, "points"))
    write_table(point_rejects(points), os.path.join(out, "rejects"))
    return spark.read.schema("point_id bigint, features array<double>, arrived_at timestamp").parquet(
        os.path.join(out, "points")
    )


def point_lines_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw point lines that cannot be 8-dimensional points; read them back."""
    out = job_dir(spark, "point_lines")
    parsed = parse_point_lines(read_table(spark, tables_dir, "point_lines"))
    write_table(
        parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason"),
        os.path.join(out, "rejects"),
    )
    return spark.read.schema("file string, line_no bigint, line string, reason string").parquet(
        os.path.join(out, "rejects")
    )


CENTROID_SCHEMA = "cluster int, centroid array<double>"


def run_kmeans(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int,
    threshold: float,
    rejects_path: str | None = None,
    seed: int = KMEANS_JOB_SEED,
    max_iter: int = clustering.MAX_PASSES,
    input_format: str = "lines",
) -> kmeans.ModelResult:
    """Cluster the points of comma-separated files with k-means and write the centres.

    With ``input_format="lines"`` (the default), ``input_path`` is a Parquet
    table of ``file, line_no, line`` and only files ending in ``.csv`` are
    read. With ``input_format="csv"`` it is a comma-separated file or a folder
    of them.

    Lines are parsed and validated once; lines that are not exactly 8
    numbers are written to ``rejects_path``. Seeds are ``k`` distinct lines
    drawn repeatably with ``seed``. The final centres are written to
    ``output_path`` in cluster order, replacing what was there.
    """
    if not input_path or not output_path:
        raise ValueError("input_path and output_path are required")
    if k is None or int(k) < 1:
        raise ValueError("k must be at least 1")
    if threshold is None or threshold < 0:
        raise ValueError("threshold must be a non-negative number")
    if input_format == "lines":
        lines = spark.read.parquet(input_path).where(F.col("file").endswith(".csv"))
    elif input_format == "csv":
        lines = read_numbered_lines(spark, input_path)
    else:
        raise ValueError(f"unknown input_format {input_format!r}")
    reason = F.col("reason")
    parsed = parse_point_lines(lines).withColumn("line", F.when(reason.isNotNull(), F.col("line")))
    with kmeans.cached_points(parsed, POINT_WIDTH, keep=["file", "line_no", "line", "reason"]) as cached:
        if rejects_path is not None:
            rejects = cached.where(reason.isNotNull()).select("file", "line_no", "line", "reason")
            write_table(rejects, rejects_path, mode="overwrite")
        points = cached.where(reason.isNull())
        seeds = kmeans.seed_sample(points, int(k), seed, id_cols=("file", "line_no"), width=POINT_WIDTH).collect()
        if not seeds:
            raise ValueError("no valid point remains in the input")
        centres = [list(row["centroid"]) for row in sorted(seeds, key=lambda row: row["cluster"])]
        result = kmeans.lloyd(points, {"kmeans": centres}, threshold=threshold, max_iter=max_iter)["kmeans"]
    frame = spark.createDataFrame(
        [(j, [float(x) for x in c]) for j, c in enumerate(result.centres)], CENTROID_SCHEMA
    )
    write_table(frame.coalesce(1).orderBy("cluster"), output_path, mode="overwrite")
    return result


def kmeans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means with k = 6 and threshold 0.001 over the comma-separated point files."""
    out = job_dir(spark, "kmeans")
    run_kmeans(
        spark,
        os.path.join(tables_dir, "point_lines.parquet"),
        os.path.join(out, "centroids"),
        KMEANS_JOB_K,
        KMEANS_JOB_THRESHOLD,
        rejects_path=os.path.join(out, "rejects"),
    )
    return spark.read.schema(CENTROID_SCHEMA).parquet(os.path.join(out, "centroids"))


def kmeans_from_seed_centroids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the converged centres and sizes of every given set; read them back."""
    out = job_dir(spark, "kmeans_models")
    write_table(clustering.kmeans_from_seed_centroids(spark, tables_dir), os.path.join(out, "centroids"))
    return spark.read.schema(
        "model string, cluster int, centroid array<double>, size bigint, passes int"
    ).parquet(os.path.join(out, "centroids"))

