"""Running reports with Structured Streaming.

Streams read Parquet files as they land in a folder. Copies of a line (or a
point) delivered twice are dropped by their key, however far apart they arrive
and in whatever order the files do. The state therefore holds every key seen.
It is kept on the executors' disks, with a bounded part of it in memory.

Running aggregates are written to a result table through ``foreachBatch``:
every micro-batch writes the rows it changed into the table's own
``batch_id=N`` folder, replacing that folder (which only this query writes)
if the batch is replayed after a restart, so each batch lands exactly once. The current value of a key is its
row from the highest batch. Progress, state and the batch ids live in the
query's checkpoint folder, so a stopped query resumes where it stopped,
without losing or recounting input.

Hourly counts have about as many keys as there are words, too many for the
state of a stream. Only lines go through the state there: each batch's new lines
are counted on their own (``BatchSummary``), and the counts of a key add up over
the batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plainstats.functions.vectors import is_valid
from plainstats.operators import kmeans, words
from plainstats.operators.reports import count_and_mean
from plainstats.plans.clustering import centre_sets
from plainstats.storage import job_dir
from plainstats.sources.staff import parse_staff_lines
from plainstats.sources.tables import table_path
from plainstats.sources.text_lines import TEXT_LINE_SCHEMA, tokens

POINT_SCHEMA = "point_id bigint, features array<double>, arrived_at timestamp"
STAFF_LINE_SCHEMA = "file string, line_no bigint, line string"
LATE_LINE_DELAY = "2 hours"
STREAM_CENTRE_SET = "k6"
DECAY = 0.5
SNAPSHOTS = "_snapshots"

_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "500",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


# Sources ------------------------------------------------------------------------


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_pattern: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``.

    ``file_pattern`` keeps only matching file names; ``files_per_batch``
    bounds each micro-batch, so files are taken in arrival order a few at a
    time.
    """
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """A stream of table ``name``, whether it is one Parquet file or a folder of them."""
    path = table_path(tables_dir, name)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isDirectory():
        return read_stream(spark, path, schema)
    return read_stream(spark, tables_dir, schema, file_pattern=f"{name}.parquet")


def distinct_line_stream(lines: DataFrame) -> DataFrame:
    """Each ``(source, line_no)`` once, even when its copies arrive in different batches."""
    return lines.dropDuplicates(["source", "line_no"])


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within the block keep their state in RocksDB, not on the heap."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Result tables --------------------------------------------------------------------


@dataclass(frozen=True)
class BatchSummary:
    """A stream of rows of which each micro-batch is summed up on its own before it is written."""

    rows: DataFrame
    summary: Callable[[DataFrame], DataFrame]


def changelog_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's rows to ``table/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))

    return write


def _latest_snapshot(spark: SparkSession, table: str) -> int | None:
    """Batch id covered by the newest snapshot of a result table, if any."""
    path = os.path.join(table, SNAPSHOTS)
    try:
        row = spark.read.schema("upto bigint").parquet(path).agg(F.max("upto")).first()
    except Exception as exc:  # no snapshot has been written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if row is None or row[0] is None else int(row[0])


def _value_columns(schema: str, key: Sequence[str]) -> list[str]:
    return [c.split()[0] for c in schema.split(",") if c.split()[0] not in key]


def _rows_since_snapshot(
    spark: SparkSession, table: str, schema: str, key: Sequence[str], until: int | None = None
) -> DataFrame:
    """The newest snapshot's rows (as batch ``upto``) and the batches after it."""
    values = _value_columns(schema, key)
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(table)
    if until is not None:
        rows = rows.where(F.col("batch_id") <= until)
    rows = rows.select(*key, *values, "batch_id")
    upto = _latest_snapshot(spark, table)
    if upto is None:
        return rows
    snapshot = (
        spark.read.schema(f"{schema}, upto bigint")
        .parquet(os.path.join(table, SNAPSHOTS))
        .where(F.col("upto") == upto)
        .select(*key, *values, F.col("upto").alias("batch_id"))
    )
    return snapshot.unionByName(rows.where(F.col("batch_id") > upto))


def _latest(rows: DataFrame, key: Sequence[str], values: Sequence[str], additive: bool = False) -> DataFrame:
    if additive:
        return rows.groupBy(*key).agg(*[F.sum(v).alias(v) for v in values])
    latest = F.max_by(F.struct(*values), "batch_id")
    return rows.groupBy(*key).agg(latest.alias("_v")).select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


def current_rows(
    spark: SparkSession, table: str, schema: str, key: Sequence[str], additive: bool = False
) -> DataFrame:
    """Latest row per key of a result table written by ``changelog_writer``.

    With ``additive``, for the table of a ``BatchSummary``, the values of all
    batches are added up instead. When the table has a snapshot (``compact_changelog``), only the newest
    snapshot and the batches after it are read.
    """
    return _latest(_rows_since_snapshot(spark, table, schema, key), key, _value_columns(schema, key), additive)


def compact_changelog(
    spark: SparkSession, table: str, schema: str, key: Sequence[str], additive: bool = False
) -> int | None:
    """Write the current rows of a result table as a new snapshot; return the batch it covers.

    Reads then start from the newest snapshot instead of every batch folder,
    so their cost stays bounded while the stream runs. The snapshot covers the
    batches present when it starts, so it can run beside the stream. Batch
    folders are left in place for the table's owner to expire.
    """
    last = spark.read.schema(f"{schema}, batch_id bigint").parquet(table).agg(F.max("batch_id")).first()[0]
    upto = _latest_snapshot(spark, table)
    if last is None or (upto is not None and last <= upto):
        return upto
    rows = _rows_since_snapshot(spark, table, schema, key, until=int(last))
    _latest(rows, key, _value_columns(schema, key), additive).write.parquet(
        os.path.join(table, SNAPSHOTS, f"upto={int(last)}")
    )
    return int(last)


def start(
    result: DataFrame | BatchSummary,
    table: str,
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = True,
) -> StreamingQuery:
    """Start writing a streaming result into a changelog result table."""
    write = changelog_writer(table)
    rows, each = result, write
    if isinstance(result, BatchSummary):
        rows = result.rows

        def each(batch: DataFrame, batch_id: int) -> None:
            write(result.summary(batch), batch_id)

    spark = rows.sparkSession
    # An empty snapshot folder up front: readers then find "no snapshot yet"
    # without probing a missing path.
    spark.createDataFrame([], "upto bigint").write.mode("ignore").parquet(os.path.join(table, SNAPSHOTS))
    writer = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_on_disk(spark):
        return writer.start()


# Text ---------------------------------------------------------------------------------


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Running ``source, word, n`` of a line stream."""
    return words.word_counts(tokens(distinct_line_stream(lines), dedup=False))


def running_avg_word_length(lines: DataFrame) -> DataFrame:
    """Running ``source, initial, avg_length`` of a line stream."""
    return words.avg_length_by_initial(tokens(distinct_line_stream(lines), dedup=False))


def _hourly_counts(lines: DataFrame) -> DataFrame:
    toks = tokens(lines, by=("source", "written_at"), dedup=False)
    return words.counts_per_period(toks, "1 hour").withColumnRenamed("period_start", "window_start")


def running_hourly_word_counts(lines: DataFrame) -> BatchSummary:
    """``window_start, source, word, n`` per UTC hour of writing time, to be added up over the batches.

    No watermark applies to writing time: a line arriving hours late still
    updates its hour.
    """
    new = distinct_line_stream(lines).select("source", "text", "written_at")
    return BatchSummary(new, _hourly_counts)


def finalised_hourly_word_counts(lines: DataFrame, delay: str = LATE_LINE_DELAY) -> BatchSummary:
    """Hourly ``window_start, source, word, n`` that close ``delay`` after their hour.

    A line that arrives more than ``delay`` after it was written is too late and
    is dropped, however the lines are dealt into batches. The watermark follows
    writing time: an hour is emitted once, when the watermark passes its end.
    Until then the state holds its lines, each once; they are counted as they
    leave it, all lines of an hour in one batch.
    """
    on_time = lines.where(F.col("arrived_at") <= F.col("written_at") + F.expr(f"INTERVAL {delay}"))
    hour = F.window("written_at", "1 hour").alias("window")
    closed = on_time.withWatermark("written_at", delay).groupBy(hour, "source", "line_no", "text").agg(
        F.min("written_at").alias("written_at")
    )
    return BatchSummary(closed.select("source", "text", "written_at"), _hourly_counts)


def _text_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, "text_lines", TEXT_LINE_SCHEMA)


def _run(result: DataFrame | BatchSummary, spark: SparkSession, name: str, output_mode: str = "update") -> str:
    out = job_dir(spark, name)
    table = os.path.join(out, "result")
    start(result, table, os.path.join(out, "checkpoint"), output_mode=output_mode).awaitTermination()
    return table


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-source token counts over the text lines as they land."""
    table = _run(running_word_counts(_text_stream(spark, tables_dir)), spark, "word_count_stream")
    return current_rows(spark, table, "source string, word string, n bigint", ("source", "word"))


def avg_word_length_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean token length by initial per source."""
    table = _run(running_avg_word_length(_text_stream(spark, tables_dir)), spark, "avg_word_length_stream")
    return current_rows(spark, table, "source string, initial string, avg_length double", ("source", "initial"))


def hourly_word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running token counts per source and hour of writing, late lines included."""
    table = _run(running_hourly_word_counts(_text_stream(spark, tables_dir)), spark, "hourly_word_count_stream")
    return current_rows(
        spark,
        table,
        "window_start timestamp, source string, word string, n bigint",
        ("window_start", "source", "word"),
        additive=True,
    )


def hourly_word_count_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly token counts that stop accepting lines more than two hours late."""
    table = _run(
        finalised_hourly_word_counts(_text_stream(spark, tables_dir)), spark, "hourly_word_count_watermark", "append"
    )
    return spark.read.schema("window_start timestamp, source string, word string, n bigint").parquet(table).select(
        "window_start", "source", "word", "n"
    )


# Employees ---------------------------------------------------------------------------


def running_title_stats(staff_lines: DataFrame) -> DataFrame:
    """Running ``job_title, n, avg_salary`` of a stream of extract lines."""
    return count_and_mean(parse_staff_lines(staff_lines))


def staff_title_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running headcount and mean salary per job title as extract files land."""
    stream = table_stream(spark, tables_dir, "staff_lines", STAFF_LINE_SCHEMA)
    table = _run(running_title_stats(stream), spark, "staff_title_stats_stream")
    return current_rows(spark, table, "job_title string, n bigint, avg_salary double", ("job_title",))


# Points ------------------------------------------------------------------------------


def distinct_point_stream(points: DataFrame) -> DataFrame:
    """Valid points of a stream, each point_id once."""
    return points.where(is_valid("features")).dropDuplicates(["point_id"])


def point_assignment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label points with their nearest k6 centre as they land: ``point_id, cluster, sq_distance``."""
    centres = {STREAM_CENTRE_SET: centre_sets(spark, tables_dir)[STREAM_CENTRE_SET]}
    stream = table_stream(spark, tables_dir, "points", POINT_SCHEMA)
    labels = kmeans.assign(distinct_point_stream(stream), centres).select("point_id", "cluster", "sq_distance")
    out = job_dir(spark, "point_assignment_stream")
    table = os.path.join(out, "result")
    writer = (
        labels.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .trigger(availableNow=True)
    )
    with state_on_disk(spark):
        query = writer.start()
    query.awaitTermination()
    return spark.read.schema("point_id bigint, cluster int, sq_distance double").parquet(table)


def decayed_centre_update(
    centres: np.ndarray, weights: np.ndarray, counts: np.ndarray, sums: np.ndarray, decay: float
) -> tuple[np.ndarray, np.ndarray]:
    """Move centres towards a batch's cluster means, old points weighing less.

    Each centre's previous weight is multiplied by ``decay`` before the new
    points are added, so a point's influence halves every batch at 0.5 and
    vanishes at 0. A centre that received no points stays where it is.
    """
    kept = weights * decay
    total = kept + counts
    moved = counts > 0
    new = centres.copy()
    new[moved] = (centres[moved] * kept[moved, None] + sums[moved]) / total[moved, None]
    return new, total


_CENTRE_STATE_SCHEMA = "cluster int, centroid array<double>, weight double, batch_id bigint"


def create_centre_state(spark: SparkSession, state: str, initial: list[list[float]]) -> None:
    """Store the initial centres, with no weight, as the state before the first batch."""
    spark.createDataFrame(
        [(j, [float(x) for x in c], 0.0) for j, c in enumerate(initial)],
        "cluster int, centroid array<double>, weight double",
    ).write.parquet(os.path.join(state, "batch_id=-1"))


def streaming_kmeans_writer(state: str, decay: float) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function moving the centres kept in ``state/batch_id=N``.

    Batch N reads the centres stored by the latest earlier batch and writes
    its own folder, replacing it if the batch is replayed, so a restart never
    applies a batch twice. Old points lose weight once per batch that brings
    points. Only ``k`` rows per batch reach the driver.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = spark.read.schema(_CENTRE_STATE_SCHEMA).parquet(state).where(F.col("batch_id") < batch_id)
        last = prev.agg(F.max("batch_id")).first()[0]
        ordered = sorted(prev.where(F.col("batch_id") == last).collect(), key=lambda r: r["cluster"])
        centres = np.array([r["centroid"] for r in ordered], dtype=float)
        weights = np.array([r["weight"] for r in ordered], dtype=float)
        width = centres.shape[1]
        sums_df = kmeans.partial_sums(kmeans.with_elements(batch, width), {"m": centres.tolist()}, width)
        counts = np.zeros(len(centres))
        sums = np.zeros_like(centres)
        for r in sums_df.collect():
            counts[r["cluster"]] = r["n"]
            sums[r["cluster"]] = [r[f"_s{i}"] for i in range(width)]
        if not counts.any():
            return  # a batch without points neither moves nor ages the centres
        new, total = decayed_centre_update(centres, weights, counts, sums, decay)
        spark.createDataFrame(
            [(j, [float(x) for x in c], float(w)) for j, (c, w) in enumerate(zip(new, total))],
            "cluster int, centroid array<double>, weight double",
        ).write.mode("overwrite").parquet(os.path.join(state, f"batch_id={batch_id}"))

    return update


def latest_centres(spark: SparkSession, state: str) -> DataFrame:
    """The centres after the last batch: ``cluster, centroid, weight``."""
    rows = spark.read.schema(_CENTRE_STATE_SCHEMA).parquet(state)
    last = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, "batch_id").select("cluster", "centroid", "weight")


def kmeans_streaming_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centres of set k6 moved batch by batch as points land, old points decaying."""
    initial = centre_sets(spark, tables_dir)[STREAM_CENTRE_SET]
    stream = table_stream(spark, tables_dir, "points", POINT_SCHEMA)
    out = job_dir(spark, "kmeans_streaming_updates")
    state = os.path.join(out, "centres")
    create_centre_state(spark, state, initial)
    writer = (
        distinct_point_stream(stream)
        .select("features")
        .writeStream.foreachBatch(streaming_kmeans_writer(state, DECAY))
        .option("checkpointLocation", os.path.join(out, "checkpoint"))
        .trigger(availableNow=True)
    )
    with state_on_disk(spark):
        query = writer.start()
    query.awaitTermination()
    return latest_centres(spark, state)
