"""Streams: copies across batches count once, and a stopped stream resumes exactly."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from plainstats.operators import words
from plainstats.plans import jobs
from plainstats.sources.text_lines import TEXT_LINE_SCHEMA, tokens
from plainstats.streaming import reports as streaming

KEY = ("source", "word")
VALUES = "source string, word string, n bigint"


def _stage(lines, folder, bounds):
    """Write the lines arriving in each [start, end) range as one landed file."""
    for i, (lo, hi) in enumerate(bounds):
        part = lines.where((F.col("arrived_at") >= F.lit(lo)) & (F.col("arrived_at") < F.lit(hi)))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch{i:03d}"))


def _run(spark, landing, table, checkpoint):
    stream = streaming.read_stream(spark, landing + "/*", TEXT_LINE_SCHEMA, files_per_batch=1)
    streaming.start(streaming.running_word_counts(stream), table, checkpoint).awaitTermination()


def test_word_counts_over_several_batches_with_a_restart(spark, tables, scratch_dir):
    lines = spark.read.parquet(f"{tables}/text_lines.parquet")
    # Copies of some lines delivered again inside later files.
    repeated = lines.orderBy("arrived_at").limit(50)
    cuts = ["2026-10-01", "2026-10-20", "2026-11-10", "2026-12-01", "2027-02-01"]
    landing, table, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ckpt"))
    _stage(lines.unionByName(repeated), landing, list(zip(cuts[:2], cuts[1:3])))
    _run(spark, landing, table, ckpt)
    _stage(lines, landing + "_rest", list(zip(cuts[2:4], cuts[3:])))
    for name in sorted(os.listdir(landing + "_rest")):
        os.rename(os.path.join(landing + "_rest", name), os.path.join(landing, f"late_{name}"))
    _run(spark, landing, table, ckpt)
    got = streaming.current_rows(spark, table, VALUES, KEY)
    want = words.word_counts(tokens(lines))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_incremental_merge_equals_one_run_wherever_the_cutoffs_fall(spark, tables, scratch_dir):
    lines = spark.read.parquet(f"{tables}/text_lines.parquet")
    store = os.path.join(scratch_dir, "store")
    jobs.create_word_count_store(spark, store)
    for cutoff in ("2026-10-15T06:30:00Z", "2026-12-24T00:00:00Z", "2027-02-01T00:00:00Z"):
        assert jobs.merge_word_counts(lines, store, cutoff)
    assert not jobs.merge_word_counts(lines, store, "2026-12-24T00:00:00Z")
    got = jobs.stored_word_counts(spark, store)
    want = words.word_counts(tokens(lines))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streaming_centres_follow_new_points(spark):
    import numpy as np

    centres = np.array([[0.0, 0.0], [10.0, 10.0]])
    weights = np.array([4.0, 0.0])
    counts = np.array([2.0, 0.0])
    sums = np.array([[4.0, 4.0], [0.0, 0.0]])
    new, total = streaming.decayed_centre_update(centres, weights, counts, sums, decay=0.5)
    np.testing.assert_allclose(new, [[1.0, 1.0], [10.0, 10.0]])
    np.testing.assert_allclose(total, [4.0, 0.0])


def _land_by(df, key, folder, start=0):
    """Land each ``key`` group as its own file, in key order, with rising file times."""
    import time

    for i, value in enumerate(sorted(r[key] for r in df.select(key).distinct().collect())):
        part = os.path.join(folder, f"{start + i:04d}")
        df.where(F.col(key) == value).coalesce(1).write.parquet(part)
        time.sleep(0.05)


def test_title_stats_stream_one_extract_file_at_a_time(spark, tables, scratch_dir):
    from plainstats.operators import reports
    from plainstats.sources.staff import parse_staff_lines

    lines = spark.read.parquet(f"{tables}/staff_lines.parquet")
    landing, table, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ckpt"))
    files = sorted(r["file"] for r in lines.select("file").distinct().collect())
    first, rest = files[: len(files) // 2], files[len(files) // 2 :]
    _land_by(lines.where(F.col("file").isin(first)), "file", landing)
    schema = streaming.STAFF_LINE_SCHEMA

    def run():
        stream = streaming.read_stream(spark, landing + "/*", schema, files_per_batch=1)
        q = streaming.start(streaming.running_title_stats(stream), table, ckpt)
        q.awaitTermination()
        return q

    run()
    _land_by(lines.where(F.col("file").isin(rest)), "file", landing, start=len(first))
    q = run()
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == len(rest)
    got = streaming.current_rows(spark, table, "job_title string, n bigint, avg_salary double", ("job_title",))
    want = reports.count_and_mean(parse_staff_lines(lines))
    g = sorted((r["job_title"] or "", r["n"], round(r["avg_salary"] or 0, 6)) for r in got.collect())
    w = sorted((r["job_title"] or "", r["n"], round(r["avg_salary"] or 0, 6)) for r in want.collect())
    assert g == w


def test_point_labels_written_once_across_batches_and_restarts(spark, tables, scratch_dir):
    from plainstats.operators import kmeans
    from plainstats.plans import clustering

    points = spark.read.parquet(f"{tables}/points.parquet")
    sets = {"k6": clustering.centre_sets(spark, tables)["k6"]}
    landing, out, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "labels", "ckpt"))
    # Copies of early points delivered again in a later file, as the source does.
    again = points.orderBy("arrived_at").limit(30)
    cuts = ["2026-01-01", "2026-11-01", "2026-12-01", "2028-01-01"]
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        part = points.where((F.col("arrived_at") >= F.lit(lo)) & (F.col("arrived_at") < F.lit(hi)))
        if i == 0:
            part = part.unionByName(again)
        part.coalesce(1).write.parquet(os.path.join(landing, f"{i:04d}"))

    def run():
        stream = streaming.read_stream(spark, landing + "/*", streaming.POINT_SCHEMA, files_per_batch=1)
        labels = kmeans.assign(streaming.distinct_point_stream(stream), sets).select("point_id", "cluster", "sq_distance")
        (
            labels.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
            .trigger(availableNow=True).start().awaitTermination()
        )

    run()
    run()
    got = spark.read.parquet(out)
    assert got.count() == got.select("point_id").distinct().count()
    want = clustering.cluster_assignment(spark, tables).where(F.col("model") == "k6").select("point_id", "cluster")
    assert got.select("point_id", "cluster").exceptAll(want).count() == 0
    assert want.exceptAll(got.select("point_id", "cluster")).count() == 0


def _land_rows(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_hourly_counts_drop_lines_arriving_too_late(spark, scratch_dir):
    from datetime import datetime

    def ts(h, m=0):
        return datetime(2026, 10, 1, h, m)

    # Made-up lines: one on-time hour, then a line far behind the watermark and one within it.
    schema = "source string, line_no bigint, text string, written_at timestamp, arrived_at timestamp"
    landing, table, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ckpt"))
    _land_rows(spark, [("s", 1, "a b", ts(9, 10), ts(9, 11)), ("s", 2, "a", ts(12, 30), ts(12, 31))], schema, landing, "0")

    def run():
        stream = streaming.read_stream(spark, landing + "/*", TEXT_LINE_SCHEMA, files_per_batch=1)
        result = streaming.finalised_hourly_word_counts(stream, delay="2 hours")
        streaming.start(result, table, ckpt, output_mode="append").awaitTermination()

    run()
    _land_rows(
        spark,
        [("s", 3, "late", ts(7, 0), ts(13, 0)), ("s", 4, "a", ts(11, 0), ts(13, 0)), ("s", 5, "x", ts(16, 0), ts(16, 1))],
        schema, landing, "1",
    )
    run()
    got = {
        (r["window_start"].hour, r["word"]): r["n"]
        for r in spark.read.schema("window_start timestamp, source string, word string, n bigint").parquet(table).collect()
    }
    assert ("late" not in {w for _, w in got})
    assert got[(9, "a")] == 1 and got[(9, "b")] == 1
    assert got[(11, "a")] == 1
    assert (16, "x") not in got  # its hour is still open


def test_streaming_centres_over_two_batches(spark, scratch_dir):
    import numpy as np

    state = os.path.join(scratch_dir, "centres")
    initial = [[0.0, 0.0], [10.0, 10.0]]
    streaming.create_centre_state(spark, state, initial)
    update = streaming.streaming_kmeans_writer(state, decay=0.5)
    # Made-up points in two batches.
    first = [[1.0, 1.0], [3.0, 3.0], [9.0, 9.0]]
    second = [[0.0, 2.0], [11.0, 11.0], [13.0, 13.0]]
    update(spark.createDataFrame([(p,) for p in first], "features array<double>"), 0)
    update(spark.createDataFrame([(p,) for p in second], "features array<double>"), 1)
    got = sorted(streaming.latest_centres(spark, state).collect(), key=lambda r: r["cluster"])
    c0 = (np.array([2.0, 2.0]) * 2 * 0.5 + np.array([0.0, 2.0])) / (2 * 0.5 + 1)
    c1 = (np.array([9.0, 9.0]) * 1 * 0.5 + np.array([24.0, 24.0])) / (1 * 0.5 + 2)
    np.testing.assert_allclose(got[0]["centroid"], c0)
    np.testing.assert_allclose(got[1]["centroid"], c1)
    assert got[0]["weight"] == 2.0 and got[1]["weight"] == 2.5
    # Replaying a batch after a restart gives the same centres.
    update(spark.createDataFrame([(p,) for p in second], "features array<double>"), 1)
    again = sorted(streaming.latest_centres(spark, state).collect(), key=lambda r: r["cluster"])
    assert [r["centroid"] for r in again] == [r["centroid"] for r in got]


def test_compacted_change_log_reads_the_same(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    schema = "source string, word string, n bigint"
    write = streaming.changelog_writer(table)
    write(spark.createDataFrame([("a", "x", 1), ("a", "y", 2)], schema), 0)
    write(spark.createDataFrame([("a", "x", 3)], schema), 1)
    before = sorted(streaming.current_rows(spark, table, schema, ("source", "word")).collect())
    assert streaming.compact_changelog(spark, table, schema, ("source", "word")) == 1
    assert streaming.compact_changelog(spark, table, schema, ("source", "word")) == 1
    write(spark.createDataFrame([("a", "y", 5), ("b", "z", 1)], schema), 2)
    after = sorted(streaming.current_rows(spark, table, schema, ("source", "word")).collect())
    assert before == sorted([("a", "x", 3), ("a", "y", 2)])
    assert [tuple(r) for r in after] == [("a", "x", 3), ("a", "y", 5), ("b", "z", 1)]
    assert streaming.compact_changelog(spark, table, schema, ("source", "word")) == 2
    again = sorted(streaming.current_rows(spark, table, schema, ("source", "word")).collect())
    assert again == after


def test_no_line_is_lost_when_files_arrive_out_of_order(spark, scratch_dir):
    """Made-up lines: the second file is two hours behind the first."""
    rows = [("a", 1, "new words", "2026-10-02 12:00:00"), ("a", 2, "old words", "2026-10-02 09:00:00")]
    folder = f"{scratch_dir}/text_lines.parquet"
    for row in rows:
        frame = spark.createDataFrame([row], "source string, line_no bigint, text string, at string")
        at = frame["at"].cast("timestamp")
        frame.select("source", "line_no", "text", at.alias("written_at"), at.alias("arrived_at")).write.mode("append").parquet(folder)
    got = {(r["word"], r["n"]) for r in streaming.word_count_stream(spark, scratch_dir).collect()}
    assert got == {("new", 1), ("old", 1), ("words", 2)}


def _state_rows(query):
    return sum(op["numRowsUpdated"] for progress in query.recentProgress for op in progress["stateOperators"])


def _made_up_line(line_no, text, written, arrived):
    from datetime import datetime

    return ("s", line_no, text, datetime(2026, 10, 1, written), datetime(2026, 10, 1, arrived))


LINES = "source string, line_no bigint, text string, written_at timestamp, arrived_at timestamp"
HOURLY = "window_start timestamp, source string, word string, n bigint"


def test_hourly_counts_keep_lines_and_not_words_as_state(spark, scratch_dir):
    landing, table, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ckpt"))
    key = ("window_start", "source", "word")

    def run():
        stream = streaming.read_stream(spark, landing + "/*", TEXT_LINE_SCHEMA, files_per_batch=1)
        query = streaming.start(streaming.running_hourly_word_counts(stream), table, ckpt)
        query.awaitTermination()
        return _state_rows(query)

    first = _made_up_line(1, "a b c d e f g h", 9, 9)
    _land_rows(spark, [first, _made_up_line(2, "a a", 12, 12)], LINES, landing, "0")
    assert run() == 2
    # The first line comes again, beside a late one of its hour.
    _land_rows(spark, [first, _made_up_line(3, "a", 9, 20)], LINES, landing, "1")
    assert run() == 1
    rows = streaming.current_rows(spark, table, HOURLY, key, additive=True).collect()
    got = {(r["window_start"].hour, r["word"]): r["n"] for r in rows}
    assert got == {(9, "a"): 2, (12, "a"): 2} | {(9, word): 1 for word in "bcdefgh"}
    streaming.compact_changelog(spark, table, HOURLY, key, additive=True)
    assert sorted(streaming.current_rows(spark, table, HOURLY, key, additive=True).collect()) == sorted(rows)


def test_finalised_hours_keep_lines_and_not_words_as_state(spark, scratch_dir):
    landing, table, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ckpt"))
    first = _made_up_line(1, "a b c d e f g a", 9, 9)
    _land_rows(spark, [first, first, _made_up_line(2, "x", 15, 15)], LINES, landing, "0")
    stream = streaming.read_stream(spark, landing + "/*", TEXT_LINE_SCHEMA, files_per_batch=1)
    query = streaming.start(streaming.finalised_hourly_word_counts(stream), table, ckpt, output_mode="append")
    query.awaitTermination()
    assert _state_rows(query) == 2
    got = {(r["window_start"].hour, r["word"]): r["n"] for r in spark.read.schema(HOURLY).parquet(table).collect()}
    assert got == {(9, "a"): 2} | {(9, word): 1 for word in "bcdefg"}
