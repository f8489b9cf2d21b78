"""Reports without reference SQL, checked against brute force or exact laws."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from plainstats.plans import building_blocks, clustering, text_reports
from plainstats.sources.tables import read_table
from plainstats.sources.text_lines import distinct_lines, tokens
from plainstats.streaming import reports as streaming


def test_cost_by_k_is_the_cost_of_the_converged_centres(spark, tables):
    got = {r["model"]: r for r in clustering.kmeans_cost_by_k(spark, tables).collect()}
    final = clustering.kmeans_from_seed_centroids(spark, tables).collect()
    x = np.array([r["features"] for r in clustering.valid_points(spark, tables).collect()])
    for model, row in got.items():
        centres = np.array([r["centroid"] for r in sorted(final, key=lambda r: r["cluster"]) if r["model"] == model])
        cost = ((x[:, None, :] - centres[None]) ** 2).sum(-1).min(1).sum()
        assert row["k"] == len(centres)
        assert abs(row["cost"] - cost) <= 1e-9 * cost
        assert row["passes"] == [r for r in final if r["model"] == model][0]["passes"]


def test_streaming_update_of_one_batch_is_one_lloyd_step(spark, tables):
    got = {r["cluster"]: r for r in streaming.kmeans_streaming_updates(spark, tables).collect()}
    step = {
        r["cluster"]: r for r in clustering.kmeans_one_step(spark, tables).where(F.col("model") == "k6").collect()
    }
    assert set(got) == set(step)
    for j, r in got.items():
        np.testing.assert_allclose(r["centroid"], step[j]["centroid"], rtol=1e-9)
        assert r["weight"] == step[j]["n"]


def test_finalised_hours_never_exceed_the_full_counts(spark, tables):
    final = streaming.hourly_word_count_watermark(spark, tables)
    full = streaming.hourly_word_count_stream(spark, tables)
    joined = final.join(full.withColumnRenamed("n", "n_all"), ["window_start", "source", "word"], "left")
    assert joined.where(F.col("n_all").isNull() | (F.col("n") > F.col("n_all"))).count() == 0
    assert final.count() > 0


def test_lines_over_two_hours_late_are_refused(spark, tables):
    lines = distinct_lines(read_table(spark, tables, "text_lines"), ["text", "written_at", "arrived_at"])
    in_time = tokens(lines.where("arrived_at <= written_at + INTERVAL 2 HOURS"), by=("source", "written_at"), dedup=False)
    hour = F.window("written_at", "1 hour").start.alias("window_start")
    want = in_time.groupBy(hour, "source", "word").agg(F.count("*").alias("n"))
    final = streaming.hourly_word_count_watermark(spark, tables)
    assert lines.where("arrived_at > written_at + INTERVAL 2 HOURS").count() > 0
    assert final.exceptAll(want).count() == 0
    still_open = want.exceptAll(final).agg(F.min("window_start")).first()[0]
    assert final.where(F.col("window_start") >= F.lit(still_open)).count() == 0


def test_top_words_ties_break_by_code_point(spark, tables):
    rows = text_reports.top_words_per_source(spark, tables).collect()
    by_source: dict = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
    for ranked in by_source.values():
        ranked.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        keys = [(-r["n"], r["word"].encode("utf-8")) for r in ranked]
        assert keys == sorted(keys)


def test_hourly_counts_sum_to_the_per_source_counts(spark, tables):
    hourly = streaming.hourly_word_count_stream(spark, tables)
    summed = hourly.groupBy("source", "word").agg(F.sum("n").alias("n"))
    whole = text_reports.word_count(spark, tables)
    assert summed.exceptAll(whole).count() == 0 and whole.exceptAll(summed).count() == 0


def test_initial_profile_agrees_with_mean_length_and_counts(spark, tables):
    profile = text_reports.initial_profile(spark, tables)
    means = text_reports.avg_word_length(spark, tables)
    joined = profile.join(means.withColumnRenamed("avg_length", "m"), ["source", "initial"], "full")
    assert joined.where(F.col("m").isNull() | F.col("avg_length").isNull()).count() == 0
    assert joined.where(F.abs(F.col("m") - F.col("avg_length")) > 1e-9).count() == 0


def test_names_come_sorted_with_nulls_first(spark, tables):
    names = [(r["lname"], r["fname"]) for r in building_blocks.multi_key_sort(spark, tables).collect()]
    assert len(set(names)) > 1
    assert names == sorted(names, key=lambda name: [(part is not None, (part or "").encode()) for part in name])
