"""Laws that tie the reports together, and independence from partitioning."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from plainstats import cli
from plainstats.operators import kmeans, words
from plainstats.plans import clustering, text_reports
from plainstats.sources.text_lines import tokens


def test_counts_sum_to_token_occurrences(spark, tables):
    counts = text_reports.word_count(spark, tables).groupBy("source").agg(F.sum("n").alias("t"))
    profile = text_reports.source_profile(spark, tables).where("n_tokens > 0")
    joined = profile.join(counts, "source", "full")
    assert joined.where(F.col("t").isNull() | (F.col("t") != F.col("n_tokens"))).count() == 0
    per_line = text_reports.token_table(spark, tables).groupBy("source").count()
    assert per_line.join(profile, "source").where(F.col("count") != F.col("n_tokens")).count() == 0


def test_short_counts_are_the_full_counts_filtered(spark, tables):
    full = text_reports.word_count(spark, tables).where(F.length("word") <= 5)
    short = text_reports.short_word_count(spark, tables)
    assert full.exceptAll(short).count() == 0 and short.exceptAll(full).count() == 0


def test_cluster_sizes_sum_to_the_point_count(spark, tables):
    n = clustering.valid_points(spark, tables).count()
    sizes = clustering.kmeans_from_seed_centroids(spark, tables).groupBy("model").agg(F.sum("size").alias("s"))
    assert {r["s"] for r in sizes.collect()} == {n}


def test_repartitioning_changes_nothing(spark, tables):
    lines = spark.read.parquet(f"{tables}/text_lines.parquet")
    a = words.word_counts(tokens(lines))
    b = words.word_counts(tokens(lines.repartition(13)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    points = clustering.valid_points(spark, tables)
    sets = {"k4": clustering.centre_sets(spark, tables)["k4"]}
    one = kmeans.lloyd(points, sets, threshold=1e-6)["k4"]
    two = kmeans.lloyd(points.repartition(7), sets, threshold=1e-6)["k4"]
    assert one.passes == two.passes and one.sizes == two.sizes
    np.testing.assert_allclose(np.array(one.centres), np.array(two.centres), rtol=1e-9)


def test_command_line_word_count_and_kmeans(spark, tables, scratch_dir):
    out = os.path.join(scratch_dir, "counts")
    assert cli.run(["word-count", f"{tables}/text_lines.parquet", out], spark) == 0
    back = spark.read.schema("word string, n bigint, source string").parquet(out)
    assert back.count() == text_reports.word_count(spark, tables).count()
    centres = os.path.join(scratch_dir, "centroids")
    assert cli.run(["kmeans", f"{tables}/point_lines.parquet", centres, "3", "0.01"], spark) == 0
    assert spark.read.parquet(centres).count() == 3


def test_command_line_reads_a_text_folder(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "corpus")
    os.makedirs(folder)
    # Made-up texts for the test.
    with open(os.path.join(folder, "poems"), "w", encoding="utf-8") as f:
        f.write("\tThe cat  the cat,\n\napple apples cat\n")
    with open(os.path.join(folder, "notes"), "w", encoding="utf-8") as f:
        f.write("cat été\n")
    out = os.path.join(scratch_dir, "short")
    assert cli.run(["short-word-count", "--dir", folder, out], spark) == 0
    got = {(r["source"], r["word"]): r["n"] for r in spark.read.schema("word string, n bigint, source string").parquet(out).collect()}
    assert got == {("poems", "The"): 1, ("poems", "the"): 1, ("poems", "cat"): 2, ("poems", "cat,"): 1,
                   ("poems", "apple"): 1, ("notes", "cat"): 1, ("notes", "été"): 1}


def test_reports_over_landed_lines_need_one_shuffle(spark, tables, scratch_dir):
    from plainstats.sources.files import write_by_source
    from plainstats.sources.text_lines import distinct_lines

    landed = os.path.join(scratch_dir, "landed")
    raw = spark.read.parquet(f"{tables}/text_lines.parquet")
    write_by_source(distinct_lines(raw, ("text", "written_at", "arrived_at")), landed, order=("line_no",))
    lines = spark.read.parquet(landed)
    counts = words.word_counts(tokens(lines, dedup=False))
    whole = words.word_counts(tokens(raw))
    assert counts.exceptAll(whole).count() == 0 and whole.exceptAll(counts).count() == 0
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_command_line_lands_lines_once(spark, tables, scratch_dir):
    out = os.path.join(scratch_dir, "landed")
    assert cli.run(["land-lines", f"{tables}/text_lines.parquet", out], spark) == 0
    landed = spark.read.parquet(out)
    raw = spark.read.parquet(f"{tables}/text_lines.parquet")
    assert landed.count() == raw.select("source", "line_no").distinct().count()
