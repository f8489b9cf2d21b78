"""Word pairs, keywords, style and trends on small texts, against their laws and a NumPy model."""

from __future__ import annotations

from math import log

import numpy as np
from pyspark.sql import functions as F

from plainstats.operators import approx, phrases, style
from plainstats.plans import text_reports


def test_pairs_overlap_and_never_cross_lines(spark):
    lines = spark.createDataFrame([(" a a a\t",), ("b a",), (None,), ("",), ("a",)], "text string")
    pairs = phrases.word_pairs(lines)
    assert {tuple(r) for r in pairs.collect()} == {("a", "a", 2), ("b", "a", 1)}
    assert {tuple(r)[:2]: r["lift"] for r in phrases.lift(pairs).collect()} == {("a", "a"): 1.0, ("b", "a"): 1.0}
    assert phrases.lift(phrases.word_pairs(lines.limit(0))).count() == 0


def test_counts_of_a_first_word_add_up(spark, tables):
    found = text_reports.word_collocations(spark, tables)
    total = found.agg(F.sum("n")).first()[0]
    # lift * f * s = n * N, summed over the pairs of one first word.
    firsts = found.groupBy("first_word").agg(F.sum("n").alias("f"))
    seconds = found.groupBy("second_word").agg(F.sum("n").alias("s"))
    chance = F.col("lift") * F.col("f") * F.col("s")
    wrong = found.join(firsts, "first_word").join(seconds, "second_word").where(F.abs(chance / (F.col("n") * total) - 1) > 1e-9)
    assert total > 0 and wrong.count() == 0


def test_keywords_of_every_source_score_nothing_and_ties_go_by_word(spark):
    counts = [("a", "the", 9), ("b", "the", 5), ("a", "x", 2), ("a", "w", 2), ("a", "é", 2), ("b", "z", 1)]
    frame = spark.createDataFrame(counts, "source string, word string, n bigint")
    got = [tuple(r) for r in phrases.keywords(frame, k=4).orderBy("source", "rank").collect()]
    assert [row[:4] for row in got] == [("a", 1, "w", 2), ("a", 2, "x", 2), ("a", 3, "é", 2), ("a", 4, "the", 9), ("b", 1, "z", 1), ("b", 2, "the", 5)]
    assert [row[4] for row in got] == [2 * log(2)] * 3 + [0.0, log(2), 0.0]


def test_words_rise_against_all_weeks_before(spark):
    counts = [(7, "a", 5), (7, "b", 5), (14, "a", 9), (14, "b", 1), (21, "new", 3), (21, "a", 7)]
    frame = spark.createDataFrame(counts, "period bigint, word string, n bigint")
    got = [tuple(r)[:5] for r in phrases.rising_words(frame).orderBy("period", "rank").collect()]
    assert got == [(14, 1, "a", 9, 5), (21, 1, "new", 3, 0)]


def test_style_clusters_equal_a_numpy_model(spark, tables):
    counts = text_reports.word_count(spark, tables).toPandas()
    totals = counts.groupby("word")["n"].sum()
    words = sorted(totals.index, key=lambda word: (-totals[word], word.encode()))[:50]
    table = counts.pivot(index="source", columns="word", values="n").fillna(0)
    sizes = table.sum(axis=1)
    x = (table[words].div(sizes, axis=0)).to_numpy()
    largest = sorted(range(len(x)), key=lambda i: (-sizes.iloc[i], table.index[i].encode()))[:6]
    centres, label = x[largest].copy(), None
    for _ in range(100):
        before, label = label, ((x[:, None] - centres) ** 2).sum(-1).argmin(1)
        if before is not None and (before == label).all():
            break
        for j in set(label):
            centres[j] = x[label == j].mean(0)
    got = {r["source"]: (r["cluster"], r["n_tokens"]) for r in text_reports.source_style_clusters(spark, tables).collect()}
    assert got == {source: (k, n) for source, k, n in zip(table.index, label, sizes)}


def test_few_or_no_sources_have_few_or_no_clusters(spark):
    counts = spark.createDataFrame([("a", "x", 3), ("b", "y", 1)], "source string, word string, n bigint")
    found = style.style_clusters(style.word_shares(counts))
    assert {tuple(r) for r in found.collect()} == {("a", 0, 3), ("b", 1, 1)}
    assert style.style_clusters(style.word_shares(counts.limit(0))).count() == 0


def test_frequent_tokens_where_a_task_holds_only_blank_lines(spark):
    lines = spark.createDataFrame([("blank", 1, " "), ("null", 1, None)], "source string, line_no bigint, text string")
    assert approx.approx_top_words(lines).count() == 0
    more = lines.union(spark.createDataFrame([("a", k, "x y") for k in range(5)], lines.schema)).repartition(200)
    got = {tuple(r) for r in approx.approx_top_words(more, dedup=False).collect()}
    assert got == {("a", "x", 5), ("a", "y", 5)}
