"""Approximate reports stay within their stated error against exact counts."""

from __future__ import annotations

from plainstats.operators import approx, words
from plainstats.plans import text_reports
from plainstats.sources.text_lines import tokens


def _exact(spark, tables):
    counts = text_reports.word_count(spark, tables).collect()
    by_source: dict = {}
    for r in counts:
        by_source.setdefault(r["source"], {})[r["word"]] = r["n"]
    return by_source


def test_vocabulary_estimate_within_five_percent(spark, tables):
    exact = {s: len(ws) for s, ws in _exact(spark, tables).items()}
    got = {r["source"]: r["n_words_approx"] for r in text_reports.approx_vocabulary_size(spark, tables).collect()}
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s] - n) <= 0.05 * n


def _check_top_words(rows, exact, k=10):
    by_source: dict = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append((r["word"], r["n_approx"]))
    for s, counts in exact.items():
        total = sum(counts.values())
        got = by_source.get(s, [])
        assert len({w for w, _ in got}) == len(got)
        assert len(got) == min(k, len(counts))
        kth = sorted(counts.values(), reverse=True)[min(k, len(counts)) - 1]
        for w, n in got:
            assert abs(n - counts[w]) <= 0.001 * total
            assert counts[w] >= kth - 0.002 * total


def test_top_words_within_error(spark, tables):
    _check_top_words(text_reports.approx_top_words(spark, tables).collect(), _exact(spark, tables))


def test_top_words_within_error_with_small_summaries(spark, tables):
    # A tiny capacity forces dropped tokens in every task, so the bound is exercised.
    lines = spark.read.parquet(f"{tables}/text_lines.parquet").repartition(16)
    rows = approx.approx_top_words(lines, k=10, capacity=1000).collect()
    _check_top_words(rows, _exact(spark, tables))
    small = approx.approx_top_words(lines, k=3, capacity=50).collect()
    exact = _exact(spark, tables)
    for r in small:
        total = sum(exact[r["source"]].values())
        assert exact[r["source"]][r["word"]] - r["n_approx"] <= total / 51
        assert r["n_approx"] <= exact[r["source"]][r["word"]]


def test_summaries_never_overcount(spark, odd_tables):
    lines = spark.read.parquet(f"{odd_tables}/text_lines.parquet")
    exact = {(r["source"], r["word"]): r["n"] for r in words.word_counts(tokens(lines)).collect()}
    for r in approx.frequent_token_summaries(lines, capacity=5).groupBy("source", "word").sum("n").collect():
        assert r["sum(n)"] <= exact[(r["source"], r["word"])]


def test_sources_of_rare_words_still_give_ten_rows(spark):
    """Made-up text: three frequent words among single ones, and single ones only."""
    single = " ".join(f"w{i}" for i in range(5000))
    lines = spark.createDataFrame(
        [("few", 1, single + " a a a b b b c c c" * 50), ("none", 1, single)], "source string, line_no bigint, text string"
    )
    rows = approx.approx_top_words(lines).collect()
    assert sum(r["source"] == "few" for r in rows) == 10
    assert sum(r["source"] == "none" for r in rows) == 10
    assert {r["word"] for r in rows if r["source"] == "few" and r["n_approx"] > 0} == {"a", "b", "c"}
