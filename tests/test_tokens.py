"""Tokenising: whitespace semantics, exact tokens, per-source counts and positions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from plainstats.functions.text import is_blank, token_count
from plainstats.operators import words
from plainstats.sources.text_lines import token_occurrences, tokens

# Every code point Python's str.split() treats as whitespace.
PYTHON_WHITESPACE = [chr(c) for c in range(0x110000) if chr(c).isspace() and len(("a" + chr(c) + "b").split()) == 2]

# Small lines made up for the test: tabs, blank and null lines, accents, an emoji.
SMALL_LINES = [
    ("a", 1, "\tThe cat  the cat,"),
    ("a", 2, ""),
    ("a", 3, "apple apples cat"),
    ("b", 1, "cat été 😀ab"),
    ("b", 2, "'tis apple."),
    ("c", 1, " \t "),
    ("c", 2, None),
]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL_LINES, "source string, line_no bigint, text string")


def test_python_whitespace_has_29_code_points():
    assert len(PYTHON_WHITESPACE) == 29
    assert "​" not in PYTHON_WHITESPACE


def test_each_whitespace_code_point_splits(spark):
    rows = [("s", i, f"x{ws}y") for i, ws in enumerate(PYTHON_WHITESPACE)] + [("s", 99, "x​y")]
    df = spark.createDataFrame(rows, "source string, line_no bigint, text string")
    counts = dict(
        tokens(df, by=("line_no",), dedup=False).groupBy("line_no").count().select("line_no", "count").collect()
    )
    for i in range(len(PYTHON_WHITESPACE)):
        assert counts[i] == 2, f"code point {ord(PYTHON_WHITESPACE[i]):#x} did not split"
    assert counts[99] == 1


def test_word_counts_of_small_lines(small):
    got = {(r["source"], r["word"]): r["n"] for r in words.word_counts(tokens(small)).collect()}
    assert got == {
        ("a", "cat"): 2, ("a", "The"): 1, ("a", "the"): 1, ("a", "cat,"): 1, ("a", "apple"): 1,
        ("a", "apples"): 1, ("b", "cat"): 1, ("b", "été"): 1, ("b", "😀ab"): 1, ("b", "'tis"): 1,
        ("b", "apple."): 1,
    }


def test_short_words_filter_length_not_rank(small):
    full = {(r["source"], r["word"]) for r in words.word_counts(tokens(small)).collect()}
    short = {(r["source"], r["word"]) for r in words.word_counts(tokens(small), max_length=5).collect()}
    assert short == full - {("a", "apples"), ("b", "apple.")}


def test_mean_length_by_initial_counts_every_occurrence(small):
    got = {(r["source"], r["initial"]): r["avg_length"] for r in words.avg_length_by_initial(tokens(small)).collect()}
    assert got[("a", "T")] == 3.0
    assert got[("a", "t")] == 3.0
    assert got[("a", "a")] == 5.5
    assert got[("a", "c")] == pytest.approx(10 / 3)
    assert got[("b", "😀")] == 3.0
    assert got[("b", "é")] == 3.0
    assert got[("b", "'")] == 4.0
    assert not any(s == "c" for s, _ in got)


def test_token_positions_skip_leading_whitespace(small):
    got = {(r["source"], r["line_no"], r["pos"]): r["word"] for r in token_occurrences(small).collect()}
    assert got[("a", 1, 1)] == "The"
    assert got[("a", 1, 4)] == "cat,"
    assert ("a", 1, 5) not in got
    assert got[("b", 1, 3)] == "😀ab"


def test_blank_and_token_count_match_python(small):
    rows = small.select("text", is_blank("text").alias("blank"), token_count("text").alias("n")).collect()
    for r in rows:
        expected = len(r["text"].split()) if r["text"] is not None else 0
        assert r["n"] == expected
        assert r["blank"] == (expected == 0)


def test_repeated_deliveries_count_once(spark):
    rows = [("a", 1, "x y"), ("a", 1, "x y"), ("a", 2, "x y")]
    df = spark.createDataFrame(rows, "source string, line_no bigint, text string")
    got = {r["word"]: r["n"] for r in words.word_counts(tokens(df)).collect()}
    assert got == {"x": 2, "y": 2}


def test_word_counts_equal_python_split_on_odd_tables(spark, odd_tables):
    lines = spark.read.parquet(f"{odd_tables}/text_lines.parquet")
    distinct = {(r["source"], r["line_no"]): r["text"] for r in lines.select("source", "line_no", "text").collect()}
    expected = Counter()
    for (source, _), text in distinct.items():
        for w in (text or "").split():
            expected[(source, w)] += 1
    got = {(r["source"], r["word"]): r["n"] for r in words.word_counts(tokens(lines)).collect()}
    assert got == dict(expected)


def test_counts_are_additive_over_line_splits(spark, tables):
    lines = spark.read.parquet(f"{tables}/text_lines.parquet")
    whole = words.word_counts(tokens(lines))
    part_a = words.word_counts(tokens(lines.where(F.col("line_no") % 2 == 0)))
    part_b = words.word_counts(tokens(lines.where(F.col("line_no") % 2 == 1)))
    summed = part_a.unionByName(part_b).groupBy("source", "word").agg(F.sum("n").alias("n"))
    assert whole.exceptAll(summed).count() == 0
    assert summed.exceptAll(whole).count() == 0
