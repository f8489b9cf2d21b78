"""Directory scans and per-source result tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from plainstats import cli
from plainstats.operators import words
from plainstats.plans import file_scans, jobs
from plainstats.sources.files import read_by_source, read_numbered_lines, read_text_dir, write_by_source, write_text_dir
from plainstats.sources.staff import parse_staff_lines
from plainstats.sources.tables import read_table
from plainstats.sources.text_lines import tokens

SCHEMA = "word string, n bigint, source string"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_directory_scan_keeps_only_direct_files(spark, scratch_dir):
    corpus = os.path.join(scratch_dir, "corpus")
    _write(os.path.join(corpus, "a"), "x y\n\nz\n")
    _write(os.path.join(corpus, "x+y z"), "q\n")
    _write(os.path.join(corpus, "007"), "seven\n")
    _write(os.path.join(corpus, "empty"), "")
    _write(os.path.join(corpus, "_hidden"), "h\n")
    _write(os.path.join(corpus, "sub", "n"), "nested\n")
    _write(os.path.join(corpus, "results", "counts", "source=a", "part-0"), "old\n")
    lines = read_text_dir(spark, corpus)
    assert sorted({r["source"] for r in lines.collect()}) == ["007", "a", "x+y z"]
    assert lines.where("source = 'a'").count() == 3


def test_results_round_trip_with_odd_source_names(spark, scratch_dir):
    names = ["007", "x+y z", "été", "a=b", "per%cent"]
    df = spark.createDataFrame([(n, i, f"w{i} w{i}") for i, n in enumerate(names)], "source string, line_no bigint, text string")
    out = os.path.join(scratch_dir, "counts")
    write_by_source(words.word_counts(tokens(df)), out)
    back = read_by_source(spark, out, SCHEMA)
    assert sorted({r["source"] for r in back.collect()}) == sorted(names)


def test_rewrite_replaces_only_sources_present(spark, scratch_dir):
    out = os.path.join(scratch_dir, "counts")
    first = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], "source string, line_no bigint, text string")
    write_by_source(words.word_counts(tokens(first)), out)
    second = spark.createDataFrame([("a", 1, "z z")], "source string, line_no bigint, text string")
    write_by_source(words.word_counts(tokens(second)), out)
    got = {(r["source"], r["word"], r["n"]) for r in read_by_source(spark, out, SCHEMA).collect()}
    assert got == {("a", "z", 2), ("b", "y", 1)}


def test_directory_scan_line_endings(spark, scratch_dir):
    corpus = os.path.join(scratch_dir, "corpus")
    _write(os.path.join(corpus, "mixed"), "a b\r\nc\rd e\n")
    default = sorted(r["text"] for r in read_text_dir(spark, corpus).collect())
    assert default == ["a b", "c", "d e"]
    only_lf = sorted(r["text"] for r in read_text_dir(spark, corpus, line_sep="\n").collect())
    assert only_lf == ["a b\r", "c\rd e"]


def test_a_source_without_results_loses_its_old_ones(spark, scratch_dir):
    """The stored table is read without any filter, after runs of the job and of the command line."""
    out = f"{scratch_dir}/counts"
    schema = "source string, line_no bigint, text string"
    odd = ["a b+c", "x/y:z", "100%", "a=b", "été"]
    first = [(name, 1, "x longword") for name in odd] + [("kept", 1, "z"), ("long", 1, "a")]
    jobs.run_word_count(spark.createDataFrame([("blank", 1, " ")], schema), out)
    assert read_by_source(spark, out, jobs.WORD_COUNT_SCHEMA).count() == 0
    jobs.run_word_count(spark.createDataFrame(first, schema), out, max_length=5)
    again = spark.createDataFrame([(name, 1, None) for name in odd] + [("long", 1, "longer"), ("new", 1, "")], schema)
    jobs.run_word_count(again, out, max_length=5)
    assert [tuple(r) for r in read_by_source(spark, out, jobs.WORD_COUNT_SCHEMA).collect()] == [("z", 1, "kept")]
    _write(f"{scratch_dir}/corpus/kept", "\n \n")
    _write(f"{scratch_dir}/corpus/other", "one\n")
    assert cli.run(["word-count", "--dir", f"{scratch_dir}/corpus", out], spark) == 0
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("one", 1, "other")]


def test_a_large_source_becomes_several_files_of_one_name(spark, scratch_dir):
    lines = spark.range(1, 2001).selectExpr("if(id % 5 = 0, 'x/y +z', 'big') AS source", "id AS line_no", "concat('line ', id, if(id % 7 = 0, '\r', '')) AS text")
    folder = f"{scratch_dir}/corpus"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_text_dir(lines, folder)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([name for name in os.listdir(f"{folder}/source=big") if name.startswith("part-")]) > 1
    found = read_text_dir(spark, folder, line_sep="\n")
    assert found.exceptAll(lines.select("source", "text")).count() == 0 and found.count() == 2000
    numbered = read_numbered_lines(spark, folder).collect()
    for source in ("big", "x/y +z"):
        own = sorted((r["line_no"], r["line"]) for r in numbered if r["file"] == source)
        assert [k for k, _ in own] == list(range(1, len(own) + 1))
        places = [int(line.split()[1]) for _, line in own]
        assert places == sorted(places)


def test_lines_are_numbered_across_blocks(spark, scratch_dir):
    text = "".join(f"{k}\n" for k in range(1, 3001))
    _write(f"{scratch_dir}/in/a.csv", text)
    _write(f"{scratch_dir}/in/b.csv", text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = read_numbered_lines(spark, f"{scratch_dir}/in").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(found) == 6000 and all(str(r["line_no"]) == r["line"] for r in found)


def test_spark_csv_reader_agrees_with_line_parser_on_clean_lines(spark, tables):
    lines = read_table(spark, tables, "staff_lines")
    clean = lines.where(
        (F.size(F.split("line", "\t")) == 11) & F.col("line").rlike(r"\t-?[0-9]{1,9}\z") & ~F.col("line").contains('"')
    )
    want = parse_staff_lines(clean).drop("file", "line_no")
    assert want.exceptAll(file_scans.tsv_scan(spark, tables)).count() == 0
