"""Physical plans: work stays in the JVM, aggregates are partial, top-n is bounded."""

from __future__ import annotations

from plainstats.operators import reports
from plainstats.plans import staff_reports, text_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_is_jvm_only_with_partial_aggregates(spark, tables):
    plan = _plan(text_reports.word_count(spark, tables))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("partial_count") == 1
    assert "PushedFilters" in plan or "FileScan parquet" in plan


def test_scan_reads_only_needed_columns(spark, tables):
    df = text_reports.word_count(spark, tables)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<source:string,line_no:bigint,text:string>" in plan


def test_first_n_is_a_bounded_top_n(spark, tables):
    df = reports.first_n(spark.read.parquet(f"{tables}/staff.parquet"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_first_n_per_group_limits_before_the_shuffle(spark, tables):
    plan = _plan(staff_reports.first_five_per_title(spark, tables))
    assert "WindowGroupLimit" in plan


def test_top_words_limit_before_the_shuffle(spark, tables):
    plan = _plan(text_reports.top_words_per_source(spark, tables))
    assert "WindowGroupLimit" in plan


def _formatted(df) -> str:
    import contextlib
    import io

    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_tokenising_runs_inside_generated_code(spark, tables):
    plan = _formatted(text_reports.word_count(spark, tables))
    final = plan.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    assert "Generate [codegen id" in plan
    assert final.count("Exchange") == 2
    assert "split(" not in plan.split("(1) Scan parquet")[1].split("(4)")[0]


def test_arrival_cutoffs_reach_the_scan(spark, tables):
    from pyspark.sql import functions as F

    from plainstats.operators import words
    from plainstats.sources.text_lines import tokens

    lines = spark.read.parquet(f"{tables}/text_lines.parquet")
    new = lines.where((F.col("arrived_at") <= F.lit("2026-11-15 00:00:00").cast("timestamp")) & (F.col("arrived_at") > F.lit("2026-10-15 00:00:00").cast("timestamp")))
    plan = words.word_counts(tokens(new))._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(arrived_at), LessThanOrEqual(arrived_at" in plan
