"""Merging extracts into the stored employee table, and reports from extract files. All people are made up."""

from __future__ import annotations

import os

import pytest

from plainstats import cli
from plainstats.operators import staff_merge
from plainstats.plans import jobs
from plainstats.sources.staff import STAFF_COLUMNS, STAFF_SCHEMA, check_staff_lines
from plainstats.sources.tables import read_table
from plainstats.versions import create_table, stored_table


def record(emp_id, title="Clerk", salary="10"):
    return "\t".join([emp_id, "Ann", "Lee", "1 Way", "Ulm", "AB", "01234", title, "a@example.com", "Y", salary])


def rows(frame):
    return sorted((r["emp_id"], r["job_title"], r["salary"]) for r in frame.collect())


@pytest.fixture()
def store(spark, scratch_dir):
    """A stored table with a repeated employee and rows without an id."""
    values = [record("A1"), record("A1", "Guard"), record("B2"), record("", "Cook"), record("", "Cook")]
    staff = [tuple((v or None) for v in value.split("\t")[:-1]) + (10,) for value in values]
    create_table(spark.createDataFrame(staff, STAFF_SCHEMA), f"{scratch_dir}/staff")
    return f"{scratch_dir}/staff"


def extract(spark, *lines):
    return spark.createDataFrame([("f", k, line) for k, line in enumerate(lines, 1)], "file string, line_no bigint, line string")


def test_the_last_accepted_record_replaces_all_rows_of_an_employee(spark, store, scratch_dir):
    lines = extract(spark, record("A1", "Old"), record("A1", "New") + "\r", record("A1", salary="x"), record(""), "B2\tAnn", " \t", record("C3", "", ""))
    jobs.run_staff_merge(lines, store, f"{scratch_dir}/rejects")
    after = stored_table(spark, store)
    want = [("A1", "New", 10), ("B2", "Clerk", 10), ("C3", None, None), (None, "Cook", 10), (None, "Cook", 10)]
    assert sorted(map(repr, want)) == sorted(repr((r["emp_id"], r["job_title"], r["salary"])) for r in after.collect())
    assert {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/rejects").collect()} == {("f", 3, "salary"), ("f", 4, "emp_id"), ("f", 5, "fields")}
    jobs.run_staff_merge(lines, store, f"{scratch_dir}/rejects_again")
    again = stored_table(spark, store)
    assert again.exceptAll(after).count() == after.exceptAll(again).count() == 0


def test_a_failed_run_leaves_the_table(spark, store, scratch_dir):
    before = stored_table(spark, store).count()
    broken = extract(spark, record("Z9")).selectExpr("file", "line_no", "concat(line, raise_error('lost')) AS line")
    with pytest.raises(Exception, match="lost"):
        jobs.run_staff_merge(broken, store, f"{scratch_dir}/rejects")
    assert stored_table(spark, store).count() == before


def test_only_missing_employees_remain_after_a_merge(spark, tables):
    records = check_staff_lines(read_table(spark, tables, "staff_lines"))
    merged = staff_merge.merged(read_table(spark, tables, "staff").select(*STAFF_COLUMNS), records)
    assert {r["change"] for r in staff_merge.changes(merged, records).select("change").distinct().collect()} <= {"missing"}


def test_reports_and_merge_from_the_command_line(spark, store, scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    titles = [f"Title {k:03}" for k in range(150)]
    for part in range(2):
        with open(f"{scratch_dir}/in/part-m-{part}", "w", encoding="utf-8", newline="") as file:
            file.writelines(record(f"E{part}{k}", title) + "\n" for k, title in enumerate(titles))
    with open(f"{scratch_dir}/in/other", "w", encoding="utf-8") as file:
        file.write(record("X", "Not asked for"))
    pattern = f"{scratch_dir}/in/part-m-*"
    assert cli.run(["staff-reports", pattern, f"{scratch_dir}/out"], spark) == 0
    found = jobs.written_staff_reports(spark, f"{scratch_dir}/out").collect()
    assert sorted(r["job_title"] for r in found if r["report"] == "title_stats") == titles
    assert [r["n"] for r in found if r["report"] == "title_count"] == [150]
    assert [r["pos"] for r in found if r["report"] == "first_five"] == [1, 2, 3, 4, 5]
    assert cli.run(["staff-merge", pattern, store, f"{scratch_dir}/rejects"], spark) == 0
    assert stored_table(spark, store).count() == 5 + 300
