"""Employee extract parsing and reports, in DataFrame and SQL form."""

from __future__ import annotations

import pytest

from plainstats.operators import reports
from plainstats.plans import staff_reports
from plainstats.sources.staff import STAFF_COLUMNS, parse_staff_lines, register_view, staff_line_rejects


def _line(emp_id, fname, lname, title, active, salary):
    # Made-up employee records for the test.
    fields = [emp_id, fname, lname, "1 Main Street", "Town", "ST", "01234", title, "x@example.com", active, salary]
    return "\t".join(fields)


SMALL_EXTRACT = [
    _line("E1", "Bo", "Adams", "Clerk", "Y", "100"),
    _line("E2", "Al", "Adams", "Clerk", "N", "201"),
    _line("E3", "Cy", "Baker", "Clerk", "Y", "oops"),
    _line("E4", "Di", "", "Manager", "Y", "500"),
    _line("E5", "Ed", "de Vries", "", "Y", "300"),
    _line("E6", "Flo", "Zane", "Intern", "Y", ""),
    _line("E7", "Gus", "Young", "Manager", "Y", "700"),
]


@pytest.fixture(scope="module")
def small_staff(spark):
    lines = spark.createDataFrame(
        [("part-m-00000", i + 1, line) for i, line in enumerate(SMALL_EXTRACT)],
        "file string, line_no bigint, line string",
    )
    return parse_staff_lines(lines)


def test_first_five_orders_nulls_first_and_by_code_point(small_staff):
    got = [(r["pos"], r["fname"], r["lname"]) for r in reports.first_n(small_staff).orderBy("pos").collect()]
    assert got == [(1, "Di", None), (2, "Al", "Adams"), (3, "Bo", "Adams"), (4, "Cy", "Baker"), (5, "Gus", "Young")]


def test_distinct_titles_count_null(small_staff):
    assert reports.distinct_count(small_staff).first()["n"] == 4
    assert reports.distinct_count(small_staff, include_null=False).first()["n"] == 3


def test_title_stats_keep_null_group_and_skip_null_salary(small_staff):
    got = {r["job_title"]: (r["n"], r["avg_salary"]) for r in reports.count_and_mean(small_staff).collect()}
    assert got == {"Clerk": (3, 150.5), "Manager": (2, 600.0), "Intern": (1, None), None: (1, 300.0)}


def test_sql_forms_agree_with_dataframe_forms(spark, small_staff):
    register_view(small_staff, "employees")
    assert sorted(reports.first_n_sql(spark).collect()) == sorted(reports.first_n(small_staff).collect())
    assert reports.distinct_count_sql(spark).collect() == reports.distinct_count(small_staff).collect()
    assert sorted(reports.count_and_mean_sql(spark).collect(), key=repr) == sorted(
        reports.count_and_mean(small_staff).collect(), key=repr
    )


def test_sql_forms_agree_on_the_extract(spark, tables):
    from plainstats.plans import staff_reports

    staff = staff_reports.employees(spark, tables)
    assert sorted(reports.first_n_sql(spark).collect()) == sorted(reports.first_n(staff).collect())
    assert reports.distinct_count_sql(spark).collect() == reports.distinct_count(staff).collect()
    assert sorted(reports.count_and_mean_sql(spark).collect(), key=repr) == sorted(
        reports.count_and_mean(staff).collect(), key=repr
    )


def test_parsing_rules(spark):
    # Made-up raw lines covering each parsing rule.
    raw = [
        ("f", 1, "A\tB\tC\t\t\t\t\t\t\t\t-42\r"),
        ("f", 2, " \t "),
        ("f", 3, "A\tB"),
        ("f", 4, "\\N\tB\tC\td\te\tf\tg\th\ti\tj\t99999999999"),
        ("f", 5, "A\tB\tC\td\te\tf\tg\th\ti\tj\t52k\textra"),
        ("f", 6, "A\tB\tC\td\te\tf\tg\th\ti\tj\t 41000\r\r"),
    ]
    lines = spark.createDataFrame(raw, "file string, line_no bigint, line string")
    parsed = {r["line_no"]: r for r in parse_staff_lines(lines).collect()}
    assert set(parsed) == {1, 3, 4, 5, 6}
    assert parsed[1]["salary"] == -42 and parsed[1]["address"] is None
    assert parsed[3]["fname"] == "B" and parsed[3]["lname"] is None and parsed[3]["salary"] is None
    assert parsed[4]["emp_id"] == "\\N" and parsed[4]["salary"] is None
    assert parsed[5]["salary"] is None
    assert parsed[6]["salary"] is None
    rejects = {r["line_no"]: r["reason"] for r in staff_line_rejects(lines).collect()}
    assert rejects == {3: "fields", 4: "salary", 5: "fields", 6: "salary"}


def test_well_formed_rows_round_trip_to_their_line(spark, tables):
    lines = spark.read.parquet(f"{tables}/staff_lines.parquet")
    parsed = parse_staff_lines(lines).collect()
    raw = {(r["file"], r["line_no"]): r["line"] for r in lines.collect()}
    checked = 0
    for r in parsed:
        line = raw[(r["file"], r["line_no"])]
        fields = line.split("\t")
        if len(fields) != 11 or line.endswith("\r") or not fields[10].lstrip("-").isdigit():
            continue
        rebuilt = "\t".join("" if r[c] is None else str(r[c]) for c in STAFF_COLUMNS)
        if fields[10] == str(r["salary"]):
            assert rebuilt == line
            checked += 1
    assert checked > 0


def test_quantiles_within_rank_error(spark, tables):
    staff = spark.read.parquet(f"{tables}/staff.parquet")
    got = {r["job_title"]: (r["p50"], r["p90"]) for r in reports.quantiles_approx(staff).collect()}
    groups: dict = {}
    for r in staff.select("job_title", "salary").collect():
        groups.setdefault(r["job_title"], []).append(r["salary"])
    import math

    for title, values in groups.items():
        s = sorted(v for v in values if v is not None)
        for q, value in zip((0.5, 0.9), got[title]):
            if not s:
                assert value is None
                continue
            exact_rank = math.ceil(q * len(s))
            ranks = [i + 1 for i, v in enumerate(s) if v == value]
            assert ranks, f"{value} is not a salary of {title!r}"
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * len(s))


def test_sorted_names_number_every_row_in_order(spark, tables):
    staff = spark.read.parquet(f"{tables}/staff.parquet")
    got = reports.sorted_names(staff).orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(1, staff.count() + 1))
    names = [(r["lname"], r["fname"]) for r in got]
    def key(n):
        return (n[0] is not None, (n[0] or "").encode("utf-8"), n[1] is not None, (n[1] or "").encode("utf-8"))
    assert [key(n) for n in names] == sorted(key(n) for n in names)


def test_a_report_fails_when_its_two_forms_disagree(spark):
    one, two = spark.range(2), spark.range(3)
    assert staff_reports.agreed(one, one).count() == 2
    with pytest.raises(ValueError, match="differ"):
        staff_reports.agreed(one, two)
