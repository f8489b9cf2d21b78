"""Employee reports over the ``staff`` table and the raw ``staff_lines`` extract.

The ``*_report`` functions start from the raw extract: they parse it with the
fixed 11-column schema, cache the parsed rows and register them as the view
``employees``, and answer through the DataFrame API. The SQL form of the same
answer is available from ``plainstats.operators.reports`` over that view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plainstats.operators import reports
from plainstats.sources.staff import parse_staff_lines, register_view, staff_line_rejects
from plainstats.sources.tables import read_table

EMPLOYEES_VIEW = "employees"
STAFF_VIEW = "staff"
FIRST_N = 5


def agreed(answer: DataFrame, sql_answer: DataFrame) -> DataFrame:
    """``answer``, after checking that the SQL form of the report gives the same rows."""
    only_one = answer.exceptAll(sql_answer).unionByName(sql_answer.exceptAll(answer))
    if not only_one.isEmpty():
        raise ValueError(f"the table and SQL forms of the report differ: {only_one.first()}")
    return answer


def _staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register_view(read_table(spark, tables_dir, "staff"), STAFF_VIEW, cache=False)


def employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the raw extract, cache it and register it as the ``employees`` view.

    A view that an earlier call cached is released first.
    """
    if spark.catalog.tableExists(EMPLOYEES_VIEW):
        spark.catalog.uncacheTable(EMPLOYEES_VIEW)
    parsed = parse_staff_lines(read_table(spark, tables_dir, "staff_lines"))
    return register_view(parsed, EMPLOYEES_VIEW)


def staff_tsv_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the raw extract: ``file, line_no`` and the 11 columns."""
    return parse_staff_lines(read_table(spark, tables_dir, "staff_lines"))


def staff_tsv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw extract lines that parse imperfectly: ``file, line_no, reason``."""
    return staff_line_rejects(read_table(spark, tables_dir, "staff_lines"))


def first_five_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the raw extract: the first five employees by last, then first name."""
    staff = employees(spark, tables_dir)
    return agreed(reports.first_n(staff, n=FIRST_N), reports.first_n_sql(spark, EMPLOYEES_VIEW, n=FIRST_N))


def title_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the raw extract: distinct job titles, null counted as a title."""
    staff = employees(spark, tables_dir)
    return agreed(reports.distinct_count(staff, "job_title"), reports.distinct_count_sql(spark, EMPLOYEES_VIEW))


def title_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the raw extract: headcount and mean salary per job title."""
    staff = employees(spark, tables_dir)
    return agreed(reports.count_and_mean(staff), reports.count_and_mean_sql(spark, EMPLOYEES_VIEW))


def first_five(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five staff rows by last, then first name: ``pos, fname, lname``."""
    staff = _staff(spark, tables_dir)
    return agreed(reports.first_n(staff, n=FIRST_N), reports.first_n_sql(spark, STAFF_VIEW, n=FIRST_N))


def title_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct job titles of the staff table, null counted as one."""
    staff = _staff(spark, tables_dir)
    return agreed(reports.distinct_count(staff, "job_title"), reports.distinct_count_sql(spark, STAFF_VIEW))


def title_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and mean salary per job title of the staff table."""
    staff = _staff(spark, tables_dir)
    return agreed(reports.count_and_mean(staff), reports.count_and_mean_sql(spark, STAFF_VIEW))


def distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct job titles, null included."""
    return reports.distinct_values(_staff(spark, tables_dir), "job_title")


def title_count_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null job titles."""
    return reports.distinct_count(_staff(spark, tables_dir), "job_title", include_null=False)


def sorted_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staff row's names in last-name, first-name order, numbered from 1."""
    return reports.sorted_names(_staff(spark, tables_dir))


def title_stats_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and mean salary per state and job title."""
    return reports.count_and_mean(_staff(spark, tables_dir), key=("state", "job_title"))


def first_five_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five employees of every job title by last, then first name."""
    return reports.first_n_per_group(_staff(spark, tables_dir), ("job_title",), n=FIRST_N)


def duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids on more than one row, with rows and distinct versions."""
    return reports.duplicate_ids(_staff(spark, tables_dir))


def salary_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile salary per job title."""
    return reports.quantiles_approx(_staff(spark, tables_dir))


def title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job titles written in more than one way (case or edge spaces)."""
    return reports.title_variants(_staff(spark, tables_dir))
