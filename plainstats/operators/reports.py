"""Employee reports: ordered first rows, distinct titles, counts and means.

The main reports exist twice, through the DataFrame API and as Spark SQL over
a registered view; both give the same answer and the same plan. Orderings are
ascending with nulls first and compare strings by code point (so ``Young``
precedes ``de Vries``); nulls form their own group in every grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plainstats.operators.numbering import number_rows
from plainstats.sources.staff import STAFF_COLUMNS

NAME_ORDER = ("lname", "fname")
NAME_COLUMNS = ("fname", "lname")

# Spark SQL forms of the three main reports over a view (``{view}``). Spark
# sorts ascending with nulls first by default, as the DataFrame forms do.
FIRST_N_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lname, fname) AS INT) AS pos, fname, lname
FROM (SELECT fname, lname FROM {view} ORDER BY lname, fname LIMIT {n})
"""
DISTINCT_TITLE_COUNT_SQL = """
SELECT count(*) AS n FROM (SELECT DISTINCT job_title FROM {view})
"""
TITLE_STATS_SQL = """
SELECT job_title, count(*) AS n, sum(salary) / count(salary) AS avg_salary FROM {view} GROUP BY job_title
"""


def _order(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def first_n(
    df: DataFrame,
    n: int = 5,
    order_by: Sequence[str] = NAME_ORDER,
    columns: Sequence[str] = NAME_COLUMNS,
) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered: ``pos, *columns``.

    ``orderBy().limit()`` is planned as a distributed top-n: every task keeps
    its own first ``n`` rows and only those reach the final merge.
    """
    top = df.orderBy(*_order(order_by)).limit(n).select(*columns, *[c for c in order_by if c not in columns])
    w = Window.orderBy(*_order(order_by))
    return top.select(F.row_number().over(w).cast("int").alias("pos"), *columns)


def first_n_per_group(
    df: DataFrame,
    group: Sequence[str] = ("job_title",),
    n: int = 5,
    order_by: Sequence[str] = NAME_ORDER,
    columns: Sequence[str] = NAME_COLUMNS,
) -> DataFrame:
    """The first ``n`` rows of every group: ``*group, pos, *columns``.

    The ``row_number() <= n`` filter lets Spark cut each group to ``n`` rows in
    every task before the shuffle, so a group holding a third of the table
    sends no more than ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*_order(order_by))
    return (
        df.select(*group, *columns, *[c for c in order_by if c not in columns])
        .withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= n)
        .select(*group, F.col("pos").cast("int").alias("pos"), *columns)
    )


def sorted_names(df: DataFrame, order_by: Sequence[str] = NAME_ORDER, columns: Sequence[str] = NAME_COLUMNS) -> DataFrame:
    """Every row in ``order_by`` order, numbered from 1: ``pos, *columns``."""
    numbered = number_rows(df.select(*dict.fromkeys([*columns, *order_by])), order_by, name="pos")
    return numbered.select("pos", *columns)


def distinct_values(df: DataFrame, column: str = "job_title") -> DataFrame:
    """The distinct values of a column, null included as one value."""
    return df.select(column).distinct()


def distinct_count(df: DataFrame, column: str = "job_title", include_null: bool = True) -> DataFrame:
    """Number of distinct values of a column as one row ``n``.

    With ``include_null`` a null counts as one more value, which is what
    ``select(column).distinct().count()`` gives; without it this is
    ``COUNT(DISTINCT column)``.
    """
    if include_null:
        return distinct_values(df, column).agg(F.count(F.lit(1)).alias("n"))
    return df.agg(F.count_distinct(column).cast("bigint").alias("n"))


def count_and_mean(
    df: DataFrame, key: Sequence[str] = ("job_title",), value: str = "salary", mean_name: str = "avg_salary"
) -> DataFrame:
    """Rows and mean of non-null ``value``, a whole number, per group: ``*key, n, <mean_name>``.

    The sum is one of whole numbers, so the mean does not depend on the order of the rows.
    """
    return df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), (F.sum(value) / F.count(value)).alias(mean_name)
    )


def quantiles_approx(
    df: DataFrame,
    key: Sequence[str] = ("job_title",),
    value: str = "salary",
    probabilities: Sequence[float] = (0.5, 0.9),
    names: Sequence[str] = ("p50", "p90"),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of ``value`` per group from mergeable summaries.

    ``percentile_approx`` keeps a bounded quantile summary per group and task,
    so a large group is never sorted in one place. The rank error is at most
    ``1 / accuracy`` of the group's size.
    """
    q = F.percentile_approx(value, list(probabilities), accuracy)
    return df.groupBy(*key).agg(q.alias("_q")).select(
        *key, *[F.get("_q", i).alias(name) for i, name in enumerate(names)]
    )


def duplicate_ids(df: DataFrame, key: str = "emp_id", columns: Sequence[str] = STAFF_COLUMNS) -> DataFrame:
    """Keys on two or more rows, with their rows and distinct versions.

    Versions are distinct rows over ``columns``; grouping treats two nulls as
    equal. Both steps are partial aggregations.
    """
    versions = df.where(F.col(key).isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("_c"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )


def first_n_sql(spark: SparkSession, view: str = "employees", n: int = 5) -> DataFrame:
    """SQL form of ``first_n`` over a registered view."""
    return spark.sql(FIRST_N_SQL.format(view=view, n=int(n)))


def distinct_count_sql(spark: SparkSession, view: str = "employees") -> DataFrame:
    """SQL form of ``distinct_count`` (null counted) over a registered view."""
    return spark.sql(DISTINCT_TITLE_COUNT_SQL.format(view=view))


def count_and_mean_sql(spark: SparkSession, view: str = "employees") -> DataFrame:
    """SQL form of ``count_and_mean`` over a registered view."""
    return spark.sql(TITLE_STATS_SQL.format(view=view))


def title_variants(df: DataFrame, column: str = "job_title") -> DataFrame:
    """Values that differ only in case or edge spaces, grouped for cleaning.

    One row per lower-cased, trimmed value written in more than one way:
    ``title_key, n_variants, n_rows, variants`` (the spellings, sorted). The
    list is bounded by the distinct spellings of one value, not by its rows.
    """
    key = F.lower(F.trim(F.col(column)))
    spellings = df.where(F.col(column).isNotNull()).groupBy(key.alias("title_key"), F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        spellings.groupBy("title_key")
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.sum("_n").alias("n_rows"),
            F.sort_array(F.collect_list("_v")).alias("variants"),
        )
        .where(F.col("n_variants") > 1)
    )
