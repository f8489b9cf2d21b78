"""Bring a stored employee table up to date with an extract.

``records`` are extract lines checked by ``check_staff_lines``; those with a
reason are rejected. Of several accepted records of an employee the last one by
file and line counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plainstats.sources.staff import STAFF_COLUMNS


def latest_records(records: DataFrame) -> DataFrame:
    """``(emp_id, new)`` for every id on a line; ``new`` is the record that counts, null if all are rejected."""
    is_accepted = F.col("reason").isNull()
    place = F.when(is_accepted, F.struct("file", "line_no"))
    return records.where("emp_id IS NOT NULL").groupBy("emp_id").agg(
        F.max_by(F.struct(*STAFF_COLUMNS), place).alias("new")
    )


def merged(stored: DataFrame, records: DataFrame) -> DataFrame:
    """``stored`` with all rows of an employee replaced by the accepted record, and new employees added.

    Other rows stay as they are, repeats and those without an id included.
    """
    latest = latest_records(records).where("new IS NOT NULL")
    # Rows without an id match nothing; the second key spreads them over all tasks.
    spread = F.when(F.col("emp_id").isNull(), F.xxhash64(*STAFF_COLUMNS)).otherwise(0)
    known = latest.select("emp_id", F.lit(0).cast("bigint").alias("_spread"))
    kept = stored.withColumn("_spread", spread).join(known, ["emp_id", "_spread"], "left_anti")
    return kept.select(*STAFF_COLUMNS).unionByName(latest.select("new.*"))


def changes(stored: DataFrame, records: DataFrame) -> DataFrame:
    """What merging would change: ``emp_id, change, changed_columns``.

    ``change`` is ``new``, ``missing`` (on no line of the extract, rejected
    ones included) or ``changed``; then ``changed_columns`` lists the columns
    whose new value none of the employee's stored rows has. Empty text counts
    as null.
    """
    columns = [F.nullif(name, F.lit("")).alias(name) for name in STAFF_COLUMNS[:-1]] + [F.col("salary")]
    old = stored.select(*columns).where("emp_id IS NOT NULL").select("emp_id", F.struct(*STAFF_COLUMNS).alias("old"))
    extract = latest_records(records).withColumn("is_listed", F.lit(True))
    kept = [F.bool_or(F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))).alias(f"kept_{name}") for name in STAFF_COLUMNS]
    # A column that keeps its value in any stored row is unchanged, so the rows of an employee need not meet.
    compared = old.join(extract, "emp_id", "full").groupBy("emp_id").agg(
        F.bool_or(F.col("old").isNotNull()).alias("is_stored"),
        F.bool_or(F.col("new").isNotNull()).alias("is_accepted"),
        F.bool_or("is_listed").alias("is_listed"),
        *kept,
    )
    is_both = F.col("is_stored") & F.col("is_accepted")
    differing = F.array_compact(F.array(*[F.when(is_both & ~F.col(f"kept_{name}"), F.lit(name)) for name in STAFF_COLUMNS]))
    change = (
        F.when(~F.col("is_stored") & F.col("is_accepted"), F.lit("new"))
        .when(F.col("is_stored") & F.col("is_listed").isNull(), F.lit("missing"))
        .when(F.size("changed_columns") > 0, F.lit("changed"))
    )
    return compared.select("*", differing.alias("changed_columns")).withColumn("change", change).where(
        "change IS NOT NULL"
    ).select("emp_id", "change", "changed_columns")
