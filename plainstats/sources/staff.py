"""The employee extract: parsing raw tab-separated lines into the typed table.

A raw line is one record of 11 tab-separated fields, in this order: emp_id,
fname, lname, address, city, state, zipcode, job_title, email, active, salary.
Parsing is lenient, like Spark's PERMISSIVE CSV mode, but defined exactly:

- one trailing carriage return is dropped;
- a line that is empty or holds only spaces and tabs is skipped;
- missing fields are null, fields beyond the 11th are ignored, and an empty
  field is null; other text is kept as it is (``\\N`` stays text);
- ``salary`` is null unless the field is an optional minus sign and digits
  within the 32-bit range.

Everything is a column expression, so parsing runs inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAFF_COLUMNS = (
    "emp_id",
    "fname",
    "lname",
    "address",
    "city",
    "state",
    "zipcode",
    "job_title",
    "email",
    "active",
    "salary",
)

STAFF_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in STAFF_COLUMNS[:-1]]
    + [T.StructField("salary", T.IntegerType())]
)

SALARY_PATTERN = r"^-?[0-9]+\z"


def _without_trailing_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _fields(line: Column) -> Column:
    return F.split(_without_trailing_cr(line), "\t")


def is_skipped(line: Column) -> Column:
    """True for a line that is empty or holds only spaces and tabs."""
    return F.trim(F.translate(_without_trailing_cr(line), "\t", " ")) == ""


def parse_salary(field: Column) -> Column:
    """A 32-bit integer from an optional minus and digits; null otherwise."""
    return F.when(field.rlike(SALARY_PATTERN), field.try_cast("int"))


def _typed(fields: str) -> list[Column]:
    """The 11 columns from an array of fields."""
    values = [F.nullif(F.get(fields, i), F.lit("")) for i in range(len(STAFF_COLUMNS))]
    return [v.alias(name) for v, name in zip(values[:-1], STAFF_COLUMNS[:-1])] + [parse_salary(values[-1]).alias("salary")]


def parse_staff_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Typed employee rows from raw extract lines: ``*keep`` and the 11 columns.

    Every line that is not skipped gives one row, repeats included.
    """
    fields = lines.where(~is_skipped(F.col(line))).select(*keep, _fields(F.col(line)).alias("_f"))
    return fields.select(*keep, *_typed("_f"))


def _unusable_salary(fields: Column) -> Column:
    field = F.get(fields, len(STAFF_COLUMNS) - 1)
    return (field != "") & parse_salary(field).isNull()


def check_staff_lines(lines: DataFrame) -> DataFrame:
    """Typed rows and why a record must not enter the employee table: ``file, line_no, *11 columns, reason``.

    The reason is the first that applies of ``fields`` (not 11 of them),
    ``emp_id`` (none) and ``salary`` (not empty, but no salary), or null.
    """
    fields = lines.where(~is_skipped(F.col("line"))).select("file", "line_no", _fields(F.col("line")).alias("_f"))
    reason = (
        F.when(F.size("_f") != len(STAFF_COLUMNS), F.lit("fields"))
        .when(F.get("_f", 0) == "", F.lit("emp_id"))
        .when(_unusable_salary(F.col("_f")), F.lit("salary"))
    )
    return fields.select("file", "line_no", *_typed("_f"), reason.alias("reason"))


def staff_line_rejects(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Lines that parse imperfectly, with the reason: ``*keep, reason``.

    ``fields`` when a line has other than 11 fields; otherwise ``salary`` when
    the salary field is not empty and does not give a salary. Such lines
    still parse; this lists them so that the extract can be fixed.
    """
    f = F.col("_f")
    reason = F.when(F.size(f) != len(STAFF_COLUMNS), F.lit("fields")).when(_unusable_salary(f), F.lit("salary"))
    return (
        lines.where(~is_skipped(F.col(line)))
        .select(*keep, _fields(F.col(line)).alias("_f"))
        .select(*keep, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def read_staff_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless tab-separated extract files with the fixed 11-column schema.

    This is Spark's own CSV reader (PERMISSIVE mode), for extracts stored as
    files rather than as a table of lines.
    """
    return spark.read.csv(path, sep="\t", header=False, schema=STAFF_SCHEMA).select(*STAFF_COLUMNS)


def register_view(df: DataFrame, name: str = "employees", cache: bool = True) -> DataFrame:
    """Cache ``df`` (memory, spilling to disk) and name it for SQL."""
    if cache:
        df = df.persist()
    df.createOrReplaceTempView(name)
    return df
