"""Points: parsing raw point lines and landing typed points fit for clustering.

Raw point files hold one point per line. ``.csv`` files separate numbers by
commas and ``.txt`` files by single spaces. Line rules:

- one trailing carriage return is dropped;
- a line that is empty or only whitespace is skipped, neither a point nor a
  reject;
- every field, after trimming spaces and one pair of surrounding double
  quotes, must be a decimal number with optional sign, fraction and exponent
  that gives a finite double; otherwise the line is rejected as ``number``;
- a line of valid numbers whose count differs from the expected width is
  rejected as ``width`` where a width is required.

Typed points carry ``point_id`` and ``features``; rows sharing a point_id are
identical deliveries of one point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plainstats.functions.text import BLANK_LINE
from plainstats.functions.vectors import POINT_WIDTH, reject_reason

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _parse_number(field: Column) -> Column:
    unquoted = F.regexp_replace(F.trim(field), r'^"(.*)"\z', "$1")
    value = unquoted.try_cast("double")
    return F.when(unquoted.rlike(NUMBER_PATTERN) & (F.abs(value) != float("inf")), value)


def parse_point_lines(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Parse every non-blank line: ``*keep, line, features, reason``.

    The separator follows the file's extension (``file`` column). ``features``
    holds the numbers in field order, or is null when a field is not a number;
    ``reason`` is ``number`` for such lines, ``width`` for lines whose count of
    numbers is not 8, and null for good points.
    """
    clean = F.regexp_replace(F.col("line"), r"\r\z", "")
    sep = F.when(F.col("file").endswith(".txt"), F.lit(" ")).otherwise(F.lit(","))
    fields = F.split(clean, sep)
    parsed = (
        lines.where(~clean.rlike(BLANK_LINE))
        .select(*keep, "line", F.transform(fields, _parse_number).alias("_values"))
        .select(
            *keep,
            "line",
            F.when(F.forall("_values", lambda v: v.isNotNull()), F.col("_values")).alias("features"),
        )
    )
    return parsed.withColumn(
        "reason",
        F.when(F.col("features").isNull(), F.lit("number")).when(
            F.size("features") != POINT_WIDTH, F.lit("width")
        ),
    )


def _with_extension(lines: DataFrame, extension: str) -> DataFrame:
    return lines.where(F.col("file").endswith(extension))


def parse_points(lines: DataFrame, extension: str) -> DataFrame:
    """Valid lines of files ending in ``extension`` as ``file, line_no, features``.

    Width is not checked: a line of six good numbers is a six-element vector.
    """
    parsed = parse_point_lines(_with_extension(lines, extension))
    return parsed.where(F.col("features").isNotNull()).select("file", "line_no", "features")


def point_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot serve as 8-dimensional points: ``file, line_no, line, reason``."""
    return parse_point_lines(lines).where(F.col("reason").isNotNull()).select(
        "file", "line_no", "line", "reason"
    )


def clean_points(points: DataFrame, width: int = POINT_WIDTH, columns: tuple[str, ...] = ("arrived_at",)) -> DataFrame:
    """Valid points, one row per point_id: ``point_id, features, *columns``.

    Copies of a point are identical, so dropping repeated rows of the kept
    columns leaves one row per point; invalid points are filtered out before
    the shuffle.
    """
    return (
        points.where(reject_reason("features", width).isNull())
        .select("point_id", "features", *columns)
        .distinct()
    )


def point_rejects(points: DataFrame, width: int = POINT_WIDTH) -> DataFrame:
    """One row per point_id that is unfit for clustering: ``point_id, reason``."""
    return (
        points.select("point_id", reject_reason("features", width).alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )
