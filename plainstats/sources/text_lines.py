"""Text lines: reading, landing each line once, and exploding into tokens.

The line table has one row per delivered line: ``source`` (the file the line
belongs to), ``line_no`` (its position in that file), ``text``, ``written_at``
and ``arrived_at``. A line may be delivered more than once; every delivery of
the same ``(source, line_no)`` is an identical copy, so a line is identified by
that pair and counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plainstats.functions.text import initial, split_words, word_length

LINE_KEY = ("source", "line_no")

TEXT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of text lines."""
    return spark.read.parquet(path)


def distinct_lines(lines: DataFrame, columns: Sequence[str] = ("text",)) -> DataFrame:
    """One row per ``(source, line_no)``, keeping only the columns needed.

    Every delivery of a line is an identical copy, so dropping repeated
    ``(source, line_no, *columns)`` rows leaves one row per line. Grouping on
    all kept columns (rather than keeping the first value of each) lets Spark
    use a hash aggregate with a map-side partial step, and pruning to
    ``columns`` keeps unused columns out of the shuffle.
    """
    keep = list(dict.fromkeys([*LINE_KEY, *columns]))
    return lines.select(*keep).distinct()


def tokens(
    lines: DataFrame,
    by: Sequence[str] = ("source",),
    text: str = "text",
    dedup: bool = True,
) -> DataFrame:
    """One row per token occurrence: the ``by`` columns and ``word``.

    With ``dedup`` (the default) copies of a line are dropped first; pass
    ``dedup=False`` for a table already landed once per line.
    """
    if dedup:
        lines = distinct_lines(lines, [c for c in (*by, text) if c not in LINE_KEY])
    # explode_outer: a plain explode lets the optimizer infer a filter on the
    # split array and push it below the deduplication, splitting every line
    # twice. Null and empty pieces are dropped by the filter either way.
    return lines.select(*by, F.explode_outer(split_words(text)).alias("word")).where(
        F.col("word") != ""
    )


def token_occurrences(lines: DataFrame, dedup: bool = True) -> DataFrame:
    """Every token with its place: source, line_no, pos, word, initial, word_length.

    ``pos`` is the 1-based position of the token among the tokens of its line.
    Splitting on whitespace runs leaves at most one empty piece at the start of
    the array (and one at the end), so the position is the array index,
    shifted by one when the line starts with whitespace.
    """
    if dedup:
        lines = distinct_lines(lines)
    parts = lines.select(
        "source", "line_no", split_words("text").alias("parts")
    ).select(
        "source",
        "line_no",
        F.when(F.get("parts", 0) == "", 0).otherwise(1).alias("shift"),
        F.posexplode_outer("parts").alias("idx", "word"),
    )
    return parts.where(F.col("word") != "").select(
        "source",
        "line_no",
        (F.col("idx") + F.col("shift")).cast("int").alias("pos"),
        "word",
        initial("word").alias("initial"),
        word_length("word").alias("word_length"),
    )
