"""Plain-text folders and per-source result tables.

A corpus folder holds plain-text files. It is read in one distributed scan. A
file directly inside the folder is a source of its own name; a subfolder
``source=NAME`` holds the files of one source, in the order of their names, so
that a large source is written and read by many tasks. Files in other
subfolders, such as earlier results written there, are left out.

Results are written as Parquet tables partitioned by ``source``. A run replaces
the stored results of the sources it holds and keeps those of all others.
"""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
_SOURCE_FOLDER = r"^(.*)/source=([^/]*)$"


def _decoded(col: Column) -> Column:
    return F.url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))


def _folder_path(path: str) -> str:
    """The folder part of ``path`` without scheme or authority, no trailing slash."""
    bare = re.sub(_SCHEME, "", path)
    if not re.match(_SCHEME, path) and not os.path.isabs(bare):
        bare = os.path.abspath(bare)
    return bare.rstrip("/") or "/"


def _folder() -> Column:
    """The folder of a scanned file, without scheme; names in it are escaped as Spark writes them."""
    return F.regexp_replace(_decoded(F.regexp_extract("_metadata.file_path", r"^(.*)/[^/]*$", 1)), _SCHEME, "")


def _source() -> Column:
    """The source that a scanned file belongs to."""
    own = F.regexp_extract(_folder(), _SOURCE_FOLDER, 2)
    return F.when(own != "", _decoded(own)).otherwise(_decoded(F.col("_metadata.file_name")))


def read_text_dir(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Lines of every source in the corpus folder ``path``: ``source, text``.

    One row per line, blank lines included. Lines end at ``\n``, ``\r\n`` or
    ``\r`` unless ``line_sep`` names the one separator to use. Spark skips
    names starting with ``_`` or ``.``.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    root = F.lit(_folder_path(path))
    is_own = (_folder() == root) | (F.regexp_extract(_folder(), _SOURCE_FOLDER, 1) == root)
    return reader.text(path).where(is_own).select(_source().alias("source"), F.col("value").alias("text"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their place: ``file, line_no, line``.

    ``path`` is a file, a folder or a pattern. Lines end at ``\n`` and are
    numbered from 1 in each file, or through all files of a source. Spark
    reads large files in blocks; each one's lines are counted to number them.
    """
    scan = spark.read.option("lineSep", "\n").text(path).select(
        _source().alias("file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    blocks = scan.groupBy("file", "_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("file").orderBy("_path", "_block")) - F.col("_n")
    starts = blocks.select("_path", "_block", (earlier - F.col("_first") + 1).alias("_shift"))
    return scan.join(starts, ["_path", "_block"]).select("file", (F.col("_id") + F.col("_shift")).alias("line_no"), "line")


def write_text_dir(lines: DataFrame, path: str, source: str = "source", order: str = "line_no", text: str = "text") -> None:
    """Write lines as a corpus folder: plain text, one subfolder per source, null lines blank.

    Rows are dealt by source and place, so a large source is written by several
    tasks as several files in order.
    """
    values = lines.select(F.col(source).alias("source"), F.col(order).alias("_at"), F.coalesce(text, F.lit("")).alias("value"))
    dealt = values.repartitionByRange("source", "_at").sortWithinPartitions("source", "_at").drop("_at")
    dealt.write.partitionBy("source").option("lineSep", "\n").text(path)


def write_by_source(
    df: DataFrame, path: str, fmt: str = "parquet", order: tuple[str, ...] = ()
) -> None:
    """Write ``df`` partitioned by ``source``, replacing only the sources it holds.

    With ``order``, rows are first range-partitioned on ``(source, *order)``:
    each task then writes one contiguous range, so a source's rows land in a
    few files sorted by ``order`` instead of one small file per task and
    source, and a source holding a large share of the rows is still split
    over several tasks.
    """
    if order:
        df = df.repartitionByRange("source", *order)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source")
        .format(fmt)
        .save(path)
    )


def _files(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """The files of a stored table; none if there is no table yet."""
    try:
        return spark.read.schema(schema).parquet(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def replace_by_source(results: DataFrame, sources: DataFrame, path: str, order: tuple[str, ...] = ()) -> None:
    """Write the ``results`` of a run over ``sources`` in place of their earlier results.

    A source of the run without any row in ``results`` has no rows afterwards:
    if an earlier run stored some, an empty file takes their place. ``sources``
    has the column ``source``, repeats allowed.
    """
    spark = results.sparkSession
    earlier = [(file,) for file in _files(spark, path, results.schema)]
    write_by_source(results, path, order=order)
    if not earlier:
        return
    name = F.regexp_replace("file", "^file:/+", "/")  # Spark writes local paths in two ways
    stored = spark.read.schema(results.schema).parquet(path).select("source", F.col("_metadata.file_path").alias("file"))
    before = spark.createDataFrame(earlier, "file string").select(name.alias("file"))
    stale = stored.withColumn("file", name).join(before, "file", "left_semi").join(sources, "source", "left_semi")
    folders = stale.select(_decoded(F.regexp_extract("file", r"^(.*)/[^/]*$", 1)).alias("folder")).distinct()
    nothing = spark.createDataFrame([], T.StructType([f for f in results.schema if f.name != "source"]))
    for row in folders.toLocalIterator():
        nothing.write.mode("overwrite").parquet(row["folder"])


def read_by_source(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read a table written by ``write_by_source`` with an explicit schema.

    The schema keeps ``source`` as text: without it a source named ``007``
    would come back as the integer 7.
    """
    return spark.read.schema(schema).format(fmt).load(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write ``df`` as a table at ``path``.

    By default the write fails if ``path`` already holds data; pass
    ``mode="overwrite"`` where replacing an earlier result is the intent.
    """
    df.write.mode(mode).format(fmt).save(path)
