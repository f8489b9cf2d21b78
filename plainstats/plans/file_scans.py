"""Land tables of lines as plain files, and read these with the file readers.

The files are laid out for tools that take plain text: a folder per source, with
several files for a large one. Each function returns what the scan of them gives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plainstats.sources.files import read_numbered_lines, read_text_dir, write_text_dir
from plainstats.sources.points import parse_points
from plainstats.sources.staff import read_staff_tsv
from plainstats.sources.tables import read_table
from plainstats.sources.text_lines import distinct_lines
from plainstats.storage import job_dir


def _landed_files(lines: DataFrame, **columns: str) -> str:
    folder = os.path.join(job_dir(lines.sparkSession, "files"), "lines")
    write_text_dir(lines, folder, **columns)
    return folder


def text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the text files: ``source, text``."""
    files = _landed_files(distinct_lines(read_table(spark, tables_dir, "text_lines")))
    return read_text_dir(spark, files, line_sep="\n")


def directory_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per source of the text files: ``source, n_lines``."""
    return text_scan(spark, tables_dir).groupBy("source").agg(F.count(F.lit(1)).alias("n_lines"))


def tsv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee extract files read with Spark's CSV reader and the fixed schema."""
    return read_staff_tsv(spark, _landed_files(read_table(spark, tables_dir, "staff_lines"), source="file", text="line"))


def _points(spark: SparkSession, tables_dir: str, extension: str) -> DataFrame:
    files = _landed_files(read_table(spark, tables_dir, "point_lines"), source="file", text="line")
    return parse_points(read_numbered_lines(spark, files), extension).select("file", "features")


def points_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines of the comma-separated point files: ``file, features``."""
    return _points(spark, tables_dir, ".csv")


def points_text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines of the space-separated point files: ``file, features``."""
    return _points(spark, tables_dir, ".txt")
