"""Stored tables that are replaced as a whole, safely.

A new version is written into a folder of its own and then recorded. Readers
take the version recorded last, so a run that stops half-way leaves the table
as it was. Old versions stay until the table's owner expires them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RECORD = "version int, folder string"


def _versions(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(_RECORD).parquet(os.path.join(store, "versions"))


def _record(df: DataFrame, store: str, version: int) -> None:
    folder = f"data-{uuid.uuid4().hex}"
    df.write.parquet(os.path.join(store, folder))
    row = df.sparkSession.createDataFrame([(version, folder)], _RECORD)
    row.coalesce(1).write.mode("append").parquet(os.path.join(store, "versions"))


def create_table(df: DataFrame, store: str) -> None:
    """Start a stored table in the new folder ``store``."""
    _record(df, store, 1)


def replace_table(df: DataFrame, store: str) -> None:
    """Put ``df`` in place of the stored table; it may be computed from it."""
    _record(df, store, _versions(df.sparkSession, store).agg(F.max("version")).first()[0] + 1)


def stored_table(spark: SparkSession, store: str) -> DataFrame:
    """The table as last written."""
    folder = _versions(spark, store).orderBy(F.desc("version")).first()["folder"]
    return spark.read.parquet(os.path.join(store, folder))
