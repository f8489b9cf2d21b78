"""Where jobs put their results and where lineage is cut.

Jobs that write results and computations that cut lineage need a folder
every executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir`` (or, failing that, under the SQL warehouse); it is
read from the session and never invented here.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, else the warehouse.

    Both are settings of the session that name storage every executor can
    reach; neither is invented here. Raises when the session names neither.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext (Spark Connect)
            configured = None
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        configured = os.path.join(warehouse, "_plainstats") if warehouse else None
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return configured


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared folder."""
    return os.path.join(shared_dir(spark), "plainstats", f"{name}-{uuid.uuid4().hex}")


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the session's shared folder and read it back.

    The table cuts the lineage: a lost executor costs only the tasks that read
    it, and several readers do not compute it again.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
