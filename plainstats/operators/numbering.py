"""Numbering all rows of a DataFrame in a total order, without one big task.

``row_number()`` over a window with no partition moves every row into a single
task. Instead the rows are range-partitioned on the order, sorted within each
range, and tagged with their index inside the range. The tagged rows are
written once as a table in the cluster's shared folder, so the ranges are
fixed once and survive a lost executor; then a table of one row per range
gives each range its offset, and a row's position is its range's offset plus
its index.
The offset table has exactly one row per range, so broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plainstats.storage import job_dir

_PART_SHIFT = 33  # monotonically_increasing_id() puts the partition index above bit 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "pos",
    num_ranges: int | None = None,
) -> DataFrame:
    """``df`` with a BIGINT column ``name`` numbering rows 1, 2, ... in ``order_by`` order.

    Ordering is ascending with nulls first. Rows equal in every ``order_by``
    column are numbered in an arbitrary order among themselves.
    """
    spark = df.sparkSession
    if num_ranges is None:
        num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_by]
    # A unique tie-breaker lets rows equal in every ordering column (even a
    # third of the table) spread over several ranges instead of one.
    tie = F.col("_tie")
    tagged = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(num_ranges, *order, tie)
        .sortWithinPartitions(*order, tie)
        .drop("_tie")
        .select(
            "*",
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_tag"),
        )
    )
    path = job_dir(spark, "numbered_rows")
    tagged.write.parquet(path)
    tagged = spark.read.schema(tagged.schema).parquet(path)
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_offset"),
    )
    index = F.col("_tag") - F.shiftleft(F.col("_range").cast("bigint"), _PART_SHIFT)
    return tagged.join(F.broadcast(offsets), "_range").select(
        *[c for c in df.columns],
        (F.col("_offset") + index + 1).alias(name),
    )
