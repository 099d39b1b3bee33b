"""Consecutive surrogate keys 1..n in the order of a unique sort key, at any scale.

A global ``row_number()`` window moves every row into one task.  Instead the
rows are range-partitioned on the sort key and sorted within partitions; each
row's position inside its partition comes from ``monotonically_increasing_id``
(whose lower 33 bits count rows within a partition); the partition sizes,
one row per partition, give each partition's offset through a running sum
over that tiny table, which is broadcast back.  Range bounds are sampled, so
the tagged rows are materialised before the offsets are computed: every later
read sees the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.storage import materialize


def _partition_count(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def assign_consecutive_keys(
    df: DataFrame,
    order_by: list,
    key: str,
    scratch_path: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` numbering rows ``start``.. in the order of ``order_by``.

    ``order_by`` must be unique per row (ties would be numbered arbitrarily).
    ``scratch_path`` receives the materialised, tagged rows.
    """
    n = partitions or _partition_count(df)
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    tagged = materialize(tagged, scratch_path)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna({"_offset": 0})
    # One row per partition: a size bound that holds at any data volume.
    keyed = tagged.join(F.broadcast(offsets), "_part")
    keyed = keyed.withColumn(key, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("int"))
    return keyed.drop("_part", "_pos", "_offset")
