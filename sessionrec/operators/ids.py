"""Dense numbering of keys without a single-task global window.

``row_number() over (order by key)`` would pull every row into one task.
Instead the rows are range-partitioned on the key and sorted inside each
partition; a tiny per-partition count table (one row per partition) gives each
partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionrec.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def dense_ids(df: DataFrame, order: list[Column], id_col: str, start: int = 1,
              num_partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` start, start+1, ... without gaps in ``order``.

    ``df`` should already hold one row per key; ties in ``order`` get distinct
    consecutive numbers in an unspecified order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_rowid", F.monotonically_increasing_id()))
    # Materialise once so that the counts and the numbering see the same partitions.
    ranged = materialize(ranged)
    part = F.shiftright(F.col("_rowid"), _ROW_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to broadcast.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_part", "_offset")
    row_in_part = F.col("_rowid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (ranged.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(id_col, (F.col("_offset") + row_in_part + F.lit(start)).cast("long"))
            .drop("_rowid", "_part", "_offset"))


def running_sum(df: DataFrame, order: list[Column], value: str, out: str,
                num_partitions: int | None = None) -> DataFrame:
    """Adds ``out``, the running sum of ``value`` in ``order``, without a single-task window.

    Each range partition sums its own rows with a partition-local window (the
    shuffle already placed the rows), and a one-row-per-partition table of
    partition totals supplies the offsets.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_part", "_offset")
    return (ranged.withColumn("_local", F.sum(value).over(local))
            .join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_part", "_offset", "_local"))
