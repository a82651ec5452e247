"""Global ranks without a single-task window.

A window with no partition key sorts everything in one task.  Here the rows are
range-partitioned on the sort key, each partition numbers its own rows, and a
small table of per-partition counts turns local numbers into global ones.  The
partition ids are materialised by a checkpoint first, so both uses see the
same partitioning even if a task is retried on another executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oplabel.sources.storage import checkpoint_dir


def global_rank(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``rank_col``: 1, 2, ... in ``order_by`` order within each ``partition_by`` group.

    Rows must be unique on ``partition_by + order_by``.  Groups may be of any
    size: one group can span many range partitions.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    group = list(partition_by)
    order = group + list(order_by)
    n = num_partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pid = "__pid"
    local = "__local"
    ranged = df.repartitionByRange(n, *order).withColumn(pid, F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    numbered = ranged.withColumn(
        local, F.row_number().over(Window.partitionBy(pid, *group).orderBy(*order_by))
    )
    counts = ranged.groupBy(pid, *group).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(pid, *group, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return (
        numbered.join(offsets, [pid, *group], "inner")
        .withColumn(rank_col, (F.col("__offset") + F.col(local)).cast("bigint"))
        .drop(pid, local, "__offset")
    )


def running_sum(
    df: DataFrame,
    order_by: str,
    columns: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``columns`` replaced by their running sums in ``order_by`` order.

    ``order_by`` must be unique.  As in ``global_rank``, each range partition
    sums its own rows and a table of per-partition totals, one row per
    partition, supplies the offsets.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pid = "__pid"
    ranged = df.repartitionByRange(n, order_by).withColumn(pid, F.spark_partition_id()).checkpoint(eager=True)
    upto = Window.partitionBy(pid).orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        *[F.col(c) for c in df.columns if c not in columns],
        pid,
        *[F.sum(c).over(upto).alias(c) for c in columns],
    )
    totals = ranged.groupBy(pid).agg(*[F.sum(c).alias(f"__t_{c}") for c in columns])
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(pid, *[F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0)).alias(f"__o_{c}") for c in columns])
    summed = local.join(F.broadcast(offsets), pid, "inner")
    return summed.select(
        *[(F.col(c) + F.col(f"__o_{c}")).cast("bigint").alias(c) if c in columns else F.col(c) for c in df.columns]
    )
