"""Gapless numbers for the rows of each group, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import written

PARTITION_BITS = 33  # monotonically_increasing_id puts the partition above these bits


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 in the given order, nulls first.

    Adds ``group_no`` (the group's own place among all groups, null first),
    ``place`` and ``group_size``. Rows are sorted by range into the stored table
    ``name``; only one count for each group and partition is summed up centrally.
    Rows that are equal in all of ``order`` get numbers in any order. An empty
    table stays empty.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    stored = written(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("sorted_at", F.monotonically_increasing_id()), name)
    part = F.shiftright("sorted_at", PARTITION_BITS)
    runs = stored.groupBy(F.col(group).alias("of"), part.alias("part")).agg(
        F.count("*").alias("n"), F.min("sorted_at").alias("begins"))
    before = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "of", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("begins")).alias("shift"),
        F.sum("n").over(Window.partitionBy("of")).alias("group_size"))
    groups = runs.select("of").distinct().select(
        F.col("of").alias("named"), (F.row_number().over(Window.orderBy(F.col("of").asc_nulls_first())) - 1).cast("long").alias("group_no"))
    runs = runs.join(groups, F.col("of").eqNullSafe(F.col("named")))
    # At most one row for each group and one more for each partition.
    return stored.join(F.broadcast(runs), F.col(group).eqNullSafe(F.col("of")) & (part == F.col("part"))).select(
        *rows.columns, "group_no", (F.col("sorted_at") + F.col("shift")).alias("place"), "group_size")
