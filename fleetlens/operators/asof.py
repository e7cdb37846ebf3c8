"""Ordered look-back within a key without sorting a key's whole history in one task.

``last_value`` gives every row the last non-null value at or before it (or
strictly before it) in a given order within its key; ``running_sum`` gives
it the sum of a value over the rows before it. Both split each key's
history into time buckets (days by default): a window runs inside each
(key, bucket), and a small per-bucket table carries the last value of
earlier buckets forward. One key holding a large share of the rows is then
spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
               out: str, bucket: Column, inclusive: bool = True) -> DataFrame:
    """Add column ``out``: the last non-null ``value`` in ``order`` within ``keys``.

    ``bucket`` must be non-decreasing along ``order`` (a day of the ordering
    timestamp, for example). With ``inclusive`` the row's own value counts.
    """
    keys, order = list(keys), list(order)
    b = "_bucket"
    staged = df.withColumn(b, bucket).withColumn("_val", value)
    order_key = F.struct(*[F.col(c) for c in order])

    per_bucket = (staged.filter(F.col("_val").isNotNull())
                  .groupBy(*keys, b).agg(F.max_by("_val", order_key).alias("_bucket_last")))
    buckets = staged.select(*keys, b).distinct().join(per_bucket, keys + [b], "left")
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(*keys, b, F.last("_bucket_last", ignorenulls=True).over(earlier).alias("_carry"))

    end = 0 if inclusive else -1
    within = (Window.partitionBy(*keys, b).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, end))
    return (staged.join(carry, keys + [b], "left")
            .withColumn(out, F.coalesce(F.last("_val", ignorenulls=True).over(within), F.col("_carry")))
            .drop(b, "_val", "_carry"))


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str,
                bucket: Column, inclusive: bool = True) -> DataFrame:
    """Add column ``out``: the sum of ``value`` over the rows before each row in
    ``order`` within ``keys`` (and the row itself with ``inclusive``).

    ``bucket`` must be non-decreasing along ``order``. A window runs inside
    each (key, bucket), and a small per-bucket table carries the totals of
    earlier buckets, so one long key is spread over as many tasks as it has
    buckets. A running count is the running sum of 1.
    """
    keys, order = list(keys), list(order)
    b = "_bucket"
    staged = df.withColumn(b, bucket).withColumn("_v", value.cast("long"))
    totals = staged.groupBy(*keys, b).agg(F.sum("_v").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, b, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carry"))
    end = 0 if inclusive else -1
    within = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    return (staged.join(carry, keys + [b], "left")
            .withColumn(out, (F.coalesce(F.sum("_v").over(within), F.lit(0)) + F.col("_carry")).cast("long"))
            .drop(b, "_v", "_carry"))
