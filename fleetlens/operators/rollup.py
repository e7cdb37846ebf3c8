"""Metrics condensed to hours and days by aggregates that merge.

An hour keeps what is needed to add hours up: the number of values, their
least, greatest, total and latest. Days are made from hours, so raw metric rows
are read once and can then be dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES = ["entity", "name", "unit"]


def hourly(metrics: DataFrame) -> DataFrame:
    """One row of partial aggregates for each series and UTC hour that has a value."""
    value = F.col("value")
    return metrics.where(value.isNotNull()).groupBy(*SERIES, F.date_trunc("hour", "ts").alias("start")).agg(
        F.count("*").alias("samples"), F.min(value).alias("min_value"), F.max(value).alias("max_value"),
        F.sum(value.cast("decimal(20,0)")).cast("decimal(38,0)").alias("total"), F.max(F.struct("ts", "value")).alias("last"))


def daily(hours: DataFrame) -> DataFrame:
    """The same for each UTC day, from the partial aggregates of its hours."""
    return hours.groupBy(*SERIES, F.date_trunc("day", "start").alias("start")).agg(
        F.sum("samples").alias("samples"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.sum("total").cast("decimal(38,0)").alias("total"), F.max("last").alias("last"))


def summary(archive: DataFrame) -> DataFrame:
    """Readable figures of archived hours and days."""
    mean: Column = F.col("total").cast("double") / F.col("samples")
    return archive.select("entity", "name", "period", "start", "unit", "samples", "min_value", "max_value",
                          mean.alias("mean_value"), F.col("last.value").alias("last_value"))
