"""Transmit counters: egress since the daily baseline, restarts and top senders.

A server's history can be long and one server may hold a large share of the
samples, so every look-back runs per (server, day) with a carried value from
earlier days (see ``fleetlens.operators.asof``) instead of one window over a
server's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import local_ts
from fleetlens.operators.asof import last_value

DEFAULT_TZ = "America/Vancouver"
ORDER = ["ts", "tx_bytes"]


def clean_samples(tx_counters: DataFrame) -> DataFrame:
    """Samples with a reading, each (ip, ts, tx_bytes) once."""
    return (tx_counters.filter(F.col("tx_bytes").isNotNull())
            .select("ip", "ts", "tx_bytes").dropDuplicates(["ip", "ts", "tx_bytes"]))


def _last_per_ts(df: DataFrame, value: str) -> DataFrame:
    """Keep one row per (ip, ts): the later sample in (ts, tx_bytes) order."""
    return (df.groupBy("ip", "ts").agg(F.max(F.struct("tx_bytes", value)).alias("r"))
            .select("ip", "ts", F.col(f"r.{value}").alias(value)))


def daily_egress(tx_counters: DataFrame, tz: str = DEFAULT_TZ,
                 reset: str = "midnight_sample") -> DataFrame:
    """Bytes sent since the last baseline for every sample.

    ``midnight_sample``: the server's first sample and every sample taken in
    local minute 00:00 become the baseline, so a day with no such sample keeps
    the old one. ``calendar_day``: each local day's first sample does. A
    counter restart gives negative values, as the published metric does.
    """
    samples = clean_samples(tx_counters)
    local = local_ts("ts", tz)
    samples = samples.withColumn("local_day", F.to_date(local))
    if reset == "calendar_day":
        firsts = samples.groupBy("ip", "local_day").agg(
            F.min(F.struct(*ORDER)).alias("f")).select("ip", "local_day", F.col("f.tx_bytes").alias("baseline"))
        based = samples.join(firsts, ["ip", "local_day"], "left")
    elif reset == "midnight_sample":
        midnight = (F.hour(local) == 0) & (F.minute(local) == 0)
        firsts = samples.groupBy("ip").agg(F.min(F.struct(*ORDER)).alias("f")).select(
            "ip", F.col("f.tx_bytes").alias("first_tx"))
        based = (last_value(samples, ["ip"], ORDER, F.when(midnight, F.col("tx_bytes")),
                            "midnight_tx", bucket=F.col("local_day"))
                 .join(firsts, "ip", "left")
                 .withColumn("baseline", F.coalesce("midnight_tx", "first_tx")))
    else:
        raise ValueError("reset must be 'midnight_sample' or 'calendar_day'")
    sent = based.withColumn("sent_bytes", F.col("tx_bytes") - F.col("baseline"))
    return _last_per_ts(sent, "sent_bytes")


def baseline_samples(tx_counters: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Samples that may be a baseline: those of local minute 00:00 (``midnight``) and each server's first."""
    local = local_ts("ts", tz)
    samples = tx_counters.select("ip", *ORDER, ((F.hour(local) == 0) & (F.minute(local) == 0)).alias("midnight"))
    first = samples.groupBy("ip").agg(F.min(F.struct(*ORDER, "midnight")).alias("f")).select("ip", "f.*")
    return samples.where("midnight").unionByName(first).distinct()


def egress_since(samples: DataFrame, baselines: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``daily_egress`` of some ``samples``, given the ``baseline_samples`` of their servers' whole history."""
    first = baselines.groupBy("ip").agg(F.min(F.struct(*ORDER)).alias("f")).select("ip", F.col("f.tx_bytes").alias("first_tx"))
    asked = samples.select("ip", *ORDER, F.lit(None).cast("long").alias("midnight_bytes"), F.lit(True).alias("asked"))
    known = baselines.where("midnight").select("ip", *ORDER, F.col("tx_bytes").alias("midnight_bytes"), F.lit(False).alias("asked"))
    # A baseline sorts before the sample that it is itself.
    based = last_value(known.unionByName(asked), ["ip"], [*ORDER, "asked"], F.col("midnight_bytes"), "midnight_tx",
                       bucket=F.to_date(local_ts("ts", tz))).where("asked").join(first, "ip")
    sent = based.withColumn("sent_bytes", F.col("tx_bytes") - F.coalesce("midnight_tx", "first_tx"))
    return _last_per_ts(sent, "sent_bytes")


def with_previous(tx_counters: DataFrame) -> DataFrame:
    """Clean samples with the previous sample of the same server (NULL for the first)."""
    samples = clean_samples(tx_counters)
    return last_value(samples, ["ip"], ORDER, F.struct(F.col("ts").alias("prev_ts"),
                                                       F.col("tx_bytes").alias("prev_bytes")),
                      "prev", bucket=F.to_date("ts"), inclusive=False)


def counter_resets(tx_counters: DataFrame) -> DataFrame:
    """Samples lower than the sample before them: counter restarts."""
    return (with_previous(tx_counters)
            .filter(F.col("tx_bytes") < F.col("prev.prev_bytes"))
            .select("ip", "ts", "prev.prev_ts", "prev.prev_bytes", "tx_bytes"))


def sample_deltas(tx_counters: DataFrame) -> DataFrame:
    """Bytes sent per sample: the increase over the previous sample, the reading
    itself after a restart, and 0 for a server's first sample."""
    prev = with_previous(tx_counters)
    delta = F.col("tx_bytes") - F.col("prev.prev_bytes")
    return prev.select("ip", "ts", F.when(F.col("prev").isNull(), F.lit(0))
                       .when(delta < 0, F.col("tx_bytes")).otherwise(delta).alias("sent"))


def top_egress_servers(tx_counters: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` servers by bytes sent on each UTC day; ties go to the lower ip."""
    daily = (sample_deltas(tx_counters).groupBy(F.to_date("ts").alias("day"), "ip")
             .agg(F.sum("sent").cast("long").alias("sent_bytes")))
    rank = Window.partitionBy("day").orderBy(F.col("sent_bytes").desc(), F.col("ip"))
    return (daily.withColumn("rank", F.row_number().over(rank).cast("long"))
            .filter(F.col("rank") <= top).select("day", "rank", "ip", "sent_bytes"))


def egress_hourly_rate(tx_counters: DataFrame) -> DataFrame:
    """Bytes sent and mean rate per server and UTC hour."""
    return (sample_deltas(tx_counters)
            .groupBy("ip", F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.sum("sent").cast("long").alias("sent_bytes"))
            .withColumn("bytes_per_s", F.col("sent_bytes") / F.lit(3600.0)))
