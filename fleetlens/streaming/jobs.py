"""Streaming fleet jobs over the input folder's tables read as file streams.

Every job runs its stream until the available input is read
(``availableNow``), keeps its checkpoint under the shared folder (or the
working ``folder`` given), and returns its current result table. Running it
again over the same input folder resumes from the checkpoint: new files are
processed, old ones never twice. ``max_files`` limits the files read per
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators import utilization as U
from fleetlens.operators.capacity import queue_depth
from fleetlens.operators.metrics import cloud_metric_rows, egress_metric_rows
from fleetlens.operators.network import DEFAULT_TZ, baseline_samples, egress_since
from fleetlens.operators.processes import classify_processes, process_facts
from fleetlens.operators.hosts import listed_hosts
from fleetlens.schemas import HOST, ROUND
from fleetlens.session import metrics_dir
from fleetlens.sinks import publish_metrics
from fleetlens.sources import read_table
from fleetlens.streaming.incremental import (
    DAY,
    FILES_PER_BATCH,
    latest_rows,
    read_stream,
    run_incremental,
    stream_folder,
)

# Rows collected more than this after their round (or received after their
# sample) are late and ignored; it is also the watermark delay.
LATE_S = 600
WATERMARK = "10 minutes"

FIGURES_SCHEMA = T.StructType(
    [T.StructField("cloud", T.StringType()), T.StructField("snapshot_ts", T.TimestampType())]
    + [T.StructField(c, T.LongType()) for c in U.FIGURES])


def _on_time(event: str, arrival: str) -> F.Column:
    return (F.unix_micros(arrival) - F.unix_micros(event)) <= LATE_S * 1_000_000


def stream_cloud_utilization(spark: SparkSession, root: str, metrics_path: str | None = None,
                             folder: str | None = None, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Cloud figures per round from host rounds, processes and sandbox files as streams.

    Host rows collected more than 10 minutes after their round are ignored. Of
    each process only narrow facts are kept, not its command. A run computes each
    round that new rows touched once, with the batch operators, and publishes its
    metric rows, so the result equals the batch job over the on-time host rounds,
    whichever micro-batch a round's host, process and file rows arrive in. ``max_files`` limits the files read per
    micro-batch.
    """
    hosts = (read_stream(spark, root, "host_rounds", max_files).withWatermark("snapshot_ts", WATERMARK)
             .filter(_on_time("snapshot_ts", "collected_ts")))
    inputs = {"host_rounds": hosts,
              "process_facts": process_facts(read_stream(spark, root, "proc_snapshots", max_files)),
              "sandbox_files": read_stream(spark, root, "sandbox_files", max_files)}

    def recompute(staged: dict[str, DataFrame], touched: DataFrame) -> DataFrame:
        summary = U.summary_of_facts(staged["host_rounds"], staged["process_facts"], staged["sandbox_files"])
        return U.cloud_figures(summary)

    metrics = metrics_path or metrics_dir(spark, root)
    out = run_incremental(spark, folder or stream_folder(spark, "cloud_utilization", root), inputs, ROUND,
                          recompute, FIGURES_SCHEMA,
                          publish=lambda rows: publish_metrics(cloud_metric_rows(rows), metrics))
    return latest_rows(spark, out, FIGURES_SCHEMA, ROUND)


QUEUE_SCHEMA = T.StructType([T.StructField("snapshot_ts", T.TimestampType()),
                             T.StructField("idle_jobs", T.LongType()),
                             T.StructField("enough", T.BooleanType())])


def stream_queue_depth(spark: SparkSession, root: str, min_idle: int = 150,
                       folder: str | None = None, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Idle jobs and the enough flag per queue listing as listings arrive.

    Listings are keyed by their exact time, so two listings never add up.
    """
    inputs = {"queue_jobs": read_stream(spark, root, "queue_jobs", max_files)}

    def recompute(staged: dict[str, DataFrame], touched: DataFrame) -> DataFrame:
        return queue_depth(staged["queue_jobs"], min_idle)

    out = run_incremental(spark, folder or stream_folder(spark, "queue_depth", root), inputs, ["snapshot_ts"],
                          recompute, QUEUE_SCHEMA)
    return latest_rows(spark, out, QUEUE_SCHEMA, ["snapshot_ts"])


ALERT_SCHEMA = T.StructType([T.StructField("cloud", T.StringType()),
                             T.StructField("snapshot_ts", T.TimestampType()),
                             T.StructField("ip", T.StringType()),
                             T.StructField("alert", T.StringType()),
                             T.StructField("payloads", T.LongType()),
                             T.StructField("pilots", T.LongType())])


def stream_slot_alerts(spark: SparkSession, root: str, folder: str | None = None,
                       max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Alerts for hosts not yet accepted: 'unreachable' or 'underfilled', per round.

    Host rounds arrive as a stream, in files of any order; rows collected late
    are ignored, and repeats collapse when their host round is computed.
    Accepted hosts and processes are read as tables.
    A host round whose alert is withdrawn by later rows is kept as a row with
    no alert in the output and left out of the result, so each host round
    alerts at most once.
    """
    hosts = (read_stream(spark, root, "host_rounds", max_files)
             .filter(_on_time("snapshot_ts", "collected_ts")))
    accepted = read_table(spark, root, "accepted_hosts").select("cloud", "ip").distinct()
    procs = read_table(spark, root, "proc_snapshots")

    def recompute(staged: dict[str, DataFrame], touched: DataFrame) -> DataFrame:
        listed = listed_hosts(staged["host_rounds"]).join(accepted, ["cloud", "ip"], "left_anti")
        # The run's time range reaches the Parquet scan as a pushed filter, so a
        # run reads the row groups of its own rounds, not the whole table.
        lo, hi = touched.agg(F.min("snapshot_ts"), F.max("snapshot_ts")).first()
        in_range = procs.filter(F.col("snapshot_ts").between(lo, hi) if lo is not None else F.lit(False))
        counts = (classify_processes(in_range.join(touched, HOST, "left_semi"), "belle_audit")
                  .groupBy(*HOST).agg(F.count_if("is_payload").alias("payloads"),
                                      F.count_if("is_pilot").alias("pilots")))
        joined = listed.join(counts, HOST, "left")
        pl, pi = F.coalesce("payloads", F.lit(0)), F.coalesce("pilots", F.lit(0))
        alert = (F.when(~F.col("reachable"), "unreachable")
                 .when((pl < pi) | (pl == 0), "underfilled"))
        return joined.select(*HOST, alert.alias("alert"),
                             F.when(F.col("reachable"), pl).cast("long").alias("payloads"),
                             F.when(F.col("reachable"), pi).cast("long").alias("pilots"))

    out = run_incremental(spark, folder or stream_folder(spark, "slot_alerts", root), {"host_rounds": hosts},
                          HOST, recompute, ALERT_SCHEMA)
    return latest_rows(spark, out, ALERT_SCHEMA, HOST).filter(F.col("alert").isNotNull())


EGRESS_SCHEMA = T.StructType([T.StructField("ip", T.StringType()),
                              T.StructField("ts", T.TimestampType()),
                              T.StructField("sent_bytes", T.LongType())])
SAMPLES = T.StructType([T.StructField("ip", T.StringType()), T.StructField("ts", T.TimestampType()),
                        T.StructField("tx_bytes", T.LongType())])
STORED_SAMPLES = T.StructType([*SAMPLES.fields, T.StructField("batch_id", T.LongType()), T.StructField(DAY, T.DateType())])
BASELINES = T.StructType([*SAMPLES.fields, T.StructField("midnight", T.BooleanType()), T.StructField("batch_id", T.LongType())])


def _spans_to_revise(new: DataFrame, old: DataFrame) -> DataFrame:
    """Per server with a new baseline, the time ``start`` to ``stop`` in which stored samples may get another one.

    It begins at the first new baseline and ends at the first old midnight
    baseline after the last new one; ``stop`` is NULL if there is none.
    """
    first = old.groupBy("ip").agg(F.min("ts").alias("old_first"))
    changed = (new.join(first, "ip", "left").where(F.col("midnight") | F.col("old_first").isNull() | (F.col("ts") <= F.col("old_first")))
               .groupBy("ip").agg(F.min("ts").alias("start"), F.max("ts").alias("last")))
    stops = (old.where("midnight").select("ip", F.col("ts").alias("at")).join(changed, "ip").where("at > last")
             .groupBy("ip").agg(F.min("at").alias("stop")))
    return changed.join(stops, "ip", "left").select("ip", "start", "stop")


def stream_daily_egress(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                        metrics_path: str | None = None, folder: str | None = None,
                        max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Bytes sent since the local-midnight baseline per sample, as a stream.

    Samples received more than 10 minutes after their time are late and
    ignored, as are failed reads and exact repeats. Files may come in any
    order: each server's baselines are stored across micro-batches and
    restarts, and a micro-batch computes its own samples and those stored ones
    whose baseline it changes. Its rows are published as 'send' metrics.
    """
    folder = folder or stream_folder(spark, "daily_egress", root)
    samples = (read_stream(spark, root, "tx_counters", max_files)
               .filter(F.col("tx_bytes").isNotNull() & _on_time("ts", "received_ts"))
               .select("ip", "ts", "tx_bytes"))
    out, metrics = f"{folder}/out", metrics_path or metrics_dir(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.distinct().withColumn(DAY, F.to_date("ts")).write.mode("overwrite").partitionBy(DAY)
         .parquet(f"{folder}/stage/batch_id={batch_id}"))
        stored = spark.read.schema(STORED_SAMPLES).parquet(f"{folder}/stage")
        fresh = stored.where(F.col("batch_id") == batch_id)
        baseline_samples(fresh, tz).write.mode("overwrite").parquet(f"{folder}/baselines/batch_id={batch_id}")
        baselines = spark.read.schema(BASELINES).parquet(f"{folder}/baselines")
        spans = _spans_to_revise(baselines.where(F.col("batch_id") == batch_id), baselines.where(F.col("batch_id") < batch_id))
        # The first day to read again prunes the partitions of stored samples.
        since = spans.select(F.to_date("start").alias(DAY)).union(fresh.select(DAY)).agg(F.min(DAY)).first()[0]
        earlier = stored.where((F.col("batch_id") < batch_id) & (F.col(DAY) >= F.lit(since)))
        revised = earlier.join(spans, "ip").where((F.col("ts") >= F.col("start")) & (F.col("stop").isNull() | (F.col("ts") < F.col("stop"))))
        same_time = earlier.join(fresh.select("ip", "ts").distinct(), ["ip", "ts"], "left_semi")
        touched = fresh.select(*SAMPLES.names).union(revised.select(*SAMPLES.names)).union(same_time.select(*SAMPLES.names)).distinct()
        path = f"{out}/batch_id={batch_id}"
        egress_since(touched, baselines, tz).write.mode("overwrite").parquet(path)
        publish_metrics(egress_metric_rows(spark.read.schema(EGRESS_SCHEMA).parquet(path)), metrics)

    query = (samples.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_rows(spark, out, EGRESS_SCHEMA, ["ip", "ts"])
