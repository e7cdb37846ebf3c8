"""Streams equal their batch twins, across a restart with new input in between.

Each input table is copied into a folder of two Parquet files split by time.
A stream first runs with only the earlier file present, stops, and runs again
after the later file arrives; the result must equal the batch query over all
rows on time, with each key once.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators import capacity as C
from fleetlens.operators import network as N
from fleetlens.operators import utilization as U
from fleetlens.operators.hosts import listed_hosts
from fleetlens.operators.processes import process_counts
from fleetlens.schemas import HOST
from fleetlens.sinks import read_metrics
from fleetlens.sources import read_table
from fleetlens.streaming import jobs as S
from tests.compare import rows_of_spark

# Split time between the two files of every table.
CUT = dt.datetime(2026, 3, 7, 12, 0)
TIME_COLUMN = {"host_rounds": "snapshot_ts", "proc_snapshots": "snapshot_ts",
               "sandbox_files": "snapshot_ts", "queue_jobs": "snapshot_ts", "tx_counters": "ts"}


@pytest.fixture(scope="module")
def staged(spark):
    """(source folder, split folder, function adding the later files)."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    split = tempfile.mkdtemp(prefix="fleetlens-streams-")
    for name, col in TIME_COLUMN.items():
        df = read_table(spark, source, name)
        df.filter(F.col(col) < F.lit(CUT)).coalesce(1).write.parquet(f"{split}/early/{name}")
        df.filter(F.col(col) >= F.lit(CUT)).coalesce(1).write.parquet(f"{split}/late/{name}")
    for name in ("accepted_hosts",):
        read_table(spark, source, name).write.parquet(f"{split}/root/{name}.parquet")

    def publish(part: str) -> None:
        for name in TIME_COLUMN:
            files = [f for f in os.listdir(f"{split}/{part}/{name}") if f.endswith(".parquet")]
            os.makedirs(f"{split}/root/{name}.parquet", exist_ok=True)
            for f in files:
                os.link(f"{split}/{part}/{name}/{f}", f"{split}/root/{name}.parquet/{part}-{f}")

    return source, f"{split}/root", publish


def _on_time(df, event, arrival):
    return df.filter(F.unix_micros(arrival) - F.unix_micros(event) <= 600 * 1_000_000)


@pytest.fixture(scope="module")
def results(spark, staged):
    """Run every stream through the restart once; the tests read the outcome."""
    out = {}
    source, root, publish = staged
    publish("early")
    for name, job in JOBS.items():
        job(spark, root).count()
    publish("late")
    for name, job in JOBS.items():
        out[name] = job(spark, root)
    return source, out


JOBS = {
    "queue": lambda spark, root: S.stream_queue_depth(spark, root),
    "egress": lambda spark, root: S.stream_daily_egress(spark, root),
    "alerts": lambda spark, root: S.stream_slot_alerts(spark, root),
    "utilization": lambda spark, root: S.stream_cloud_utilization(spark, root),
}


def _keys_once(df, keys):
    assert df.count() == df.select(*keys).distinct().count()


def test_stream_queue_depth_equals_batch(spark, results):
    source, out = results
    want = C.queue_depth(read_table(spark, source, "queue_jobs"))
    _keys_once(out["queue"], ["snapshot_ts"])
    assert rows_of_spark(out["queue"].select(*want.columns)) == rows_of_spark(want)


def test_stream_daily_egress_equals_batch(spark, results):
    source, out = results
    tx = _on_time(read_table(spark, source, "tx_counters"), "ts", "received_ts")
    want = N.daily_egress(tx)
    _keys_once(out["egress"], ["ip", "ts"])
    assert rows_of_spark(out["egress"].select(*want.columns)) == rows_of_spark(want)


def test_stream_slot_alerts_equal_batch(spark, results):
    source, out = results
    hr = _on_time(read_table(spark, source, "host_rounds"), "snapshot_ts", "collected_ts")
    accepted = read_table(spark, source, "accepted_hosts")
    hosts = listed_hosts(hr).join(accepted.select("cloud", "ip").distinct(), ["cloud", "ip"], "left_anti")
    counts = process_counts(read_table(spark, source, "proc_snapshots"), "belle_audit")
    joined = hosts.join(counts, HOST, "left")
    pl, pi = F.coalesce("payloads", F.lit(0)), F.coalesce("pilots", F.lit(0))
    want = (joined.select(*HOST, F.when(~F.col("reachable"), "unreachable")
                          .when((pl < pi) | (pl == 0), "underfilled").alias("alert"),
                          F.when(F.col("reachable"), pl).cast("long").alias("payloads"),
                          F.when(F.col("reachable"), pi).cast("long").alias("pilots"))
            .filter(F.col("alert").isNotNull()))
    _keys_once(out["alerts"], HOST)
    assert rows_of_spark(out["alerts"].select(*want.columns)) == rows_of_spark(want)


def test_stream_cloud_utilization_equals_batch(spark, results):
    source, out = results
    hr = _on_time(read_table(spark, source, "host_rounds"), "snapshot_ts", "collected_ts")
    want = U.cloud_figures(U.host_summary(hr, read_table(spark, source, "proc_snapshots"),
                                          read_table(spark, source, "sandbox_files")))
    _keys_once(out["utilization"], ["cloud", "snapshot_ts"])
    assert rows_of_spark(out["utilization"].select(*want.columns)) == rows_of_spark(want)


def test_rounds_split_across_micro_batches_equal_batch(spark, staged):
    """Processes and files of some rounds arrive one micro-batch before their host rows."""
    source = staged[0]
    split = tempfile.mkdtemp(prefix="fleetlens-streams-")
    cuts = {"host_rounds": CUT, "proc_snapshots": CUT + dt.timedelta(hours=6),
            "sandbox_files": CUT - dt.timedelta(hours=6)}
    for name, cut in cuts.items():
        df = read_table(spark, source, name)
        os.makedirs(f"{split}/{name}.parquet")
        for part, rows in (("a", df.filter(F.col("snapshot_ts") < F.lit(cut))),
                           ("b", df.filter(F.col("snapshot_ts") >= F.lit(cut)))):
            rows.coalesce(1).write.parquet(f"{split}/parts/{name}/{part}")
            for f in os.listdir(f"{split}/parts/{name}/{part}"):
                if f.endswith(".parquet"):
                    os.link(f"{split}/parts/{name}/{part}/{f}", f"{split}/{name}.parquet/{part}-{f}")
    got = S.stream_cloud_utilization(spark, split, folder=f"{split}/work", max_files=1)
    hr = _on_time(read_table(spark, source, "host_rounds"), "snapshot_ts", "collected_ts")
    want = U.cloud_figures(U.host_summary(hr, read_table(spark, source, "proc_snapshots"),
                                          read_table(spark, source, "sandbox_files")))
    batches = [d for d in os.listdir(f"{split}/work/out") if d.startswith("batch_id=")]
    assert len(batches) >= 2
    _keys_once(got, ["cloud", "snapshot_ts"])
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_alerts_are_complete_when_the_newest_file_comes_first(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("accepted_hosts", "proc_snapshots"):
        read_table(spark, root, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    rounds = read_table(spark, root, "host_rounds")
    for day in (8, 7, 6):
        rounds.where(F.dayofmonth("snapshot_ts") == day).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "host_rounds.parquet"))
    found = S.stream_slot_alerts(spark, str(tmp_path), folder=str(tmp_path / "parts"), max_files=1)
    whole = S.stream_slot_alerts(spark, root, folder=str(tmp_path / "whole"))
    assert rows_of_spark(found) == rows_of_spark(whole.where(F.dayofmonth("snapshot_ts").isin(6, 7, 8)))


def test_egress_is_exact_when_the_newest_file_comes_first(spark, tmp_path):
    samples = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "tx_counters")
    want = N.daily_egress(_on_time(samples, "ts", "received_ts"))

    def run():
        return S.stream_daily_egress(spark, str(tmp_path), folder=str(tmp_path / "work"),
                                     metrics_path=str(tmp_path / "metrics"), max_files=1)

    for day in (9, 8, 7, 6, 5):
        samples.where(F.dayofmonth("ts") == day).coalesce(1).write.mode("append").parquet(str(tmp_path / "tx_counters.parquet"))
        if day in (8, 5):  # a restart with new files
            got = run()
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)
    assert read_metrics(spark, str(tmp_path / "metrics")).count() == want.count()
