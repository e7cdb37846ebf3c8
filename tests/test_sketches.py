"""Approximate queries against exact answers computed by brute force on the same tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import first_word, ws_field
from fleetlens.operators import reports as RP
from fleetlens.operators import sandbox as SB
from fleetlens.sources import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_hosts_within_five_percent_and_exact_below_100(spark, root):
    hr = read_table(spark, root, "host_rounds")
    est = {(r["cloud"], r["day"]): r["hosts"] for r in RP.approx_distinct_hosts(hr).collect()}
    exact = {(r["cloud"], r["day"]): r["n"] for r in hr.groupBy("cloud", F.to_date("snapshot_ts").alias("day"))
             .agg(F.count_distinct("ip").alias("n")).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert est[key] == n if n < 100 else abs(est[key] - n) <= 0.05 * n


def test_idle_quantiles_rank_within_one_percent(spark, root):
    ages = SB.pilot_idle_age(read_table(spark, root, "proc_snapshots"), read_table(spark, root, "sandbox_files"))
    values = {}
    for r in ages.select("cloud", F.to_date("snapshot_ts").alias("day"), "idle_s").collect():
        values.setdefault((r["cloud"], r["day"]), []).append(r["idle_s"])
    got = {(r["cloud"], r["day"]): r for r in RP.approx_idle_quantiles(ages).collect()}
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[key][col]
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            # Some rank of v within its ties must lie within 1 % of n of the exact rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_commands_report_every_heavy_program_and_no_light_one(spark, root):
    proc = read_table(spark, root, "proc_snapshots")
    got = {(r["cloud"], r["program"]): r["est_count"] for r in RP.approx_top_commands(proc).collect()}
    exact = {}
    totals = {}
    for r in proc.groupBy("cloud", ws_field("cmd", 0).alias("program")).count().collect():
        exact[(r["cloud"], r["program"])] = r["count"]
        totals[r["cloud"]] = totals.get(r["cloud"], 0) + r["count"]
    for (cloud, program), count in exact.items():
        n = totals[cloud]
        if count >= 0.01 * n:
            assert abs(got[(cloud, program)] - count) <= 0.001 * n
        if count < 0.009 * n:
            assert (cloud, program) not in got


def test_first_word_matches_the_split_field(spark):
    # Made-up command lines with tabs, blanks and an empty one.
    cmds = ["condor_starter -f", "  \tbasf2\tx", "", "   ", "one", "x  y"]
    df = spark.createDataFrame([(c,) for c in cmds], "cmd string")
    assert all(r.a == r.b for r in df.select(ws_field("cmd", 0).alias("a"), first_word("cmd").alias("b")).collect())
