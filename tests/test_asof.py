"""The bucketed look-back helpers against brute force, with buckets small enough to carry."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetlens.operators.asof import last_value, running_sum


def _rows(seed: int):
    rnd = random.Random(seed)
    return [(k, i, rnd.choice([None, rnd.randint(-5, 9)])) for k in ("a", "b") for i in range(rnd.randint(1, 40))]


def test_running_sum_matches_a_loop(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "k string, i bigint, v bigint")
    for inclusive in (True, False):
        got = {(r["k"], r["i"]): r["s"] for r in running_sum(
            df, ["k"], ["i"], F.coalesce("v", F.lit(0)), "s", bucket=F.floor(F.col("i") / 3),
            inclusive=inclusive).collect()}
        for k in ("a", "b"):
            total = 0
            for _, i, v in sorted(r for r in rows if r[0] == k):
                if inclusive:
                    total += v or 0
                assert got[(k, i)] == total
                if not inclusive:
                    total += v or 0


def test_last_value_matches_a_loop(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "k string, i bigint, v bigint")
    for inclusive in (True, False):
        got = {(r["k"], r["i"]): r["last"] for r in last_value(
            df, ["k"], ["i"], F.col("v"), "last", bucket=F.floor(F.col("i") / 4), inclusive=inclusive).collect()}
        for k in ("a", "b"):
            last = None
            for _, i, v in sorted(r for r in rows if r[0] == k):
                if inclusive and v is not None:
                    last = v
                assert got[(k, i)] == last
                if not inclusive and v is not None:
                    last = v
