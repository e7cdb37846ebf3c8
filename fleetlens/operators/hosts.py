"""Host rounds: one row per listed host and collection round."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.schemas import HOST
from fleetlens.session import stored


def host_hash(seed: int) -> Column:
    """64-bit hash of a host round; missing parts count too."""
    return F.xxhash64(F.lit(seed), *HOST, *(F.col(c).isNull() for c in HOST))


def numbered_hosts(table: DataFrame) -> tuple[DataFrame, Column]:
    """The host rounds of ``table`` with a number ``host_no`` each, and the expression that gives it.

    Steps that sort or join many rows of a host round can carry one number instead
    of its names. Numbers are hashes; should two host rounds share one, others are taken.
    """
    hosts = table.select(*HOST).distinct()
    for seed in count():
        number = host_hash(seed)
        hosts = stored(hosts.select(*HOST, number.alias("host_no")), "host_numbers")
        if hosts.groupBy("host_no").count().where("count > 1").isEmpty():
            return hosts, number


def listed_hosts(host_rounds: DataFrame) -> DataFrame:
    """Collapse repeated host rows of a round.

    One row per (cloud, snapshot_ts, ip): the smallest ``pos``, ``reachable``
    if any row answered, and the largest non-null ``cpus`` (NULL if none).
    A partial aggregate runs before the shuffle, so repeated rows and hosts
    listed twice cost nothing extra.
    """
    return host_rounds.groupBy(*HOST).agg(
        F.min("pos").alias("pos"),
        F.bool_or("answered").alias("reachable"),
        F.max("cpus").alias("max_cpus"),
    )


def unreachable_hosts(host_rounds: DataFrame, ip_prefix: str | None = None) -> DataFrame:
    """Listed hosts none of whose rows answered in a round, optionally by address prefix."""
    rounds = host_rounds
    if ip_prefix:
        rounds = rounds.filter(F.col("ip").startswith(ip_prefix))
    return (listed_hosts(rounds).filter(~F.col("reachable"))
            .select(*HOST, "pos"))


def new_hosts(host_rounds: DataFrame, accepted_hosts: DataFrame) -> DataFrame:
    """Listed hosts whose (cloud, ip) is not in the accepted list, by exact match.

    A cloud with no accepted rows keeps all of its hosts, which the anti-join
    gives by itself.
    """
    accepted = accepted_hosts.select("cloud", "ip").distinct()
    return (listed_hosts(host_rounds).join(accepted, ["cloud", "ip"], "left_anti")
            .select(*HOST, "pos"))
