"""Worker profile features and staged rollout plans.

A rollout visits a cloud's hosts in list order and stops once a quota of
hosts has changed. The plan is a running sum per collection round over one
row per host, so a round's hosts are all that one window task holds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.asof import last_value, running_sum
from fleetlens.operators.hosts import listed_hosts
from fleetlens.schemas import HOST, ROUND

# Profile markers of the three worker features; a leading '#' turns one off.
FEATURES = {
    "mount": "/usr/local/bin/create-mount.sh",
    "use": "export VO_BELLE_DATA",
    "onthefly": "export VO_BELLE_TAR",
}
# Rollout actions: the feature each touches and whether it turns it on.
ACTIONS = {
    "mount": ("mount", True), "unmount": ("mount", False),
    "use": ("use", True), "unuse": ("use", False),
    "onthefly": ("onthefly", True), "notonthefly": ("onthefly", False),
}


def _marked(profile_lines: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Lines that turn features on or off, counted per host and feature that has any.

    Beginnings of a line as long as some marker are looked up among the markers,
    so the cost follows the number of different marker lengths.
    """
    markers = profile_lines.sparkSession.createDataFrame(list(features.items()), "feature string, marker string")
    lengths = F.array(*[F.lit(n) for n in sorted({len(m) for m in features.values()})])

    def beginnings(text: Column, on: bool) -> Column:
        fitting = F.filter(lengths, lambda n: n <= F.length(text))
        return F.transform(fitting, lambda n: F.struct(F.substring(text, F.lit(1), n).alias("marker"), F.lit(on).alias("on")))

    line = F.col("line")
    off = F.when(line.startswith("#"), beginnings(F.substring(line, 2, 1 << 30), False))
    found = profile_lines.select(*HOST, "line_no", F.inline(F.concat(beginnings(line, True), F.coalesce(off, F.array()))))
    return (found.join(F.broadcast(markers), "marker").distinct().groupBy(*HOST, "feature")
            .agg(F.count_if("on").alias("on"), F.count_if(~F.col("on")).alias("off")))


def feature_status(host_rounds: DataFrame, profile_lines: DataFrame, features: Mapping[str, str] = FEATURES) -> DataFrame:
    """Lines turning each feature on or off, per listed host and profile capture.

    ``features`` maps any number of feature names to their markers. Counts are
    NULL for a host with no profile lines in that capture. Lines are matched as
    captured: no blanks are trimmed, case counts.
    """
    captured = profile_lines.select(*HOST, F.lit(0).cast("long").alias("none")).distinct()
    captures = profile_lines.select("snapshot_ts").distinct()
    hosts = listed_hosts(host_rounds).join(captures, "snapshot_ts", "left_semi").select(*HOST, "pos").join(captured, HOST, "left")
    each = hosts.withColumn("feature", F.explode(F.array(*[F.lit(f) for f in features])))
    return each.join(_marked(profile_lines, features), [*HOST, "feature"], "left").select(
        *HOST, "pos", "feature", F.coalesce("on", "none").alias("on_lines"), F.coalesce("off", "none").alias("off_lines"))


# Hosts of a cloud round are counted per block of this many list positions,
# with a carry from earlier blocks, so a huge cloud is not sorted in one task.
POSITIONS_PER_BUCKET = 4096


def _visit(df: DataFrame, counts_toward: str, quantity: int) -> DataFrame:
    """Keep hosts visited before ``quantity`` earlier hosts met ``counts_toward``.

    Hosts are visited in list order (pos, then ip); the count of earlier
    hosts is a bucketed running sum.
    """
    counted = running_sum(df, ROUND, ["pos", "ip"], F.col(counts_toward).cast("long"), "_before",
                          bucket=F.floor(F.col("pos") / POSITIONS_PER_BUCKET), inclusive=False)
    return counted.filter(F.col("_before") < quantity).drop("_before")


def rollout_plan(status: DataFrame, action: str, quantity: int = 20, silent: DataFrame | None = None) -> DataFrame:
    """Hosts a staged rollout of one feature visits, in list order, until
    ``quantity`` hosts changed. A host changes when exactly one line is in the
    opposite state and it is not one of the ``silent`` host rounds, those
    without an answer."""
    feature, turn_on = ACTIONS[action]
    opposite = "off_lines" if turn_on else "on_lines"
    hosts = (status.filter(F.col("feature") == feature)
             .withColumn("changed", F.coalesce(F.col(opposite) == 1, F.lit(False))))
    if silent is not None:
        marked = silent.select(*HOST, F.lit(True).alias("silent"))
        hosts = hosts.join(marked, HOST, "left").withColumn("changed", F.col("changed") & F.col("silent").isNull())
    return (_visit(hosts, "changed", quantity)
            .select(*HOST, "pos", "changed",
                    F.col("changed").cast("long").alias("amount")))


def bundle_rollout_plan(status: DataFrame, action: str, quantity: int = 20) -> DataFrame:
    """Enable or disable all three features at once. Every visited host flips
    what it can; only hosts flipping all three count toward ``quantity``."""
    if action not in ("enable", "disable"):
        raise ValueError("action must be 'enable' or 'disable'")
    opposite = "off_lines" if action == "enable" else "on_lines"
    hosts = (status.groupBy(*HOST, "pos")
             .agg(F.count_if(F.col(opposite) == 1).alias("flips"))
             .withColumn("counted", F.col("flips") == len(FEATURES)))
    return _visit(hosts, "counted", quantity).select(*HOST, "pos", "flips", "counted")


def rollout_preview(plan: DataFrame, profile_lines: DataFrame, action: str) -> DataFrame:
    """Profile lines of the hosts a plan changes, as they would read afterwards.

    Turning a feature on drops the '#' of its one commented line; turning it
    off comments its one active line.
    """
    feature, turn_on = ACTIONS[action]
    marker = FEATURES[feature]
    changed = plan.filter(F.col("changed")).select(*HOST)
    lines = profile_lines.dropDuplicates(HOST + ["line_no"]).join(changed, HOST, "left_semi")
    line = F.col("line")
    if turn_on:
        edited = line.startswith("#" + marker)
        new_line = F.when(edited, F.substring(line, 2, 1 << 30)).otherwise(line)
    else:
        edited = line.startswith(marker)
        new_line = F.when(edited, F.concat(F.lit("#"), line)).otherwise(line)
    return lines.select(*HOST, "line_no", "line", new_line.alias("new_line"), edited.alias("edited"))


def _state():
    on, off = F.col("on_lines"), F.col("off_lines")
    return F.when(on > 0, "on").when(off > 0, "off").otherwise("absent")


def feature_states(host_rounds: DataFrame, profile_lines: DataFrame, features: Mapping[str, str] = FEATURES) -> DataFrame:
    """State ('on', 'off' or 'absent') of each feature per host and profile capture."""
    status = feature_status(host_rounds, profile_lines, features)
    return status.filter(F.col("on_lines").isNotNull()).select(*HOST, "feature", _state().alias("state"))


def feature_coverage(status: DataFrame) -> DataFrame:
    """Hosts with each feature on, off or absent, per cloud and profile capture."""
    state = _state()
    return (status.filter(F.col("on_lines").isNotNull())
            .groupBy(*ROUND, "feature").agg(
                F.count_if(state == "on").alias("on_hosts"),
                F.count_if(state == "off").alias("off_hosts"),
                F.count_if(state == "absent").alias("absent_hosts")))


def profile_drift(status: DataFrame) -> DataFrame:
    """Hosts whose feature state differs from their previous profile capture."""
    states = (status.filter(F.col("on_lines").isNotNull())
              .select("cloud", "ip", "feature", "snapshot_ts", _state().alias("state")))
    prev = last_value(states, ["cloud", "ip", "feature"], ["snapshot_ts"],
                      F.struct(F.col("snapshot_ts").alias("prev_ts"), F.col("state").alias("prev_state")),
                      "prev", bucket=F.to_date("snapshot_ts"), inclusive=False)
    return (prev.filter(F.col("prev").isNotNull() & (F.col("prev.prev_state") != F.col("state")))
            .select("cloud", "ip", "feature", "snapshot_ts", "prev.prev_ts", "prev.prev_state", "state"))


def bundle_rollout_preview(plan: DataFrame, status: DataFrame, profile_lines: DataFrame,
                           action: str) -> DataFrame:
    """Profile lines of the hosts a bundle plan changes, as they would read afterwards.

    Every visited host flips each feature with exactly one line in the
    opposite state: 'enable' drops the '#' of that commented line, 'disable'
    comments that active line. Hosts that flip nothing are left out.
    """
    if action not in ("enable", "disable"):
        raise ValueError("action must be 'enable' or 'disable'")
    turn_on = action == "enable"
    opposite = "off_lines" if turn_on else "on_lines"
    marker = F.create_map(*[F.lit(x) for pair in FEATURES.items() for x in pair])[F.col("feature")]
    prefix = F.concat(F.lit("#"), marker) if turn_on else marker
    flips = (status.filter(F.col(opposite) == 1).join(plan.select(*HOST), HOST, "left_semi")
             .groupBy(*HOST).agg(F.collect_list(prefix).alias("prefixes")))
    lines = profile_lines.dropDuplicates(HOST + ["line_no"]).join(flips, HOST, "inner")
    line = F.col("line")
    edited = F.exists("prefixes", lambda p: line.startswith(p))
    new_line = (F.when(edited, F.substring(line, 2, 1 << 30)) if turn_on
                else F.when(edited, F.concat(F.lit("#"), line))).otherwise(line)
    return lines.select(*HOST, "line_no", "line", new_line.alias("new_line"), edited.alias("edited"))


def profile_outliers(profile_lines: DataFrame) -> DataFrame:
    """Hosts whose shell profile differs from most hosts of a capture, setting by setting.

    A setting is a line without leading '#' and surrounding blanks; it is off
    where a '#' led it. More than half of a capture's hosts must agree on a
    state ('on', 'off' or 'absent') for it to be the usual one.
    """
    host, capture = ["snapshot_ts", "cloud", "ip"], ["snapshot_ts", "setting"]
    lead = F.regexp_extract("line", r"^[# \t]*", 0)
    setting = F.regexp_replace(F.regexp_replace("line", r"^[# \t]+", ""), r"[ \t]+$", "")
    hosts = profile_lines.select(*host).distinct()
    sizes = hosts.groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("hosts"))
    states = (profile_lines.select(*host, setting.alias("setting"), (~lead.contains("#")).alias("on"))
              .filter(F.col("setting") != "").groupBy(*host, "setting").agg(F.bool_or("on").alias("on"))
              .select(*host, "setting", F.when(F.col("on"), "on").otherwise("off").alias("state")))
    counts = states.groupBy(*capture).agg(
        F.count_if(F.col("state") == "on").alias("n_on"), F.count_if(F.col("state") == "off").alias("n_off"))
    absent = F.col("hosts") - F.col("n_on") - F.col("n_off")
    usual = counts.join(sizes, "snapshot_ts").select(
        *capture, absent.alias("n_absent"),
        F.when(2 * F.col("n_on") > F.col("hosts"), "on").when(2 * F.col("n_off") > F.col("hosts"), "off")
        .when(2 * absent > F.col("hosts"), "absent").alias("usual_state")).filter("usual_state is not null")
    present = states.join(usual.drop("n_absent"), capture).filter("state != usual_state")
    # Over half of the hosts have these settings, so this makes at most twice as many rows as there are lines.
    missing = (hosts.join(usual.filter("usual_state != 'absent' and n_absent > 0").drop("n_absent"), "snapshot_ts")
               .join(states, [*host, "setting"], "left_anti").withColumn("state", F.lit("absent")))
    columns = ["cloud", "snapshot_ts", "ip", "setting", "state", "usual_state"]
    return present.select(*columns).unionByName(missing.select(*columns))
