"""Launch requests: the settings a VM launch would use, and why it would fail.

Requests come as a table (``launch_audit``) or as 'Attempting to boot <url>,
CPUs=<n>, RAM=<m>MB, Lifetime=<min>' lines of captured launch logs
(``launch_log_audit``). The effective settings are the request's own values,
else defaults. The audits check them against the cloud catalog in force at the
launch (latest status capture at or before it) and the owner's credential check
closest before it, and name the first error, if any.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.asof import last_value
from fleetlens.sources.captures import BOOT, lines_of

# System defaults of a launch, as the system-wide launch configuration sets them.
# Settings without a default (cloud, authorized keys, boot device, https proxy) are None.
SYSTEM_DEFAULTS = {
    "arch": "x86",
    "blankspace_mb": 102400,
    "cloud": None,
    "cpus": 1,
    "lifetime_min": 10080,
    "network": "interactive",
    "ram_mb": 1024,
    "ssh_user": "root",
    "auth_keys": None,
    "boot_device": None,
    "https_proxy": None,
}
# A private (https) image needs a credential with more than this many seconds left.
MIN_CREDENTIAL_S = 300
HYPERVISOR_TOKEN = "__hypervisor__"


def launch_requests(capture_lines: DataFrame) -> DataFrame:
    """One row per boot line of the launch logs, with the values it asks for."""
    boots = lines_of(capture_lines, "launch_log").filter(F.col("line").startswith(BOOT))
    url = F.trim(F.regexp_extract("line", r"^Attempting to boot\s+([^,]*)", 1))

    def number(name: str) -> Column:
        return F.regexp_extract("line", rf"{name}=(\d+)", 1).try_cast("bigint")

    return boots.select(
        "capture_id", "line_no", "cloud", "captured_ts",
        F.nullif(url, F.lit("")).alias("image_url"),
        number("CPUs").alias("cpus"), number("RAM").alias("ram_mb"),
        number("Lifetime").alias("lifetime_min"))


def _setting(requests: DataFrame, name: str, user: Mapping[str, object]) -> Column:
    """Request value, else user default, else system default."""
    fallback = user.get(name, SYSTEM_DEFAULTS[name])
    kind = "bigint" if isinstance(SYSTEM_DEFAULTS[name], int) else "string"
    own = F.col(name) if name in requests.columns else F.lit(None).cast(kind)
    return own if fallback is None else F.coalesce(own, F.lit(fallback).cast(kind))


def _catalog_at(requests: DataFrame, cloud_status: DataFrame) -> DataFrame:
    """Per distinct (cloud, captured_ts) of the requests: the latest status
    capture of that cloud (any letter case) at or before it."""
    times = requests.select(F.lower("cloud").alias("lcloud"), F.col("captured_ts").alias("t")).distinct()
    catalog = (cloud_status.select(
        F.lower("cloud").alias("lcloud"), F.col("snapshot_ts").alias("t"),
        F.struct("hypervisor", "available", "host").alias("_cat"))
        .dropDuplicates(["lcloud", "t"]))
    events = (times.withColumn("_cat", F.lit(None).cast(catalog.schema["_cat"].dataType))
              .withColumn("_is_request", F.lit(True))
              .unionByName(catalog.withColumn("_is_request", F.lit(False))))
    # A capture at the same time as a request sorts before it, so it counts.
    timeline = last_value(events, ["lcloud"], ["t", "_is_request"], F.col("_cat"), "cat",
                          bucket=F.to_date("t"))
    return timeline.filter(F.col("_is_request")).select("lcloud", "t", "cat")


def _credential_at(requests: DataFrame, credentials: DataFrame) -> DataFrame:
    """Per distinct (owner, captured_ts) of the requests: seconds left on that
    owner's local proxy at the credential check closest before it, less the time
    since that check. NULL if there is none: another user's proxy says nothing."""
    checks = credentials.groupBy("owner", F.col("snapshot_ts").alias("t")).agg(
        F.min(F.coalesce("local_ttl_s", F.lit(0))).alias("ttl"))
    times = requests.select("owner", F.col("captured_ts").alias("t")).where("owner is not null").distinct()
    events = (times.withColumn("_chk", F.lit(None).cast("struct<at:timestamp,ttl:bigint>"))
              .withColumn("_is_request", F.lit(True))
              .unionByName(checks.select("owner", "t", F.struct(F.col("t").alias("at"), "ttl").alias("_chk"),
                                         F.lit(False).alias("_is_request"))))
    timeline = last_value(events, ["owner"], ["t", "_is_request"], F.col("_chk"), "chk", bucket=F.to_date("t"))
    left = F.col("chk.ttl") - (F.unix_seconds("t") - F.unix_seconds("chk.at"))
    return timeline.filter(F.col("_is_request")).select("owner", F.col("t").alias("captured_ts"), left.alias("credential_left_s"))


def _judged(settled: DataFrame, cloud_status: DataFrame, credentials: DataFrame, url_style: str) -> DataFrame:
    """Final image URL, devices, key path and first error of requests with settled settings.

    ``_unknown_image`` and ``_for_both`` tell what the image catalogue says. Errors,
    first match wins: 'unknown_image' (a named image that the catalogue lacks or
    has no URL for), 'missing_input' (no cloud or image), 'unknown_cloud' (no
    catalog capture of that cloud, any letter case, at or before the launch),
    'needs_credential' (an https image with no proxy given and at most 300 s left
    on the owner's local proxy; not judged without an owner).
    A '__hypervisor__' segment of the image URL becomes the cloud's hypervisor.
    With ``url_style='query'``, URLs are plain instead, and '?hypervisor=kvm' or
    '=xen' is appended for images of both. The boot device defaults to 'hda' on
    kvm, else 'sda'; the blank-space device is 'sda2' for 'sda1', 'hdb' for 'hda',
    else 'sdb'. The key path is the configured one, else the SSH user's
    authorized keys file.
    """
    catalog = _catalog_at(settled, cloud_status).withColumnRenamed("t", "captured_ts")
    joined = (settled.withColumn("lcloud", F.lower("cloud"))
              .join(catalog, ["lcloud", "captured_ts"], "left")
              .join(_credential_at(settled, credentials), ["owner", "captured_ts"], "left"))
    hyp, url = F.col("cat.hypervisor"), F.col("image_url")
    if url_style == "query":
        image = F.when(F.col("_for_both"), F.concat(
            url, F.lit("?hypervisor="), F.when(hyp == "kvm", "kvm").otherwise("xen"))).otherwise(url)
    elif url_style == "path":
        image = F.when(url.contains(HYPERVISOR_TOKEN) & hyp.isNotNull(),
                       F.regexp_replace(url, r"[^/]+(?=/[^/]+$)", hyp)).otherwise(url)
    else:
        raise ValueError("url_style is 'path' or 'query'")
    boot = F.coalesce(F.col("boot_device"), F.when(hyp == "kvm", "hda").otherwise("sda"))
    blank = (F.when(boot == "sda1", "sda2").when(boot == "hda", "hdb").otherwise("sdb"))
    key_path = F.coalesce(F.col("key_path"), F.when(F.col("ssh_user") == "root", "/root/.ssh/authorized_keys")
                          .otherwise(F.concat(F.lit("/home/"), F.col("ssh_user"), F.lit("/.ssh/authorized_keys"))))
    left = F.col("credential_left_s")
    error = (F.when(F.col("_unknown_image"), "unknown_image")
             .when(F.col("cloud").isNull() | url.isNull(), "missing_input")
             .when(F.col("cat").isNull(), "unknown_cloud")
             .when(url.startswith("https://") & F.col("https_proxy").isNull() & F.col("owner").isNotNull()
                   & (left.isNull() | (left <= MIN_CREDENTIAL_S)), "needs_credential"))
    return joined.withColumns({
        "image_url": image, "hypervisor": hyp, "boot_device": boot, "blank_device": blank, "key_path": key_path,
        "credential_left_s": left.cast("long"), "error": error})


# Settings that a request may leave to defaults.
LAYERED = ["cloud", "image_url", "cpus", "ram_mb", "boot_device", "ssh_user", "key_path", "https_proxy"]


def _given(table: DataFrame, name: str) -> Column:
    """A setting of a table; an empty text sets nothing."""
    return F.nullif(F.col(name), F.lit("")) if table.schema[name].dataType.simpleString() == "string" else F.col(name)


def layered_settings(requests: DataFrame, defaults: DataFrame) -> DataFrame:
    """Fill each setting a request leaves open from the first layer that has it.

    The layers are the owner's defaults, those of the cloud (any letter case) and
    those of the system, then the built-in ones. The cloud itself is settled first.
    """
    def layer(scope: str, key: Column) -> DataFrame:
        return (defaults.where(F.col("scope") == scope).dropDuplicates(["scope_key"])
                .select(key.alias(f"_{scope}"), F.struct(*[_given(defaults, c).alias(c) for c in LAYERED]).alias(scope)))

    system = defaults.where("scope = 'system'").select(*[_given(defaults, c).alias(c) for c in LAYERED]).first()
    system = system.asDict() if system else {}

    def last_resort(name: str) -> Column:
        kind = defaults.schema[name].dataType
        return F.lit(system.get(name) if system.get(name) is not None else SYSTEM_DEFAULTS.get(name)).cast(kind)

    asked = requests.withColumns({c: _given(requests, c) for c in LAYERED}).join(
        layer("user", F.col("scope_key")), F.col("owner") == F.col("_user"), "left")
    asked = asked.withColumn("cloud", F.coalesce("cloud", "user.cloud", last_resort("cloud")))
    asked = asked.join(layer("cloud", F.lower("scope_key")).withColumnRenamed("cloud", "of_cloud"),
                       F.lower("cloud") == F.col("_cloud"), "left")
    return asked.withColumns({c: F.coalesce(c, f"user.{c}", f"of_cloud.{c}", last_resort(c)) for c in LAYERED if c != "cloud"}
                             ).drop("user", "of_cloud", "_user", "_cloud")


def launch_audit(requests: DataFrame, defaults: DataFrame, images: DataFrame, cloud_status: DataFrame,
                 credentials: DataFrame, url_style: str = "path") -> DataFrame:
    """Effective settings and the first error of every launch request.

    An image asked for by name overrides the URL; the catalogue's ``url2`` is
    preferred to ``url1``. For the other rules see ``layered_settings`` and
    ``_judged``. Repeated requests count once.
    """
    supported = F.col("hypervisors") if "hypervisors" in images.columns else F.lit(None).cast("string")
    catalogued = images.select("image_name", supported.isin("kvm,xen", "xen,kvm").alias("_for_both"),
                               F.coalesce("url2", "url1").alias("_named_url")).dropDuplicates(["image_name"])
    named = requests.dropDuplicates(["request_id"]).withColumn("image_name", _given(requests, "image_name"))
    settled = layered_settings(named, defaults).join(catalogued, "image_name", "left").withColumns({
        "_unknown_image": F.col("image_name").isNotNull() & F.col("_named_url").isNull(),
        "image_url": F.when(F.col("image_name").isNotNull(), F.col("_named_url")).otherwise(F.col("image_url")),
        "captured_ts": F.col("requested_ts")})
    return _judged(settled, cloud_status, credentials, url_style).select(
        "request_id", "requested_ts", "owner", "cloud", "image_name", "image_url", "cpus", "ram_mb", "ssh_user", "hypervisor",
        "boot_device", "blank_device", "key_path", "https_proxy", "credential_left_s", "error")


def launch_log_audit(requests: DataFrame, cloud_status: DataFrame, credentials: DataFrame,
                 user_defaults: Mapping[str, object] | None = None, owner: str | None = None,
                 url_style: str = "path", images: DataFrame | None = None) -> DataFrame:
    """Effective settings and the first error of every launch in captured launch logs.

    An image given without '://' is the name of a catalogued image (``images``:
    image_name, url1, url2, and optionally the ``hypervisors`` it is for). Logs
    name no user, so ``owner`` says whose credential and ``user_defaults`` whose
    defaults apply. For the rules see ``_judged``.
    """
    user = dict(user_defaults or {})
    unknown = set(user) - set(SYSTEM_DEFAULTS)
    if unknown:
        raise ValueError(f"unknown launch settings {sorted(unknown)}")
    given = F.col("image_url")
    named = given.isNotNull() & ~given.contains("://")
    if images is None:
        images = requests.sparkSession.createDataFrame([], "image_name string, url1 string, url2 string")
    supported = F.col("hypervisors") if "hypervisors" in images.columns else F.lit(None).cast("string")
    catalogued = images.select(F.col("image_name").alias("_name"), supported.isin("kvm,xen", "xen,kvm").alias("_for_both"),
                               F.coalesce("url2", "url1").alias("_named_url")).dropDuplicates(["_name"])
    requests = (requests.withColumn("_name", F.when(named, given))
                .join(catalogued, "_name", "left")
                .withColumn("_unknown_image", named & F.col("_named_url").isNull())
                .withColumn("image_url", F.when(named, F.col("_named_url")).otherwise(given)))
    settings = requests.select(
        "capture_id", "line_no", "captured_ts", "image_url", "_unknown_image", "_for_both",
        F.lit(owner).cast("string").alias("owner"),
        *[_setting(requests, name, user).alias(name) for name in SYSTEM_DEFAULTS]).withColumnRenamed("auth_keys", "key_path")
    return _judged(settings, cloud_status, credentials, url_style).select(
        "capture_id", "line_no", "cloud", "captured_ts", "image_url",
        *[F.col(c).cast("long").alias(c) for c in ("cpus", "ram_mb", "lifetime_min")], "arch", "network",
        F.col("blankspace_mb").cast("long").alias("blankspace_mb"), "hypervisor", "boot_device", "blank_device",
        "key_path", "credential_left_s", "error")
