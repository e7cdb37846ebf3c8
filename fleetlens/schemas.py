"""Explicit schemas of the telemetry tables.

Every table is read with its schema, never inferred. Times are UTC instants
(``TimestampType``); integers are ``LongType`` and never narrowed.
"""

from pyspark.sql import types as T

S, L, TS, B = T.StringType(), T.LongType(), T.TimestampType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


HOST_ROUNDS = _struct(
    ("cloud", S), ("snapshot_ts", TS), ("ip", S), ("pos", L),
    ("answered", B), ("cpus", L), ("collected_ts", TS),
)

PROC_SNAPSHOTS = _struct(
    ("cloud", S), ("snapshot_ts", TS), ("ip", S), ("pid", L), ("ppid", L),
    ("owner", S), ("cmd", S),
)

SANDBOX_FILES = _struct(
    ("cloud", S), ("snapshot_ts", TS), ("ip", S), ("sandbox", S), ("pilot_dir", S),
    ("kind", S), ("job_id", S), ("name", S), ("mtime", TS), ("filler_lines", L),
)

TX_COUNTERS = _struct(("ip", S), ("ts", TS), ("tx_bytes", L), ("received_ts", TS))

PROFILE_LINES = _struct(
    ("cloud", S), ("snapshot_ts", TS), ("ip", S), ("line_no", L), ("line", S),
)

VM_LISTINGS = _struct(
    ("cloud", S), ("snapshot_ts", TS), ("source", S), ("vm_id", S), ("pos", L),
    ("hostname", S), ("image", S), ("name", S), ("status", S), ("networks", S),
)

QUEUE_JOBS = _struct(
    ("snapshot_ts", TS), ("job_id", S), ("status", S), ("run_seconds", L),
    ("submit_dir", S),
)

CLOUD_STATUS = T.StructType(
    list(_struct(
        ("cloud", S), ("snapshot_ts", TS), ("enabled", B), ("current_vms", L),
        ("max_vms", L), ("host", S), ("port", L), ("hypervisor", S), ("available", B),
    ).fields)
    + [T.StructField("attrs", T.MapType(S, S), True)]
    + list(_struct(("target_vms", L), ("increment", L), ("sleep_min", L)).fields)
)

ACCEPTED_HOSTS = _struct(("cloud", S), ("ip", S))

CREDENTIALS = _struct(
    ("owner", S), ("snapshot_ts", TS), ("local_ttl_s", L), ("stored_ttl_s", L),
    ("not_before", TS), ("not_after", TS),
)

CAPTURE_LINES = _struct(
    ("capture_id", L), ("kind", S), ("cloud", S), ("captured_ts", TS),
    ("line_no", L), ("line", S),
)

LAUNCH_REQUESTS = _struct(
    ("request_id", L), ("requested_ts", TS), ("owner", S), ("image_name", S), ("cloud", S), ("image_url", S),
    ("cpus", L), ("ram_mb", L), ("boot_device", S), ("ssh_user", S), ("key_path", S), ("https_proxy", S),
)

LAUNCH_DEFAULTS = _struct(
    ("scope", S), ("scope_key", S), ("cloud", S), ("image_url", S), ("cpus", L), ("ram_mb", L),
    ("boot_device", S), ("ssh_user", S), ("key_path", S), ("https_proxy", S),
)

IMAGES = _struct(("image_name", S), ("url1", S), ("url2", S))

WORKSPACES = _struct(
    ("cloud", S), ("snapshot_ts", TS), ("vm_id", S), ("hostname", S), ("state", S), ("shutdown_ts", TS),
)

LAUNCHES = _struct(("launch_id", L), ("launched_ts", TS), ("hostname", S), ("image_url", S))

METRICS = _struct(
    ("entity", S), ("ts", TS), ("name", S), ("cluster", S), ("metric_group", S),
    ("value", L), ("unit", S), ("ttl_s", L),
)

TABLES = {
    "host_rounds": HOST_ROUNDS,
    "proc_snapshots": PROC_SNAPSHOTS,
    "sandbox_files": SANDBOX_FILES,
    "tx_counters": TX_COUNTERS,
    "profile_lines": PROFILE_LINES,
    "vm_listings": VM_LISTINGS,
    "queue_jobs": QUEUE_JOBS,
    "cloud_status": CLOUD_STATUS,
    "accepted_hosts": ACCEPTED_HOSTS,
    "credentials": CREDENTIALS,
    "capture_lines": CAPTURE_LINES,
    "launch_requests": LAUNCH_REQUESTS,
    "launch_defaults": LAUNCH_DEFAULTS,
    "images": IMAGES,
    "workspaces": WORKSPACES,
    "launches": LAUNCHES,
}

# Key columns shared by most fleet tables: a collection round of one cloud,
# and one host within it.
ROUND = ["cloud", "snapshot_ts"]
HOST = ["cloud", "snapshot_ts", "ip"]
