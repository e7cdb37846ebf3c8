"""Column expressions for process tagging, text fields, addresses and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload tests of the experiment profiles, applied to the trimmed command:
# (test, text). 'prefix' means "starts with", 'contains' a substring test.
PAYLOAD_PROFILES = {
    "belle_audit": ("prefix", "bash basf2exec.sh"),
    "belle_metrics": ("prefix", "basf2"),
    "atlas": ("contains", "athena.py"),
}
# A pilot is one batch-system starter process.
PILOT_PREFIX = "condor_starter"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_pilot(cmd: str | Column = "cmd") -> Column:
    """True for a pilot process: the trimmed command starts with the starter name."""
    return F.trim(_col(cmd)).startswith(PILOT_PREFIX)


def is_payload(profile: str | Column = "belle_metrics", cmd: str | Column = "cmd") -> Column:
    """True for a payload process under a named profile, or a given boolean Column.

    Tests are case-sensitive and literal (a '.' is a dot).
    """
    if isinstance(profile, Column):
        return profile
    if profile not in PAYLOAD_PROFILES:
        raise ValueError(f"unknown profile {profile!r}; use one of {sorted(PAYLOAD_PROFILES)}")
    test, text = PAYLOAD_PROFILES[profile]
    trimmed = F.trim(_col(cmd))
    return trimmed.startswith(text) if test == "prefix" else trimmed.contains(text)


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero, 0 when the divisor is 0 or NULL."""
    return F.when(F.coalesce(b, F.lit(0)) == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("div", a, b).cast("long"))


def pct(a: Column, b: Column) -> Column:
    """Whole-number percentage 100*a div b, truncated, uncapped, 0 on a zero divisor."""
    return int_div(a * F.lit(100), b)


def ws_tokens(s: str | Column) -> Column:
    """Whitespace-separated tokens of a text, with no empty tokens."""
    return F.filter(F.split(F.trim(_col(s)), r"\s+"), lambda t: t != "")


def ws_field(s: str | Column, i: int) -> Column:
    """The i-th (0-based) whitespace field of a text, NULL if there is none."""
    return F.get(ws_tokens(s), i)


def dirname(path: str | Column) -> Column:
    """Directory part of a path: text before the last '/', NULL without a '/'."""
    p = _col(path)
    return F.when(p.contains("/"), F.regexp_extract(p, r"^(.*)/[^/]*$", 1))


def first_word(s: str | Column) -> Column:
    """First white-space field of a text, NULL for a blank text.

    Equal to ``ws_field(s, 0)`` without splitting the whole text.
    """
    return F.nullif(F.regexp_extract(_col(s), r"^\s*(\S+)", 1), F.lit(""))


# The first argument of a command line (its second white-space field) when it holds a '/':
# group 1 is the text before its last '/'. Fields are taken whole, without trying shorter ones.
FIRST_ARGUMENT_DIR = r"^\s*+\S++\s++(\S*)/\S*+"


def first_argument_dir(cmd: str | Column = "cmd") -> Column:
    """Directory part of a command's first argument; NULL without an argument or a '/'.

    Equal to ``dirname(ws_field(cmd, 1))``, with one anchored regular
    expression instead of splitting the whole command line.
    """
    # Most commands have no '/' and are not worth an expression.
    return F.when(_col(cmd).contains("/"), F.get(F.regexp_extract_all(_col(cmd), F.lit(FIRST_ARGUMENT_DIR), F.lit(1)), 0))


def first_network_ip(networks: str | Column = "networks") -> Column:
    """First address of a provider network text: after the first '=', up to ',', ';' or blank."""
    return F.nullif(F.regexp_extract(_col(networks), r"^[^=]*=([^,; ]*)", 1), F.lit(""))


def ec2_hostname_ip(hostname: str | Column = "hostname") -> Column:
    """IP encoded in an EC2-style hostname 'ec2-a-b-c-d.<domain>', NULL otherwise."""
    return F.nullif(
        F.regexp_replace(
            F.regexp_extract(_col(hostname), r"ec2-(\d+)-(\d+)-(\d+)-(\d+)", 0),
            r"^ec2-(\d+)-(\d+)-(\d+)-(\d+)$", "$1.$2.$3.$4"),
        F.lit(""))


def local_ts(ts: str | Column, tz: str) -> Column:
    """Wall-clock time in zone ``tz`` of a UTC instant, as a timestamp."""
    return F.from_utc_timestamp(_col(ts), tz)
