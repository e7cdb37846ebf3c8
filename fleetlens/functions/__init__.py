"""Column expressions shared by the operators. All are built-in Spark functions."""

from fleetlens.functions.columns import (
    PAYLOAD_PROFILES,
    dirname,
    ec2_hostname_ip,
    first_argument_dir,
    first_network_ip,
    first_word,
    int_div,
    is_pilot,
    is_payload,
    local_ts,
    pct,
    ws_field,
    ws_tokens,
)

__all__ = [
    "PAYLOAD_PROFILES", "dirname", "ec2_hostname_ip", "first_argument_dir", "first_network_ip", "first_word", "int_div",
    "is_pilot", "is_payload", "local_ts", "pct", "ws_field", "ws_tokens",
]
