"""Launch audit, launch history and the VM list on small made-up captures.

Clouds, image URLs, hostnames, users and credential lifetimes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from fleetlens.operators import launches as L
from fleetlens.schemas import (CAPTURE_LINES, CLOUD_STATUS, CREDENTIALS, IMAGES, LAUNCH_DEFAULTS, LAUNCH_REQUESTS,
                               VM_LISTINGS)

T0 = dt.datetime(2026, 3, 6, 12, 0)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def status(cloud, at, hypervisor="kvm", available=True):
    return (cloud, at, True, 1, 1, f"head.{cloud}", None, hypervisor, available, {}, 1, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    lines = [
        (1, "launch_log", "vela-1", T0, 1,
         "Attempting to boot https://repo.example/images/__hypervisor__/belle.img, CPUs=2, RAM=2048MB, Lifetime=60"),
        (1, "launch_log", "vela-1", T0, 2, "Creating workspace ..."),
        (1, "launch_log", "vela-1", T0, 3, "  Hostname: vm-a.vela-1.example"),
        (1, "launch_log", "vela-1", T0, 4, "Attempting to boot http://repo.example/images/plain.img, CPUs=4"),
        (1, "launch_log", "vela-1", T0, 5, "Attempting to boot , CPUs=1"),
        (2, "launch_log", "nowhere", T0, 1, "Attempting to boot http://repo.example/images/x.img, CPUs=1"),
        (3, "workspace_status", "vela-1", T0, 1, "[*] - Workspace #3. 10.0.0.3 [ vm-a.vela-1.example ]"),
        (3, "workspace_status", "vela-1", T0, 2, "      State: Running"),
        (3, "workspace_status", "vela-1", T0, 3, "      Shutdown time: Fri Mar 6 10:00:00 UTC 2026"),
        (3, "workspace_status", "vela-1", T0, 4, "      Termination time: Fri Mar 6 11:00:00 UTC 2026"),
        (3, "workspace_status", "vela-1", T0, 5, "[*] - Workspace #4. 10.0.0.4 [ vm-b.vela-1.example ]"),
        (3, "workspace_status", "vela-1", T0, 6, "      State: Propagating"),
        (3, "workspace_status", "vela-1", T0, 7, "      Termination time: Fri Mar 6 11:00:00 UTC 2026"),
        (4, "workspace_status", "lyra-2", T0, 1, "[*] - Workspace #1. 10.0.1.1 [ vm-c.lyra-2.example ]"),
        (4, "workspace_status", "lyra-2", T0, 2, "      State: Running"),
    ]
    capture_lines = spark.createDataFrame(lines, CAPTURE_LINES)
    cloud_status = spark.createDataFrame([status("VELA-1", ts(-5)), status("vela-1", ts(-5)),
                                          status("lyra-2", ts(-5), available=False)], CLOUD_STATUS)
    credentials = spark.createDataFrame([("u", ts(-10), 200, 0, ts(-9999), ts(9999))], CREDENTIALS)
    listings = spark.createDataFrame([
        ("vela-1", ts(-15), "scheduler", "uuid-4", 4, "vm-uuid-4.vela-1.example", "batch-img", None, None, None),
        ("vela-1", ts(15), "scheduler", "uuid-3", 3, "vm-uuid-3.vela-1.example", "later-img", None, None, None),
    ], VM_LISTINGS)
    return capture_lines, cloud_status, credentials, listings


def test_launch_audit_rules(tables):
    lines, cloud_status, credentials, _ = tables
    audit = L.launch_log_audit(L.launch_requests(lines), cloud_status, credentials, owner="u")
    got = {(r["capture_id"], r["line_no"]): r for r in audit.collect()}
    first = got[(1, 1)]
    assert first["image_url"] == "https://repo.example/images/kvm/belle.img"
    assert (first["cpus"], first["ram_mb"], first["lifetime_min"]) == (2, 2048, 60)
    assert (first["boot_device"], first["blank_device"]) == ("hda", "hdb")
    assert first["key_path"] == "/root/.ssh/authorized_keys"
    assert first["credential_left_s"] == 200 - 600
    assert first["error"] == "needs_credential"
    plain = got[(1, 4)]
    assert (plain["image_url"], plain["cpus"], plain["ram_mb"], plain["lifetime_min"], plain["error"]) == (
        "http://repo.example/images/plain.img", 4, 1024, 10080, None)
    assert got[(1, 5)]["error"] == "missing_input"
    assert got[(2, 1)]["error"] == "unknown_cloud"


def test_no_credential_error_without_an_owner(tables):
    lines, cloud_status, credentials, _ = tables
    audit = L.launch_log_audit(L.launch_requests(lines), cloud_status, credentials)
    assert {(r["credential_left_s"], r["error"]) for r in audit.collect() if r["image_url"] and "belle" in r["image_url"]} == {(None, None)}


def test_query_style_marks_images_for_both_hypervisors(spark, tables):
    _, cloud_status, credentials, _ = tables
    # Made-up launch lines naming catalogued images.
    lines = spark.createDataFrame([(9, "launch_log", "vela-1", T0, i, f"Attempting to boot {name}, CPUs=1")
                                   for i, name in enumerate(["any", "kvm-only"])], CAPTURE_LINES)
    images = spark.createDataFrame([("any", "http://repo.example/a.img", None, "kvm,xen"),
                                    ("kvm-only", "http://repo.example/k.img", None, "kvm")],
                                   "image_name string, url1 string, url2 string, hypervisors string")
    audit = L.launch_log_audit(L.launch_requests(lines), cloud_status, credentials, url_style="query", images=images)
    assert {r["line_no"]: r["image_url"] for r in audit.collect()} == {
        0: "http://repo.example/a.img?hypervisor=kvm", 1: "http://repo.example/k.img"}


def test_launch_audit_user_defaults(tables):
    lines, cloud_status, credentials, _ = tables
    audit = L.launch_log_audit(L.launch_requests(lines), cloud_status, credentials,
                           user_defaults={"ssh_user": "alice", "boot_device": "sda1", "https_proxy": "/tmp/p"}, owner="u")
    first = [r for r in audit.collect() if (r["capture_id"], r["line_no"]) == (1, 1)][0]
    assert first["key_path"] == "/home/alice/.ssh/authorized_keys"
    assert (first["boot_device"], first["blank_device"]) == ("sda1", "sda2")
    assert first["error"] is None
    with pytest.raises(ValueError):
        L.launch_log_audit(L.launch_requests(lines), cloud_status, credentials, user_defaults={"colour": "red"})


def test_named_images_resolve_through_the_catalogue(spark, tables):
    _, cloud_status, credentials, _ = tables
    # Made-up launch lines naming catalogued images instead of giving URLs.
    lines = spark.createDataFrame([
        (9, "launch_log", "vela-1", T0, 1, "Attempting to boot belle-base, CPUs=1"),
        (9, "launch_log", "vela-1", T0, 2, "Attempting to boot atlas-base, CPUs=1"),
        (9, "launch_log", "vela-1", T0, 3, "Attempting to boot missing-image, CPUs=1"),
    ], CAPTURE_LINES)
    images = spark.createDataFrame([
        ("belle-base", "http://repo.example/belle.img", "http://mirror.example/belle.img"),
        ("atlas-base", "http://repo.example/atlas.img", None),
    ], "image_name string, url1 string, url2 string")
    got = {r["line_no"]: (r["image_url"], r["error"]) for r in
           L.launch_log_audit(L.launch_requests(lines), cloud_status, credentials, images=images).collect()}
    assert got == {1: ("http://mirror.example/belle.img", None), 2: ("http://repo.example/atlas.img", None),
                   3: (None, "unknown_image")}


def test_each_setting_comes_from_the_first_layer_that_has_it(spark, tables):
    _, cloud_status, credentials, _ = tables
    none = (None,) * 8

    def request(n, owner="u", image=None, at=0.0, **own):
        names = ["cloud", "image_url", "cpus", "ram_mb", "boot_device", "ssh_user", "key_path", "https_proxy"]
        return (n, ts(at), owner, image, *[own.get(c) for c in names])

    requests = spark.createDataFrame([
        request(1, cloud="Vela-1", image_url="http://x/own.img", cpus=9, boot_device="sda1", ssh_user="root", key_path=""),
        request(1, cloud="Vela-1", image_url="http://x/own.img", cpus=9, boot_device="sda1", ssh_user="root", key_path=""),
        request(2), request(3, owner="stranger"), request(4, image="named", https_proxy="/tmp/p"),
        request(5, image="no-url"), request(6, image="absent"), request(7, cloud="nowhere"),
        request(8, cloud="vela-1", image="named"), request(9, cloud="vela-1", image="named", at=-8), request(10, at=-60)], LAUNCH_REQUESTS)
    defaults = spark.createDataFrame([
        ("user", "u", None, "http://x/__hypervisor__/user.img", None, 11, *none[:4]),
        ("cloud", "vela-1", None, "http://x/cloud.img", 22, 22, None, "ops", None, None),
        ("system", "", "vela-1", "http://x/system.img", 33, 33, None, "root", "/keys", "")], LAUNCH_DEFAULTS)
    images = spark.createDataFrame([("named", "http://x/1.img", "https://x/2.img"), ("no-url", None, None)], IMAGES)
    got = {r["request_id"]: r for r in L.launch_audit(requests, defaults, images, cloud_status, credentials).collect()}
    assert len(got) == 10

    def shown(n, *names):
        return tuple(got[n][c] for c in names)

    assert shown(1, "cloud", "image_url", "cpus", "ram_mb", "ssh_user", "boot_device", "blank_device", "key_path", "error") == (
        "Vela-1", "http://x/own.img", 9, 11, "root", "sda1", "sda2", "/keys", None)
    # User, cloud and system defaults in turn.
    assert shown(2, "cloud", "image_url", "cpus", "ram_mb", "ssh_user", "boot_device", "key_path") == (
        "vela-1", "http://x/kvm/user.img", 22, 11, "ops", "hda", "/keys")
    assert shown(3, "image_url", "ram_mb", "credential_left_s") == ("http://x/cloud.img", 22, None)
    assert shown(4, "image_url", "error") == ("https://x/2.img", None)
    assert [got[n]["error"] for n in (5, 6, 7, 8)] == ["unknown_image", "unknown_image", "unknown_cloud", "needs_credential"]
    # The catalog is as of the request, and so is the credential: 200 s left two minutes before.
    assert shown(9, "credential_left_s", "error") == (200 - 120, "unknown_cloud") and got[10]["error"] == "unknown_cloud"
    bare = spark.createDataFrame([], LAUNCH_DEFAULTS)
    alone = {r["request_id"]: r for r in L.launch_audit(requests, bare, images, cloud_status, credentials).collect()}
    assert alone[2]["error"] == "missing_input" and (alone[2]["cpus"], alone[2]["ram_mb"]) == (1, 1024)
