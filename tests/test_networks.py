"""Busy address ranges and client periods against direct computation; addresses are made up."""

import ipaddress
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cdnlens.functions.address import first_address, ipv4_bits, ipv6_bits
from cdnlens.operators import networks
from cdnlens.operators.json_schema import inferred_json_schema
from cdnlens.plans import networks as jobs
from cdnlens.sources.files import scan_csv, scan_json, scan_text

SPELLINGS = """10.0.0.1 0.0.0.0 255.255.255.255 256.1.1.1 01.2.3.4 1.2.3 1.2.3.4.5 1.2.3.4. :: ::1 1:: 2001:db8::1
2001:DB8:0:0:0:0:0:1 2001:0db8::0001 1:2:3:4:5:6:7:8 1:2:3:4:5:6:7:8:9 1:2:3:4:5:6:7:: ::2:3:4:5:6:7:8 1::2::3
::: 1:::2 :1:2:3:4:5:6:7 1:2:3:4:5:6:7: 12345:: g:: ::ffff:1.2.3.4 1:2:3:4:5:6:1.2.3.4 ::1.2.3.256 1.2.3.4:: - host
1:2:3:4:5:6:7:8:: ::1:2:3:4:5:6:7:8""".split() + ["", " 1.2.3.4", "1.2.3.4\n"]


def parsed(text):
    try:
        return ipaddress.ip_address(text)
    except ValueError:
        return None


def test_addresses_are_read_as_python_reads_them(spark):
    rows = spark.createDataFrame([(t,) for t in SPELLINGS], "ip string").select(
        "ip", F.coalesce(ipv4_bits(F.col("ip")), ipv6_bits(F.col("ip"))).alias("bits")
    )
    for r in rows.select("ip", "bits", first_address(F.col("bits")).alias("shown")).collect():
        address = parsed(r["ip"])
        assert r["bits"] == (address and f"{int(address):0{address.max_prefixlen}b}"), r["ip"]
        if address and address.version == 6:
            assert r["shown"] == ":".join(re.findall("....", f"{int(address):032x}"))
        elif address:
            assert r["shown"] == str(address)


def busy(ips, percent=1):
    left = [a for a in map(parsed, ips) if a]
    total, everyone, found = len(left), list(left), set()
    for bits in range(128, -1, -1):
        groups = {}
        for a in left:
            if bits <= a.max_prefixlen:
                groups.setdefault(ipaddress.ip_network((a, bits), strict=False), []).append(a)
        taken = {net for net, own in groups.items() if 100 * len(own) >= percent * total}
        for net in taken:
            inside = sum(a.version == net.version and a in net for a in everyone)
            first = net.network_address
            found.add((first.version, first.exploded, bits, len(groups[net]), inside))
        left = [a for a in left if bits > a.max_prefixlen
                or ipaddress.ip_network((a, bits), strict=False) not in taken]
    return found


def test_busy_networks_agree_with_a_pass_over_all_lengths(spark):
    rng = random.Random(2)
    ips = ["10.1.2.3"] * 30 + ["2001:db8::5", "2001:DB8:0::5"] * 10 + ["nonsense"] * 50 + [None]
    ips += [f"10.{rng.randrange(4)}.{rng.randrange(256)}.{rng.randrange(256)}" for _ in range(500)]
    ips += [f"2001:db8:{rng.randrange(3)}::{rng.randrange(9999):x}" for _ in range(200)]
    access = spark.createDataFrame([(i,) for i in ips], "ip string")
    for percent in (1, 7):
        found = {tuple(r) for r in networks.busy_networks(access, percent).collect()}
        assert found == busy([i for i in ips if i], percent)
        assert sum(r[3] for r in found) <= 750
    assert networks.busy_networks(access.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_clients_of_every_period_are_close(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    clients, requests = {}, Counter()
    for r in spark.read.parquet(f"{data_dir}/access_log.parquet").select("day", "ip").collect():
        if r["day"] != "19700101":
            clients.setdefault(r["day"], set()).add(r["ip"])
            requests[r["day"]] += 1
    days = sorted(clients)
    found = {(r[0], r[1]): (r[2], r[3]) for r in jobs.clients_over_any_period(spark, data_dir).collect()}
    assert len(found) == len(days) * (len(days) + 1) // 2
    for (first, last), (number, estimate) in found.items():
        period = [d for d in days if first <= d <= last]
        exact = len(set().union(*(clients[d] for d in period)))
        assert number == sum(requests[d] for d in period) and abs(estimate - exact) <= 0.05 * exact


def test_summaries_of_late_requests_merge(spark):
    rows = [("20250301", "a"), ("20250301", "b"), ("20250302", "a"), ("20250301", "c"), ("20250301", "a")]
    access = spark.createDataFrame(rows, "day string, ip string")
    parts = [networks.client_summaries(access.where(F.col("ip") != "c")),
             networks.client_summaries(access.where(F.col("ip") == "c"))]
    merged = networks.merged_summaries(parts)
    assert tuple(networks.clients_between(merged, "20250301", "20250302").first()) == (5, 3)
    assert tuple(networks.clients_between(merged, "20250302", "20250302").first()) == (1, 1)
    assert tuple(networks.clients_between(merged, "20250401", "20250402").first()) == (0, 0)


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (['{"name": "a"}', '{"Name": 1}'], "struct<Name:bigint,name:string>"),
        (['{"a": 1}', ""], "struct<_corrupt_record:string,a:bigint>"),
        (['[{"x": 1}]', '{"a": 1.5}', '{"a": 2}'], "struct<_corrupt_record:string,a:double>"),
        (['{"a": null}', '{"b": {"z": 1, "c": true}}'], "struct<a:string,b:struct<c:boolean,z:bigint>>"),
        (['{"a": [1, 2.5]}', '{"a": []}', '{"b": 1}', '{"b": "x"}'], "struct<a:array<double>,b:string>"),
        (['{"OBJECT<": {"a b": 1}}', "{}"], "struct<OBJECT<:struct<a b:bigint>>"),
        ([], "struct<>"),
    ],
)
def test_inferred_schema_keeps_every_key(spark, lines, expected):
    schema = inferred_json_schema(spark.createDataFrame([(x,) for x in lines], "value string"))
    assert schema.simpleString() == expected


def test_files_read_by_format(spark, workdir):
    people = spark.createDataFrame([("a", 1), ("b", 2)], "name string, age bigint")
    people.write.json(f"{workdir}/json")
    people.write.option("header", True).csv(f"{workdir}/csv")
    assert sorted(map(tuple, scan_json(spark, f"{workdir}/json").select("name", "age").collect())) == [("a", 1), ("b", 2)]
    assert sorted(map(tuple, scan_csv(spark, f"{workdir}/csv").collect())) == [("a", 1), ("b", 2)]
    assert scan_text(spark, f"{workdir}/json").count() == 2
