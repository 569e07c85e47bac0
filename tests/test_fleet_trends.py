"""Trends and upgrade plans over a small warehouse with rows worked out by hand."""

import datetime as dt

import pytest

from vulnlake.operators import fleet as ops


def day(month, number):
    return dt.datetime(2024, month, number)


@pytest.fixture(scope="module")
def warehouse(spark):
    packages = spark.createDataFrame(
        [(1, day(1, 5), "pkgs/core", "1.0.0-upstream"), (2, day(1, 20), "pkgs/core", "1.1.0-upstream"),
         (3, day(2, 3), "pkgs/core", "1.2.0-upstream"), (4, day(4, 9), "pkgs/core", "1.3.0-upstream"),
         (5, day(2, 1), "pkgs/core", "1.2.0-unicorn"), (6, day(4, 1), "pkgs/core", "nightly-1")],
        "id long, created_at timestamp, name string, tag string")
    # Run 3 has no scans, run 4 has two.
    scans = spark.createDataFrame([(11, 1), (12, 2), (14, 4), (24, 4), (15, 5), (16, 6)], "id long, package_id long")
    scans = scans.selectExpr("id", "package_id", "timestamp'2024-04-10' as created_at")
    vulns = spark.createDataFrame(
        [(1, 11, "CVE-1", "musl", "HIGH", "1.10"), (2, 11, "CVE-2", "musl", "LOW", ""),
         (3, 12, "CVE-2", "musl", "LOW", ""),
         (4, 14, "CVE-1", "musl", "HIGH", "1.9"), (5, 24, "CVE-1", "musl", "high", "1.10"),
         (6, 24, "CVE-2", "musl", "CRITICAL", "soon"), (7, 24, "CVE-3", "zlib", "LOW", ""),
         (8, 15, "CVE-2", "musl", "HIGH", "1.0"), (9, 15, "CVE-4", "musl", "CRITICAL", "1"),
         (10, 16, "CVE-9", "musl", "CRITICAL", "2")],
        "id long, scan_id long, vulnerability_id string, pkg_name string, severity string, fixed_version string")
    return packages, scans, vulns.selectExpr("*", "'alpine' as type")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_finding_that_returns_starts_a_new_lifetime(warehouse):
    core = ("core", "Upstream")
    got = [r for r in rows(ops.finding_lifetimes(*warehouse)) if r[1] == "Upstream"]
    assert got == [
        (*core, "CVE-1", "musl", 1, day(1, 5), 1, day(1, 20)),
        (*core, "CVE-1", "musl", 4, day(4, 9), 1, None),
        (*core, "CVE-2", "musl", 1, day(1, 5), 3, None),
        (*core, "CVE-3", "zlib", 4, day(4, 9), 1, None)]


def test_switching_flavors_is_counted_both_ways(warehouse):
    assert rows(ops.flavor_switch_effects(*warehouse)) == [
        ("core", "Unicorn", "Upstream", 1, 1, 1), ("core", "Upstream", "Unicorn", 1, 1, 1)]


def test_upgrade_target_is_the_highest_fix_in_version_order(warehouse):
    assert rows(ops.library_upgrade_plan(*warehouse)) == [
        ("core", "Unicorn", "alpine", "musl", "1.0", 2, 0, 2), ("core", "Upstream", "alpine", "musl", "1.10", 2, 1, 1)]


def test_a_run_stays_in_force_until_a_later_month_replaces_it(warehouse):
    got = rows(ops.monthly_fleet_posture(*warehouse))
    assert [(r[0].month, *r[2:]) for r in got] == [
        (1, "Upstream", 2, 0, 0), (2, "Unicorn", 5, 1, 1), (2, "Upstream", 3, 0, 0), (3, "Unicorn", 5, 1, 1),
        (3, "Upstream", 3, 0, 0), (4, "Unicorn", 5, 1, 1), (4, "Upstream", 4, 1, 1)]


def test_empty_tables_give_no_rows(warehouse):
    empty = [df.limit(0) for df in warehouse]
    for job in (ops.finding_lifetimes, ops.flavor_switch_effects, ops.library_upgrade_plan, ops.monthly_fleet_posture):
        assert job(*empty).count() == 0
