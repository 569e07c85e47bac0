import datetime as dt

import pytest

from vulnlake.operators import dashboards as ops
from vulnlake.plans import dashboards as jobs

from .oracle import assert_same_rows

UTC = dt.timezone.utc


def ts(month, day, hour, minute):
    return dt.datetime(2024, month, day, hour, minute, tzinfo=UTC)


@pytest.fixture(scope="module")
def small(spark):
    """A hand-made warehouse that exercises every dashboard subtlety."""
    packages = spark.createDataFrame(
        [(1, "pkgs/core", "1.0.0-upstream"), (2, "pkgs/core", "1.1.0-upstream"),
         (3, "pkgs/private/core", "1.1.0-unicorn-upstream"), (4, "pkgs/chat", "2.0.0-registry1"),
         (5, "pkgs/chat", "2.1.0-registry1"), (6, "pkgs/chat", "2.1.0-dev"), (7, "solo", "0.1.0-unicorn")],
        "id long, name string, tag string")
    scans = spark.createDataFrame(
        [(10, 1, ts(1, 1, 10, 0)), (20, 2, ts(1, 2, 10, 0)), (30, 3, ts(1, 3, 23, 59)),
         (31, 3, ts(1, 4, 0, 1)), (40, 4, ts(1, 5, 10, 0)), (60, 6, ts(1, 6, 10, 0)), (70, 7, ts(1, 7, 10, 0))],
        "id long, package_id long, created_at timestamp")
    sev = [(10, "HIGH"), (10, "HIGH"), (10, "CRITICAL"), (20, "HIGH"), (20, "LOW"), (30, "CRITICAL"),
           (31, "HIGH"), (31, "High"), (40, "HIGH"), (60, "CRITICAL"), (70, "MEDIUM"), (999, "CRITICAL")]
    vulns = spark.createDataFrame([(i, s, v) for i, (s, v) in enumerate(sev)],
                                  "id long, scan_id long, severity string")
    return packages, scans, vulns


def test_history_by_short_name(small):
    rows = {tuple(r) for r in ops.critical_high_by_package(*small).collect()}
    assert rows == {("chat", 1, 0, 1), ("core", 4, 2, 6), ("solo", 0, 0, 0)}


def test_history_by_full_name_repeats_short_names(small):
    rows = sorted(tuple(r) for r in ops.critical_high_by_flavor(*small).collect())
    assert rows == [("chat", 1, 0, "Registry1"), ("core", 1, 1, "Upstream"),
                    ("core", 3, 1, "Upstream"), ("solo", 0, 0, "Unicorn")]


def test_newest_run_per_date(small):
    rows = sorted(tuple(r) for r in ops.compare_latest_flavors(*small).collect())
    assert rows == [("core", "Upstream", dt.date(2024, 1, 3), 1, 1, 2),
                    ("core", "Upstream", dt.date(2024, 1, 4), 1, 1, 2),
                    ("solo", "Unicorn", dt.date(2024, 1, 7), 0, 0, 0)]


def test_flavor_rules_are_case_sensitive(spark):
    packages = spark.createDataFrame(
        [(1, "a/x", "1-UPSTREAM"), (2, "a/x", "1-unicorn-upstream"), (3, "a/", "1-registry1-fips"),
         (4, "a/y", "1-dev")], "id long, name string, tag string")
    rows = {tuple(r) for r in ops.flavored_packages(packages).collect()}
    assert rows == {(2, "a/x", "x", "1-unicorn-upstream", "Upstream"),
                    (3, "a/", "", "1-registry1-fips", "Registry1")}


def test_severity_buckets_add_up(small):
    rows = {r["package_id"]: r for r in ops.severity_reports(*small).collect()}
    assert rows[3]["high"] == 1 and rows[3]["info"] == 1 and rows[3]["total"] == 3
    assert rows[5]["total"] == 0
    for r in rows.values():
        assert r["critical"] + r["high"] + r["medium"] + r["low"] + r["info"] == r["total"]


def test_mark_latest_ties(spark):
    scans = spark.createDataFrame([(1, 1, ts(1, 1, 0, 0)), (2, 1, ts(1, 1, 0, 0)),
                                   (3, 1, ts(1, 1, 0, 0) - dt.timedelta(1))],
                                  "id long, package_id long, created_at timestamp")
    rows = {r["scan_id"]: r["is_latest"] for r in ops.mark_latest_scans(scans).collect()}
    assert rows == {1: True, 2: True, 3: False}


CASES = [
    ("flavored_packages", jobs.flavored_packages, jobs.FLAVORED_PACKAGES_SQL),
    ("latest_package_ids", jobs.latest_package_ids, jobs.LATEST_PACKAGE_IDS_SQL),
    ("latest_scan_times", jobs.latest_scan_times, jobs.LATEST_SCAN_TIMES_SQL),
    ("mark_latest_scans", jobs.mark_latest_scans, jobs.MARK_LATEST_SCANS_SQL),
    ("latest_package_scans", jobs.latest_package_scans, jobs.LATEST_PACKAGE_SCANS_SQL),
    ("package_findings", jobs.package_findings, jobs.PACKAGE_FINDINGS_SQL),
    ("critical_high_by_package", jobs.critical_high_by_package, jobs.CRITICAL_HIGH_BY_PACKAGE_SQL),
    ("critical_high_by_flavor", jobs.critical_high_by_flavor, jobs.CRITICAL_HIGH_BY_FLAVOR_SQL),
    ("compare_latest_flavors", jobs.compare_latest_flavors, jobs.COMPARE_LATEST_FLAVORS_SQL),
    ("severity_reports", jobs.severity_reports, jobs.SEVERITY_REPORTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_equivalent_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)
