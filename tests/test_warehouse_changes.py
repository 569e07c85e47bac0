import datetime as dt

import pytest
from pyspark.sql import functions as F

from vulnlake import tables
from vulnlake.functions import json_columns
from vulnlake.operators import lookups, retention
from vulnlake.plans import warehouse as jobs

from .oracle import assert_same_rows

NOW = dt.datetime(2025, 1, 2, 3, 4, 5)


@pytest.mark.parametrize("name", ["lookup_reports", "retention_candidates", "prune_package_versions",
                                  "package_config_fields", "image_build_times"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    n = assert_same_rows(getattr(jobs, name)(spark, folder), folder, getattr(jobs, name.upper() + "_SQL"))
    assert n > 0


def test_lookup_reports_names_unknown_ids(spark, sf001):
    reports = tables.load(spark, sf001, "reports")
    assert lookups.lookup_reports(reports, [1, 1, 2]).count() == 2
    with pytest.raises(lookups.UnknownIdError, match="987654321"):
        lookups.lookup_reports(reports, [1, 987654321])


def test_scans_with_findings_matches_brute_force(spark, sf001):
    scans, vulns = tables.load_many(spark, sf001, "scans", "vulnerabilities")
    got = {r.scan_id: [tuple(f) for f in r.findings] for r in lookups.scans_with_findings(scans, vulns).collect()}
    want = {r.id: [] for r in scans.collect()}
    for v in vulns.collect():
        if v.scan_id in want:
            want[v.scan_id].append((v.id, v.vulnerability_id, v.pkg_name, v.severity))
    assert got == {k: sorted(v) for k, v in want.items()}
    some = sorted(want)[:3]
    assert {r.scan_id for r in lookups.scans_with_findings(scans, vulns, some).collect()} == set(some)
    with pytest.raises(lookups.UnknownIdError):
        lookups.scans_with_findings(scans, vulns, [some[0], -5])


@pytest.fixture(scope="module")
def tiny(spark):
    packages = spark.createDataFrame(
        [(1, "pkgs/a", "1.0.0"), (2, "pkgs/a", "2.0.0"), (3, "pkgs/a", None), (4, "other/pkgs/a", "1.0.0"),
         (5, "pkgs/b", "1.0.0"), (6, "pkgs/c", "9")], "id long, name string, tag string")
    scans = spark.createDataFrame([(10, 1), (20, 2), (30, 3), (40, 4), (50, 5), (60, 6)], "id long, package_id long")
    vulns = spark.createDataFrame([(100, 10), (101, 10), (200, 20), (500, 50), (999, 77)], "id long, scan_id long")
    keep = spark.createDataFrame([("pkgs/a", ["2.0.0"]), ("pkgs/b", []), ("pkgs/c", ["9", None])],
                                 "name string, tags array<string>")
    return keep, packages, scans, vulns


def test_retention_rules(tiny):
    got = {(r.table_name, r.row_id) for r in retention.retention_candidates(*tiny).collect()}
    # exact name only, null tag kept, empty list keeps all, orphan finding untouched
    assert got == {("packages", 1), ("scans", 10), ("vulnerabilities", 100), ("vulnerabilities", 101)}


def test_pruned_tables_leave_no_orphans(tiny):
    kept = retention.pruned_tables(*tiny)
    pk = {r.id for r in kept["packages"].collect()}
    sc = kept["scans"].collect()
    assert pk == {2, 3, 4, 5, 6}
    assert all(r.package_id in pk for r in sc)
    assert {r.id for r in kept["vulnerabilities"].collect()} == {200, 500, 999}


def test_json_columns_round_trip_exactly(spark, sf001):
    vulns = tables.load(spark, sf001, "vulnerabilities")
    back = json_columns.from_relational(json_columns.to_relational(vulns))
    assert back.columns == vulns.columns
    assert sorted(back.collect()) == sorted(vulns.collect())


def test_bad_json_text_is_an_error(spark, sf001):
    rel = json_columns.to_relational(tables.load(spark, sf001, "vulnerabilities").limit(5))
    broken = rel.withColumn("cvss_json", F.lit('{"nvd": {"V3Score": '))
    with pytest.raises(Exception, match="(?i)malformed|parse|json"):
        json_columns.from_relational(broken).collect()
