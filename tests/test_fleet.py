import datetime as dt
from collections import defaultdict

import pytest

from vulnlake.operators import fleet as ops
from vulnlake.plans import fleet as jobs

from .oracle import assert_same_rows, rows_of_sql

CASES = [
    ("advisory_coverage", jobs.advisory_coverage, jobs.ADVISORY_COVERAGE_SQL),
    ("cvss_by_package", jobs.cvss_by_package, jobs.CVSS_BY_PACKAGE_SQL),
    ("cwe_breakdown", jobs.cwe_breakdown, jobs.CWE_BREAKDOWN_SQL),
    ("duplicate_findings", jobs.duplicate_findings, jobs.DUPLICATE_FINDINGS_SQL),
    ("exposure_by_vulnerability", jobs.exposure_by_vulnerability, jobs.EXPOSURE_BY_VULNERABILITY_SQL),
    ("fixable_latest_findings", jobs.fixable_latest_findings, jobs.FIXABLE_LATEST_FINDINGS_SQL),
    ("flavor_coverage", jobs.flavor_coverage, jobs.FLAVOR_COVERAGE_SQL),
    ("layer_attribution", jobs.layer_attribution, jobs.LAYER_ATTRIBUTION_SQL),
    ("library_version_spread", jobs.library_version_spread, jobs.LIBRARY_VERSION_SPREAD_SQL),
    ("new_and_resolved_findings", jobs.new_and_resolved_findings, jobs.NEW_AND_RESOLVED_FINDINGS_SQL),
    ("package_run_history", jobs.package_run_history, jobs.PACKAGE_RUN_HISTORY_SQL),
    ("report_total_mismatch", jobs.report_total_mismatch, jobs.REPORT_TOTAL_MISMATCH_SQL),
    ("report_drift", jobs.report_drift, jobs.REPORT_DRIFT_SQL),
    ("severity_daily_counts", jobs.severity_daily_counts, jobs.SEVERITY_DAILY_COUNTS_SQL),
    ("stale_packages", jobs.stale_packages, jobs.STALE_PACKAGES_SQL),
    ("top_vulnerable_libraries", jobs.top_vulnerable_libraries, jobs.TOP_VULNERABLE_LIBRARIES_SQL),
    ("vendor_severity_disagreement", jobs.vendor_severity_disagreement, jobs.VENDOR_SEVERITY_DISAGREEMENT_SQL),
    ("warehouse_orphans", jobs.warehouse_orphans, jobs.WAREHOUSE_ORPHANS_SQL),
    ("finding_lifetimes", jobs.finding_lifetimes, jobs.FINDING_LIFETIMES_SQL),
    ("flavor_switch_effects", jobs.flavor_switch_effects, jobs.FLAVOR_SWITCH_EFFECTS_SQL),
    ("library_upgrade_plan", jobs.library_upgrade_plan, jobs.LIBRARY_UPGRADE_PLAN_SQL),
    ("monthly_fleet_posture", jobs.monthly_fleet_posture, jobs.MONTHLY_FLEET_POSTURE_SQL),
    ("recheck_findings", jobs.recheck_findings, jobs.RECHECK_FINDINGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_equivalent_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_monthly_distinct_estimate_within_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["month"]: r for r in jobs.approx_distinct_vulnerabilities_monthly(spark, folder).collect()}
    want = rows_of_sql(folder, jobs.DISTINCT_VULNERABILITIES_MONTHLY_EXACT_SQL)
    assert len(got) == len(want)
    for month, exact, findings in want:
        month = month.date() if isinstance(month, dt.datetime) else month
        row = got[month]
        assert row["findings"] == findings
        assert abs(row["distinct_vulnerabilities"] - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_age_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    ages = defaultdict(list)
    for sev, age in rows_of_sql(folder, jobs.VULNERABILITY_AGES_SQL):
        ages[sev].append(float(age))
    got = {r["severity"]: r for r in jobs.vulnerability_age_quantiles(spark, folder).collect()}
    assert set(got) == set(ages)
    for sev, values in ages.items():
        values.sort()
        n = len(values)
        assert got[sev]["n"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            value = got[sev][col]
            lo = sum(v < value - 1e-9 for v in values)
            hi = sum(v <= value + 1e-9 for v in values)
            target = q * n
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack


def test_duplicates_and_disagreement_small(spark):
    vulns = spark.createDataFrame(
        [(1, 10, "CVE-1", "a", "1.0", "", "HIGH", {"nvd": 3, "ghsa": 4}),
         (2, 10, "CVE-1", "a", "1.0", "", "high", {"nvd": 3}),
         (3, 10, "CVE-1", "a", "1.0", "/x", "LOW", {}),
         (4, 11, "CVE-1", "a", "1.0", "", "MEDIUM", {"redhat": 9})],
        "id long, scan_id long, vulnerability_id string, pkg_name string, installed_version string, "
        "pkg_path string, severity string, vendor_severity map<string,int>")
    dup = [tuple(r) for r in ops.duplicate_findings(vulns).collect()]
    assert dup == [(10, "CVE-1", "a", "1.0", "", 2, 1)]
    dis = sorted(tuple(r) for r in ops.vendor_severity_disagreement(vulns).collect())
    assert dis == [(1, "ghsa", "CRITICAL", "HIGH")]
