import csv
import glob
import json
import os

import pytest
from vulnlake.plans import export, reports as jobs
from vulnlake.sources import reports as src

from .oracle import assert_same_rows

# Report bodies below are made up for the tests.
THREE_RESULTS = json.dumps({
    "SchemaVersion": 2, "CreatedAt": "2024-05-08T23:54:00.123456789Z", "ArtifactName": "reg/app:1",
    "Results": [
        {"Target": "t0", "Class": "os-pkgs", "Type": "alpine",
         "Vulnerabilities": [{"VulnerabilityID": "CVE-1", "PkgName": "a", "Severity": "HIGH",
                              "CVSS": {"nvd": {"V3Score": 7.5}}, "PublishedDate": "2020-01-02T03:04:05Z"}]},
        {"Target": "t1", "Vulnerabilities": None},
        {"Target": "t2", "Vulnerabilities": [{"VulnerabilityID": "CVE-2"}, {"VulnerabilityID": "CVE-3",
                                                                            "Description": 'say "hi", ok'}]},
    ]})


@pytest.fixture(scope="module")
def landed(spark):
    rows = [("a.json", THREE_RESULTS),
            ("b.json", '{"SchemaVersion": 2, "Results": [{"Target": "x"'),
            ("c.json", '{"unrelated": true}'),
            ("d.json", '{"artifactname": "lower", "results": []}'),
            ("e.json", "[1, 2]")]
    return spark.createDataFrame(rows, "path string, body string")


def test_first_and_all_results(landed):
    assert src.findings_first_result(landed).count() == 1
    rows = sorted(tuple(r)[:3] for r in src.findings_all_results(landed).collect())
    assert rows == [("a.json", 0, 0), ("a.json", 2, 0), ("a.json", 2, 1)]
    first = src.findings_all_results(landed).where("result_pos = 0").collect()[0]
    assert first["v3_score"] == 7.5 and first["published_date"].year == 2020 and first["class"] == "os-pkgs"


def test_read_reports_flags_only_unreadable(landed):
    rows = {r["path"]: r for r in src.read_scan_reports(landed).collect()}
    assert rows["b.json"]["error"] and rows["e.json"]["error"]
    assert rows["b.json"]["n_results"] is None
    assert rows["c.json"]["error"] is None and rows["c.json"]["artifact_name"] == ""
    assert rows["d.json"]["error"] is None and rows["d.json"]["n_results"] == 0
    a = rows["a.json"]
    assert (a["schema_version"], a["n_results"], a["n_findings"]) == (2, 3, 3)
    assert a["created_at"].microsecond == 123456


def test_csv_round_trip_and_empty_header(spark, landed, tmp_path):
    findings = src.findings_all_results(landed).join(
        src.findings_first_result(landed).select("path", "description"), "path", "left")
    rows = src.normalize_reports(landed).select(
        "artifact_name", "vulnerability_id", "pkg_name", "installed_version", "fixed_version", "severity",
        "description")
    out = str(tmp_path / "csv")
    export.write_findings_csv(rows, out)
    back = sorted(tuple(r) for r in export.read_findings_csv(spark, out).collect())
    assert back == sorted(tuple(r) for r in rows.collect())
    parsed = []
    for part in sorted(glob.glob(os.path.join(out, "part-*.csv"))):
        with open(part, newline="") as fh:
            parsed.extend(list(csv.reader(fh))[1:])
    assert sorted(map(tuple, parsed)) == back
    assert findings.count() == 3
    empty = str(tmp_path / "empty")
    export.write_findings_csv(rows.limit(0), empty)
    lines = [open(p).read() for p in glob.glob(os.path.join(empty, "part-*.csv"))]
    assert lines == ["ArtifactName,VulnerabilityID,PkgName,InstalledVersion,FixedVersion,Severity,Description\n"]


def test_json_lines_have_every_key(spark, landed, tmp_path):
    rows = src.normalize_reports(landed)
    out = str(tmp_path / "json")
    export.write_findings_json(rows, out)
    objs = [json.loads(line) for p in glob.glob(os.path.join(out, "part-*")) for line in open(p)]
    assert len(objs) == 3
    assert all(list(o) == [k for k, _ in export.EXPORT_FIELDS] for o in objs)


CASES = [
    ("read_scan_reports", jobs.read_scan_reports, jobs.READ_SCAN_REPORTS_SQL),
    ("findings_first_result", jobs.findings_first_result, jobs.FINDINGS_FIRST_RESULT_SQL),
    ("findings_all_results", jobs.findings_all_results, jobs.FINDINGS_ALL_RESULTS_SQL),
    ("normalize_reports", jobs.normalize_reports, jobs.NORMALIZE_REPORTS_SQL),
    ("resolve_artifact_names", jobs.resolve_artifact_names, jobs.RESOLVE_ARTIFACT_NAMES_SQL),
    ("run_outcomes", jobs.run_outcomes, jobs.RUN_OUTCOMES_SQL),
    ("export_findings_csv", export.export_findings_csv, export.EXPORT_FINDINGS_CSV_SQL),
    ("export_findings_json", export.export_findings_json, export.EXPORT_FINDINGS_JSON_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_equivalent_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)
