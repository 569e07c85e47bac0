import json

from vulnlake.functions.json_text import is_json_object, json_value
from vulnlake.sources.configs import package_config_fields
from vulnlake.sources.reports import findings_all_results, read_scan_reports


def test_only_one_whole_value_is_json(spark):
    cases = {'{"a": 1}': (True, True), ' \n{"a": [1, {}]} ': (True, True), "[1]": (True, False), "3": (True, False),
             "null": (True, False), '{"a": 1} junk': (False, False), '{"a": 1}, {}': (False, False), '{"a": ': (False, False),
             "{'a': 1}": (False, False), '{"a":1}] junk': (False, False), '1, 2]': (False, False), '{"a": NaN}': (False, False), "1],[2": (False, False),
             "": (False, False), "plain": (False, False)}
    rows = spark.createDataFrame([(text,) for text in cases], "body string")
    got = {r[0]: (r[1], r[2]) for r in rows.select("body", json_value("body").isNotNull(), is_json_object("body")).collect()}
    assert got == cases


def test_a_field_of_another_type_leaves_the_rest_of_a_report(spark):
    findings = [{"VulnerabilityID": "CVE-1", "PkgName": "zlib", "CVSS": "n/a", "References": "http://x", "CweIDs": 3},
                {"VulnerabilityID": "CVE-2", "PkgName": "curl", "Layer": [], "CVSS": {"nvd": {"V3Score": 7.5}}}]
    body = json.dumps({"ArtifactName": "app", "Results": [{"Target": "t", "Vulnerabilities": findings}]})
    landed = spark.createDataFrame([("a.json", body), ("b.json", body + " more")], "path string, body string")
    errors = {r["path"]: (r["error"] is None, r["n_findings"]) for r in read_scan_reports(landed).collect()}
    assert errors == {"a.json": (True, 2), "b.json": (False, None)}
    rows = sorted((r["vulnerability_id"], r["pkg_name"], r["v3_score"]) for r in findings_all_results(landed).collect())
    assert rows == [("CVE-1", "zlib", None), ("CVE-2", "curl", 7.5)]


def test_a_config_keeps_its_name_beside_a_mistyped_field(spark):
    config = json.dumps({"metadata": {"name": "app", "version": "1"}, "components": [{"images": "x"}]})
    row = package_config_fields(spark.createDataFrame([(1, config)], "id long, config string")).first()
    assert (row["has_config"], row["config_name"], row["config_version"]) == (True, "app", "1")
