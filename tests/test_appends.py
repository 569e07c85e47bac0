import datetime as dt
import json

import pytest

from vulnlake.operators.lookups import UnknownIdError
from vulnlake.plans import export
from vulnlake.plans.warehouse import evolve_warehouse
from vulnlake.sources.listings import read_version_listings

NOW = dt.datetime(2025, 3, 1, 12, 0, 0)


def report(name, severities):
    return json.dumps({"SchemaVersion": 2, "CreatedAt": "2025-02-01T10:00:00.123456789Z", "ArtifactName": name,
                       "Results": [{"Target": "t", "Class": "os-pkgs", "Type": "alpine", "Vulnerabilities": [
                           {"VulnerabilityID": f"CVE-{i}", "PkgName": "musl", "Severity": s}
                           for i, s in enumerate(severities)]}]})


@pytest.fixture()
def root(spark, sf0001, tmp_path):
    path = str(tmp_path / "wh")
    evolve_warehouse(spark, sf0001, path)
    return path


def test_combine_findings_keeps_duplicates_and_sources(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1)], "vulnerability_id string, n int")
    b = spark.createDataFrame([("y",)], "vulnerability_id string")
    rows = sorted(tuple(r) for r in export.combine_findings(a, b).collect())
    assert rows == [("x", 1, 0), ("x", 1, 0), ("y", None, 1)]


def test_read_version_listings_keeps_listing_order(spark, tmp_path):
    listing = [
        {"id": 30, "name": "sha256:c", "created_at": "2024-03-01T00:00:00Z",
         "metadata": {"package_type": "container", "container": {"tags": ["1.2.0", "latest"]}}},
        {"id": 10, "name": "sha256:a", "created_at": "2024-05-01T00:00:00Z",
         "metadata": {"package_type": "container", "container": {"tags": []}}},
        {"id": 20, "name": "sha256:b", "created_at": "2024-01-01T00:00:00+02:00", "metadata": {}},
    ]
    (tmp_path / "core.json").write_text(json.dumps(listing))
    (tmp_path / "broken.json").write_text("[{")
    rows = read_version_listings(spark, str(tmp_path)).orderBy("pos").collect()
    assert [(r.name, r.pos, r.version_id, r.tags) for r in rows] == [
        ("core", 0, 30, ["1.2.0", "latest"]), ("core", 1, 10, []), ("core", 2, 20, [])]
    assert rows[2].created_at == dt.datetime(2023, 12, 31, 22, 0, 0)
    assert len({r.listing_id for r in rows}) == 1


def test_listings_feed_version_jobs(spark, tmp_path):
    from vulnlake.operators import versions

    listing = [{"id": i, "name": f"sha256:{i}", "created_at": "2024-03-01T00:00:00Z",
                "metadata": {"container": {"tags": [t]}}} for i, t in enumerate(["v2.0.0", "1.10.0", "1.9.0"])]
    (tmp_path / "core.json").write_text(json.dumps(listing))
    got = versions.versions_to_scan(read_version_listings(spark, str(tmp_path)), 2).collect()
    assert sorted((r.tag, r.rank) for r in got) == [("1.10.0", 2), ("v2.0.0", 1)]
