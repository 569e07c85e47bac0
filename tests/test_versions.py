import datetime as dt

import pytest

from vulnlake.operators import versions as ops
from vulnlake.plans import versions as jobs

from .oracle import assert_same_rows

CASES = [
    ("tagged_versions", jobs.tagged_versions, jobs.TAGGED_VERSIONS_SQL),
    ("versions_to_scan", jobs.versions_to_scan, jobs.VERSIONS_TO_SCAN_SQL),
    ("rank_versions", jobs.rank_versions, jobs.RANK_VERSIONS_SQL),
    ("oldest_versions", jobs.oldest_versions, jobs.OLDEST_VERSIONS_SQL),
    ("registry_scan_coverage", jobs.registry_scan_coverage, jobs.REGISTRY_SCAN_COVERAGE_SQL),
]

SCHEMA = "listing_id long, name string, pos int, version_id long, created_at timestamp, tags array<string>"
T0 = dt.datetime(2024, 5, 1)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_equivalent_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def listing(spark, rows):
    return spark.createDataFrame(
        [(lid, name, pos, 100 * lid + pos, T0, tags) for lid, name, pos, tags in rows], SCHEMA)


def test_semver_precedence_follows_the_specification(spark):
    # The ordering example of Semantic Versioning 2.0, listed out of order,
    # plus spellings that must share a rank and tags that are not versions.
    ordered = ["1.0.0-alpha", "1.0.0-alpha.1", "1.0.0-alpha.beta", "1.0.0-beta", "1.0.0-beta.2",
               "1.0.0-beta.11", "1.0.0-rc.1", "1.0.0", "1.2.0", "1.10.0", "2.0.0"]
    extra = ["v1.2", "1.2.0+build.5", "latest", "sha256-abc.sig", "1.2.3.4", ""]
    tags = list(reversed(ordered)) + extra
    df = listing(spark, [(1, "app", i, [t]) for i, t in enumerate(tags)])
    got = {r["tag"]: r for r in ops.rank_versions(df).collect()}
    assert len(got) == len(tags)
    for rank, tag in enumerate(ordered, start=1):
        assert got[tag]["rank"] == rank and got[tag]["error"] is None
    assert got["v1.2"]["rank"] == got["1.2.0"]["rank"]
    assert got["v1.2"]["canonical"] == "1.2.0"
    assert got["1.2.0+build.5"]["canonical"] == "1.2.0"
    for bad in ["latest", "sha256-abc.sig", "1.2.3.4", ""]:
        assert got[bad]["rank"] is None and got[bad]["canonical"] is None
        assert got[bad]["error"] == "invalid version"


def test_oldest_versions_retires_all_but_the_newest(spark):
    rows = [(7, "tiles", k, [tag]) for k, tag in enumerate(["0.9.1", "0.10.0-rc.2", "v0.10.0", "0.9.12"])]
    # An older capture does not count, a repeated row counts once, and untagged rows not at all.
    rows += [(6, "tiles", 0, ["0.0.3"]), (7, "tiles", 3, ["0.9.12"]), (7, "tiles", 4, [])]
    rows += [(8, "relay", 0, ["edge"]), (8, "relay", 1, ["3.1.4"])]
    rows += [(9, "lamp", 0, ["5.0.0"]), (10, "bare", 0, []), (10, "bare", 1, [])]
    got = sorted((r["name"], r["rank"] or 0, r["version"] or r["error"])
                 for r in ops.oldest_versions(listing(spark, rows), 4, 1).collect())
    assert got == [("bare", 0, "too few versions"), ("lamp", 0, "too few versions"), ("relay", 0, "invalid version"),
                   ("tiles", 1, "0.9.1"), ("tiles", 2, "0.9.12"), ("tiles", 3, "0.10.0-rc.2")]
    with pytest.raises(ValueError):
        ops.oldest_versions(listing(spark, rows), 2, 3)


def test_long_numbers_keep_their_order_and_newlines_are_no_versions(spark):
    long = "9" * 40
    rows = [(1, "big", k, [tag]) for k, tag in enumerate([f"{long}.2.3", f"1{long}.0.0", "8.0.0", "1.2.3\n"])]
    got = {r["tag"]: (r["rank"], r["canonical"]) for r in ops.rank_versions(listing(spark, rows)).collect()}
    assert got == {"8.0.0": (1, "8.0.0"), f"{long}.2.3": (2, f"{long}.2.3"), f"1{long}.0.0": (3, f"1{long}.0.0"),
                   "1.2.3\n": (None, None)}


def test_versions_to_scan_uses_listing_order_of_newest_listing(spark):
    rows = [(1, "a", 0, ["9.9.9"]), (2, "a", 0, []), (2, "a", 1, ["0.2.0", "0.2"]), (2, "a", 2, ["0.1.0"]),
            (2, "a", 2, ["0.1.0"]), (3, "b", 5, ["1.0.0"])]
    df = listing(spark, rows)
    got = sorted(tuple(r) for r in ops.versions_to_scan(df, 2).collect())
    assert got == [("a", 1, "0.2.0", 201, 1), ("a", 2, "0.1.0", 202, 2), ("b", 1, "1.0.0", 305, 5)]
    assert ops.tagged_versions(df).count() == 4
