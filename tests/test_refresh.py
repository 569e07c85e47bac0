"""The nightly refresh of a warehouse, and lists of components by release and report."""

import json

import pytest
from vulnlake.operators import component_lists, versions
from vulnlake.plans import refresh

from .oracle import assert_same_rows


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_refresh_matches_equivalent_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(refresh.refresh_warehouse(spark, folder), folder, refresh.REFRESH_WAREHOUSE_SQL)


LISTED = "archive string, name string, version string"
COMPONENT = "archive string, ecosystem string, pkg_name string, installed_version string, purl string"


@pytest.fixture
def listed(spark):
    files = [("a", "core", "1.9.0-upstream"), ("b", "core", "v1.10-upstream"), ("b2", "core", "1.10.0-upstream"), ("c", "core", "2.0.0-upstream"),
             ("d", "core", "1.9.5-unicorn"), ("e", "core", "nightly"), ("f", None, "3.0.0-upstream"), ("g", "bare", "1.0.0-upstream")]
    held = [("a", "npm", "left", "1", "p1"), ("a", "npm", "left", "1", "p1"), ("a", "npm", "right", "1", "p2"), ("b", "npm", "left", "1", "p1"),
            ("b2", "npm", "left", "2", "p3"), ("b2", "", "", "", ""), ("d", "npm", "other", "1", ""), ("f", "npm", "lost", "1", "")]
    return component_lists.ListedPackages(spark.createDataFrame(files, LISTED), spark.createDataFrame(held, COMPONENT))


def test_components_change_from_release_to_release(listed):
    second, third = ("core", "Upstream", "1.10.0-upstream", "1.9.0-upstream"), ("core", "Upstream", "2.0.0-upstream", "1.10.0-upstream")
    assert rows(component_lists.release_component_changes(listed)) == sorted([
        (*second, "npm", "left", ["1"], ["1", "2"]), (*second, "npm", "right", ["1"], []), (*second, "", "", [], [""]),
        (*third, "npm", "left", ["1", "2"], []), (*third, "", "", [""], [])], key=str)


def test_reports_without_a_list_get_that_of_their_package(spark, listed):
    reports = spark.createDataFrame([(1, "core", "1.9.0-upstream", None), (2, "core", "1.9.0-upstream", "{}"), (3, "bare", "1.0.0-upstream", None),
                                     (4, "core", "1.9.0", None), (5, "core", "1.9.0-upstream", None)], "id long, package_name string, tag string, sbom string")
    found = {row["id"]: row for row in component_lists.lists_for_reports(reports, listed).collect()}
    assert {key: row["components"] for key, row in found.items()} == {1: 2, 3: 0, 5: 2}
    document = json.loads(found[1]["sbom"])
    assert document["bomFormat"] == "CycloneDX" and json.loads(found[3]["sbom"])["components"] == []
    assert [(part["name"], part["version"], part["purl"]) for part in document["components"]] == [("left", "1", "p1"), ("right", "1", "p2")]


def test_registry_tags_are_matched_as_spelled(spark):
    listing = [(1, "core", 0, ["0.9"]), (2, "core", 0, ["1.0", None, "latest"]), (2, "core", 0, ["1.0", None, "latest"]),
               (2, "core", 1, []), (2, "core", 2, ["v1.0", "1.0", "x.sig", "y.att"])]
    listed = spark.createDataFrame(listing, "listing_id long, name string, pos int, tags array<string>")
    runs = spark.createDataFrame([(1, "a/core", "1.0"), (2, "core", "1.0"), (3, "core", "0.9"), (4, "Core", "v1.0")], "id long, name string, tag string")
    scans = spark.createDataFrame([(1, 5), (1, 7)], "package_id long, day int").selectExpr("package_id", "make_timestamp(2024, 1, day, 0, 0, 0) as created_at")
    got = versions.registry_scan_coverage(listed, runs, scans).selectExpr("name", "tag", "pos", "runs", "day(last_scan)")
    assert rows(got) == [("core", "1.0", 0, 2, 7), ("core", "latest", 0, 0, None), ("core", "v1.0", 2, 0, None)]
