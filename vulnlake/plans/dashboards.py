"""Dashboard jobs over a warehouse folder, with their equivalent SQL.

Each job takes a session and the folder holding the warehouse tables as
``<name>.parquet`` and returns the result DataFrame.  Each ``*_SQL`` constant
states the same result in plain SQL over views named after the tables; the
tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import tables
from ..operators import dashboards as ops

# Shared SQL fragments: flavor classification and short name of a package.
FLAVOR_SQL = ("CASE WHEN contains(tag, 'upstream') THEN 'Upstream' "
              "WHEN contains(tag, 'registry1') THEN 'Registry1' "
              "WHEN contains(tag, 'unicorn') THEN 'Unicorn' ELSE 'Other' END")
SHORT_NAME_SQL = "regexp_extract(name, '([^/]*)$', 1)"
UTC_DATE_SQL = "(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER))"

FLAVORED_PACKAGES_CTE = f"""
flavored AS (
  SELECT id, name, {SHORT_NAME_SQL} AS package_name, tag, {FLAVOR_SQL} AS tag_category
  FROM packages
), kept AS (SELECT * FROM flavored WHERE tag_category <> 'Other')
"""

LATEST_IDS_CTE = FLAVORED_PACKAGES_CTE + """,
latest AS (
  SELECT package_name, tag_category, max(id) AS package_id FROM kept GROUP BY 1, 2
)
"""


def _whs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return tables.load_many(spark, folder, *names)


def flavored_packages(spark: SparkSession, folder: str) -> DataFrame:
    (packages,) = _whs(spark, folder, "packages")
    return ops.flavored_packages(packages)


FLAVORED_PACKAGES_SQL = "WITH " + FLAVORED_PACKAGES_CTE + """
SELECT id, name, package_name, tag, tag_category FROM kept
"""


def latest_package_ids(spark: SparkSession, folder: str) -> DataFrame:
    (packages,) = _whs(spark, folder, "packages")
    return ops.latest_package_ids(packages)


LATEST_PACKAGE_IDS_SQL = "WITH " + LATEST_IDS_CTE + "SELECT package_name, tag_category, package_id FROM latest"


def latest_scan_times(spark: SparkSession, folder: str) -> DataFrame:
    (scans,) = _whs(spark, folder, "scans")
    return ops.latest_scan_times(scans)


LATEST_SCAN_TIMES_SQL = """
SELECT package_id, max(created_at) AS latest_scan_date FROM scans GROUP BY package_id
"""


def mark_latest_scans(spark: SparkSession, folder: str) -> DataFrame:
    (scans,) = _whs(spark, folder, "scans")
    return ops.mark_latest_scans(scans)


MARK_LATEST_SCANS_SQL = """
SELECT id AS scan_id, package_id,
       created_at = max(created_at) OVER (PARTITION BY package_id) AS is_latest
FROM scans
"""


def latest_package_scans(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans = _whs(spark, folder, "packages", "scans")
    return ops.latest_package_scans(packages, scans)


LATEST_PACKAGE_SCANS_SQL = "WITH " + LATEST_IDS_CTE + f"""
SELECT s.id AS scan_id, s.package_id, l.package_name, l.tag_category,
       {UTC_DATE_SQL.format(ts='s.created_at')} AS scan_date
FROM latest l JOIN scans s ON s.package_id = l.package_id
"""


def package_findings(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans, vulns = _whs(spark, folder, "packages", "scans", "vulnerabilities")
    return ops.package_findings(packages, scans, vulns)


PACKAGE_FINDINGS_SQL = "WITH " + FLAVORED_PACKAGES_CTE + """
SELECT k.id AS package_id, k.package_name, k.tag_category, s.id AS scan_id, v.id AS finding_id, v.severity
FROM kept k
LEFT JOIN scans s ON s.package_id = k.id
LEFT JOIN vulnerabilities v ON v.scan_id = s.id AND v.severity IN ('HIGH', 'CRITICAL')
"""


def critical_high_by_package(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans, vulns = _whs(spark, folder, "packages", "scans", "vulnerabilities")
    return ops.critical_high_by_package(packages, scans, vulns)


CRITICAL_HIGH_BY_PACKAGE_SQL = "WITH " + FLAVORED_PACKAGES_CTE + """
SELECT k.package_name,
       CAST(count(v.id) FILTER (WHERE v.severity = 'HIGH') AS BIGINT) AS high_vulnerability_count,
       CAST(count(v.id) FILTER (WHERE v.severity = 'CRITICAL') AS BIGINT) AS critical_vulnerability_count,
       CAST(count(v.id) AS BIGINT) AS total_vulnerability_count
FROM kept k
LEFT JOIN scans s ON s.package_id = k.id
LEFT JOIN vulnerabilities v ON v.scan_id = s.id AND v.severity IN ('HIGH', 'CRITICAL')
GROUP BY k.package_name
ORDER BY k.package_name
"""


def critical_high_by_flavor(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans, vulns = _whs(spark, folder, "packages", "scans", "vulnerabilities")
    return ops.critical_high_by_flavor(packages, scans, vulns)


CRITICAL_HIGH_BY_FLAVOR_SQL = "WITH " + FLAVORED_PACKAGES_CTE + """
SELECT any_value(k.package_name) AS package_name,
       CAST(count(v.id) FILTER (WHERE v.severity = 'HIGH') AS BIGINT) AS high_vulnerability_count,
       CAST(count(v.id) FILTER (WHERE v.severity = 'CRITICAL') AS BIGINT) AS critical_vulnerability_count,
       k.tag_category
FROM kept k
LEFT JOIN scans s ON s.package_id = k.id
LEFT JOIN vulnerabilities v ON v.scan_id = s.id AND v.severity IN ('HIGH', 'CRITICAL')
GROUP BY k.name, k.tag_category
ORDER BY k.name, k.tag_category
"""


def compare_latest_flavors(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans, vulns = _whs(spark, folder, "packages", "scans", "vulnerabilities")
    return ops.compare_latest_flavors(packages, scans, vulns)


COMPARE_LATEST_FLAVORS_SQL = "WITH " + LATEST_IDS_CTE + f""",
latest_scans AS (
  SELECT l.package_name, l.tag_category, l.package_id, s.id AS scan_id,
         {UTC_DATE_SQL.format(ts='s.created_at')} AS scan_date
  FROM latest l JOIN scans s ON s.package_id = l.package_id
), counts AS (
  SELECT ls.package_id,
         CAST(count(v.id) FILTER (WHERE v.severity = 'HIGH') AS BIGINT) AS high,
         CAST(count(v.id) FILTER (WHERE v.severity = 'CRITICAL') AS BIGINT) AS critical
  FROM latest_scans ls LEFT JOIN vulnerabilities v ON v.scan_id = ls.scan_id
  GROUP BY ls.package_id
)
SELECT DISTINCT ls.package_name, ls.tag_category, ls.scan_date AS latest_scan_date,
       c.high AS high_vulnerability_count, c.critical AS critical_vulnerability_count,
       c.high + c.critical AS total_high_critical_vulnerability_count
FROM latest_scans ls JOIN counts c ON c.package_id = ls.package_id
ORDER BY 1, 2, 3
"""


def severity_reports(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans, vulns = _whs(spark, folder, "packages", "scans", "vulnerabilities")
    return ops.severity_reports(packages, scans, vulns)


SEVERITY_REPORTS_SQL = """
SELECT p.id AS package_id, regexp_extract(p.name, '([^/]*)$', 1) AS package_name, p.tag,
       CAST(count(v.id) FILTER (WHERE v.severity = 'CRITICAL') AS BIGINT) AS critical,
       CAST(count(v.id) FILTER (WHERE v.severity = 'HIGH') AS BIGINT) AS high,
       CAST(count(v.id) FILTER (WHERE v.severity = 'MEDIUM') AS BIGINT) AS medium,
       CAST(count(v.id) FILTER (WHERE v.severity = 'LOW') AS BIGINT) AS low,
       CAST(count(v.id) FILTER (WHERE v.severity NOT IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')
                                  OR v.severity IS NULL) AS BIGINT) AS info,
       CAST(count(v.id) AS BIGINT) AS total
FROM packages p
LEFT JOIN scans s ON s.package_id = p.id
LEFT JOIN vulnerabilities v ON v.scan_id = s.id
GROUP BY p.id, p.name, p.tag
"""
