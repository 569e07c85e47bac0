"""Fleet analytics jobs over a warehouse folder, with equivalent SQL where the result is exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import tables
from ..operators import fleet as ops
from ..operators import rechecks
from ..session import scratch_path
from .components import SEVERITY_NAME_SQL, SEVERITY_RANK_SQL, matches_cte, version_key_sql
from .dashboards import LATEST_IDS_CTE, UTC_DATE_SQL


def _load(spark, folder, *names):
    return tables.load_many(spark, folder, *names)


NEWEST_FINDINGS_CTE = LATEST_IDS_CTE + """,
nscans AS (
  SELECT s.id AS scan_id, l.package_id, l.package_name, l.tag_category
  FROM latest l JOIN scans s ON s.package_id = l.package_id
),
nfind AS (SELECT v.*, n.package_id, n.package_name, n.tag_category FROM vulnerabilities v JOIN nscans n USING (scan_id))
"""


def advisory_coverage(spark: SparkSession, folder: str) -> DataFrame:
    vulns, advisories = _load(spark, folder, "vulnerabilities", "advisories")
    return ops.advisory_coverage(vulns, advisories)


ADVISORY_COVERAGE_SQL = """
SELECT severity, CAST(count(*) AS BIGINT) AS findings,
       CAST(count(*) FILTER (WHERE vulnerability_id IN (SELECT vulnerability_id FROM advisories)) AS BIGINT) AS covered,
       CAST(count(*) FILTER (WHERE vulnerability_id NOT IN (SELECT vulnerability_id FROM advisories)) AS BIGINT)
         AS uncovered
FROM vulnerabilities GROUP BY severity
"""


def approx_distinct_vulnerabilities_monthly(spark: SparkSession, folder: str) -> DataFrame:
    scans, vulns = _load(spark, folder, "scans", "vulnerabilities")
    return ops.approx_distinct_vulnerabilities_monthly(scans, vulns)


# Exact counterpart of the approximate job (tests allow the estimate's error).
DISTINCT_VULNERABILITIES_MONTHLY_EXACT_SQL = f"""
SELECT date_trunc('month', {UTC_DATE_SQL.format(ts='s.created_at')}) AS month,
       CAST(count(DISTINCT v.vulnerability_id) AS BIGINT) AS distinct_vulnerabilities,
       CAST(count(*) AS BIGINT) AS findings
FROM vulnerabilities v JOIN scans s ON s.id = v.scan_id
GROUP BY 1
"""


def cvss_by_package(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans, vulns = _load(spark, folder, "packages", "scans", "vulnerabilities")
    return ops.cvss_by_package(packages, scans, vulns)


CVSS_BY_PACKAGE_SQL = "WITH " + NEWEST_FINDINGS_CTE + """,
scored AS (SELECT package_name, tag_category, cvss['nvd'].V3Score AS score FROM nfind)
SELECT package_name, tag_category, max(score) AS max_score, avg(score) AS mean_score,
       CAST(count(score) AS BIGINT) AS scored
FROM scored WHERE score IS NOT NULL GROUP BY 1, 2
"""


def cwe_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans, vulns = _load(spark, folder, "packages", "scans", "vulnerabilities")
    return ops.cwe_breakdown(packages, scans, vulns)


CWE_BREAKDOWN_SQL = "WITH " + NEWEST_FINDINGS_CTE + """,
ex AS (
  SELECT vulnerability_id,
         unnest(CASE WHEN len(cwe_ids) > 0 THEN list_distinct(cwe_ids) ELSE [''] END) AS cwe_id
  FROM nfind
)
SELECT cwe_id, CAST(count(*) AS BIGINT) AS findings, CAST(count(DISTINCT vulnerability_id) AS BIGINT) AS vulnerabilities
FROM ex GROUP BY cwe_id
"""


def duplicate_findings(spark: SparkSession, folder: str) -> DataFrame:
    (vulns,) = _load(spark, folder, "vulnerabilities")
    return ops.duplicate_findings(vulns)


DUPLICATE_FINDINGS_SQL = """
SELECT scan_id, vulnerability_id, pkg_name, installed_version, pkg_path,
       CAST(count(*) AS BIGINT) AS copies, min(id) AS min_id
FROM vulnerabilities GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1
"""


def exposure_by_vulnerability(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans, vulns = _load(spark, folder, "packages", "scans", "vulnerabilities")
    return ops.exposure_by_vulnerability(packages, scans, vulns)


EXPOSURE_BY_VULNERABILITY_SQL = "WITH " + NEWEST_FINDINGS_CTE + """
SELECT vulnerability_id, CAST(count(DISTINCT package_name) AS BIGINT) AS packages,
       CAST(count(DISTINCT package_id) AS BIGINT) AS runs, CAST(count(*) AS BIGINT) AS findings
FROM nfind GROUP BY vulnerability_id
"""


def fixable_latest_findings(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans, vulns = _load(spark, folder, "packages", "scans", "vulnerabilities")
    return ops.fixable_latest_findings(packages, scans, vulns)


FIXABLE_LATEST_FINDINGS_SQL = "WITH " + LATEST_IDS_CTE + """
SELECT l.package_name, l.tag_category, l.package_id,
       CAST(count(v.id) FILTER (WHERE v.fixed_version <> '') AS BIGINT) AS fixable,
       CAST(count(v.id) FILTER (WHERE v.fixed_version = '') AS BIGINT) AS unfixable
FROM latest l JOIN scans s ON s.package_id = l.package_id
LEFT JOIN vulnerabilities v ON v.scan_id = s.id AND v.severity IN ('HIGH', 'CRITICAL')
GROUP BY 1, 2, 3
"""


def flavor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    (packages,) = _load(spark, folder, "packages")
    return ops.flavor_coverage(packages)


FLAVOR_COVERAGE_SQL = "WITH " + LATEST_IDS_CTE + """
SELECT package_name, list_sort(list(DISTINCT tag_category)) AS flavors, CAST(count(*) AS BIGINT) AS runs
FROM flavored GROUP BY package_name
"""


def layer_attribution(spark: SparkSession, folder: str) -> DataFrame:
    (vulns,) = _load(spark, folder, "vulnerabilities")
    return ops.layer_attribution(vulns)


LAYER_ATTRIBUTION_SQL = """
SELECT layer.Digest AS layer_digest, CAST(count(*) AS BIGINT) AS findings,
       CAST(count(DISTINCT scan_id) AS BIGINT) AS scans,
       CAST(count(DISTINCT vulnerability_id) AS BIGINT) AS vulnerabilities
FROM vulnerabilities WHERE severity IN ('HIGH', 'CRITICAL') GROUP BY 1
"""


def library_version_spread(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans, vulns = _load(spark, folder, "packages", "scans", "vulnerabilities")
    return ops.library_version_spread(packages, scans, vulns)


LIBRARY_VERSION_SPREAD_SQL = "WITH " + NEWEST_FINDINGS_CTE + """
SELECT type, pkg_name, CAST(count(DISTINCT installed_version) AS BIGINT) AS versions,
       CAST(count(DISTINCT package_name) AS BIGINT) AS packages, CAST(count(*) AS BIGINT) AS findings
FROM nfind GROUP BY type, pkg_name
"""


def new_and_resolved_findings(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans, vulns = _load(spark, folder, "packages", "scans", "vulnerabilities")
    return ops.new_and_resolved_findings(packages, scans, vulns)


NEW_AND_RESOLVED_FINDINGS_SQL = "WITH " + LATEST_IDS_CTE + """,
ranked AS (
  SELECT id, package_name, tag_category,
         row_number() OVER (PARTITION BY package_name, tag_category ORDER BY id DESC) AS recency,
         count(*) OVER (PARTITION BY package_name, tag_category) AS n_runs
  FROM kept
),
two AS (SELECT * FROM ranked WHERE recency <= 2 AND n_runs >= 2),
sets AS (
  SELECT DISTINCT t.package_name, t.tag_category, t.recency, v.vulnerability_id, v.pkg_name
  FROM two t JOIN scans s ON s.package_id = t.id JOIN vulnerabilities v ON v.scan_id = s.id
)
SELECT package_name, tag_category, vulnerability_id, pkg_name,
       CASE WHEN min(recency) = 1 THEN 'new' ELSE 'resolved' END AS change
FROM sets GROUP BY 1, 2, 3, 4 HAVING count(*) = 1
"""


def package_run_history(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans = _load(spark, folder, "packages", "scans")
    return ops.package_run_history(packages, scans)


PACKAGE_RUN_HISTORY_SQL = """
WITH per_pkg AS (SELECT package_id, count(*) AS n FROM scans GROUP BY 1)
SELECT name, repository, tag, CAST(count(*) AS BIGINT) AS runs, min(created_at) AS first_run,
       max(created_at) AS last_run, CAST(coalesce(sum(n), 0) AS BIGINT) AS scans, max(id) AS newest_id
FROM packages p LEFT JOIN per_pkg s ON s.package_id = p.id
GROUP BY name, repository, tag
"""


def report_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    (reports,) = _load(spark, folder, "reports")
    return ops.report_total_mismatch(reports)


REPORT_TOTAL_MISMATCH_SQL = """
SELECT id, package_name, tag, total, critical + high + medium + low + info AS bucket_sum
FROM reports WHERE total <> critical + high + medium + low + info
"""


def report_drift(spark: SparkSession, folder: str) -> DataFrame:
    reports, packages, scans, vulns = _load(spark, folder, "reports", "packages", "scans", "vulnerabilities")
    return ops.report_drift(reports, packages, scans, vulns)


REPORT_DRIFT_SQL = """
WITH runs AS (
  SELECT regexp_extract(name, '([^/]*)$', 1) AS package_name, tag, max(id) AS package_id FROM packages GROUP BY 1, 2
),
recomputed AS (
  SELECT p.id AS package_id,
         count(v.id) FILTER (WHERE v.severity = 'CRITICAL') AS critical,
         count(v.id) FILTER (WHERE v.severity = 'HIGH') AS high,
         count(v.id) AS total
  FROM packages p LEFT JOIN scans s ON s.package_id = p.id LEFT JOIN vulnerabilities v ON v.scan_id = s.id
  GROUP BY p.id
)
SELECT r.id, m.package_id,
       CAST(r.critical - c.critical AS BIGINT) AS diff_critical,
       CAST(r.high - c.high AS BIGINT) AS diff_high,
       CAST(r.total - c.total AS BIGINT) AS diff_total
FROM reports r LEFT JOIN runs m ON m.package_name = r.package_name AND m.tag = r.tag
LEFT JOIN recomputed c ON c.package_id = m.package_id
"""


def severity_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    scans, vulns = _load(spark, folder, "scans", "vulnerabilities")
    return ops.severity_daily_counts(scans, vulns)


SEVERITY_DAILY_COUNTS_SQL = f"""
SELECT {UTC_DATE_SQL.format(ts='s.created_at')} AS scan_date, v.severity,
       CAST(count(*) AS BIGINT) AS findings, CAST(count(DISTINCT s.id) AS BIGINT) AS scans
FROM vulnerabilities v JOIN scans s ON s.id = v.scan_id
GROUP BY 1, 2
"""


def stale_packages(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans = _load(spark, folder, "packages", "scans")
    return ops.stale_packages(packages, scans)


STALE_PACKAGES_SQL = "WITH " + LATEST_IDS_CTE + """,
last AS (SELECT package_id, max(created_at) AS last_scan FROM scans GROUP BY 1)
SELECT l.package_name, l.tag_category, l.package_id, t.last_scan,
       t.last_scan IS NULL OR t.last_scan < (SELECT max(created_at) FROM scans) - INTERVAL 30 DAY AS stale
FROM latest l LEFT JOIN last t ON t.package_id = l.package_id
"""


def top_vulnerable_libraries(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans, vulns = _load(spark, folder, "packages", "scans", "vulnerabilities")
    return ops.top_vulnerable_libraries(packages, scans, vulns)


TOP_VULNERABLE_LIBRARIES_SQL = "WITH " + NEWEST_FINDINGS_CTE + """,
per_lib AS (
  SELECT pkg_name, CAST(count(*) AS BIGINT) AS findings, CAST(count(DISTINCT package_name) AS BIGINT) AS packages
  FROM nfind WHERE severity IN ('HIGH', 'CRITICAL') GROUP BY pkg_name
)
SELECT CAST(rank AS INTEGER) AS rank, pkg_name, findings, packages FROM (
  SELECT row_number() OVER (ORDER BY findings DESC, pkg_name ASC) AS rank, * FROM per_lib
) WHERE rank <= 10
"""


def vendor_severity_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    (vulns,) = _load(spark, folder, "vulnerabilities")
    return ops.vendor_severity_disagreement(vulns)


VENDOR_SEVERITY_DISAGREEMENT_SQL = """
WITH ex AS (
  SELECT id, severity, unnest(map_keys(vendor_severity)) AS vendor, unnest(map_values(vendor_severity)) AS level
  FROM vulnerabilities
), mapped AS (
  SELECT id, vendor, CASE level WHEN 0 THEN 'UNKNOWN' WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM'
                                WHEN 3 THEN 'HIGH' WHEN 4 THEN 'CRITICAL' END AS vendor_severity, severity
  FROM ex
)
SELECT id, vendor, vendor_severity, severity FROM mapped WHERE vendor_severity <> upper(severity)
"""


def vulnerability_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    scans, vulns = _load(spark, folder, "scans", "vulnerabilities")
    return ops.vulnerability_age_quantiles(scans, vulns)


# Exact ages per severity; the approximate job is tested against these with the rank-error bound.
VULNERABILITY_AGES_SQL = """
SELECT v.severity, (epoch_us(s.created_at) - epoch_us(v.published_date)) / 86400000000.0 AS age
FROM vulnerabilities v JOIN scans s ON s.id = v.scan_id
WHERE v.published_date IS NOT NULL
"""


def finding_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans, vulns = _load(spark, folder, "packages", "scans", "vulnerabilities")
    return ops.finding_lifetimes(packages, scans, vulns)


FINDING_LIFETIMES_SQL = "WITH " + LATEST_IDS_CTE + """,
runs AS (
  SELECT k.id, k.package_name, k.tag_category, p.created_at,
         row_number() OVER (PARTITION BY k.package_name, k.tag_category ORDER BY k.id) AS n
  FROM kept k JOIN packages p ON p.id = k.id WHERE k.id IN (SELECT package_id FROM scans)
),
present AS (
  SELECT DISTINCT r.*, v.vulnerability_id, v.pkg_name
  FROM runs r JOIN scans s ON s.package_id = r.id JOIN vulnerabilities v ON v.scan_id = s.id
),
marked AS (
  SELECT *, n - 1 IS DISTINCT FROM lag(n) OVER w AS starts FROM present
  WINDOW w AS (PARTITION BY package_name, tag_category, vulnerability_id, pkg_name ORDER BY n)
),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY package_name, tag_category, vulnerability_id, pkg_name ORDER BY n) AS k
  FROM marked
),
stretches AS (
  SELECT package_name, tag_category, vulnerability_id, pkg_name, min(id) AS first_package_id,
         arg_min(created_at, n) AS first_seen, count(*) AS runs, max(n) AS last_n
  FROM numbered GROUP BY package_name, tag_category, vulnerability_id, pkg_name, k
)
SELECT t.package_name, t.tag_category, t.vulnerability_id, t.pkg_name, t.first_package_id, t.first_seen,
       CAST(t.runs AS BIGINT) AS runs, r.created_at AS resolved_at
FROM stretches t LEFT JOIN runs r
  ON r.package_name = t.package_name AND r.tag_category = t.tag_category AND r.n = t.last_n + 1
"""


def flavor_switch_effects(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans, vulns = _load(spark, folder, "packages", "scans", "vulnerabilities")
    return ops.flavor_switch_effects(packages, scans, vulns)


FLAVOR_SWITCH_EFFECTS_SQL = "WITH " + NEWEST_FINDINGS_CTE + """,
flavors AS (SELECT DISTINCT package_name, tag_category FROM nscans),
ids AS (
  SELECT DISTINCT package_name, tag_category, vulnerability_id FROM nfind WHERE severity IN ('HIGH', 'CRITICAL')
),
sides AS (
  SELECT a.package_name, a.tag_category AS from_flavor, b.tag_category AS to_flavor, i.vulnerability_id,
         bool_or(i.tag_category = a.tag_category) AS before, bool_or(i.tag_category = b.tag_category) AS after
  FROM flavors a JOIN flavors b ON a.package_name = b.package_name AND a.tag_category <> b.tag_category
  LEFT JOIN ids i ON i.package_name = a.package_name
  GROUP BY 1, 2, 3, 4
)
SELECT package_name, from_flavor, to_flavor, CAST(count(*) FILTER (WHERE before AND NOT after) AS BIGINT) AS removed,
       CAST(count(*) FILTER (WHERE after AND NOT before) AS BIGINT) AS added,
       CAST(count(*) FILTER (WHERE before AND after) AS BIGINT) AS shared
FROM sides GROUP BY 1, 2, 3
"""


def library_upgrade_plan(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans, vulns = _load(spark, folder, "packages", "scans", "vulnerabilities")
    return ops.library_upgrade_plan(packages, scans, vulns)


LIBRARY_UPGRADE_PLAN_SQL = "WITH " + NEWEST_FINDINGS_CTE + f""",
keyed AS (SELECT *, {version_key_sql('fixed_version')} AS k FROM nfind)
SELECT package_name, tag_category, type, pkg_name,
       max(struct_pack(k := k, v := fixed_version)) FILTER (WHERE k IS NOT NULL).v AS target_version,
       CAST(count(*) FILTER (WHERE k IS NOT NULL) AS BIGINT) AS fixable,
       CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) AS unfixable,
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND severity IN ('HIGH', 'CRITICAL')) AS BIGINT) AS urgent
FROM keyed GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (WHERE k IS NOT NULL) > 0
"""


def monthly_fleet_posture(spark: SparkSession, folder: str) -> DataFrame:
    packages, scans, vulns = _load(spark, folder, "packages", "scans", "vulnerabilities")
    return ops.monthly_fleet_posture(packages, scans, vulns)


MONTHLY_FLEET_POSTURE_SQL = "WITH " + LATEST_IDS_CTE + f""",
runs AS (
  SELECT k.id, k.package_name, k.tag_category, date_trunc('month', {UTC_DATE_SQL.format(ts='p.created_at')}) AS month
  FROM kept k JOIN packages p ON p.id = k.id
),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM runs),
in_force AS (
  SELECT m.month, r.package_name, r.tag_category, max(r.id) AS package_id
  FROM months m JOIN runs r ON r.month <= m.month GROUP BY 1, 2, 3
)
SELECT f.month, f.package_name, f.tag_category, f.package_id,
       CAST(count(v.id) FILTER (WHERE v.severity = 'HIGH') AS BIGINT) AS high,
       CAST(count(v.id) FILTER (WHERE v.severity = 'CRITICAL') AS BIGINT) AS critical
FROM in_force f LEFT JOIN scans s ON s.package_id = f.package_id LEFT JOIN vulnerabilities v ON v.scan_id = s.id
GROUP BY 1, 2, 3, 4
"""


def warehouse_orphans(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Count orphan rows per child table after writing their ids to a quarantine table."""
    packages, scans, vulns = _load(spark, folder, "packages", "scans", "vulnerabilities")
    target = quarantine or scratch_path(spark, "quarantine")
    ops.orphan_rows(packages, scans, vulns).write.mode("errorifexists").parquet(target)
    return ops.warehouse_orphans(spark.read.parquet(target))


WAREHOUSE_ORPHANS_SQL = """
SELECT 'scans' AS table_name, CAST(count(*) AS BIGINT) AS orphans,
       CAST(count(DISTINCT package_id) AS BIGINT) AS parents_missing
FROM scans WHERE package_id NOT IN (SELECT id FROM packages)
UNION ALL
SELECT 'vulnerabilities', CAST(count(*) AS BIGINT), CAST(count(DISTINCT scan_id) AS BIGINT)
FROM vulnerabilities WHERE scan_id NOT IN (SELECT id FROM scans)
"""


def recheck_findings(spark: SparkSession, folder: str) -> DataFrame:
    return rechecks.recheck_findings(*_load(spark, folder, "packages", "scans", "vulnerabilities", "advisories"))


RECHECK_FINDINGS_SQL = "WITH " + NEWEST_FINDINGS_CTE + """,
held AS (SELECT DISTINCT package_name, tag_category, type AS ecosystem, pkg_name, installed_version, vulnerability_id FROM nfind),
libraries AS (SELECT DISTINCT package_name, tag_category, ecosystem, pkg_name, installed_version FROM held),
""" + matches_cte("libraries", "package_name, tag_category, ecosystem") + f""",
matched AS (
  SELECT package_name, tag_category, ecosystem, pkg_name, installed_version, vulnerability_id,
         {SEVERITY_NAME_SQL.format(r=SEVERITY_RANK_SQL)} AS severity,
         coalesce(max(fixed) FILTER (WHERE fk = lowest), '') AS fixed_version
  FROM (SELECT *, min(fk) OVER (PARTITION BY package_name, tag_category, ecosystem, pkg_name, installed_version, vulnerability_id) AS lowest
        FROM matches) GROUP BY ALL
),
known AS (
  SELECT ecosystem, pkg_name, vulnerability_id FROM adv
  GROUP BY ALL HAVING bool_and((introduced IS NULL OR ik IS NOT NULL) AND (fixed IS NULL OR fk IS NOT NULL))
)
SELECT package_name, tag_category, ecosystem AS type, pkg_name, installed_version, vulnerability_id, 'new' AS change, severity, fixed_version
FROM matched ANTI JOIN held USING (package_name, tag_category, ecosystem, pkg_name, installed_version, vulnerability_id)
UNION ALL
SELECT package_name, tag_category, ecosystem, pkg_name, installed_version, vulnerability_id, 'gone', NULL, NULL
FROM held SEMI JOIN known USING (ecosystem, pkg_name, vulnerability_id)
ANTI JOIN matched USING (package_name, tag_category, ecosystem, pkg_name, installed_version, vulnerability_id)
WHERE {version_key_sql('installed_version')} IS NOT NULL
"""
