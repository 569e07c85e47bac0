"""Jobs over landed scanner reports and run requests, with their equivalent SQL.

The equivalent SQL uses DuckDB's JSON functions over the same ``scan_reports``
and ``run_requests`` tables.  A body counts as a report when it is valid JSON
whose top level is an object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import tables
from ..operators import runs
from ..sources import reports as src

INVALID_MESSAGE = "invalid JSON: body is not a readable JSON object"
VALID_SQL = "(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT')"
RFC3339_SQL = r"'^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$'"


def instant_sql(text: str) -> str:
    """SQL for an RFC 3339 instant in text, null when it is not one."""
    return f"(CASE WHEN regexp_matches({text}, {RFC3339_SQL}) THEN TRY_CAST({text} AS TIMESTAMPTZ) END)"


def read_scan_reports(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_scan_reports(tables.load(spark, folder, "scan_reports"))


READ_SCAN_REPORTS_SQL = f"""
WITH r AS (SELECT path, body, {VALID_SQL} AS ok FROM scan_reports)
SELECT path,
       CASE WHEN NOT ok THEN '{INVALID_MESSAGE}' END AS error,
       CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(body, '$.SchemaVersion') AS INTEGER), 0) END
         AS schema_version,
       CASE WHEN ok THEN {instant_sql("json_extract_string(body, '$.CreatedAt')")} END AS created_at,
       CASE WHEN ok THEN coalesce(json_extract_string(body, '$.ArtifactName'), '') END AS artifact_name,
       CASE WHEN ok THEN coalesce(json_extract_string(body, '$.ArtifactType'), '') END AS artifact_type,
       CASE WHEN ok THEN CAST(coalesce(json_array_length(json_extract(body, '$.Results')), 0) AS INTEGER) END
         AS n_results,
       CASE WHEN ok THEN CAST(coalesce(list_sum(list_transform(
              json_extract(body, '$.Results[*].Vulnerabilities'), lambda v: json_array_length(v))), 0) AS BIGINT) END
         AS n_findings
FROM r
"""


def findings_first_result(spark: SparkSession, folder: str) -> DataFrame:
    return src.findings_first_result(tables.load(spark, folder, "scan_reports"))


def _finding_text(field: str, alias: str) -> str:
    return f"coalesce(json_extract_string(v, '$.{field}'), '') AS {alias}"


FINDINGS_FIRST_RESULT_SQL = f"""
WITH r AS (SELECT path, body FROM scan_reports WHERE {VALID_SQL}),
f AS (
  SELECT path, json_extract_string(body, '$.ArtifactName') AS an,
         unnest(json_extract(body, '$.Results[0].Vulnerabilities[*]')) AS v,
         generate_subscripts(json_extract(body, '$.Results[0].Vulnerabilities[*]'), 1) - 1 AS finding_pos
  FROM r
)
SELECT path, CAST(finding_pos AS INTEGER) AS finding_pos, coalesce(an, '') AS artifact_name,
       {_finding_text('VulnerabilityID', 'vulnerability_id')}, {_finding_text('PkgName', 'pkg_name')},
       {_finding_text('InstalledVersion', 'installed_version')}, {_finding_text('FixedVersion', 'fixed_version')},
       {_finding_text('Severity', 'severity')}, {_finding_text('Title', 'title')},
       {_finding_text('Description', 'description')}
FROM f
"""

ALL_FINDINGS_CTE = f"""
r AS (SELECT path, body FROM scan_reports WHERE {VALID_SQL}),
res AS (
  SELECT path, body, unnest(json_extract(body, '$.Results[*]')) AS res,
         generate_subscripts(json_extract(body, '$.Results[*]'), 1) - 1 AS result_pos
  FROM r
),
f AS (
  SELECT path, body, result_pos, res, unnest(json_extract(res, '$.Vulnerabilities[*]')) AS v,
         generate_subscripts(json_extract(res, '$.Vulnerabilities[*]'), 1) - 1 AS finding_pos
  FROM res
)
"""


def findings_all_results(spark: SparkSession, folder: str) -> DataFrame:
    return src.findings_all_results(tables.load(spark, folder, "scan_reports"))


FINDINGS_ALL_RESULTS_SQL = "WITH " + ALL_FINDINGS_CTE + f"""
SELECT path, CAST(result_pos AS INTEGER) AS result_pos, CAST(finding_pos AS INTEGER) AS finding_pos,
       coalesce(json_extract_string(res, '$.Target'), '') AS target,
       coalesce(json_extract_string(res, '$.Class'), '') AS class,
       coalesce(json_extract_string(res, '$.Type'), '') AS type,
       {_finding_text('VulnerabilityID', 'vulnerability_id')}, {_finding_text('PkgName', 'pkg_name')},
       {_finding_text('InstalledVersion', 'installed_version')}, {_finding_text('FixedVersion', 'fixed_version')},
       {_finding_text('Severity', 'severity')},
       {instant_sql("json_extract_string(v, '$.PublishedDate')")} AS published_date,
       TRY_CAST(json_extract_string(v, '$.CVSS.nvd.V3Score') AS DOUBLE) AS v3_score
FROM f
"""


def normalize_reports(spark: SparkSession, folder: str) -> DataFrame:
    return src.normalize_reports(tables.load(spark, folder, "scan_reports"))


NORMALIZE_REPORTS_SQL = "WITH " + ALL_FINDINGS_CTE + f"""
SELECT path, CAST(result_pos AS INTEGER) AS result_pos, CAST(finding_pos AS INTEGER) AS finding_pos,
       coalesce(TRY_CAST(json_extract_string(body, '$.SchemaVersion') AS INTEGER), 0) AS schema_version,
       {instant_sql("json_extract_string(body, '$.CreatedAt')")} AS scan_created_at,
       coalesce(json_extract_string(body, '$.ArtifactName'), '') AS artifact_name,
       coalesce(json_extract_string(res, '$.Target'), '') AS target,
       coalesce(json_extract_string(res, '$.Class'), '') AS class,
       coalesce(json_extract_string(res, '$.Type'), '') AS type,
       {_finding_text('VulnerabilityID', 'vulnerability_id')}, {_finding_text('PkgName', 'pkg_name')},
       {_finding_text('InstalledVersion', 'installed_version')}, {_finding_text('FixedVersion', 'fixed_version')},
       {_finding_text('Severity', 'severity')}, {_finding_text('Title', 'title')},
       {_finding_text('Description', 'description')},
       {instant_sql("json_extract_string(v, '$.PublishedDate')")} AS published_date,
       TRY_CAST(json_extract_string(v, '$.CVSS.nvd.V3Score') AS DOUBLE) AS cvss_nvd_score
FROM f
"""


def resolve_artifact_names(spark: SparkSession, folder: str) -> DataFrame:
    run_requests, landed = tables.load_many(spark, folder, "run_requests", "scan_reports")
    return runs.resolve_artifact_names(run_requests, landed)


RESOLVE_ARTIFACT_NAMES_SQL = f"""
WITH rq AS (SELECT DISTINCT * FROM run_requests WHERE report_path IS NOT NULL),
per_path AS (
  SELECT run_key, report_path, first(name_override ORDER BY report_pos) AS name_override
  FROM rq GROUP BY run_key, report_path
),
names AS (
  SELECT path, CASE WHEN {VALID_SQL} THEN coalesce(json_extract_string(body, '$.ArtifactName'), '') END
           AS report_name
  FROM scan_reports
)
SELECT p.run_key, p.report_path, n.report_name,
       CASE WHEN p.name_override IS NOT NULL AND p.name_override <> '' THEN p.name_override
            ELSE n.report_name END AS artifact_name
FROM per_path p LEFT JOIN names n ON n.path = p.report_path
"""


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    run_requests, landed = tables.load_many(spark, folder, "run_requests", "scan_reports")
    return runs.run_outcomes(run_requests, landed)


RUN_OUTCOMES_SQL = f"""
WITH rq AS (SELECT DISTINCT * FROM run_requests),
paths AS (SELECT DISTINCT run_key, report_path FROM rq WHERE report_path IS NOT NULL),
st AS (
  SELECT p.run_key, p.report_path, coalesce(v.ok, false) AS good
  FROM paths p LEFT JOIN (SELECT path, {VALID_SQL} AS ok FROM scan_reports) v ON v.path = p.report_path
),
agg AS (
  SELECT run_key, count(*) AS n_reports, count(*) FILTER (WHERE NOT good) AS n_failed,
         list_sort(list(report_path) FILTER (WHERE NOT good)) AS failed_paths
  FROM st GROUP BY run_key
)
SELECT k.run_key, CAST(coalesce(a.n_reports, 0) AS BIGINT) AS n_reports,
       CAST(coalesce(a.n_failed, 0) AS BIGINT) AS n_failed,
       coalesce(a.failed_paths, CAST([] AS VARCHAR[])) AS failed_paths,
       coalesce(a.n_failed, 0) = 0 AS ok
FROM (SELECT DISTINCT run_key FROM rq) k LEFT JOIN agg a ON a.run_key = k.run_key
"""
