"""Export flat findings as CSV or JSON Lines folders.

Both exports carry the seven fields ArtifactName, VulnerabilityID, PkgName,
InstalledVersion, FixedVersion, Severity and Description.  Writers run on the
executors, one part file per partition; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..operators import runs as run_ops
from ..session import scratch_path
from ..sources import reports as src
from . import reports as report_jobs

# Export header: (output key, column of the flat findings table), in file order.
EXPORT_FIELDS = (
    ("ArtifactName", "artifact_name"),
    ("VulnerabilityID", "vulnerability_id"),
    ("PkgName", "pkg_name"),
    ("InstalledVersion", "installed_version"),
    ("FixedVersion", "fixed_version"),
    ("Severity", "severity"),
    ("Description", "description"),
)

# CSV in the common dialect: quotes doubled inside quoted fields, empty fields
# left bare, no trimming, a header line even for an empty export.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def combine_findings(*findings: DataFrame) -> DataFrame:
    """Findings of many artifacts as one table: duplicates kept, ``source_pos`` the input's position.

    Inputs may differ in columns; a column missing from one input is null in
    its rows.  Sorting by ``source_pos`` (then each input's own order
    columns) gives the inputs back in the order they were passed.
    """
    if not findings:
        raise ValueError("combine_findings needs at least one input")
    out = None
    for pos, df in enumerate(findings):
        part = df.withColumn("source_pos", F.lit(pos))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def export_columns(findings: DataFrame) -> DataFrame:
    """The seven export fields under their output names; missing values become ''."""
    return findings.select(*[F.coalesce(F.col(col), F.lit("")).alias(key) for key, col in EXPORT_FIELDS])


def write_findings_csv(findings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write findings as a CSV folder with the export header."""
    export_columns(findings).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_findings_json(findings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write findings as JSON Lines, every key present in every object."""
    export_columns(findings).write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_findings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV folder back (all fields text, empty fields as '')."""
    schema = ", ".join(f"{key} string" for key, _ in EXPORT_FIELDS)
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)
            .fillna(""))


def export_findings_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the first-result findings of every landed report as CSV; return the exported rows."""
    findings = src.findings_first_result(tables.load(spark, folder, "scan_reports")).select(
        "path", "finding_pos", "artifact_name", "vulnerability_id", "pkg_name", "installed_version",
        "fixed_version", "severity", "description")
    write_findings_csv(findings, out or scratch_path(spark, "export-csv"))
    return findings


def export_findings_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the findings of all results of every landed report as JSON Lines; return the rows."""
    landed = tables.load(spark, folder, "scan_reports")
    docs = src.parse_reports(landed.select("path", "body"), schema=src.EXPORT_REPORT_TYPE).where("valid")
    rows = src.all_findings(docs, "path", "doc")
    f = F.col("f")
    findings = rows.select(
        "path", F.col("result_pos").cast("int"), F.col("finding_pos").cast("int"),
        F.coalesce(F.col("doc.ArtifactName"), F.lit("")).alias("artifact_name"),
        *[F.coalesce(f[key], F.lit("")).alias(col) for key, col in EXPORT_FIELDS[1:]])
    write_findings_json(findings, out or scratch_path(spark, "export-json"))
    return findings


def combine_run_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The findings of each run's reports as one ordered list; every requested report is parsed once."""
    run_requests, landed = tables.load_many(spark, folder, "run_requests", "scan_reports")
    requested = run_requests.select(F.col("report_path").alias("path")).distinct()
    path = scratch_path(spark, "first-results")
    src.first_results(landed.join(requested, "path", "left_semi")).write.parquet(path)
    return run_ops.combine_run_findings(run_requests, spark.read.parquet(path))


COMBINE_RUN_FINDINGS_SQL = f"""
WITH rq AS (SELECT DISTINCT * FROM run_requests WHERE report_path IS NOT NULL),
good AS (SELECT run_key FROM ({report_jobs.RUN_OUTCOMES_SQL}) WHERE ok)
SELECT q.run_key,
       row_number() OVER (PARTITION BY q.run_key ORDER BY q.report_pos NULLS LAST, q.report_path,
                          q.name_override NULLS LAST, f.finding_pos) - 1 AS pos,
       coalesce(nullif(q.name_override, ''), f.artifact_name) AS artifact_name, f.vulnerability_id, f.pkg_name,
       f.installed_version, f.fixed_version, f.severity, f.description
FROM rq q JOIN good USING (run_key) JOIN ({report_jobs.FINDINGS_FIRST_RESULT_SQL}) f ON f.path = q.report_path
"""

EXPORT_FINDINGS_CSV_SQL = f"""
SELECT path, finding_pos, artifact_name, vulnerability_id, pkg_name, installed_version, fixed_version,
       severity, description
FROM ({report_jobs.FINDINGS_FIRST_RESULT_SQL})
"""

EXPORT_FINDINGS_JSON_SQL = "WITH " + report_jobs.ALL_FINDINGS_CTE + """
SELECT path, CAST(result_pos AS INTEGER) AS result_pos, CAST(finding_pos AS INTEGER) AS finding_pos,
       coalesce(json_extract_string(body, '$.ArtifactName'), '') AS artifact_name,
       coalesce(json_extract_string(v, '$.VulnerabilityID'), '') AS vulnerability_id,
       coalesce(json_extract_string(v, '$.PkgName'), '') AS pkg_name,
       coalesce(json_extract_string(v, '$.InstalledVersion'), '') AS installed_version,
       coalesce(json_extract_string(v, '$.FixedVersion'), '') AS fixed_version,
       coalesce(json_extract_string(v, '$.Severity'), '') AS severity,
       coalesce(json_extract_string(v, '$.Description'), '') AS description
FROM f
"""
