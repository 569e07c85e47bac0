"""The nightly refresh of a warehouse: corrections, new runs and retention in one commit, then the dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..operators import changes, retention
from ..operators.dashboards import fleet_state
from ..operators.store import build_package_runs
from ..session import scratch_path
from ..sources import warehouse as wh
from .dashboards import FLAVOR_SQL, SHORT_NAME_SQL
from .store import STORE_PACKAGE_RUNS_SQL

UNKNOWN_SCAN = "unknown scan"


def refresh_warehouse(spark: SparkSession, folder: str, root: str | None = None, errors_path: str | None = None,
                      refreshed_at: dt.datetime | None = None) -> DataFrame:
    """Correct stored scans, load requested runs, apply retention, and return the severity dashboard of what is left.

    The work goes on from the warehouse at ``root`` (a new one by default); tables that it does
    not have yet are taken from ``folder``, as are updates, requests, reports and policies.
    All changes appear as one commit.  Updates of unknown scans and runs with bad reports are
    left out and listed as ``kind, key, errors`` in a Parquet table at ``errors_path``, by
    default a new one in the scratch folder.  Runs in the load log are not loaded again.
    """
    root = root or scratch_path(spark, "warehouse")
    now = refreshed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    commits = wh.committed_batches(spark, root)
    stored = {name: wh.current_table(spark, root, folder, name, commits) for name in wh.CORE_TABLES}
    log = wh.read_table(spark, root, "stored_runs", commits)
    scan_updates, run_requests, landed, keep = tables.load_many(spark, folder, "scan_updates", "run_requests", "scan_reports", "keep_policies")
    bases = {name: table.agg(F.max("id")).first()[0] or 0 for name, table in stored.items()}

    known = stored["scans"].select(F.col("id").alias("scan_id"))
    rejected = scan_updates.join(known, "scan_id", "left_anti")
    updates, findings = changes.newest_updates(scan_updates.join(known, "scan_id", "left_semi"))
    corrected = changes.update_scans(stored["scans"], stored["vulnerabilities"], updates, findings, now, bases["vulnerabilities"] + 1)
    bases["vulnerabilities"] += findings.count()

    loaded = build_package_runs(run_requests.join(log, "run_key", "left_anti"), landed, bases, now)
    # The new log is read several times below, so it is written first.
    path = scratch_path(spark, "loaded-runs")
    loaded["stored_runs"].write.parquet(path)
    loaded_runs = spark.read.schema(loaded["stored_runs"].schema).parquet(path)

    merged = {name: _union(table, loaded[name]) for name, table in (stored | corrected).items()}
    pruned = retention.pruned_tables(keep, *(merged[name] for name in retention.PRUNED_TABLES))

    errors = rejected.select(F.lit("scan update").alias("kind"), F.col("update_id").cast("string").alias("key"),
                             F.array(F.concat_ws(" ", F.lit(UNKNOWN_SCAN), "scan_id")).alias("errors"))
    failed = loaded_runs.where("not ok").select(F.lit("run").alias("kind"), F.col("run_key").alias("key"), "errors")
    errors.unionByName(failed).write.parquet(errors_path or scratch_path(spark, "refresh-errors"))
    wh.write_batch(spark, root, {"reports": merged["reports"], "stored_runs": _union(log, loaded_runs), **pruned}, replace=True)

    commits = wh.committed_batches(spark, root)
    state = fleet_state(*(wh.read_table(spark, root, name, commits) for name in retention.PRUNED_TABLES))
    return state.join(loaded_runs.where("ok").select("package_id", "run_key"), "package_id", "left").select(
        "package_name", "tag_category", "runs", "run_key", "newest_high", "newest_critical", "all_high", "all_critical")


def _union(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new.select(*old.columns))


# The dashboard after a first refresh, stated over the raw tables.
REFRESH_WAREHOUSE_SQL = f"""
WITH summary AS ({STORE_PACKAGE_RUNS_SQL}),
last_updates AS (SELECT scan_id, arg_max(findings, update_id) AS findings FROM scan_updates GROUP BY scan_id),
scan_counts AS (
  SELECT scan_id, count(*) FILTER (WHERE severity = 'HIGH') AS high, count(*) FILTER (WHERE severity = 'CRITICAL') AS critical
  FROM vulnerabilities WHERE scan_id NOT IN (SELECT scan_id FROM last_updates) GROUP BY scan_id
  UNION ALL
  SELECT scan_id, len(list_filter(findings, lambda f: f.severity = 'HIGH')), len(list_filter(findings, lambda f: f.severity = 'CRITICAL'))
  FROM last_updates
),
requested AS (
  SELECT run_key, min(run_seq) AS run_seq, arg_min(name, coalesce(report_pos, -1)) AS name, arg_min(tag, coalesce(report_pos, -1)) AS tag
  FROM run_requests GROUP BY run_key
),
runs AS (
  SELECT p.id, p.name, p.tag, NULL AS run_key, coalesce(sum(c.high), 0) AS high, coalesce(sum(c.critical), 0) AS critical
  FROM packages p LEFT JOIN scans s ON s.package_id = p.id LEFT JOIN scan_counts c ON c.scan_id = s.id GROUP BY p.id, p.name, p.tag
  UNION ALL
  SELECT (SELECT max(id) FROM packages) + row_number() OVER (ORDER BY run_seq, run_key), name, tag, run_key, high, critical
  FROM requested JOIN summary USING (run_key) WHERE ok
),
left_over AS (
  SELECT id, {SHORT_NAME_SQL} AS package_name, {FLAVOR_SQL} AS tag_category, run_key, high, critical FROM runs
  WHERE NOT EXISTS (SELECT 1 FROM keep_policies k WHERE k.name = runs.name AND len(k.tags) > 0 AND NOT list_contains(k.tags, runs.tag))
)
SELECT package_name, tag_category, count(*) AS runs, arg_max(struct_pack(k := run_key), id).k AS run_key,
       CAST(arg_max(high, id) AS BIGINT) AS newest_high, CAST(arg_max(critical, id) AS BIGINT) AS newest_critical,
       CAST(sum(high) AS BIGINT) AS all_high, CAST(sum(critical) AS BIGINT) AS all_critical
FROM left_over WHERE tag_category <> 'Other' GROUP BY package_name, tag_category
"""
