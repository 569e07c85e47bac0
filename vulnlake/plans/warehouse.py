"""Warehouse jobs: lookups, retention, updates, layout changes and JSON columns.

Jobs that change tables write into a warehouse folder (see
``sources.warehouse``): the changed tables are written as one replacing
commit, so a prune or an update appears all at once or not at all, and
nothing is ever written over a path that is being read.  A job given a
plain folder of Parquet tables writes its result into a new warehouse
folder under the shared checkpoint folder unless ``root`` is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions import json_columns
from ..operators import changes, lookups, retention
from ..session import scratch_path
from ..sources import configs
from ..sources import warehouse as wh
from .reports import instant_sql


def scans_with_findings(spark: SparkSession, folder: str, ids=None) -> DataFrame:
    scans, vulns = tables.load_many(spark, folder, "scans", "vulnerabilities")
    return lookups.scans_with_findings(scans, vulns, ids)


def lookup_reports(spark: SparkSession, folder: str, ids=None) -> DataFrame:
    """Reports by id; without ``ids`` every id of the table is looked up."""
    reports = tables.load(spark, folder, "reports")
    return lookups.lookup_reports(reports, reports.select("id") if ids is None else ids)


LOOKUP_REPORTS_SQL = "SELECT DISTINCT * FROM reports"


def retention_candidates(spark: SparkSession, folder: str) -> DataFrame:
    keep, packages, scans, vulns = tables.load_many(spark, folder, "keep_policies", "packages", "scans",
                                                    "vulnerabilities")
    return retention.retention_candidates(keep, packages, scans, vulns)


REMOVED_CTE = """
pol AS (SELECT name, tags FROM keep_policies WHERE len(tags) > 0),
dp AS (SELECT p.id FROM packages p JOIN pol ON pol.name = p.name WHERE NOT list_contains(pol.tags, p.tag)),
ds AS (SELECT id FROM scans WHERE package_id IN (SELECT id FROM dp)),
dv AS (SELECT id FROM vulnerabilities WHERE scan_id IN (SELECT id FROM ds))
"""

RETENTION_CANDIDATES_SQL = "WITH " + REMOVED_CTE + """
SELECT 'packages' AS table_name, id AS row_id FROM dp
UNION ALL SELECT 'scans', id FROM ds
UNION ALL SELECT 'vulnerabilities', id FROM dv
"""


def _row_counts(frames: dict[str, DataFrame], column: str) -> DataFrame:
    out = None
    for name, df in frames.items():
        part = df.agg(F.count("*").alias(column)).select(F.lit(name).alias("table_name"), column)
        out = part if out is None else out.unionByName(part)
    return out


def prune_package_versions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply the keep policies of ``folder`` and write the pruned tables as one commit.

    Returns (table_name, rows_deleted, rows_kept) per pruned table, counted
    from the written result.
    """
    root = root or scratch_path(spark, "warehouse")
    keep, packages, scans, vulns = tables.load_many(spark, folder, "keep_policies", "packages", "scans",
                                                    "vulnerabilities")
    before = {"packages": packages, "scans": scans, "vulnerabilities": vulns}
    wh.write_batch(spark, root, retention.pruned_tables(keep, packages, scans, vulns), replace=True)
    commits = wh.committed_batches(spark, root)
    after = {name: wh.read_table(spark, root, name, commits) for name in retention.PRUNED_TABLES}
    return (_row_counts(before, "rows_before").join(_row_counts(after, "rows_kept"), "table_name", "left")
            .select("table_name", (F.col("rows_before") - F.coalesce("rows_kept", F.lit(0))).alias("rows_deleted"),
                    F.coalesce("rows_kept", F.lit(0)).alias("rows_kept")))


PRUNE_PACKAGE_VERSIONS_SQL = "WITH " + REMOVED_CTE + """
SELECT 'packages' AS table_name, (SELECT count(*) FROM dp) AS rows_deleted,
       (SELECT count(*) FROM packages) - (SELECT count(*) FROM dp) AS rows_kept
UNION ALL SELECT 'scans', (SELECT count(*) FROM ds), (SELECT count(*) FROM scans) - (SELECT count(*) FROM ds)
UNION ALL SELECT 'vulnerabilities', (SELECT count(*) FROM dv),
       (SELECT count(*) FROM vulnerabilities) - (SELECT count(*) FROM dv)
"""


def evolve_warehouse(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Bring the tables of a folder up to the current warehouse layout in ``root``.

    Every warehouse table is written as one replacing commit: tables found
    in ``folder`` (``<name>.parquet``) with missing columns added as nulls
    and types cast to the current ones, missing tables created empty.
    Columns the current layout does not know are not carried (the source
    folder is left as it is).  Returns per table: ``created``,
    ``added_columns``, ``dropped_columns`` and the ``rows`` now stored.
    """
    frames, meta = {}, []
    for name in wh.LAYOUT_TABLES:
        path = tables.table_path(folder, name)
        source = spark.read.parquet(path) if wh.path_exists(spark, path) else None
        frame, added, extra = changes.evolve_frame(source, name)
        frames[name] = frame if frame is not None else spark.createDataFrame([], wh.SCHEMAS[name])
        meta.append((name, source is None, added if source is not None else [], extra))
    wh.write_batch(spark, root, frames, replace=True)
    commits = wh.committed_batches(spark, root)
    stored = _row_counts({n: wh.read_table(spark, root, n, commits) for n in wh.LAYOUT_TABLES}, "rows")
    info = spark.createDataFrame(meta, "table_name string, created boolean, added_columns array<string>, "
                                       "dropped_columns array<string>")
    return (info.join(stored, "table_name", "left")
            .select("table_name", "created", "added_columns", "dropped_columns",
                    F.coalesce("rows", F.lit(0)).alias("rows")))


def evolve_warehouse_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return evolve_warehouse(spark, folder, root or scratch_path(spark, "warehouse"))


def apply_scan_updates(spark: SparkSession, root: str, scan_updates: DataFrame, finding_updates: DataFrame,
                       updated_at: dt.datetime | None = None) -> DataFrame:
    """Update scans of the warehouse at ``root`` and replace their findings, as one commit.

    Returns one row per updated scan with its stored fields and the number
    of findings before and after.
    """
    updated_at = updated_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    commits = wh.committed_batches(spark, root)
    scans = wh.read_table(spark, root, "scans", commits)
    vulns = wh.read_table(spark, root, "vulnerabilities", commits)
    first_id = wh.max_ids(spark, root, commits)["vulnerabilities"] + 1
    new = changes.update_scans(scans, vulns, scan_updates, finding_updates, updated_at, first_id)
    wh.write_batch(spark, root, new, replace=True)
    updated = scan_updates.select(F.col("id").alias("scan_id"))
    before = vulns.join(updated, "scan_id", "left_semi").groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("findings_before"))
    after_commits = wh.committed_batches(spark, root)
    after = (wh.read_table(spark, root, "vulnerabilities", after_commits).join(updated, "scan_id", "left_semi")
             .groupBy("scan_id").agg(F.count(F.lit(1)).alias("findings_after")))
    stored = (wh.read_table(spark, root, "scans", after_commits).withColumnRenamed("id", "scan_id")
              .join(updated, "scan_id", "left_semi"))
    return (stored.join(before, "scan_id", "left").join(after, "scan_id", "left")
            .select("scan_id", "package_id", "created_at", "updated_at", "schema_version", "artifact_name",
                    "artifact_type", F.coalesce("findings_before", F.lit(0)).alias("findings_before"),
                    F.coalesce("findings_after", F.lit(0)).alias("findings_after")))


def update_scans(spark: SparkSession, folder: str, root: str | None = None, updated_at: dt.datetime | None = None) -> DataFrame:
    """Correct the stored scans by the logged updates and return the scans that changed.

    The tables of ``folder`` are first brought into the warehouse at ``root``, by default a
    new one.  An update of an unknown scan is an error, and nothing is changed.
    """
    root = root or scratch_path(spark, "warehouse")
    evolve_warehouse(spark, folder, root)
    return apply_scan_updates(spark, root, *changes.newest_updates(tables.load(spark, folder, "scan_updates")), updated_at)


def convert_json_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The findings table's JSON-text layout: per id, the six JSON columns and the two layer fields."""
    vulns = tables.load(spark, folder, "vulnerabilities")
    rel = json_columns.to_relational(vulns)
    return rel.select("id", *[text for text, _ in json_columns.JSON_COLUMNS.values()],
                      *[col for _, col in json_columns.LAYER_COLUMNS])


def package_config_fields(spark: SparkSession, folder: str) -> DataFrame:
    return configs.package_config_fields(tables.load(spark, folder, "packages"))


PACKAGE_CONFIG_FIELDS_SQL = """
WITH p AS (
  SELECT id, CASE WHEN json_valid(config) THEN config END AS jc FROM packages
), q AS (SELECT id, jc, coalesce(json_type(jc) = 'OBJECT', false) AS ok FROM p)
SELECT id, ok AS has_config,
       CASE WHEN ok THEN json_extract_string(jc, '$.metadata.name') END AS config_name,
       CASE WHEN ok THEN json_extract_string(jc, '$.metadata.version') END AS config_version,
       CASE WHEN ok THEN CAST(coalesce(list_sum(list_transform(json_extract(jc, '$.components[*]'),
                 lambda c: coalesce(json_array_length(c, '$.images'), 0))), 0) AS INTEGER) END AS n_images
FROM q
"""


def image_build_times(spark: SparkSession, folder: str) -> DataFrame:
    return configs.image_build_times(tables.load(spark, folder, "image_inspections"))


IMAGE_BUILD_TIMES_SQL = f"""
WITH d AS (SELECT DISTINCT image, created, inspected_at FROM image_inspections),
r AS (SELECT *, row_number() OVER (PARTITION BY image ORDER BY inspected_at DESC, created DESC) AS rn FROM d),
t AS (SELECT image, created, {instant_sql('created')} AS built_at FROM r WHERE rn = 1)
SELECT image, built_at,
       CASE WHEN created = '' THEN '{configs.EMPTY_TIME}' WHEN built_at IS NULL THEN '{configs.INVALID_TIME}' END
         AS error
FROM t
"""
