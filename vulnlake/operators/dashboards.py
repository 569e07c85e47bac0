"""Dashboard operators over the warehouse tables packages, scans and vulnerabilities.

The three dashboards count high and critical findings per package.  They are
kept faithful to their established definitions, including the ones that look
surprising:

* the two history dashboards count every run and every rescan, not just the
  latest state;
* the per-flavor dashboard groups by the full name but prints the short one,
  so its output keys may repeat;
* "newest run" means the highest package id, never the newest tag or time,
  and a run scanned across two UTC dates yields one row per date, each with
  the full counts of the run.

Findings are always reduced to one row per scan before they meet the
(much smaller) scans and packages tables, so the fact table is shuffled only
as partial aggregates, whatever its size or skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.flavors import with_flavor
from ..functions.severity import count_severity
from ..functions.times import utc_date

HIGH, CRITICAL = "HIGH", "CRITICAL"


def flavored_packages(packages: DataFrame, keep_other: bool = False) -> DataFrame:
    """Package runs with their short ``package_name`` and build flavor ``tag_category``."""
    return with_flavor(packages, keep_other).select("id", "name", "package_name", "tag", "tag_category")


def latest_package_ids(packages: DataFrame) -> DataFrame:
    """Newest run (highest package id) per (short name, flavor); Other is dropped."""
    return (with_flavor(packages)
            .groupBy("package_name", "tag_category")
            .agg(F.max("id").alias("package_id")))


def latest_scan_times(scans: DataFrame) -> DataFrame:
    """Latest scan ``created_at`` per package id that has scans."""
    return scans.groupBy("package_id").agg(F.max("created_at").alias("latest_scan_date"))


def mark_latest_scans(scans: DataFrame) -> DataFrame:
    """Every scan with ``is_latest``: its time equals its run's latest scan time (ties all true)."""
    w = Window.partitionBy("package_id")
    return scans.select(
        F.col("id").alias("scan_id"), "package_id",
        (F.col("created_at") == F.max("created_at").over(w)).alias("is_latest"))


def latest_package_scans(packages: DataFrame, scans: DataFrame) -> DataFrame:
    """All scans of the newest run per (short name, flavor), with each scan's UTC date."""
    latest = latest_package_ids(packages)
    return (latest.join(scans.select(F.col("id").alias("scan_id"), "package_id", "created_at"),
                        "package_id", "inner")
            .select("scan_id", "package_id", "package_name", "tag_category",
                    utc_date("created_at").alias("scan_date")))


def high_critical_per_scan(vulns: DataFrame) -> DataFrame:
    """(scan_id, high, critical): findings of each scan with severity exactly HIGH / CRITICAL.

    The severity filter is pushed to the Parquet scan and the counts are
    combined map-side, so only one small row per scan crosses the shuffle.
    """
    return (vulns.where(F.col("severity").isin(HIGH, CRITICAL))
            .groupBy("scan_id")
            .agg(count_severity("severity", HIGH).alias("high"),
                 count_severity("severity", CRITICAL).alias("critical")))


def _high_critical_per_package(scans: DataFrame, vulns: DataFrame) -> DataFrame:
    per_scan = high_critical_per_scan(vulns)
    return (scans.select(F.col("id").alias("scan_id"), "package_id")
            .join(per_scan, "scan_id", "inner")
            .groupBy("package_id")
            .agg(F.sum("high").alias("high"), F.sum("critical").alias("critical")))


def package_findings(packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """Flavored packages left-joined to their scans and their HIGH/CRITICAL findings.

    A package without scans keeps one row with null scan and finding; a scan
    without such findings keeps one row with a null finding.
    """
    pk = with_flavor(packages).select(F.col("id").alias("package_id"), "package_name", "tag_category")
    sc = scans.select(F.col("id").alias("scan_id"), "package_id")
    fi = (vulns.where(F.col("severity").isin(HIGH, CRITICAL))
          .select("scan_id", F.col("id").alias("finding_id"), "severity"))
    runs = pk.join(sc, "package_id", "left")
    cols = ("package_id", "package_name", "tag_category", "scan_id", "finding_id", "severity")
    # The left join to findings is written as an inner join with the findings on the left, which adaptive
    # execution can split when one scan holds a large share of them, plus the runs and scans that have no
    # such finding (an anti join against the distinct scan ids, reduced map-side).
    matched = fi.join(runs.where(F.col("scan_id").isNotNull()), "scan_id", "inner")
    unmatched = (runs.join(fi.select("scan_id").distinct(), "scan_id", "left_anti")
                 .select(*cols[:4], F.lit(None).cast("long").alias("finding_id"),
                         F.lit(None).cast("string").alias("severity")))
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def critical_high_by_package(packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """Dashboard: HIGH and CRITICAL finding rows over all history per short package name.

    Different paths with the same last segment merge; names without findings
    show zeros; findings of unknown scans are ignored.
    """
    per_pkg = _high_critical_per_package(scans, vulns)
    pk = with_flavor(packages).select("id", "package_name")
    return (pk.join(per_pkg, pk["id"] == per_pkg["package_id"], "left")
            .groupBy("package_name")
            .agg(F.coalesce(F.sum("high"), F.lit(0)).cast("long").alias("high_vulnerability_count"),
                 F.coalesce(F.sum("critical"), F.lit(0)).cast("long").alias("critical_vulnerability_count"))
            .withColumn("total_vulnerability_count",
                        F.col("high_vulnerability_count") + F.col("critical_vulnerability_count"))
            .orderBy("package_name"))


def critical_high_by_flavor(packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """Dashboard: HIGH and CRITICAL counts per (full name, flavor), shown by short name.

    Two full names with the same short name and flavor give two rows.
    """
    per_pkg = _high_critical_per_package(scans, vulns)
    pk = with_flavor(packages).select("id", "name", "tag_category")
    return (pk.join(per_pkg, pk["id"] == per_pkg["package_id"], "left")
            .groupBy("name", "tag_category")
            .agg(F.coalesce(F.sum("high"), F.lit(0)).cast("long").alias("high_vulnerability_count"),
                 F.coalesce(F.sum("critical"), F.lit(0)).cast("long").alias("critical_vulnerability_count"))
            .orderBy("name", "tag_category")
            .select(F.substring_index("name", "/", -1).alias("package_name"),
                    "high_vulnerability_count", "critical_vulnerability_count", "tag_category"))


def compare_latest_flavors(packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """Flagship dashboard: counts of the newest run per (short name, flavor), one row per scan date.

    The newest run is the highest package id of the group.  All its scans
    count; each distinct UTC date of those scans gives one row carrying the
    full counts of the run.  A newest run without scans gives no rows.
    """
    latest_scans = latest_package_scans(packages, scans)
    per_scan = high_critical_per_scan(vulns)
    per_run = (latest_scans.join(per_scan, "scan_id", "left")
               .groupBy("package_name", "tag_category", "package_id")
               .agg(F.coalesce(F.sum("high"), F.lit(0)).cast("long").alias("high_vulnerability_count"),
                    F.coalesce(F.sum("critical"), F.lit(0)).cast("long").alias("critical_vulnerability_count"),
                    F.collect_set("scan_date").alias("dates")))
    return (per_run
            .select("package_name", "tag_category", F.explode("dates").alias("latest_scan_date"),
                    "high_vulnerability_count", "critical_vulnerability_count")
            .withColumn("total_high_critical_vulnerability_count",
                        F.col("high_vulnerability_count") + F.col("critical_vulnerability_count"))
            .orderBy("package_name", "tag_category", "latest_scan_date"))


def severity_counts_per_scan(vulns: DataFrame) -> DataFrame:
    """(scan_id, critical, high, medium, low, info, total) with exact, case-sensitive buckets."""
    sev = F.col("severity")
    return (vulns.groupBy("scan_id")
            .agg(count_severity("severity", "CRITICAL").alias("critical"),
                 count_severity("severity", "HIGH").alias("high"),
                 count_severity("severity", "MEDIUM").alias("medium"),
                 count_severity("severity", "LOW").alias("low"),
                 F.count_if(~sev.isin("CRITICAL", "HIGH", "MEDIUM", "LOW") | sev.isNull()).alias("info"),
                 F.count("id").alias("total")))


SEVERITY_BUCKETS = ("critical", "high", "medium", "low", "info", "total")


def severity_reports(packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """One severity summary per package run, recomputed from its stored findings.

    ``info`` holds every finding that is not exactly CRITICAL, HIGH, MEDIUM or
    LOW, so the five buckets add up to ``total``.  Runs without findings get
    zeros.
    """
    per_scan = severity_counts_per_scan(vulns)
    per_pkg = (scans.select(F.col("id").alias("scan_id"), "package_id")
               .join(per_scan, "scan_id", "inner")
               .groupBy("package_id")
               .agg(*[F.sum(c).alias(c) for c in SEVERITY_BUCKETS]))
    pk = packages.select(F.col("id").alias("package_id"),
                         F.substring_index("name", "/", -1).alias("package_name"), "tag")
    return (pk.join(per_pkg, "package_id", "left")
            .select("package_id", "package_name", "tag",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in SEVERITY_BUCKETS]))


def fleet_state(packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """Runs, and high and critical findings of the newest run (``package_id``) and of all, per short name and flavor.

    Runs without scans count with zeros.
    """
    counted = with_flavor(packages).select("id", "package_name", "tag_category").join(
        _high_critical_per_package(scans, vulns).withColumnRenamed("package_id", "id"), "id", "left").fillna(0, ["high", "critical"])
    newest = F.max_by(F.struct("high", "critical"), "id")
    return counted.groupBy("package_name", "tag_category").agg(
        F.count("*").alias("runs"), F.max("id").alias("package_id"), newest["high"].alias("newest_high"), newest["critical"].alias("newest_critical"),
        F.sum("high").alias("all_high"), F.sum("critical").alias("all_critical"))
