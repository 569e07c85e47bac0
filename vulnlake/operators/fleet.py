"""Fleet analytics over the warehouse: newest-run breakdowns, history, integrity and drift.

"Newest run" is always the highest package id per (short name, flavor) among
flavored packages (see ``dashboards.latest_package_ids``).  The newest runs
are few compared with the findings, so their scan ids are resolved first and
findings are filtered by a semi-join before any grouping; Spark's adaptive
execution broadcasts that scan-id side when its measured size is small and
shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.flavors import short_name, with_flavor
from ..functions.severity import VENDOR_LEVELS
from ..functions.times import days_between, utc_date, utc_month
from ..functions.versions import package_version_key
from .dashboards import high_critical_per_scan, latest_package_ids, severity_counts_per_scan, SEVERITY_BUCKETS

HIGH_CRITICAL = ("HIGH", "CRITICAL")


def newest_run_scans(packages: DataFrame, scans: DataFrame) -> DataFrame:
    """(scan_id, package_id, package_name, tag_category, created_at) for scans of the newest runs."""
    latest = latest_package_ids(packages)
    return latest.join(scans.select(F.col("id").alias("scan_id"), "package_id", "created_at"),
                       "package_id", "inner")


def newest_run_findings(packages: DataFrame, scans: DataFrame, vulns: DataFrame,
                        where: Column | None = None) -> DataFrame:
    """Findings of the scans of the newest runs, tagged with their run and group."""
    nscans = newest_run_scans(packages, scans).select("scan_id", "package_id", "package_name", "tag_category")
    fi = vulns if where is None else vulns.where(where)
    return fi.join(nscans, "scan_id", "inner")


def advisory_coverage(vulns: DataFrame, advisories: DataFrame) -> DataFrame:
    """Per stored severity: findings, those whose vulnerability id the advisory table knows, and the rest."""
    per_id = vulns.groupBy("severity", "vulnerability_id").agg(F.count(F.lit(1)).alias("n"))
    known = advisories.select("vulnerability_id").distinct().withColumn("known", F.lit(True))
    return (per_id.join(known, "vulnerability_id", "left")
            .groupBy("severity")
            .agg(F.sum("n").cast("long").alias("findings"),
                 F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).cast("long").alias("covered"))
            .withColumn("uncovered", F.col("findings") - F.col("covered")))


def approx_distinct_vulnerabilities_monthly(scans: DataFrame, vulns: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC month of scanning: estimated distinct vulnerability ids (HLL sketch) and exact findings.

    Findings are first reduced to one mergeable sketch and one count per scan,
    so the join with scans and the monthly merge move sketches, not findings.
    With ``lg_config_k = 14`` the relative standard error is about 0.8%.
    """
    per_scan = vulns.groupBy("scan_id").agg(
        F.hll_sketch_agg("vulnerability_id", lg_config_k).alias("sketch"), F.count(F.lit(1)).alias("n"))
    sc = scans.select(F.col("id").alias("scan_id"), utc_month("created_at").alias("month"))
    return (per_scan.join(sc, "scan_id", "inner")
            .groupBy("month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("long").alias("distinct_vulnerabilities"),
                 F.sum("n").cast("long").alias("findings")))


def cvss_by_package(packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """Worst and mean NVD v3 base score over each newest run's scored findings."""
    scored = (vulns.select("scan_id", F.try_element_at("cvss", F.lit("nvd"))["V3Score"].alias("score"))
              .where(F.col("score").isNotNull()))
    per_scan = scored.groupBy("scan_id").agg(F.max("score").alias("mx"), F.sum("score").alias("sm"),
                                            F.count("score").alias("n"))
    nscans = newest_run_scans(packages, scans)
    return (nscans.join(per_scan, "scan_id", "inner")
            .groupBy("package_name", "tag_category")
            .agg(F.max("mx").alias("max_score"), (F.sum("sm") / F.sum("n")).alias("mean_score"),
                 F.sum("n").cast("long").alias("scored")))


def cwe_breakdown(packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """Newest-run findings per weakness id; a finding counts once per distinct id, '' when it has none."""
    fi = newest_run_findings(packages, scans, vulns.select("scan_id", "vulnerability_id", "cwe_ids"))
    cwes = F.when(F.size("cwe_ids") > 0, F.array_distinct("cwe_ids")).otherwise(F.array(F.lit("")))
    return (fi.select("vulnerability_id", F.explode(cwes).alias("cwe_id"))
            .groupBy("cwe_id")
            .agg(F.count(F.lit(1)).alias("findings"), F.countDistinct("vulnerability_id").alias("vulnerabilities")))


def duplicate_findings(vulns: DataFrame) -> DataFrame:
    """Groups of findings repeated within one scan under the same vulnerability, library, version and path."""
    keys = ["scan_id", "vulnerability_id", "pkg_name", "installed_version", "pkg_path"]
    return (vulns.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("min_id"))
            .where(F.col("copies") > 1))


def exposure_by_vulnerability(packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """Per vulnerability id in the newest runs: short names affected, runs affected and finding rows."""
    fi = newest_run_findings(packages, scans, vulns.select("scan_id", "vulnerability_id"))
    per_run = fi.groupBy("vulnerability_id", "package_id", "package_name").agg(F.count(F.lit(1)).alias("n"))
    return (per_run.groupBy("vulnerability_id")
            .agg(F.countDistinct("package_name").alias("packages"), F.count(F.lit(1)).alias("runs"),
                 F.sum("n").cast("long").alias("findings")))


def fixable_latest_findings(packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """Per newest run that has scans: HIGH/CRITICAL findings with and without a fixed version."""
    hc = (vulns.where(F.col("severity").isin(*HIGH_CRITICAL))
          .groupBy("scan_id")
          .agg(F.count_if(F.col("fixed_version") != "").alias("fixable"),
               F.count_if(F.col("fixed_version") == "").alias("unfixable")))
    nscans = newest_run_scans(packages, scans)
    return (nscans.join(hc, "scan_id", "left")
            .groupBy("package_name", "tag_category", "package_id")
            .agg(F.coalesce(F.sum("fixable"), F.lit(0)).cast("long").alias("fixable"),
                 F.coalesce(F.sum("unfixable"), F.lit(0)).cast("long").alias("unfixable")))


def flavor_coverage(packages: DataFrame) -> DataFrame:
    """Per short name: the sorted distinct flavors it was stored in (Other included) and its run count."""
    return (with_flavor(packages, keep_other=True)
            .groupBy("package_name")
            .agg(F.array_sort(F.collect_set("tag_category")).alias("flavors"),
                 F.count(F.lit(1)).alias("runs")))


def layer_attribution(vulns: DataFrame) -> DataFrame:
    """Per image layer digest: HIGH/CRITICAL findings, distinct scans and distinct vulnerabilities."""
    hc = vulns.where(F.col("severity").isin(*HIGH_CRITICAL)).select(
        F.col("layer.Digest").alias("layer_digest"), "scan_id", "vulnerability_id")
    return (hc.groupBy("layer_digest")
            .agg(F.count(F.lit(1)).alias("findings"), F.countDistinct("scan_id").alias("scans"),
                 F.countDistinct("vulnerability_id").alias("vulnerabilities")))


def library_version_spread(packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """Per (ecosystem type, library) in the newest runs: distinct versions, short names and findings."""
    fi = newest_run_findings(packages, scans, vulns.select("scan_id", "type", "pkg_name", "installed_version"))
    return (fi.groupBy("type", "pkg_name")
            .agg(F.countDistinct("installed_version").alias("versions"),
                 F.countDistinct("package_name").alias("packages"),
                 F.count(F.lit(1)).alias("findings")))


def new_and_resolved_findings(packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """Per (short name, flavor): (vulnerability, library) pairs new in the newest run or resolved since the previous.

    A run's set is its distinct (vulnerability_id, pkg_name) over all its
    scans; groups with a single run give no rows.
    """
    w = Window.partitionBy("package_name", "tag_category").orderBy(F.col("id").desc())
    runs = (with_flavor(packages)
            .select("id", "package_name", "tag_category", F.row_number().over(w).alias("recency"))
            .where(F.col("recency") <= 2))
    pairs_of_groups = runs.groupBy("package_name", "tag_category").agg(F.count(F.lit(1)).alias("n_runs"))
    runs = runs.join(pairs_of_groups.where(F.col("n_runs") == 2), ["package_name", "tag_category"], "left_semi")
    run_scans = runs.join(scans.select(F.col("id").alias("scan_id"), F.col("package_id").alias("id")), "id")
    sets = (vulns.select("scan_id", "vulnerability_id", "pkg_name")
            .join(run_scans.select("scan_id", "package_name", "tag_category", "recency"), "scan_id")
            .select("package_name", "tag_category", "recency", "vulnerability_id", "pkg_name")
            .distinct())
    return (sets.groupBy("package_name", "tag_category", "vulnerability_id", "pkg_name")
            .agg(F.count(F.lit(1)).alias("n"), F.min("recency").alias("recency"))
            .where(F.col("n") == 1)
            .select("package_name", "tag_category", "vulnerability_id", "pkg_name",
                    F.when(F.col("recency") == 1, F.lit("new")).otherwise(F.lit("resolved")).alias("change")))


def package_run_history(packages: DataFrame, scans: DataFrame) -> DataFrame:
    """Per (name, repository, tag): runs stored, first and last run time, scans of all runs, newest id."""
    per_pkg = scans.groupBy("package_id").agg(F.count(F.lit(1)).alias("n_scans"))
    return (packages.join(per_pkg, packages["id"] == per_pkg["package_id"], "left")
            .groupBy("name", "repository", "tag")
            .agg(F.count(F.lit(1)).alias("runs"), F.min("created_at").alias("first_run"),
                 F.max("created_at").alias("last_run"),
                 F.coalesce(F.sum("n_scans"), F.lit(0)).cast("long").alias("scans"),
                 F.max("id").alias("newest_id")))


def report_total_mismatch(reports: DataFrame) -> DataFrame:
    """Delivered reports whose total is not the sum of their five severity buckets."""
    bucket_sum = F.col("critical") + F.col("high") + F.col("medium") + F.col("low") + F.col("info")
    return (reports.withColumn("bucket_sum", bucket_sum)
            .where(F.col("total") != F.col("bucket_sum"))
            .select("id", "package_name", "tag", "total", "bucket_sum"))


def report_drift(reports: DataFrame, packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """Delivered report counts minus the counts recomputed for the matching stored run.

    The matching run has the same short name and exactly the same tag, and the
    highest id among such runs.  Only matched runs are recomputed.
    """
    runs = (packages.select("id", short_name("name").alias("package_name"), "tag")
            .groupBy("package_name", "tag").agg(F.max("id").alias("package_id")))
    matched = reports.select(F.col("id"), "package_name", "tag", "critical", "high", "total").join(
        runs, ["package_name", "tag"], "left")
    wanted = matched.where(F.col("package_id").isNotNull()).select("package_id").distinct()
    sc = scans.select(F.col("id").alias("scan_id"), "package_id").join(wanted, "package_id", "left_semi")
    per_pkg = (sc.join(severity_counts_per_scan(vulns.join(sc.select("scan_id"), "scan_id", "left_semi")),
                       "scan_id")
               .groupBy("package_id").agg(*[F.sum(c).alias("r_" + c) for c in SEVERITY_BUCKETS]))
    out = matched.join(per_pkg, "package_id", "left")
    has = F.col("package_id").isNotNull()

    def diff(c):
        return F.when(has, F.col(c) - F.coalesce(F.col("r_" + c), F.lit(0))).cast("long").alias("diff_" + c)

    return out.select("id", "package_id", diff("critical"), diff("high"), diff("total"))


def severity_daily_counts(scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """Findings and contributing scans per (UTC scan date, stored severity)."""
    per_scan = vulns.groupBy("scan_id", "severity").agg(F.count(F.lit(1)).alias("n"))
    sc = scans.select(F.col("id").alias("scan_id"), utc_date("created_at").alias("scan_date"))
    return (per_scan.join(sc, "scan_id", "inner")
            .groupBy("scan_date", "severity")
            .agg(F.sum("n").cast("long").alias("findings"), F.count(F.lit(1)).alias("scans")))


def stale_packages(packages: DataFrame, scans: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Flag (short name, flavor) groups whose newest run was last scanned more than ``days`` before ``as_of``.

    ``as_of`` defaults to the latest scan time in the table (one scalar
    aggregate).  A newest run without scans is stale.
    """
    if as_of is None:
        as_of = scans.agg(F.max("created_at")).first()[0]
    latest = latest_package_ids(packages)
    last = scans.groupBy("package_id").agg(F.max("created_at").alias("last_scan"))
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(days=F.lit(days))
    return (latest.join(last, "package_id", "left")
            .select("package_name", "tag_category", "package_id", "last_scan",
                    (F.col("last_scan").isNull() | (F.col("last_scan") < cutoff)).alias("stale")))


def top_vulnerable_libraries(packages: DataFrame, scans: DataFrame, vulns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` libraries with most HIGH/CRITICAL findings in the newest runs (ties by name).

    The limit is the point of this report; ordering the few remaining rows to
    number them happens after the top-k selection.
    """
    fi = newest_run_findings(packages, scans, vulns.select("scan_id", "pkg_name", "severity"),
                             where=F.col("severity").isin(*HIGH_CRITICAL))
    per_lib = (fi.groupBy("pkg_name")
               .agg(F.count(F.lit(1)).alias("findings"), F.countDistinct("package_name").alias("packages")))
    top = per_lib.orderBy(F.col("findings").desc(), F.col("pkg_name").asc()).limit(k)
    w = Window.orderBy(F.col("findings").desc(), F.col("pkg_name").asc())
    return top.select(F.row_number().over(w).alias("rank"), "pkg_name", "findings", "packages")


def vendor_severity_disagreement(vulns: DataFrame) -> DataFrame:
    """Findings where a vendor's mapped severity level differs from the upper-cased stored severity."""
    names = F.create_map(*[x for level, name in VENDOR_LEVELS.items() for x in (F.lit(level), F.lit(name))])
    exploded = vulns.select("id", "severity", F.explode("vendor_severity").alias("vendor", "level"))
    mapped = exploded.withColumn("vendor_severity", F.try_element_at(names, F.col("level")))
    return (mapped.where(F.col("vendor_severity") != F.upper("severity"))
            .select("id", "vendor", "vendor_severity", "severity"))


def vulnerability_age_quantiles(scans: DataFrame, vulns: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of (scan time - published date) in days, per severity.

    ``accuracy = 1000`` bounds the rank error to 0.1% of each group's count.
    """
    fi = vulns.where(F.col("published_date").isNotNull()).select("scan_id", "severity", "published_date")
    sc = scans.select(F.col("id").alias("scan_id"), "created_at")
    aged = fi.join(sc, "scan_id", "inner").select(
        "severity", days_between(F.col("created_at"), F.col("published_date")).alias("age"))
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return (aged.groupBy("severity")
            .agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
            .select("severity", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"), "n"))


def finding_lifetimes(packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """Unbroken stretches of runs in which a (vulnerability, library) pair was open, per (short name, flavor).

    Only runs with scans count.  ``resolved_at`` is the time of the first such
    run without the pair, null while it is still open; a pair that comes back
    starts a new stretch.
    """
    group, pair = ["package_name", "tag_category"], ["vulnerability_id", "pkg_name"]
    in_order = Window.partitionBy(*group).orderBy("id")
    runs = (with_flavor(packages).select("id", *group, "created_at")
            .join(scans.select(F.col("package_id").alias("id")), "id", "left_semi")
            .select("id", *group, "created_at", F.row_number().over(in_order).alias("run_no"),
                    F.lead("created_at").over(in_order).alias("next_run_at")))
    found = (vulns.select("scan_id", *pair)
             .join(scans.select(F.col("id").alias("scan_id"), F.col("package_id").alias("id")), "scan_id")
             .select("id", *pair).distinct())
    # Run numbers rise by one within a stretch, so they keep their distance from the pair's own row numbers.
    stretch = F.col("run_no") - F.row_number().over(Window.partitionBy(*group, *pair).orderBy("run_no"))
    return (found.join(runs, "id").withColumn("stretch", stretch)
            .groupBy(*group, *pair, "stretch")
            .agg(F.min("id").alias("first_package_id"), F.min_by("created_at", "run_no").alias("first_seen"),
                 F.count(F.lit(1)).alias("runs"), F.max_by("next_run_at", "run_no").alias("resolved_at"))
            .drop("stretch"))


def flavor_switch_effects(packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """HIGH/CRITICAL vulnerabilities a package would lose, gain and keep by switching flavors.

    Compares the newest runs that have scans.  Vulnerabilities are counted by
    the set of flavors that have them, so each is looked at once, not once per
    pair of flavors.
    """
    flavors = (newest_run_scans(packages, scans).groupBy("package_name")
               .agg(F.collect_set("tag_category").alias("flavors")))
    pairs = (flavors.select("package_name", "flavors", F.explode("flavors").alias("from_flavor"))
             .select("package_name", "from_flavor", F.explode("flavors").alias("to_flavor"))
             .where(F.col("from_flavor") != F.col("to_flavor")))
    fi = newest_run_findings(packages, scans, vulns.select("scan_id", "vulnerability_id", "severity"),
                             where=F.col("severity").isin(*HIGH_CRITICAL))
    counts = (fi.groupBy("package_name", "vulnerability_id")
              .agg(F.array_sort(F.collect_set("tag_category")).alias("present"))
              .groupBy("package_name", "present").agg(F.count(F.lit(1)).alias("n")))
    before = F.array_contains("present", F.col("from_flavor"))
    after = F.array_contains("present", F.col("to_flavor"))

    def total(cond: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long").alias(name)

    return (pairs.join(counts, "package_name", "left")
            .groupBy("package_name", "from_flavor", "to_flavor")
            .agg(total(before & ~after, "removed"), total(~before & after, "added"), total(before & after, "shared")))


def library_upgrade_plan(packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """Per library of each newest run: the version that clears its fixable findings, and what remains.

    A finding is fixable if its fixed version can be ordered.  Libraries
    without fixable findings are left out.
    """
    library = ["package_name", "tag_category", "type", "pkg_name"]
    fi = newest_run_findings(packages, scans, vulns.select("scan_id", "type", "pkg_name", "fixed_version", "severity"))
    per_version = (fi.groupBy(*library, "fixed_version")
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("severity").isin(*HIGH_CRITICAL)).alias("urgent"))
                   .withColumn("version_key", package_version_key("fixed_version")))
    fixable = F.col("version_key").isNotNull()

    def total(cond: Column, count: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(count))), F.lit(0)).cast("long")

    return (per_version.groupBy(*library)
            .agg(F.max(F.when(fixable, F.struct("version_key", "fixed_version")))["fixed_version"].alias("target_version"),
                 total(fixable, "n").alias("fixable"), total(~fixable, "n").alias("unfixable"),
                 total(fixable, "urgent").alias("urgent"))
            .where(F.col("fixable") > 0))


def monthly_fleet_posture(packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """HIGH and CRITICAL findings of the run in force at each month's end, per (short name, flavor).

    The run in force is the one with the highest id stored by then; it stays
    in force until a later month replaces it.
    """
    group = ["package_name", "tag_category"]
    newest = (with_flavor(packages).groupBy(*group, utc_month("created_at").alias("month"))
              .agg(F.max("id").alias("newest_id")))
    last = newest.agg(F.max("month")).first()[0]
    months = (newest.groupBy(*group).agg(F.min("month").alias("first_month"))
              .select(*group, F.explode(F.sequence("first_month", F.lit(last).cast("date"), F.expr("interval 1 month")))
                      .alias("month")))
    so_far = Window.partitionBy(*group).orderBy("month")
    in_force = (months.join(newest, [*group, "month"], "left")
                .select("month", *group, F.max("newest_id").over(so_far).alias("package_id")))
    per_run = (scans.select(F.col("id").alias("scan_id"), "package_id").join(high_critical_per_scan(vulns), "scan_id")
               .groupBy("package_id").agg(F.sum("high").alias("high"), F.sum("critical").alias("critical")))
    return (in_force.join(per_run, "package_id", "left")
            .select("month", *group, "package_id", *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                                     for c in ("high", "critical"))))


def orphan_rows(packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """(table_name, row_id, parent_id) of scans without their package and findings without their scan."""
    bad_scans = (scans.select(F.col("id").alias("row_id"), F.col("package_id").alias("parent_id"))
                 .join(packages.select(F.col("id").alias("parent_id")), "parent_id", "left_anti")
                 .select(F.lit("scans").alias("table_name"), "row_id", "parent_id"))
    bad_vulns = (vulns.select(F.col("id").alias("row_id"), F.col("scan_id").alias("parent_id"))
                 .join(scans.select(F.col("id").alias("parent_id")), "parent_id", "left_anti")
                 .select(F.lit("vulnerabilities").alias("table_name"), "row_id", "parent_id"))
    return bad_scans.unionByName(bad_vulns)


def warehouse_orphans(orphans: DataFrame, spark_tables=("scans", "vulnerabilities")) -> DataFrame:
    """Orphan rows and distinct missing parents per child table (zero rows included)."""
    spark = orphans.sparkSession
    names = spark.createDataFrame([(t,) for t in spark_tables], "table_name string")
    counts = orphans.groupBy("table_name").agg(F.count(F.lit(1)).alias("orphans"),
                                               F.countDistinct("parent_id").alias("parents_missing"))
    return (names.join(counts, "table_name", "left")
            .select("table_name", F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans"),
                    F.coalesce("parents_missing", F.lit(0)).cast("long").alias("parents_missing")))
