"""Retention: which package runs, scans and findings a keep policy removes.

A policy ``(name, tags)`` keeps the runs of exactly that full package name
whose tag is listed and removes the others, with their scans and those
scans' findings.  An empty tag list removes nothing, names without a policy
are untouched, the repository is ignored and reports are never removed.  The
tag test has SQL ``NOT IN`` semantics: a null tag is kept.

Policies are few, so they are broadcast after a row-count check; the removed
scans and findings are found with semi joins on their parent keys, never
with per-row lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sizing import broadcast_if_small

PRUNED_TABLES = ("packages", "scans", "vulnerabilities")


def removed_packages(keep: DataFrame, packages: DataFrame) -> DataFrame:
    """Package rows that the policies remove (all package columns)."""
    policies = (keep.where(F.size("tags") > 0)
                .select(F.col("name").alias("_policy"), F.col("tags").alias("_keep_tags")))
    policies = broadcast_if_small(policies)
    return (packages.join(policies, packages["name"] == policies["_policy"], "inner")
            .where(~F.array_contains("_keep_tags", F.col("tag")))
            .drop("_policy", "_keep_tags"))


def removed_rows(keep: DataFrame, packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> dict[str, DataFrame]:
    """Rows of each table that a prune removes."""
    pk = removed_packages(keep, packages)
    sc = scans.join(pk.select(F.col("id").alias("package_id")), "package_id", "left_semi")
    vu = vulns.join(sc.select(F.col("id").alias("scan_id")), "scan_id", "left_semi")
    return {"packages": pk, "scans": sc, "vulnerabilities": vu}


def retention_candidates(keep: DataFrame, packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> DataFrame:
    """(table_name, row_id) of every row a prune would delete."""
    removed = removed_rows(keep, packages, scans, vulns)
    out = None
    for name in PRUNED_TABLES:
        part = removed[name].select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"))
        out = part if out is None else out.unionByName(part)
    return out


def pruned_tables(keep: DataFrame, packages: DataFrame, scans: DataFrame, vulns: DataFrame) -> dict[str, DataFrame]:
    """New contents of the three tables after the prune; no row loses its parent to it."""
    removed = removed_rows(keep, packages, scans, vulns)
    gone_pk = removed["packages"].select(F.col("id").alias("package_id"))
    gone_sc = removed["scans"].select(F.col("id").alias("scan_id"))
    return {
        "packages": packages.join(removed["packages"].select("id"), "id", "left_anti"),
        "scans": scans.join(gone_pk, "package_id", "left_anti"),
        "vulnerabilities": vulns.join(gone_sc, "scan_id", "left_anti"),
    }
