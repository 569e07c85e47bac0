"""Fetching warehouse rows by id: reports, and scans with their findings nested.

Requested ids come as a list or as a one-column DataFrame ``id``; a list is
turned into a small DataFrame so both forms plan as a semi join.  An id that
is not in the table is an error, raised with (up to twenty of) the unknown
ids named.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_NAMED = 20


class UnknownIdError(KeyError):
    """Raised when requested ids are not present in a table."""


def id_frame(table: DataFrame, ids: Iterable[int] | DataFrame | None) -> DataFrame:
    """Distinct requested ids as a DataFrame ``id``; all ids of ``table`` when ``ids`` is None."""
    if ids is None:
        return table.select("id")
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("long").alias("id")).distinct()
    spark = table.sparkSession
    return spark.createDataFrame([(int(i),) for i in ids], T.StructType([T.StructField("id", T.LongType())])) \
        .distinct()


def require_known(requested: DataFrame, table: DataFrame, what: str) -> None:
    """Raise UnknownIdError when some requested id is missing from ``table``."""
    missing = requested.join(table.select("id"), "id", "left_anti").limit(MAX_NAMED).collect()
    if missing:
        names = ", ".join(str(r["id"]) for r in sorted(missing, key=lambda r: r["id"]))
        raise UnknownIdError(f"unknown {what} id(s): {names}")


def lookup_reports(reports: DataFrame, ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Stored severity reports by id, one row per distinct requested id, columns unchanged."""
    wanted = id_frame(reports, ids)
    if ids is not None:
        require_known(wanted, reports, "report")
        return reports.join(wanted, "id", "left_semi")
    return reports


FINDING_FIELDS = ("id", "vulnerability_id", "pkg_name", "severity")


def scans_with_findings(scans: DataFrame, vulns: DataFrame,
                        ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Requested scans with ``findings``: their findings as structs ordered by id (empty array for none).

    The nesting groups findings by scan only, and the grouping is partial
    (map-side) before the shuffle; no other rows travel with them.
    """
    wanted = id_frame(scans, ids)
    sc = scans
    fi = vulns
    if ids is not None:
        require_known(wanted, scans, "scan")
        sc = scans.join(wanted, "id", "left_semi")
        fi = vulns.join(wanted.withColumnRenamed("id", "scan_id"), "scan_id", "left_semi")
    nested = (fi.groupBy("scan_id")
              .agg(F.array_sort(F.collect_list(F.struct(*FINDING_FIELDS))).alias("findings")))
    empty = F.array().cast(T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()), *[T.StructField(n, T.StringType()) for n in FINDING_FIELDS[1:]]])))
    return (sc.select(F.col("id").alias("scan_id"), "package_id", "artifact_name")
            .join(nested, "scan_id", "left")
            .select("scan_id", "package_id", "artifact_name", F.coalesce("findings", empty).alias("findings")))
