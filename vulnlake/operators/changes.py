"""Changes to stored scans and to the warehouse layout.

``update_scans`` overwrites scans from update records and replaces all of
their findings; ``evolve_frames`` brings tables written with an older layout
up to the current columns.  Both return new table contents; the caller
writes them as one replacing commit of the warehouse folder, so readers see
either the old or the new state, never a mix.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.warehouse import SCHEMAS, VULNERABILITIES_SCHEMA
from .keys import sequence_ids
from .lookups import require_known

SCAN_UPDATE_FIELDS = ("schema_version", "artifact_name", "artifact_type")
FINDING_VALUE_FIELDS = tuple(n for n in VULNERABILITIES_SCHEMA.names
                             if n not in ("id", "scan_id", "created_at", "updated_at"))


def update_scans(scans: DataFrame, vulns: DataFrame, scan_updates: DataFrame, finding_updates: DataFrame,
                 updated_at: dt.datetime, first_finding_id: int) -> dict[str, DataFrame]:
    """New scans and findings after applying update records.

    ``scan_updates``: ``id`` and the new schema_version, artifact_name and
    artifact_type of each updated scan.  ``finding_updates``: ``scan_id``,
    ``finding_pos`` and the finding fields; they replace **all** findings of
    their scan (an updated scan without finding rows ends with none).  Each
    scan keeps its ``created_at`` and ``package_id``; ``updated_at`` is set.
    New findings get ids from ``first_finding_id`` on, in (scan_id,
    finding_pos) order.  An update of an unknown scan id is an error; a scan
    id must appear once in ``scan_updates``.
    """
    require_known(scan_updates.select("id"), scans, "scan")
    now = F.lit(updated_at).cast("timestamp")
    upd = scan_updates.select("id", *[F.col(c).alias(f"_new_{c}") for c in SCAN_UPDATE_FIELDS],
                              F.lit(True).alias("_updated"))
    hit = F.coalesce(F.col("_updated"), F.lit(False))
    cols = []
    for c in scans.columns:
        if c in SCAN_UPDATE_FIELDS:
            cols.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, now).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    new_scans = scans.join(upd, "id", "left").select(*cols)
    replaced = upd.select(F.col("id").alias("scan_id"))
    kept = vulns.join(replaced, "scan_id", "left_anti")
    fresh = finding_updates.join(replaced, "scan_id", "left_semi")
    fresh = sequence_ids(fresh, ["scan_id", "finding_pos"], {"id": (first_finding_id, None)})
    fresh = fresh.select(*[F.col(c) if c not in ("created_at", "updated_at") else now.alias(c)
                           for c in VULNERABILITIES_SCHEMA.names])
    return {"scans": new_scans, "vulnerabilities": kept.select(*VULNERABILITIES_SCHEMA.names).unionByName(fresh)}


def newest_updates(scan_updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scan and finding updates, as ``update_scans`` takes them, from a log of corrected scans.

    Each row of the log (``update_id, scan_id``, the scan's fields and ``findings``, its
    full new list) replaces all that earlier ones said of the scan, so only the one with the
    highest ``update_id`` counts.  Finding fields that the log does not have are empty.
    """
    last = scan_updates.groupBy("scan_id").agg(
        F.max_by(F.struct(*SCAN_UPDATE_FIELDS, "findings"), "update_id").alias("last")).select("scan_id", "last.*")
    findings = last.select("scan_id", F.posexplode("findings").alias("finding_pos", "finding"))
    given = set(scan_updates.schema["findings"].dataType.elementType.names)

    def empty(kind: T.DataType):
        if isinstance(kind, T.StringType):
            return F.lit("")
        if isinstance(kind, T.ArrayType):
            return F.array().cast(kind)
        return F.create_map().cast(kind) if isinstance(kind, T.MapType) else F.lit(None).cast(kind)

    return last.select(F.col("scan_id").alias("id"), *SCAN_UPDATE_FIELDS), findings.select("scan_id", "finding_pos", *(
        (F.col("finding")[name] if name in given else empty(VULNERABILITIES_SCHEMA[name].dataType)).alias(name) for name in FINDING_VALUE_FIELDS))


def evolve_frame(df: DataFrame | None, name: str) -> tuple[DataFrame | None, list[str], list[str]]:
    """A table brought to its current columns: (frame, added columns, columns not carried).

    Missing columns become typed nulls and existing ones are cast to their
    current type.  ``df`` None means the table is missing; the result is then
    None and the caller creates it empty.
    """
    schema: T.StructType = SCHEMAS[name]
    if df is None:
        return None, list(schema.names), []
    have = set(df.columns)
    added = [f.name for f in schema.fields if f.name not in have]
    extra = [c for c in df.columns if c not in set(schema.names)]
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in have
            else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols), added, extra
