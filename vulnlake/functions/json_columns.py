"""The findings table in two layouts: nested columns, or JSON text for relational stores.

Relational databases hold the six nested finding columns as JSON text and
the layer struct as two plain columns.  ``to_relational`` and
``from_relational`` convert between the layouts with ``to_json`` and
``from_json``, column by column, inside generated code.  The reverse
direction fails on text that is not JSON of the column's shape, so a
damaged export is never loaded as nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.reports import CVSS_TYPE, DATA_SOURCE_TYPE, LAYER_TYPE, PKG_IDENTIFIER_TYPE, VENDOR_SEVERITY_TYPE

# Nested column -> (JSON text column, type).
JSON_COLUMNS = {
    "cvss": ("cvss_json", CVSS_TYPE),
    "vendor_severity": ("vendor_severity_json", VENDOR_SEVERITY_TYPE),
    "data_source": ("data_source_json", DATA_SOURCE_TYPE),
    "pkg_identifier": ("pkg_identifier_json", PKG_IDENTIFIER_TYPE),
    "cwe_ids": ("cwe_ids_json", T.ArrayType(T.StringType())),
    "references": ("references_json", T.ArrayType(T.StringType())),
}
LAYER_COLUMNS = (("Digest", "layer_digest"), ("DiffID", "layer_diff_id"))


def to_relational(vulns: DataFrame) -> DataFrame:
    """Replace the nested columns by JSON text and ``layer`` by its two fields, keeping column order."""
    out = []
    for name in vulns.columns:
        if name in JSON_COLUMNS:
            out.append(F.to_json(F.col(name), {"ignoreNullFields": "false"}).alias(JSON_COLUMNS[name][0]))
        elif name == "layer":
            out.extend(F.col("layer")[field].alias(col) for field, col in LAYER_COLUMNS)
        else:
            out.append(F.col(name))
    return vulns.select(*out)


def from_relational(rows: DataFrame) -> DataFrame:
    """Rebuild the nested columns from JSON text; text that does not parse fails the job.

    A null text gives a null value; both layer fields null give a null layer.
    """
    text_to_nested = {text: (nested, dtype) for nested, (text, dtype) in JSON_COLUMNS.items()}
    layer_cols = [col for _, col in LAYER_COLUMNS]
    out = []
    for name in rows.columns:
        if name in text_to_nested:
            nested, dtype = text_to_nested[name]
            out.append(F.from_json(F.col(name), dtype, {"mode": "FAILFAST"}).alias(nested))
        elif name == layer_cols[0]:
            digest, diff = F.col(layer_cols[0]), F.col(layer_cols[1])
            out.append(F.when(digest.isNull() & diff.isNull(), F.lit(None).cast(LAYER_TYPE))
                       .otherwise(F.struct(digest.alias("Digest"), diff.alias("DiffID"))).alias("layer"))
        elif name == layer_cols[1]:
            continue
        else:
            out.append(F.col(name))
    return rows.select(*out)
