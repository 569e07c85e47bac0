"""Scanner report documents: from landed JSON text to typed rows.

A landed report is one JSON document per file: ``SchemaVersion``,
``CreatedAt``, ``ArtifactName``, ``ArtifactType``, ``Metadata`` and
``Results[]``, each result holding ``Target``, ``Class``, ``Type`` and
``Vulnerabilities[]``.

Bodies are parsed once with a fixed schema (no inference).  Keys match only
in their canonical spelling, unknown keys are ignored, and a body that is not
a JSON object lands in a corrupt-record column instead of failing the job, so
one bad file never stops a fleet-wide load.  Scalar leaves are read as text
(numbers keep their digits) and converted afterwards with ``try_cast``, so a
value of an unexpected type becomes null rather than marking the whole file
as unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_text import is_json_object
from ..functions.times import parse_rfc3339

CORRUPT = "_corrupt_record"

_S = T.StringType()

FINDING_FIELDS = (
    "VulnerabilityID", "PkgName", "PkgPath", "InstalledVersion", "FixedVersion", "Severity",
    "SeveritySource", "Status", "Title", "Description", "PrimaryURL", "PublishedDate",
    "LastModifiedDate",
)

# Warehouse types of the nested finding columns.
CVSS_TYPE = T.MapType(_S, T.StructType([T.StructField("V3Vector", _S), T.StructField("V3Score", T.DoubleType())]))
VENDOR_SEVERITY_TYPE = T.MapType(_S, T.IntegerType())
# The same shapes as parsed from report text, numbers still as text.
CVSS_TEXT_TYPE = T.MapType(_S, T.StructType([T.StructField("V3Vector", _S), T.StructField("V3Score", _S)]))
VENDOR_SEVERITY_TEXT_TYPE = T.MapType(_S, _S)
DATA_SOURCE_TYPE = T.StructType([T.StructField(n, _S) for n in ("ID", "Name", "URL")])
LAYER_TYPE = T.StructType([T.StructField(n, _S) for n in ("Digest", "DiffID")])
PKG_IDENTIFIER_TYPE = T.StructType([T.StructField(n, _S) for n in ("PURL", "UID")])

FINDING_TYPE = T.StructType(
    [T.StructField(n, _S) for n in FINDING_FIELDS]
    + [T.StructField("CVSS", CVSS_TEXT_TYPE), T.StructField("VendorSeverity", VENDOR_SEVERITY_TEXT_TYPE),
       T.StructField("DataSource", DATA_SOURCE_TYPE), T.StructField("Layer", LAYER_TYPE),
       T.StructField("PkgIdentifier", PKG_IDENTIFIER_TYPE),
       T.StructField("CweIDs", T.ArrayType(_S)), T.StructField("References", T.ArrayType(_S))])

RESULT_TYPE = T.StructType([
    T.StructField("Target", _S), T.StructField("Class", _S), T.StructField("Type", _S),
    T.StructField("Vulnerabilities", T.ArrayType(FINDING_TYPE)),
])

REPORT_TYPE = T.StructType([
    T.StructField("SchemaVersion", _S), T.StructField("CreatedAt", _S),
    T.StructField("ArtifactName", _S), T.StructField("ArtifactType", _S),
    T.StructField("Metadata", _S),
    T.StructField("Results", T.ArrayType(RESULT_TYPE)),
    T.StructField(CORRUPT, _S),
])

# The narrow shape the exports need: parsing fewer fields is cheaper on large bodies.
EXPORT_FINDING_FIELDS = ("VulnerabilityID", "PkgName", "InstalledVersion", "FixedVersion", "Severity",
                         "Title", "Description", "PublishedDate")
EXPORT_REPORT_TYPE = T.StructType([
    T.StructField("ArtifactName", _S),
    T.StructField("Results", T.ArrayType(T.StructType([
        T.StructField("Target", _S), T.StructField("Class", _S), T.StructField("Type", _S),
        T.StructField("Vulnerabilities", T.ArrayType(T.StructType(
            [T.StructField(n, _S) for n in EXPORT_FINDING_FIELDS]
            + [T.StructField("CVSS", CVSS_TEXT_TYPE)]))),
    ]))),
    T.StructField(CORRUPT, _S),
])


def parse_reports(landed: DataFrame, body: str = "body", schema: T.StructType = REPORT_TYPE) -> DataFrame:
    """Add a ``doc`` struct parsed from the JSON text column and a ``valid`` flag.

    ``valid`` is true only for a body that is one JSON object with nothing after
    it.  A field of another type than the schema's is null and leaves the others as
    they are.  Every input row stays; invalid ones keep a null ``doc``.
    """
    parsed = F.from_json(F.col(body), schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    out = landed.withColumn("doc", parsed)
    return (out.withColumn("valid", is_json_object(body))
            .withColumn("doc", F.when(F.col("valid"), F.col("doc"))))


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def read_scan_reports(landed: DataFrame) -> DataFrame:
    """One typed row per landed report file, with an ``error`` for unreadable bodies.

    Input columns: ``path`` and ``body``.  For error rows every other column
    is null.
    """
    docs = parse_reports(landed.select("path", "body"))
    d = F.col("doc")
    results = d["Results"]
    n_findings = F.aggregate(
        F.coalesce(results, F.array().cast(T.ArrayType(RESULT_TYPE))), F.lit(0).cast("long"),
        lambda acc, r: acc + _length(r["Vulnerabilities"]).cast("long"))
    ok = F.col("valid")
    return docs.select(
        "path",
        F.when(~ok, F.lit("invalid JSON: body is not a readable JSON object")).alias("error"),
        F.when(ok, F.coalesce(F.expr("try_cast(doc.SchemaVersion AS INT)"), F.lit(0))).alias("schema_version"),
        F.when(ok, parse_rfc3339(d["CreatedAt"])).alias("created_at"),
        F.when(ok, _text(d["ArtifactName"])).alias("artifact_name"),
        F.when(ok, _text(d["ArtifactType"])).alias("artifact_type"),
        F.when(ok, _length(results)).cast("int").alias("n_results"),
        F.when(ok, n_findings).alias("n_findings"),
    )


def nvd_score(cvss_text: Column) -> Column:
    """V3Score of the 'nvd' entry of a parsed CVSS map, as a double (null when absent)."""
    return F.try_element_at(cvss_text, F.lit("nvd"))["V3Score"].try_cast("double")


def typed_cvss(cvss_text: Column) -> Column:
    """Parsed CVSS map with its scores converted to doubles."""
    return F.transform_values(cvss_text, lambda _, v: F.struct(
        v["V3Vector"].alias("V3Vector"), v["V3Score"].try_cast("double").alias("V3Score")))


def typed_vendor_severity(text_map: Column) -> Column:
    """Parsed vendor severity map with its levels converted to integers."""
    return F.transform_values(text_map, lambda _, v: v.try_cast("int"))


def _length(arr: Column) -> Column:
    """Length of an array, 0 when it is null."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def findings_first_result(landed: DataFrame) -> DataFrame:
    """Findings of only the first result of each valid report, as the command-line export reads them."""
    docs = parse_reports(landed.select("path", "body"), schema=EXPORT_REPORT_TYPE).where("valid")
    first = F.get(F.col("doc.Results"), 0)["Vulnerabilities"]
    exploded = docs.select("path", F.col("doc.ArtifactName").alias("_artifact"),
                           F.posexplode(first).alias("finding_pos", "f"))
    f = F.col("f")
    return exploded.select(
        "path", F.col("finding_pos").cast("int"), _text(F.col("_artifact")).alias("artifact_name"),
        _text(f["VulnerabilityID"]).alias("vulnerability_id"), _text(f["PkgName"]).alias("pkg_name"),
        _text(f["InstalledVersion"]).alias("installed_version"), _text(f["FixedVersion"]).alias("fixed_version"),
        _text(f["Severity"]).alias("severity"), _text(f["Title"]).alias("title"),
        _text(f["Description"]).alias("description"))


def first_results(landed: DataFrame) -> DataFrame:
    """(path, valid, artifact_name, findings): each report's first result as one array, null where it has none."""
    docs = parse_reports(landed.select("path", "body"), schema=EXPORT_REPORT_TYPE)
    return docs.select("path", "valid", _text(F.col("doc.ArtifactName")).alias("artifact_name"),
                       F.get(F.col("doc.Results"), 0)["Vulnerabilities"].alias("findings"))


def all_findings(docs: DataFrame, *keep: str) -> DataFrame:
    """(keep..., result_pos, r, finding_pos, f) for every finding of every result, positions 0-based."""
    per_result = docs.select(*keep, F.posexplode(F.col("doc.Results")).alias("result_pos", "r"))
    return per_result.select(*keep, "result_pos", "r",
                             F.posexplode(F.col("r.Vulnerabilities")).alias("finding_pos", "f"))


def findings_all_results(landed: DataFrame) -> DataFrame:
    """Findings of every result of each valid report, in order, with the result's target, class and type."""
    docs = parse_reports(landed.select("path", "body"), schema=EXPORT_REPORT_TYPE).where("valid")
    rows = all_findings(docs, "path")
    r, f = F.col("r"), F.col("f")
    return rows.select(
        "path", F.col("result_pos").cast("int"), F.col("finding_pos").cast("int"),
        _text(r["Target"]).alias("target"), _text(r["Class"]).alias("class"), _text(r["Type"]).alias("type"),
        _text(f["VulnerabilityID"]).alias("vulnerability_id"), _text(f["PkgName"]).alias("pkg_name"),
        _text(f["InstalledVersion"]).alias("installed_version"), _text(f["FixedVersion"]).alias("fixed_version"),
        _text(f["Severity"]).alias("severity"),
        parse_rfc3339(f["PublishedDate"]).alias("published_date"),
        nvd_score(f["CVSS"]).alias("v3_score"))


def normalize_reports(landed: DataFrame) -> DataFrame:
    """Map each valid report to scan fields and full-width finding rows (all results used).

    Each result's target, class and type are copied to its findings.
    """
    docs = parse_reports(landed.select("path", "body")).where("valid")
    rows = all_findings(docs, "path", "doc")
    d, r, f = F.col("doc"), F.col("r"), F.col("f")
    return rows.select(
        "path", F.col("result_pos").cast("int"), F.col("finding_pos").cast("int"),
        F.coalesce(F.expr("try_cast(doc.SchemaVersion AS INT)"), F.lit(0)).alias("schema_version"),
        parse_rfc3339(d["CreatedAt"]).alias("scan_created_at"),
        _text(d["ArtifactName"]).alias("artifact_name"),
        _text(r["Target"]).alias("target"), _text(r["Class"]).alias("class"), _text(r["Type"]).alias("type"),
        _text(f["VulnerabilityID"]).alias("vulnerability_id"), _text(f["PkgName"]).alias("pkg_name"),
        _text(f["InstalledVersion"]).alias("installed_version"), _text(f["FixedVersion"]).alias("fixed_version"),
        _text(f["Severity"]).alias("severity"), _text(f["Title"]).alias("title"),
        _text(f["Description"]).alias("description"),
        parse_rfc3339(f["PublishedDate"]).alias("published_date"),
        nvd_score(f["CVSS"]).alias("cvss_nvd_score"))


def read_report_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read report files from storage as (path, body), one row per whole file."""
    df = spark.read.option("wholetext", "true").text(paths)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


# Parsing against a schema with no data fields still tokenizes the whole body,
# so it is the cheapest complete validity test.
VALIDITY_TYPE = T.StructType([T.StructField(CORRUPT, _S)])


def report_validity(landed: DataFrame) -> DataFrame:
    """(path, valid) for landed report files: valid means the body is a JSON object."""
    return parse_reports(landed.select("path", "body"), schema=VALIDITY_TYPE).select("path", "valid")


def report_names(landed: DataFrame) -> DataFrame:
    """(path, valid, report_name): the report's ArtifactName ('' if missing, null if invalid)."""
    schema = T.StructType([T.StructField("ArtifactName", _S), T.StructField(CORRUPT, _S)])
    docs = parse_reports(landed.select("path", "body"), schema=schema)
    return docs.select("path", "valid", F.when(F.col("valid"), _text(F.col("doc.ArtifactName"))).alias("report_name"))
