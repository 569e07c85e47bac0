"""Saved registry version listings: one JSON array of package versions per file.

Each file is one capture of a package's listing, named ``<package>.json``;
every element has an ``id``, a ``name`` (the version digest), ``created_at``
and the container tags under ``metadata.container.tags``.  The listing order
is kept as ``pos``, because the registry's order (not the dates) decides
which versions are newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import parse_rfc3339

_S = T.StringType()
VERSION_TYPE = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", _S), T.StructField("created_at", _S),
    T.StructField("metadata", T.StructType([
        T.StructField("package_type", _S),
        T.StructField("container", T.StructType([T.StructField("tags", T.ArrayType(_S))]))])),
])
LISTING_TYPE = T.ArrayType(VERSION_TYPE)
PATH_CODES = 1_000_000


def read_version_listings(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The ``package_versions`` table of saved listing files.

    Columns: ``listing_id`` (rises with the time the file was saved, the path telling
    files of one moment apart), ``name`` (the file
    name without ``.json``), ``pos`` (0-based listing order), ``version_id``,
    ``created_at``, ``tags`` (empty when untagged) and ``path``.  A file that
    is not a JSON array of versions gives no rows.
    """
    files = spark.read.option("wholetext", "true").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("saved_at"),
        F.col("value").alias("body"))
    rows = files.select("path", "saved_at", F.posexplode(F.from_json("body", LISTING_TYPE)).alias("pos", "v"))
    v = F.col("v")
    return rows.select(
        (F.unix_millis("saved_at") * PATH_CODES + F.pmod(F.xxhash64("path"), F.lit(PATH_CODES))).alias("listing_id"),
        F.regexp_extract("path", r"([^/]+)\.json$", 1).alias("name"),
        F.col("pos").cast("int"), v["id"].alias("version_id"), parse_rfc3339(v["created_at"]).alias("created_at"),
        F.coalesce(v["metadata"]["container"]["tags"], F.array().cast("array<string>")).alias("tags"), "path")
