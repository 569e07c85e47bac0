"""Packages pulled from a registry, stored as archives of an OCI layout.

Such an archive has a root ``index.json`` with one manifest per platform
and its blobs under ``blobs/<algorithm>/<hex>``.  The manifest of the wanted
platform lists titled layers, three of which hold the package: the inner
image index (``images/index.json``), the package config and the SBOM
archive.  The inner index then lists the images, whose manifests and layers
are blobs of the same layout.

Everything is read in one pass per archive (``read_registry_packages``);
the steps below are joins on blob paths, one grouped aggregate per archive
for the platform and the titled layers, and the same layer handling as for
local packages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGISTRY_INDEX_PATH = "index.json"
REGISTRY_BLOBS_DIR = "blobs"
DEFAULT_ARCHITECTURE = "amd64"


def _blob_documents(members: DataFrame) -> DataFrame:
    return members.where(F.col("parent").isNull() & F.col("content").isNotNull()).select(
        "archive", F.col("path").alias("blob"), F.col("content").cast("string").alias("content"))
