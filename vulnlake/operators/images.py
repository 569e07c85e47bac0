"""Image layers as tables: layer lists, final file tables and installed OS packages.

Input is ``layer_files``: one row per tar member of an image layer, keyed by
(archive, image_pos, layer_pos, member_pos), layer 0 being the base.  An
image is (archive, image_pos); names are not unique keys because two images
of one archive may share a name.

At scale this table holds every file of every layer of every image, so each
job either reduces it with a partial (map-side) aggregate before its single
shuffle, or filters it down to a handful of paths first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.paths import clean_path, min_depth

IMAGE = ("archive", "image_pos")
# Member kinds that an extraction writes; links and devices are skipped.
APPLIED_KINDS = ("dir", "file")
# Image names that hold signatures or attestations rather than software.
UNSCANNABLE_SUFFIXES = (".att", ".sig")
# Package databases read from an image's final file table (apk, then dpkg).
APK_DB = "lib/apk/db/installed"
DPKG_DB = "var/lib/dpkg/status"
PACKAGE_DBS = (APK_DB, DPKG_DB)


def image_layers(layer_files: DataFrame) -> DataFrame:
    """One row per (archive, image_pos, layer_pos): name, digest, member count and bytes."""
    return (layer_files.groupBy(*IMAGE, "layer_pos")
            .agg(F.min("image_name").alias("image_name"), F.min("layer_digest").alias("layer_digest"),
                 F.count(F.lit(1)).alias("members"), F.sum("size").cast("long").alias("bytes"))
            .select(*IMAGE, "layer_pos", "image_name", "layer_digest", "members", "bytes"))


def image_names(layer_files: DataFrame) -> DataFrame:
    """(archive, image_pos, image_name) once per image."""
    return layer_files.groupBy(*IMAGE).agg(F.min("image_name").alias("image_name"))


def scannable_images(layer_files: DataFrame) -> DataFrame:
    """Distinct images without signature or attestation entries, with a path-safe ``slug``.

    The slug replaces every '/' by '-' and every ':' by '_'.
    """
    name = F.col("image_name")
    unscannable = None
    for suffix in UNSCANNABLE_SUFFIXES:
        c = name.endswith(suffix)
        unscannable = c if unscannable is None else (unscannable | c)
    return (layer_files.select(*IMAGE, "image_name").where(~unscannable).distinct()
            .withColumn("slug", F.translate("image_name", "/:", "-_")))


def unsafe_archive_members(layer_files: DataFrame) -> DataFrame:
    """Members whose path climbs above the extraction root, with the lowest depth reached."""
    return (layer_files.select(*IMAGE, "layer_pos", "member_pos", "path",
                               min_depth("path").alias("min_depth"))
            .where(F.col("min_depth") < 0))


def applied_members(layer_files: DataFrame, paths: tuple[str, ...] | None = None) -> DataFrame:
    members = layer_files.where(F.col("kind").isin(*APPLIED_KINDS))
    if paths:
        # Every segment of a cleaned path is a segment of the raw path, so a
        # raw path that does not contain the wanted last segment can be
        # skipped before the (per-row) cleaning.
        cond = None
        for p in paths:
            c = F.col("path").contains(p.rsplit("/", 1)[-1])
            cond = c if cond is None else (cond | c)
        members = members.where(cond)
    members = members.withColumn("clean", clean_path("path"))
    members = members.where(F.col("clean").isNotNull() & (F.col("clean") != ""))
    if paths:
        members = members.where(F.col("clean").isin(*paths))
    return members


def overlay_rootfs(layer_files: DataFrame, paths: tuple[str, ...] | None = None) -> DataFrame:
    """Final file table of each image: per cleaned path, the member of the highest layer, then position.

    Only directories and regular files are applied; whiteout markers are
    plain files.  Paths that climb above the root are dropped.  ``paths``
    limits the table to those cleaned paths (the filter runs before the
    shuffle).  The winner is picked with a partial ``max`` over a struct
    ordered (layer_pos, member_pos), so each map task already keeps only its
    newest member per path.
    """
    members = applied_members(layer_files, paths)
    best = F.max(F.struct("layer_pos", "member_pos", "kind", "size", "content")).alias("w")
    return (members.groupBy(*IMAGE, F.col("clean").alias("path")).agg(best)
            .select(*IMAGE, "path", "w.kind", "w.size", "w.layer_pos", "w.content"))


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _field(record: Column, key: str) -> Column:
    """Trimmed value of the first ``key`` line of a record ('' when absent)."""
    return _trimmed(F.regexp_extract(record, rf"(?m)^{key}(.*)$", 1))


# Records of both databases are separated by blank lines.
RECORD_SEPARATOR = r"\n\s*\n"


def rootfs_components(layer_files: DataFrame) -> DataFrame:
    """Installed OS packages from the apk and dpkg databases of each image's final files.

    apk records give ``P:`` name and ``V:`` version (ecosystem alpine); dpkg
    records give ``Package:`` and ``Version:`` (ecosystem debian) and count
    only when ``Status:`` ends with ' installed'.  Records without a name or
    version are skipped.  One row per distinct (image, ecosystem, name,
    version) with ``n``, the number of such records.
    """
    return installed_packages(overlay_rootfs(layer_files, PACKAGE_DBS), *IMAGE)


def installed_packages(databases: DataFrame, *keys: str) -> DataFrame:
    """``rootfs_components`` of database files (``path, content``) that belong to the given keys."""
    dbs = databases.where(F.col("content").isNotNull())
    records = dbs.select(*keys, "path", F.explode(F.split("content", RECORD_SEPARATOR)).alias("rec"))
    rec = F.col("rec")
    is_apk = F.col("path") == APK_DB
    parsed = records.select(
        *keys,
        F.when(is_apk, F.lit("alpine")).otherwise(F.lit("debian")).alias("ecosystem"),
        F.when(is_apk, _field(rec, "P:")).otherwise(_field(rec, "Package:")).alias("pkg_name"),
        F.when(is_apk, _field(rec, "V:")).otherwise(_field(rec, "Version:")).alias("installed_version"),
        (is_apk | _field(rec, "Status:").endswith(" installed")).alias("installed"))
    return (parsed.where(F.col("installed") & (F.col("pkg_name") != "") & (F.col("installed_version") != ""))
            .groupBy(*keys, "ecosystem", "pkg_name", "installed_version")
            .agg(F.count(F.lit(1)).alias("n")))
