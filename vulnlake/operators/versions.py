"""Registry version listings: tagged versions, scan candidates, SemVer ranking, retirement.

A listing (``listing_id``) is one saved capture of a package's registry
versions in the order the registry returned them (``pos``).  A capture can be
delivered twice, so rows equal in (listing_id, pos) are copies and count once.
The newest capture of a name is the one with the highest ``listing_id``.

Ranking uses the struct sort keys of ``functions.versions``, so every order
below is computed by Spark's own sort and window operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.flavors import short_name
from ..functions.versions import semver_canonical, semver_key
from .images import UNSCANNABLE_SUFFIXES

INVALID_VERSION = "invalid version"
TOO_FEW_VERSIONS = "too few versions"


def distinct_listing_rows(versions: DataFrame) -> DataFrame:
    """Listing rows with delivered copies removed (one row per listing_id, pos)."""
    return versions.dropDuplicates(["listing_id", "pos"])


def tagged_versions(versions: DataFrame) -> DataFrame:
    """Listed versions that carry at least one tag, tags in listing order."""
    return (distinct_listing_rows(versions)
            .where(F.size("tags") > 0)
            .select("listing_id", "pos", "name", "version_id", "created_at", "tags"))


def newest_listing_rows(versions: DataFrame) -> DataFrame:
    """Distinct rows of the newest listing (highest listing_id) of each name.

    The newest id per name is a partial aggregate, joined back on
    (name, listing_id), so no window ever holds a whole name's history.
    """
    newest = versions.groupBy("name").agg(F.max("listing_id").alias("listing_id"))
    return distinct_listing_rows(versions.join(newest, ["name", "listing_id"], "left_semi"))


def versions_to_scan(versions: DataFrame, n: int = 1) -> DataFrame:
    """First ``n`` tagged versions per name of its newest listing, by listing position.

    ``tag`` is the first tag of the version.  ``row_number() <= n`` lets
    Spark place a per-partition group limit before the shuffle, so only
    ``n`` rows per name and input partition move.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    rows = newest_listing_rows(versions).where(F.size("tags") > 0)
    w = Window.partitionBy("name").orderBy("pos")
    return (rows.select("name", F.row_number().over(w).alias("rank"),
                        F.get("tags", 0).alias("tag"), "version_id", "pos")
            .where(F.col("rank") <= n))


def listed_tags(versions: DataFrame) -> DataFrame:
    """One row per distinct (name, tag) over every tag of every listing."""
    return (versions.select("name", F.explode("tags").alias("tag"))
            .dropDuplicates(["name", "tag"]))


def rank_versions(versions: DataFrame) -> DataFrame:
    """Every distinct tag per name with its canonical version text and SemVer rank.

    Rank 1 is the lowest precedence; ranks are dense over canonical values,
    so spellings of one version (``v1.2`` and ``1.2.0``) share a rank.  Tags
    that are not versions get a null rank and ``error = 'invalid version'``.
    The dense rank runs over distinct canonical values only, one row per
    version rather than per spelling.
    """
    tags = listed_tags(versions).select(
        "name", "tag", semver_canonical("tag").alias("canonical"), semver_key("tag").alias("key"))
    valid = tags.where(F.col("key").isNotNull())
    w = Window.partitionBy("name").orderBy("key", "canonical")
    ranks = (valid.select("name", "canonical", "key").dropDuplicates(["name", "canonical"])
             .select("name", "canonical", F.dense_rank().over(w).cast("int").alias("rank")))
    ranked = valid.join(ranks, ["name", "canonical"]).select(
        "name", "tag", "canonical", "rank", F.lit(None).cast("string").alias("error"))
    invalid = tags.where(F.col("key").isNull()).select(
        "name", "tag", F.lit(None).cast("string").alias("canonical"), F.lit(None).cast("int").alias("rank"),
        F.lit(INVALID_VERSION).alias("error"))
    return ranked.unionByName(invalid)


def oldest_versions(versions: DataFrame, n: int, exclude: int = 2) -> DataFrame:
    """The lowest ``n - exclude`` versions of each name's newest listing, to retire.

    A name's versions are the first tags of the tagged rows of its newest
    listing; duplicates stay.  If any is not a version the name gets a single
    ``invalid version`` row; else with fewer than ``n`` versions a single
    ``too few versions`` row, also without any tagged row; else one row per rank ``1 .. n - exclude`` in
    ascending precedence (equal precedence ordered by listing position),
    ``version`` being the canonical text.  ``n < exclude`` is a caller error.
    """
    if n < exclude:
        raise ValueError("n must be at least the exclude count")
    keep = n - exclude
    rows = (newest_listing_rows(versions)
            .select("name", "pos", F.get("tags", 0).alias("tag"))
            .select("name", "pos", "tag", semver_canonical("tag").alias("version"), semver_key("tag").alias("key")))
    per_name = rows.groupBy("name").agg(
        F.count("tag").alias("n_versions"), F.count_if(F.col("tag").isNotNull() & F.col("key").isNull()).alias("n_invalid"))
    errors = per_name.where((F.col("n_invalid") > 0) | (F.col("n_versions") < n)).select(
        "name", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("version"),
        F.when(F.col("n_invalid") > 0, F.lit(INVALID_VERSION)).otherwise(F.lit(TOO_FEW_VERSIONS)).alias("error"))
    good = per_name.where((F.col("n_invalid") == 0) & (F.col("n_versions") >= n)).select("name")
    w = Window.partitionBy("name").orderBy("key", "pos")
    oldest = (rows.where("tag is not null").join(good, "name", "left_semi")
              .select("name", F.row_number().over(w).alias("rank"), "version")
              .where(F.col("rank") <= keep)
              .select("name", F.col("rank").cast("int").alias("rank"), "version",
                      F.lit(None).cast("string").alias("error")))
    return oldest.unionByName(errors)


def registry_scan_coverage(versions: DataFrame, packages: DataFrame, scans: DataFrame) -> DataFrame:
    """How often each tag of the newest listings was stored, and when it was last scanned.

    Signatures and attestations are no versions to scan.  A stored run belongs to the tag that
    is spelled as its own, under any path or repository; tags never stored have no runs.
    """
    tags = newest_listing_rows(versions).select("name", "pos", F.explode("tags").alias("tag")).where("tag is not null")
    for suffix in UNSCANNABLE_SUFFIXES:
        tags = tags.where(~F.col("tag").endswith(suffix))
    listed = tags.groupBy("name", "tag").agg(F.min("pos").alias("pos"))
    last = scans.groupBy(F.col("package_id").alias("id")).agg(F.max("created_at").alias("last_scan"))
    runs = (packages.select("id", short_name("name").alias("name"), "tag").join(last, "id", "left")
            .groupBy("name", "tag").agg(F.count("*").alias("runs"), F.max("last_scan").alias("last_scan")))
    return listed.join(runs, ["name", "tag"], "left").select("name", "tag", "pos", F.coalesce("runs", F.lit(0)).alias("runs"), "last_scan")
