"""Component lists that package files carry: changes from release to release, and lists for delivered reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.flavors import OTHER_FLAVOR, tag_category
from ..functions.versions import semver_canonical, semver_key
from ..sources import archives, sboms
from .package_files import package_faults
from .scanned_packages import sbom_errors


@dataclass(frozen=True)
class ListedPackages:
    """Packages whose component lists can be read (``archive, name, version``), and their components."""

    packages: DataFrame
    components: DataFrame


def listed_packages(members: DataFrame) -> ListedPackages:
    """Packages with a config and readable component lists; an incomplete list would hide components, so it counts as none.

    Missing fields of a component are empty texts.
    """
    unread = package_faults(members).where(F.col("fault").isin("archive", "config")).select("archive")
    unread = unread.union(sbom_errors(members).select("archive")).distinct()
    packages = archives.read_package_configs(members).select("archive", "name", "version").join(unread, "archive", "left_anti")
    components = sboms.sbom_components(archives.read_sboms(members).where(F.col("error").isNull()))
    return ListedPackages(packages, components.select("archive", "ecosystem", *(
        F.coalesce(name, F.lit("")).alias(name) for name in ("pkg_name", "installed_version", "purl"))))


def release_component_changes(listed: ListedPackages) -> DataFrame:
    """Components added, removed or changed in version from each release of a package and flavor to the next.

    Package files with the same name, flavor and version are one release.  Only the short list
    of releases is ordered; the components of a release are then counted once as its own and
    once as the old ones of its successor.
    """
    release = ["package_name", "tag_category", "version"]
    packages = listed.packages.where("name is not null and version is not null").select(
        "archive", F.col("name").alias("package_name"), tag_category("version").alias("tag_category"),
        semver_canonical("version").alias("version"), semver_key("version").alias("key"))
    packages = packages.where((F.col("tag_category") != OTHER_FLAVOR) & F.col("key").isNotNull())
    order = Window.partitionBy("package_name", "tag_category").orderBy("key", "version")
    steps = (packages.select(*release, "key").dropDuplicates(release)
             .withColumn("previous_version", F.lag("version").over(order)).where("previous_version is not null").drop("key"))
    sides = steps.select(*release, "previous_version", F.explode(F.array(
        F.struct(F.col("version").alias("release"), F.lit(True).alias("is_new")),
        F.struct(F.col("previous_version").alias("release"), F.lit(False).alias("is_new")))).alias("side")).select(
            *release, "previous_version", "side.*")
    held = (packages.select("archive", "package_name", "tag_category", F.col("version").alias("release"))
            .join(listed.components, "archive").select("package_name", "tag_category", "release", "ecosystem", "pkg_name", "installed_version").distinct())

    def versions(is_new: bool):
        return F.array_sort(F.collect_set(F.when(F.col("is_new") == is_new, F.col("installed_version"))))

    return (sides.join(held, ["package_name", "tag_category", "release"])
            .groupBy(*release, "previous_version", "ecosystem", "pkg_name")
            .agg(versions(False).alias("old_versions"), versions(True).alias("new_versions"))
            .where("old_versions <> new_versions"))


def lists_for_reports(reports: DataFrame, listed: ListedPackages) -> DataFrame:
    """``id, components, sbom`` for each report without a component list whose package file has one.

    ``sbom`` is a CycloneDX document with each distinct component of the files that have
    exactly the report's package name and tag.
    """
    wanted = reports.where("sbom is null").select("id", "package_name", "tag")
    files = listed.packages.select("archive", F.col("name").alias("package_name"), F.col("version").alias("tag"))
    files = files.join(wanted, ["package_name", "tag"], "left_semi")
    component = F.struct(F.lit("library").alias("type"), F.col("pkg_name").alias("name"), F.col("installed_version").alias("version"), "purl")
    # A file without components still gives an empty list.
    lists = (files.join(listed.components, "archive", "left").groupBy("package_name", "tag")
             .agg(F.array_sort(F.collect_set(F.when(F.col("purl").isNotNull(), component))).alias("components")))
    document = F.to_json(F.struct(F.lit("CycloneDX").alias("bomFormat"), F.lit(sboms.CYCLONEDX_SPEC_VERSION).alias("specVersion"), "components"))
    return wanted.join(lists.select("package_name", "tag", F.size("components").cast("long").alias("components"), document.alias("sbom")),
                       ["package_name", "tag"]).select("id", "components", "sbom")
