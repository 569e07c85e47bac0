"""Jobs over image layer listings (``layer_files``), with their equivalent SQL.

The equivalent SQL resolves member paths a second, independent way: it
unnests the segments, keeps a running depth with a window sum, and keeps a
segment only when no later ``..`` climbs below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import tables
from ..operators import images as ops
from ..operators import packages


def _layer_files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "layer_files")


def image_layers(spark: SparkSession, folder: str) -> DataFrame:
    return ops.image_layers(_layer_files(spark, folder))


IMAGE_LAYERS_SQL = """
SELECT archive, image_pos, layer_pos, min(image_name) AS image_name, min(layer_digest) AS layer_digest,
       CAST(count(*) AS BIGINT) AS members, CAST(sum(size) AS BIGINT) AS bytes
FROM layer_files GROUP BY archive, image_pos, layer_pos
"""


def scannable_images(spark: SparkSession, folder: str) -> DataFrame:
    return ops.scannable_images(_layer_files(spark, folder))


SCANNABLE_IMAGES_SQL = """
SELECT DISTINCT archive, image_pos, image_name, translate(image_name, '/:', '-_') AS slug
FROM layer_files
WHERE NOT (suffix(image_name, '.att') OR suffix(image_name, '.sig'))
"""

# Per member row: lowest depth reached and the cleaned path.
PATH_WALK_CTE = """
m AS (SELECT row_number() OVER () AS rid, * FROM layer_files),
seg AS (
  SELECT rid, unnest(string_split(path, '/')) AS s, generate_subscripts(string_split(path, '/'), 1) AS i FROM m
),
delta AS (
  SELECT rid, s, i, CASE WHEN s IN ('', '.') THEN 0 WHEN s = '..' THEN -1 ELSE 1 END AS d FROM seg
),
depth AS (
  SELECT rid, s, i, d, sum(d) OVER (PARTITION BY rid ORDER BY i ROWS UNBOUNDED PRECEDING) AS depth FROM delta
),
later AS (
  SELECT rid, s, i, d, depth,
         min(depth) OVER (PARTITION BY rid ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later_min
  FROM depth
),
walk AS (
  SELECT rid, CAST(least(0, min(depth)) AS INTEGER) AS min_depth,
         coalesce(string_agg(s, '/' ORDER BY i) FILTER (WHERE d = 1 AND later_min >= depth), '') AS clean
  FROM later GROUP BY rid
)
"""

OVERLAY_CTE = PATH_WALK_CTE + """,
applied AS (
  SELECT m.*, w.clean FROM m JOIN walk w USING (rid)
  WHERE m.kind IN ('dir', 'file') AND w.min_depth >= 0 AND w.clean <> ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY archive, image_pos, clean ORDER BY layer_pos DESC, member_pos DESC) AS rn
  FROM applied
),
overlay AS (SELECT archive, image_pos, clean AS path, kind, size, layer_pos, content FROM ranked WHERE rn = 1)
"""


def unsafe_archive_members(spark: SparkSession, folder: str) -> DataFrame:
    return ops.unsafe_archive_members(_layer_files(spark, folder))


UNSAFE_ARCHIVE_MEMBERS_SQL = "WITH " + PATH_WALK_CTE + """
SELECT m.archive, m.image_pos, m.layer_pos, m.member_pos, m.path, w.min_depth
FROM m JOIN walk w USING (rid) WHERE w.min_depth < 0
"""


def overlay_rootfs(spark: SparkSession, folder: str) -> DataFrame:
    return ops.overlay_rootfs(_layer_files(spark, folder))


OVERLAY_ROOTFS_SQL = "WITH " + OVERLAY_CTE + "SELECT * FROM overlay"

ROOTFS_COMPONENTS_CTE = OVERLAY_CTE + r""",
recs AS (
  SELECT archive, image_pos, path, unnest(string_split_regex(content, '\n\s*\n')) AS rec
  FROM overlay WHERE path IN ('lib/apk/db/installed', 'var/lib/dpkg/status') AND content IS NOT NULL
),
parsed AS (
  SELECT archive, image_pos,
         CASE WHEN path = 'lib/apk/db/installed' THEN 'alpine' ELSE 'debian' END AS ecosystem,
         regexp_replace(regexp_extract(rec, CASE WHEN path = 'lib/apk/db/installed' THEN '(?m)^P:(.*)$'
                                                 ELSE '(?m)^Package:(.*)$' END, 1), '^\s+|\s+$', '', 'g') AS pkg_name,
         regexp_replace(regexp_extract(rec, CASE WHEN path = 'lib/apk/db/installed' THEN '(?m)^V:(.*)$'
                                                 ELSE '(?m)^Version:(.*)$' END, 1), '^\s+|\s+$', '', 'g')
           AS installed_version,
         path = 'lib/apk/db/installed'
           OR suffix(regexp_replace(regexp_extract(rec, '(?m)^Status:(.*)$', 1), '^\s+|\s+$', '', 'g'), ' installed')
           AS installed
  FROM recs
),
rootfs_components AS (
  SELECT archive, image_pos, ecosystem, pkg_name, installed_version, CAST(count(*) AS BIGINT) AS n
  FROM parsed WHERE installed AND pkg_name <> '' AND installed_version <> ''
  GROUP BY archive, image_pos, ecosystem, pkg_name, installed_version
)
"""


def rootfs_components(spark: SparkSession, folder: str) -> DataFrame:
    return ops.rootfs_components(_layer_files(spark, folder))


ROOTFS_COMPONENTS_SQL = "WITH " + ROOTFS_COMPONENTS_CTE + "SELECT * FROM rootfs_components"


def platform_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """The first ``amd64`` manifest of each package in registry layout."""
    return packages.platform_manifests(tables.load(spark, folder, "index_descriptors"))


def package_layer_roles(spark: SparkSession, folder: str) -> DataFrame:
    """The index, config and SBOM layer of each package in registry layout."""
    return packages.package_layer_roles(tables.load(spark, folder, "titled_layers"))
