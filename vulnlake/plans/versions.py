"""Version-listing jobs over a folder holding ``package_versions``, with equivalent SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import tables
from ..functions.versions import SEMVER_PATTERN
from ..operators import versions as ops

# Versions to retire: the job keeps all but the newest two of the first four.
OLDEST_N = 4
OLDEST_EXCLUDE = 2


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "package_versions")


def tagged_versions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.tagged_versions(_versions(spark, folder))


TAGGED_VERSIONS_SQL = """
SELECT DISTINCT ON (listing_id, pos) listing_id, pos, name, version_id, created_at, tags
FROM package_versions WHERE len(tags) > 0
"""


def versions_to_scan(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    return ops.versions_to_scan(_versions(spark, folder), n)


NEWEST_ROWS_CTE = """
newest AS (
  SELECT DISTINCT ON (listing_id, pos) v.*
  FROM package_versions v
  WHERE listing_id = (SELECT max(listing_id) FROM package_versions x WHERE x.name = v.name)
)
"""

VERSIONS_TO_SCAN_SQL = "WITH " + NEWEST_ROWS_CTE + """
SELECT name, rank, tag, version_id, pos FROM (
  SELECT name, CAST(row_number() OVER (PARTITION BY name ORDER BY pos) AS INTEGER) AS rank,
         tags[1] AS tag, version_id, pos
  FROM newest WHERE len(tags) > 0)
WHERE rank <= 1
"""

# SemVer key and canonical text in SQL: the same grammar as the library's pattern.
SEMVER_KEY_SQL = """
  SELECT *, {ok} AS ok,
    CASE WHEN {ok} THEN
      CAST(TRY_CAST(regexp_extract({t}, '{p}', 1) AS DECIMAL(38,0)) AS VARCHAR) || '.' ||
      CAST(coalesce(TRY_CAST(nullif(regexp_extract({t}, '{p}', 2), '') AS DECIMAL(38,0)), 0) AS VARCHAR) || '.' ||
      CAST(coalesce(TRY_CAST(nullif(regexp_extract({t}, '{p}', 3), '') AS DECIMAL(38,0)), 0) AS VARCHAR) ||
      CASE WHEN regexp_extract({t}, '{p}', 4) <> '' THEN '-' || regexp_extract({t}, '{p}', 4) ELSE '' END
    END AS canonical,
    CASE WHEN {ok} THEN {{
      'ma': TRY_CAST(regexp_extract({t}, '{p}', 1) AS DECIMAL(38,0)),
      'mi': coalesce(TRY_CAST(nullif(regexp_extract({t}, '{p}', 2), '') AS DECIMAL(38,0)), 0),
      'pa': coalesce(TRY_CAST(nullif(regexp_extract({t}, '{p}', 3), '') AS DECIMAL(38,0)), 0),
      'rel': CASE WHEN regexp_extract({t}, '{p}', 4) = '' THEN 1 ELSE 0 END,
      'pre': list_transform(
         CASE WHEN regexp_extract({t}, '{p}', 4) = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_extract({t}, '{p}', 4), '.') END,
         lambda s: {{'t': CASE WHEN regexp_matches(s, '^[0-9]+$') THEN 0 ELSE 1 END,
                'n': CASE WHEN regexp_matches(s, '^[0-9]+$') THEN TRY_CAST(s AS DECIMAL(38,0)) END,
                'x': CASE WHEN regexp_matches(s, '^[0-9]+$') THEN NULL ELSE s END}})
    }} END AS key
  FROM {src}
"""


def _semver_sql(tag_col: str, src: str) -> str:
    ok = f"coalesce(regexp_matches({tag_col}, '{SEMVER_PATTERN}'), false)"
    return SEMVER_KEY_SQL.format(ok=ok, t=tag_col, p=SEMVER_PATTERN, src=src)


def rank_versions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.rank_versions(_versions(spark, folder))


RANK_VERSIONS_SQL = f"""
WITH tags AS (SELECT DISTINCT name, unnest(tags) AS tag FROM package_versions),
k AS ({_semver_sql('tag', 'tags')})
SELECT name, tag, canonical,
       CASE WHEN ok THEN CAST(dense_rank() OVER (PARTITION BY name, ok ORDER BY key, canonical) AS INTEGER) END AS rank,
       CASE WHEN ok THEN NULL ELSE 'invalid version' END AS error
FROM k
"""


def oldest_versions(spark: SparkSession, folder: str, n: int = OLDEST_N,
                    exclude: int = OLDEST_EXCLUDE) -> DataFrame:
    return ops.oldest_versions(_versions(spark, folder), n, exclude)


OLDEST_VERSIONS_SQL = "WITH " + NEWEST_ROWS_CTE + f""",
firsts AS (SELECT name, pos, tags[1] AS tag FROM newest WHERE len(tags) > 0),
k AS ({_semver_sql('tag', 'firsts')}),
per AS (SELECT name, count(k.pos) AS n_versions, count(*) FILTER (WHERE NOT ok) AS n_invalid
        FROM (SELECT DISTINCT name FROM newest) LEFT JOIN k USING (name) GROUP BY name)
SELECT name, NULL::INTEGER AS rank, NULL::VARCHAR AS version,
       CASE WHEN n_invalid > 0 THEN 'invalid version' ELSE 'too few versions' END AS error
FROM per WHERE n_invalid > 0 OR n_versions < {OLDEST_N}
UNION ALL
SELECT name, rank, version, NULL FROM (
  SELECT k.name, CAST(row_number() OVER (PARTITION BY k.name ORDER BY key, pos) AS INTEGER) AS rank,
         canonical AS version
  FROM k JOIN per USING (name) WHERE n_invalid = 0 AND n_versions >= {OLDEST_N})
WHERE rank <= {OLDEST_N - OLDEST_EXCLUDE}
"""


def registry_scan_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return ops.registry_scan_coverage(*tables.load_many(spark, folder, "package_versions", "packages", "scans"))


REGISTRY_SCAN_COVERAGE_SQL = "WITH " + NEWEST_ROWS_CTE + """,
tag_rows AS (SELECT name, pos, unnest(tags) AS tag FROM newest),
listed AS (
  SELECT name, tag, min(pos) AS pos FROM tag_rows
  WHERE tag IS NOT NULL AND NOT ends_with(tag, '.sig') AND NOT ends_with(tag, '.att') GROUP BY name, tag
)
SELECT l.name, l.tag, l.pos, count(DISTINCT p.id) AS runs, max(s.created_at) AS last_scan
FROM listed l LEFT JOIN packages p ON split_part(p.name, '/', -1) = l.name AND p.tag = l.tag
LEFT JOIN scans s ON s.package_id = p.id
GROUP BY l.name, l.tag, l.pos
"""
