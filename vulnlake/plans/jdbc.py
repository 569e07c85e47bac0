"""Publishing the warehouse to a relational database over JDBC, and reading it back.

Dashboards often read a relational copy of the four warehouse tables.  The
findings table travels in its relational layout (JSON text for the nested
columns, the layer as two columns; see ``functions.json_columns``).

Writes go through Spark's JDBC writer, one connection per task, in batches;
reads are split into ``num_partitions`` ranges of ``id`` so that large
tables are read by many tasks in parallel.  The database driver must be on
the Spark classpath.  A JDBC database has no multi-table transaction here:
each table is written on its own, in parent-before-child order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import json_columns
from ..sources import warehouse as wh

# Parent tables first, so a reader never sees findings of unknown scans.
PUBLISH_ORDER = ("packages", "scans", "vulnerabilities", "reports")


def relational_frames(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The warehouse tables in the layout a relational database stores."""
    out = dict(frames)
    if "vulnerabilities" in out:
        out["vulnerabilities"] = json_columns.to_relational(out["vulnerabilities"])
    return out


def publish_warehouse(spark: SparkSession, root: str, url: str, properties: dict[str, str] | None = None,
                      mode: str = "overwrite", prefix: str = "", batch_size: int = 10_000) -> None:
    """Write the committed core tables of the warehouse at ``root`` to the database at ``url``."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    commits = wh.committed_batches(spark, root)
    frames = relational_frames({name: wh.read_table(spark, root, name, commits) for name in PUBLISH_ORDER})
    for name in PUBLISH_ORDER:
        frames[name].write.jdbc(url, f"{prefix}{name}", mode=mode, properties=props)


def import_warehouse(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                     num_partitions: int = 64, prefix: str = "") -> dict[str, DataFrame]:
    """Read the four tables from the database at ``url``, split on ``id``, in the warehouse layout."""
    props = dict(properties or {})
    out = {}
    for name in PUBLISH_ORDER:
        table = f"{prefix}{name}"
        # Positional access: some databases upper-case unquoted column names.
        bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b",
                                 properties=props).first()
        if bounds is None or bounds[0] is None:
            df = spark.read.jdbc(url, table, properties=props)
        else:
            df = spark.read.jdbc(url, table, column="id", lowerBound=int(bounds[0]),
                                 upperBound=int(bounds[1]) + 1, numPartitions=num_partitions,
                                 properties=props)
        df = df.toDF(*[c.lower() for c in df.columns])
        if name == "vulnerabilities":
            df = json_columns.from_relational(df)
        out[name] = df
    return out
