"""Stored package configs and saved image inspection records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_text import is_json_object
from ..functions.times import parse_rfc3339

_S = T.StringType()
CORRUPT = "_corrupt_record"

# The parts of a package config that the jobs read.
CONFIG_TYPE = T.StructType([
    T.StructField("metadata", T.StructType([T.StructField("name", _S), T.StructField("version", _S)])),
    T.StructField("components", T.ArrayType(T.StructType([T.StructField("images", T.ArrayType(_S))]))),
    T.StructField(CORRUPT, _S),
])


def package_config_fields(packages: DataFrame) -> DataFrame:
    """Per package row: whether it has a readable config, its name, version and image count.

    ``n_images`` counts image references over all components, duplicates
    included.  Name, version and count are null when the config is null or
    not a JSON object.
    """
    parsed = packages.select("id", is_json_object("config").alias("ok"), F.from_json(
        "config", CONFIG_TYPE, {"columnNameOfCorruptRecord": CORRUPT}).alias("c"))
    c = F.col("c")
    ok = F.col("ok")
    no_components = F.array().cast(CONFIG_TYPE["components"].dataType)
    images = F.aggregate(F.coalesce(c["components"], no_components), F.lit(0), lambda acc, comp: acc + F.when(
        comp["images"].isNull(), F.lit(0)).otherwise(F.size(comp["images"])))
    return parsed.select(
        "id", ok.alias("has_config"),
        F.when(ok, c["metadata"]["name"]).alias("config_name"),
        F.when(ok, c["metadata"]["version"]).alias("config_version"),
        F.when(ok, images).cast("int").alias("n_images"))


EMPTY_TIME = "empty"
INVALID_TIME = "invalid"


def image_build_times(inspections: DataFrame) -> DataFrame:
    """One build time per image from its newest inspection record.

    The newest record has the latest ``inspected_at``; ties go to the greatest
    ``created`` text, so exact repeats change nothing.  ``created`` is read as
    an RFC 3339 instant in UTC; ``error`` is 'empty' for '' and 'invalid' for
    any other text that is not such an instant.
    """
    newest = (inspections.groupBy("image")
              .agg(F.max(F.struct("inspected_at", "created"))["created"].alias("created")))
    built = parse_rfc3339("created")
    return newest.select(
        "image", built.alias("built_at"),
        F.when(F.col("created") == "", F.lit(EMPTY_TIME)).when(built.isNull(), F.lit(INVALID_TIME)).alias("error"))
