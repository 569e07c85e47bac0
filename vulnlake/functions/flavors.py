"""Build-flavor classification and short package names.

A package tag names its build flavor inside the version text, e.g.
``1.2.3-upstream`` or ``0.4.0-unicorn-upstream``.  The dashboards classify a
tag by case-sensitive substring tests in a fixed priority order, so
``unicorn-upstream`` is Upstream and ``UPSTREAM`` is not flavored at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Flavor tests in priority order: (substring of the tag, flavor name).
FLAVOR_RULES = (
    ("upstream", "Upstream"),
    ("registry1", "Registry1"),
    ("unicorn", "Unicorn"),
)
# Name given to tags that match none of the rules.
OTHER_FLAVOR = "Other"


def tag_category(tag: Column | str) -> Column:
    """Flavor of a tag: first matching rule of FLAVOR_RULES, else Other."""
    tag = F.col(tag) if isinstance(tag, str) else tag
    expr = None
    for needle, flavor in FLAVOR_RULES:
        cond = tag.contains(needle)
        expr = F.when(cond, F.lit(flavor)) if expr is None else expr.when(cond, F.lit(flavor))
    return expr.otherwise(F.lit(OTHER_FLAVOR))


def short_name(name: Column | str) -> Column:
    """Text after the last '/' of a package name ('' after a trailing slash)."""
    name = F.col(name) if isinstance(name, str) else name
    return F.substring_index(name, "/", -1)


def with_flavor(packages: DataFrame, keep_other: bool = False) -> DataFrame:
    """Add ``package_name`` and ``tag_category``; drop Other unless asked to keep it."""
    out = packages.withColumn("package_name", short_name("name")).withColumn(
        "tag_category", tag_category("tag"))
    if not keep_other:
        # Expressed as a positive substring test so the Parquet reader can skip
        # row groups; it is equivalent to tag_category <> 'Other'.
        cond = None
        for needle, _ in FLAVOR_RULES:
            c = F.col("tag").contains(needle)
            cond = c if cond is None else (cond | c)
        out = out.where(cond)
    return out
