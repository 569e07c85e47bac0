"""Severity names and their order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity names as scanners store them, lowest to highest.
SEVERITY_ORDER = ("UNKNOWN", "LOW", "MEDIUM", "HIGH", "CRITICAL")
# Vendor severity levels: numeric level -> name (0 UNKNOWN .. 4 CRITICAL).
VENDOR_LEVELS = {0: "UNKNOWN", 1: "LOW", 2: "MEDIUM", 3: "HIGH", 4: "CRITICAL"}


def severity_rank(sev: Column | str) -> Column:
    """0..4 for UNKNOWN..CRITICAL, null for any other spelling."""
    sev = F.col(sev) if isinstance(sev, str) else sev
    expr = None
    for rank, name in enumerate(SEVERITY_ORDER):
        expr = F.when(sev == name, F.lit(rank)) if expr is None else expr.when(sev == name, F.lit(rank))
    return expr


def severity_from_rank(rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), rank + 1)


def count_severity(sev_col: str, name: str) -> Column:
    """Number of rows whose severity equals ``name`` exactly (case-sensitive)."""
    return F.count_if(F.col(sev_col) == F.lit(name))
