"""Samples that depend on the rows alone, not on how they are spread."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = 1 << 40


def draw(*columns: str) -> Column:
    """A number from 0 to below 1 that is hashed from the row's columns. Rows
    below a share of 1 make up about that share."""
    return F.pmod(F.xxhash64(*columns), F.lit(STEPS)) / float(STEPS)
