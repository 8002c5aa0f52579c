"""Banding of single-year ages into published schemes.

A scheme is a list of breaks; band i is the interval (breaks[i], breaks[i+1]], closed on the
right, labelled ``lo+1-hi`` with an open top band ``lo+1+``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Breaks of the three published age schemes (intervals closed on the right).
AGE04514_BREAKS = (-1, 4, 14, 19, 24, 34, 44, 54, 64, 74, 84, 200)
AGE014_BREAKS = (-1, 14, 24, 34, 44, 54, 64, 74, 84, 200)
AGE5YR_BREAKS = (-1, 4, 9, 14, 19, 24, 29, 34, 39, 44, 49, 54, 59, 64, 200)


def band_labels(breaks: Sequence[int]) -> list[str]:
    """Labels ``lo+1-hi`` for each interval, the last one open as ``lo+1+``."""
    labels = [f"{lo + 1}-{hi}" for lo, hi in zip(breaks[:-2], breaks[1:-1])]
    labels.append(f"{breaks[-2] + 1}+")
    return labels


def cut_bands(col: Column | str, breaks: Sequence[int], labels: Sequence[str] | None = None) -> Column:
    """The label of the band (lo, hi] holding the value; null outside every band or for null."""
    c = F.col(col) if isinstance(col, str) else col
    labels = list(labels) if labels is not None else band_labels(breaks)
    if len(labels) != len(breaks) - 1:
        raise ValueError("need exactly one label per interval")
    expr = None
    for lo, hi, label in zip(breaks[:-1], breaks[1:], labels):
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_crosswalk(
    spark: SparkSession,
    schemes: dict[str, Sequence[int]],
    domain: tuple[int, int] = (0, 100),
    value_col: str = "age",
) -> DataFrame:
    """Distinct label tuples of several schemes over an integer domain (inclusive).

    Ages 0 to 100 under the three census schemes give 16 rows. The domain is a fixed small
    range, so the result is tiny and safe to broadcast.
    """
    ages = spark.range(domain[0], domain[1] + 1).select(F.col("id").cast("int").alias(value_col))
    return ages.select(*[cut_bands(value_col, b).alias(name) for name, b in schemes.items()]).distinct()
