"""Margins: target counts over some dimensions, rescaled to a common control total."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rakeweave.functions.labels import checked_count, replace_zero


@dataclass
class Margin:
    """Targets ``value`` for every combination of ``keys``; one row per group."""

    name: str
    df: DataFrame
    keys: list[str]
    value: str = "freq"
    extra: dict = field(default_factory=dict)


def grand_total(df: DataFrame, col: str, alias: str = "total") -> DataFrame:
    """A one-row DataFrame holding the sum of ``col`` as a double."""
    return df.agg(F.sum(F.col(col).cast("double")).alias(alias))


def rescale_to_total(df: DataFrame, col: str, total: DataFrame, out: str, total_col: str = "total") -> DataFrame:
    """Multiply every row by one factor so that ``out`` sums to the one-row ``total``.

    Both sums are one-row aggregates joined to every row as a broadcast, so the factor costs
    two partial aggregations and no shuffle of the rows themselves.
    """
    own = df.agg(F.sum(F.col(col).cast("double")).alias("_own_total"))
    factor = F.broadcast(own.crossJoin(total.select(F.col(total_col).alias("_target_total"))))
    return (
        df.crossJoin(factor)
        .withColumn(out, F.col(col).cast("double") * (F.col("_target_total") / F.col("_own_total")))
        .drop("_own_total", "_target_total")
    )


def prepare_margin(
    df: DataFrame,
    labels: Sequence[tuple[str, Column]],
    total: DataFrame,
    count: str = "persons",
    zero_value: float = 2.0,
    total_col: str = "total",
) -> DataFrame:
    """Label the keys, replace zero counts, then rescale to the control total.

    ``labels`` lists output key names with the expression that makes each one (a rename, a
    boolean to text, a null to the unknown label). ``freq`` starts as the count, a count of
    exactly zero becomes ``zero_value`` (1 stays 1), and then every row is multiplied by
    ``total / sum(freq)``, one factor for the whole margin. A null or negative count fails.
    """
    labelled = df.select(
        *[expr.alias(name) for name, expr in labels],
        replace_zero(checked_count(count), zero_value).alias("_freq0"),
    )
    scaled = rescale_to_total(labelled, "_freq0", total, "freq", total_col)
    return scaled.select(*[name for name, _ in labels], "freq")


def assert_unique_keys(margin: Margin) -> None:
    """A margin may hold each key combination once; a repeat would multiply cells."""
    dup = margin.df.groupBy(*margin.keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"margin {margin.name} repeats key {dict(dup[0].asDict())}")
