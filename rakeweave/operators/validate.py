"""Row-level validation of deliveries: good rows pass on, bad rows are set aside with a reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rakeweave.functions.bands import AGE04514_BREAKS, band_labels

# Labels a delivery of the age-by-assistance cross-tab may use.
AGE04514_LABELS = band_labels(AGE04514_BREAKS)
SEX_LABELS = ("Male", "Female")


def rule_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose 'bad' condition holds, or null for a good row."""
    expr = None
    for name, bad in rules:
        cond = F.coalesce(bad, F.lit(True))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def assist_delivery_rules() -> list[tuple[str, Column]]:
    """Schema and label checks for age-by-assistance rows, in the order they are reported."""
    return [
        ("area_code", ~F.col("area_code").rlike(r"^[0-9]{11}\z")),
        ("age", ~F.col("age").isin(*AGE04514_LABELS)),
        ("sex", ~F.col("sex").isin(*SEX_LABELS)),
        ("persons", F.col("persons").isNull() | (F.col("persons") < 0)),
        ("extracted_at", F.col("extracted_at").isNull()),
    ]


def split_by_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with ``reason``) from one pass of the same expression."""
    tagged = df.withColumn("reason", rule_reason(rules))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad
