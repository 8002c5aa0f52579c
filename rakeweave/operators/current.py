"""Current cells: the latest delivered value of every cell.

Deliveries repeat rows, correct earlier extracts and arrive out of order. The current value of
a cell is the row with the greatest extraction time among the rows with its key (null matching
null). This is an aggregate, not a window: Spark combines rows map-side before the shuffle, so a
hot key that holds a large share of the rows costs one partial row per task instead of one
oversized task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_cells(df: DataFrame, keys: Sequence[str], ts: str = "extracted_at") -> DataFrame:
    """One row per distinct key: the row with the greatest ``ts``; column order is kept.

    Exact repeats collapse to one row. Grouping keeps nulls as their own key value.
    """
    values = [c for c in df.columns if c not in keys and c != ts]
    aggs = [F.max(ts).alias(ts)] + [F.max_by(v, ts).alias(v) for v in values]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def first_cells(df: DataFrame, keys: Sequence[str], ts: str = "extracted_at") -> DataFrame:
    """One row per distinct key: the row with the least ``ts``, as it was delivered first."""
    values = [c for c in df.columns if c not in keys and c != ts]
    aggs = [F.min(ts).alias(ts)] + [F.min_by(v, ts).alias(v) for v in values]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def merge_into_current(
    current: DataFrame, updates: DataFrame, keys: Sequence[str], ts: str = "extracted_at"
) -> DataFrame:
    """Upsert ``updates`` into an existing current table.

    An update replaces a held row only when it is newer, so merging in any order or batching
    gives the same table as merging all rows at once.
    """
    return current_cells(current.unionByName(updates), keys, ts)


def delivery_history(df: DataFrame, table_name: str, ts: str = "extracted_at") -> DataFrame:
    """Extracts, rows and exact repeats per area of one delivered table."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("area_code")
        .agg(
            F.count_distinct(ts).alias("n_extracts"),
            F.sum("copies").alias("n_rows"),
            (F.sum("copies") - F.count(F.lit(1))).alias("n_repeats"),
            F.min(ts).alias("first_extract"),
            F.max(ts).alias("last_extract"),
        )
        .select(
            F.lit(table_name).alias("table_name"),
            "area_code",
            "n_extracts",
            "n_rows",
            "n_repeats",
            "first_extract",
            "last_extract",
        )
    )


def changed_cells(df: DataFrame, keys: Sequence[str], ts: str = "extracted_at", value: str = "persons") -> DataFrame:
    """Cells delivered in two or more extracts: the latest value beside the one before it.

    Only the two newest extracts of each key are needed, so each key is reduced by an aggregate
    to its latest extract, and a second aggregate over the older rows finds the next one. No
    group is ever collected into one task.
    """
    distinct = df.select(*keys, ts, value).distinct()
    latest = distinct.groupBy(*keys).agg(
        F.max(ts).alias("_latest_ts"), F.max_by(value, ts).alias("_latest_value")
    )
    d, lt = distinct.alias("_d"), latest.alias("_l")
    cond = [F.col(f"_d.{k}").eqNullSafe(F.col(f"_l.{k}")) for k in keys]
    older = (
        d.join(lt, cond, "inner")
        .where(F.col(f"_d.{ts}") < F.col("_l._latest_ts"))
        .select(*[F.col(f"_d.{k}").alias(k) for k in keys], F.col(f"_d.{ts}").alias(ts), F.col(f"_d.{value}").alias(value))
    )
    previous = older.groupBy(*keys).agg(
        F.max(ts).alias("previous_extracted_at"), F.max_by(value, ts).alias("previous_persons")
    )
    lt2, p = latest.alias("_l2"), previous.alias("_p")
    cond2 = [F.col(f"_l2.{k}").eqNullSafe(F.col(f"_p.{k}")) for k in keys]
    return lt2.join(p, cond2, "inner").select(
        *[F.col(f"_l2.{k}").alias(k) for k in keys],
        F.col("_l2._latest_value").alias(value),
        F.col("_l2._latest_ts").alias(ts),
        F.col("_p.previous_persons"),
        F.col("_p.previous_extracted_at"),
        (F.col("_l2._latest_value") != F.col("_p.previous_persons")).alias("changed"),
    )


def first_seen_order(df: DataFrame, col: str, order_col: str) -> DataFrame:
    """Distinct labels numbered 1..n by the position of their first row under ``order_col``."""
    firsts = df.groupBy(col).agg(F.min(order_col).alias("_first"))
    return firsts.select(
        col, F.row_number().over(Window.orderBy("_first")).cast("int").alias("position")
    )
