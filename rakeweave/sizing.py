"""Partition counts for tables that are much larger than the inputs they are built from.

Spark sizes shuffles from the bytes that enter them. A seed is a product of category lists, so
its inputs are tiny and adaptive execution would fold them into one partition, leaving one task
to generate and write every cell. These helpers size such stages from the expected output rows.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Rows per partition targeted for generated tables of narrow-to-medium width.
ROWS_PER_PARTITION = 1_000_000


def partitions_for_rows(spark: SparkSession, rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """At least the session's shuffle partitions, and enough that no partition exceeds the target,
    rounded up to whole waves of the cluster's task slots so no wave runs half empty."""
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = max(base, math.ceil(max(rows, 0) / rows_per_partition))
    slots = max(1, spark.sparkContext.defaultParallelism)
    return math.ceil(wanted / slots) * slots
