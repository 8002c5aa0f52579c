"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rakeweave.storage import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``: integers) reaches, as ``node``, ``root``.

    Alternates two steps until nothing changes: link every greater neighbour of a node to the
    smallest one, then every smaller neighbour. Each step is a grouped minimum and a join, and the
    edges are written after each round, so the plan stays short. The number of rounds grows with the
    logarithm of the longest path.
    """
    spark = edges.sparkSession
    folder = scratch_path(spark, "components")

    def stored(df: DataFrame, k: int) -> tuple[DataFrame, tuple]:
        df.distinct().write.parquet(f"{folder}/round-{k}")
        df = spark.read.parquet(f"{folder}/round-{k}")
        return df, tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    def linked(pairs: DataFrame) -> DataFrame:
        """Pairs (b, smallest of a and its neighbours) for all pairs (a, b)."""
        least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        return pairs.join(least, "a").select(F.col("a"), F.col("b"), "least")

    downward = edges.where("a is not null and b is not null and a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, state = stored(downward, 0)
    k = 0
    while state[0]:
        both = current.union(current.select("b", "a"))
        large = linked(both).where("b > a and b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = linked(large)
        k += 1
        current, new = stored(
            small.select("a", F.col("least").alias("b")).union(small.where("b <> least").select("b", "least")), k
        )
        if new == state:
            break
        state = new
    roots = current.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
