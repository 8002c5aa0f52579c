"""Allow and block rules over hosts and paths, matched by a sort-merge range join.

A rule fits its host, all subdomains, and every path that begins with the rule's. Hosts are
written in reverse (``org.example.www``), so a host and its parents are beginnings of one key,
and a path prefix is an interval of keys. Rules and pages are sorted together; at each key the
innermost open interval, the top of a stack of nested rules, is the longest rule that fits.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = "(?s)^.*?://([^/?#]*)([^?#]*)"
RULE_SCHEMA = "verdict string, host string, path string"


def url_host(url: Column) -> Column:
    """The host in lower case (ASCII letters only); empty for null or a string without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty for null or a string without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _borders(rules: DataFrame) -> DataFrame:
    """Where the innermost rule of a host changes: one row for each border of each interval.

    Every host's borders are swept in order with a stack. The bytes FF end an interval, since no
    UTF-8 text holds them. Of rules with one host and path, a block wins.
    """
    single = rules.groupBy(_reversed_host(F.col("host")).alias("zone"), "path").agg(
        F.max("verdict").alias("verdict"), F.first(F.concat("host", "path")).alias("rule")
    )
    start = F.encode("path", "utf-8")
    edges = single.select(
        "zone",
        F.explode(
            F.array(
                F.struct(start.alias("at"), F.lit(True).alias("opens"), "rule", "verdict"),
                F.struct(F.concat(start, F.unhex(F.lit("FF"))).alias("at"), F.lit(False).alias("opens"), "rule", "verdict"),
            )
        ).alias("edge"),
    )
    none = F.expr("cast(array() as array<struct<rule:string,verdict:string>>)")
    done = F.expr("cast(array() as array<struct<at:binary,rule:string,verdict:string>>)")

    def step(state: Column, edge: Column) -> Column:
        own = F.struct(edge["rule"].alias("rule"), edge["verdict"].alias("verdict"))
        stack = F.when(edge["opens"], F.concat(F.array(own), state["stack"])).otherwise(
            F.slice(state["stack"], 2, F.greatest(F.size(state["stack"]) - 1, F.lit(0)))
        )
        top = F.get(stack, F.lit(0))
        border = F.struct(edge["at"].alias("at"), top["rule"].alias("rule"), top["verdict"].alias("verdict"))
        return F.struct(stack.alias("stack"), F.concat(state["borders"], F.array(border)).alias("borders"))

    swept = edges.groupBy("zone").agg(F.sort_array(F.collect_list("edge")).alias("edges")).select(
        "zone",
        F.aggregate("edges", F.struct(none.alias("stack"), done.alias("borders")), step, lambda s: s["borders"]).alias("borders"),
    )
    return swept.select("zone", F.inline("borders"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """The input with ``host``, ``path``, ``rule`` and ``verdict`` behind its other columns.

    ``rules`` has ``verdict``, ``host`` and ``path``; rules of one host must fit one row. The
    longest rule (host and path together) that fits gives the verdict; where none does, ``rule``
    is null and the verdict is ``default``. A null URL has an empty host and path. Repeated rows
    stay; input columns named like the new ones are replaced.
    """
    spark = pages.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}).drop("rule", "verdict")
    borders = _borders(rules)
    zones = borders.select("zone").distinct()

    # A host is judged in each of its parent domains that has rules. Hosts can be very frequent,
    # so each zone is cut into as many parts as there are partitions, and the borders are repeated.
    labels = F.split(_reversed_host(F.col("host")), r"\.")
    keys = (
        named.select("host", "path").distinct()
        .select("host", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))).alias("zone"))
        .join(zones, "zone", "left_semi")
        .select(
            "zone", F.pmod(F.xxhash64("host", "path"), F.lit(parts)).alias("part"), F.encode("path", "utf-8").alias("at"),
            F.lit(1).alias("is_page"), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"),
        )
    )
    none = F.lit(None).cast("string")
    repeated = borders.select(
        "zone", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"), "at",
        F.lit(0).alias("is_page"), none.alias("host"), none.alias("path"), "rule", "verdict",
    )
    sweep = Window.partitionBy("zone", "part").orderBy("at", "is_page").rowsBetween(Window.unboundedPreceding, 0)
    top = F.last(F.when(F.col("is_page") == 0, F.struct("rule", "verdict")), ignorenulls=True).over(sweep)
    fitting = (
        keys.unionByName(repeated)
        .select("is_page", "host", "path", top.alias("top"))
        .where("is_page = 1 and top.rule is not null")
        .groupBy("host", "path")
        .agg(F.max_by("top", F.struct(F.length("top.rule"), F.col("top.rule"))).alias("top"))
    )
    return named.join(fitting, ["host", "path"], "left").select(
        *[c for c in named.columns if c not in ("host", "path")],
        "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict"),
    )
