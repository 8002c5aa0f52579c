"""Seeds: enumerate the feasible cells of the joint table before raking."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rakeweave.sizing import partitions_for_rows


def natural_full_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full outer join on shared columns, null matching null, with the keys merged.

    Many-to-many: every pair of rows with equal keys gives a row; a row without a partner
    gives one row with the other side's columns null. Key columns come first.
    """
    l, r = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in on])
    joined = l.join(r, cond, "full")
    keys = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in on]
    rest_l = [F.col(f"_l.{c}") for c in left.columns if c not in on]
    rest_r = [F.col(f"_r.{c}") for c in right.columns if c not in on]
    return joined.select(*keys, *rest_l, *rest_r)


def feasible_pairs_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    pairs: DataFrame,
) -> DataFrame:
    """Pairs of left and right rows with equal ``on`` keys (null matching null) whose two band
    columns form one of ``pairs``.

    Equal to a natural full join followed by a semi-join to ``pairs``: rows from one side only
    carry a null band and never survive the semi-join, so the join can be inner, and the tiny
    ``pairs`` table is applied first so the many-to-many product is never materialised.
    ``pairs`` has exactly two columns, one from each side; it is bounded by the band domain.
    """
    a_col, b_col = pairs.columns
    lp = left.join(F.broadcast(pairs.distinct()), a_col, "inner")
    l, r = lp.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in on]
    cond.append(F.col(f"_l.{b_col}") == F.col(f"_r.{b_col}"))
    joined = l.join(r, reduce(lambda x, y: x & y, cond), "inner")
    cols = [F.col(f"_l.{c}") for c in lp.columns] + [
        F.col(f"_r.{c}") for c in right.columns if c not in on and c != b_col
    ]
    return joined.select(*cols)


def list_product(lists: Sequence[tuple[Column, Sequence[str]]]) -> Column:
    """Every combination of the entries of some arrays of structs, as one array with the last running fastest.

    Each array comes with the names of its fields. One that is null or empty has one entry of nulls.
    """

    def entries(values: Column) -> Column:
        return F.when(F.size(values) > 0, values).otherwise(F.array(F.get(values, F.lit(0))))

    (values, names), *others = lists
    out, held = entries(values), list(names)
    for values, names in others:
        out = F.flatten(F.transform(out, _paired_with(entries(values), tuple(held), names)))
        held += names
    return out


def _paired_with(values: Column, held: Sequence[str], names: Sequence[str]) -> Callable[[Column], Column]:
    return lambda x: F.transform(values, lambda y: F.struct(*[x[c].alias(c) for c in held], *[y[c].alias(c) for c in names]))


def chained_full_join(base: DataFrame, others: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """``base`` full-joined in turn to each of ``others``, each comparing ``base``'s own keys by
    ordinary equality (a null matches nothing); the output keeps ``base``'s keys.

    Written as the algebra it equals rather than as four growing full joins:

    * the rows that every other table has for a key are kept as a list, one short list for each key and table;
    * ``base`` rows meet the lists of their key by one join and are then expanded to every combination,
      with nulls for a table that lacks the key;
    * rows of another table whose key is absent from ``base`` (or null) add one row each, with
      null keys and nulls for every other table.

    The large output is neither joined, sorted nor shuffled. A key's rows in the other tables must fit in
    one row with all their combinations, as category labels do.
    """
    keys = list(on)
    base_keys = base.select(*keys).where(
        reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    ).distinct()
    listed, lists, extras = base_keys, [], []
    for i, other in enumerate(others):
        columns = [c for c in other.columns if c not in keys]
        lists.append((F.col(f"_l{i}"), columns))
        listed = listed.join(other.groupBy(*keys).agg(F.collect_list(F.struct(*columns)).alias(f"_l{i}")), keys, "left")
        extras.append(other.join(base_keys, keys, "left_anti").select(*columns))
    # Size the expansion from the exact output count, computed on the small inputs: the
    # number of base rows per key times the number of combinations per key.
    size = reduce(lambda a, b: a * b, [F.greatest(F.size(x), F.lit(1)).cast("long") for x, _ in lists])
    expected = base.groupBy(*keys).count().join(listed, keys).agg(F.sum(F.col("count") * size)).first()[0] or 0
    n = partitions_for_rows(base.sparkSession, int(expected))
    products = listed.select(*keys, list_product(lists).alias("_all"))
    met = base.repartition(n, *keys).join(products, keys, "left").select(*base.columns, F.explode_outer("_all").alias("_one"))
    out = met.select(*base.columns, *[F.col("_one")[c].alias(c) for _, columns in lists for c in columns])
    for extra in extras:
        out = out.unionByName(extra, allowMissingColumns=True)
    return out
