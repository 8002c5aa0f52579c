"""Iterative proportional fitting (raking) of a table of cells to several margins.

One *step* fits one margin: every cell with a target is multiplied by
``target / (sum of weights in its group)``, the group being the cells equal on the margin's keys;
cells without a target are dropped. One *sweep* applies every margin in order and then rounds.
``rake`` repeats sweeps under a cap and a stop rule on the logged mean absolute change.

Physical design, chosen for very large seeds and margins of any size:

* Cells are hash-partitioned on the keys that most margins share (area and sex in the census),
  replaced by one stored numeric id, and kept as a narrow numeric table bucketed on that id. Each
  margin is joined to the cells once, which brings the number of the cell's group.
* Within a sweep a cell's weight is its starting weight times one factor per step. The factors are
  kept as *pages*: one row per partition id, with all factors its cells need. A margin that has all
  partition keys numbers its groups from 1 within the id, so its part of the page is an array. Any
  other margin (by area only, or national) has groups that many ids share; its part is a map with
  the groups that occur in that id.
* Every step is then one join of the cells to the pages on the id alone. The pages are broadcast
  within a bound and otherwise moved to the cells, so no sweep sorts or shuffles the cells, however
  large the margins are and whatever keys they have.
* Label columns are not carried through the sweeps. They are restored at the end from pages of
  labels. Only a column no margin knows is carried.
* The table at the end of every sweep is written under the state folder (bucketed, so the next
  sweep reads it co-partitioned). The write cuts the lineage, survives lost executors, and is
  the restart point: a rerun with the same state folder resumes after the last finished sweep.

Seeds that are products of lists can be given as ``CellBlocks`` instead of rows. They are fitted as they
are, by the same rules; their state is the factors of every sweep, not the cells.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rakeweave.operators.blocks import CELLS_PER_TASK, CellBlocks
from rakeweave.operators.margins import Margin, assert_unique_keys
from rakeweave.parallel import together
from rakeweave.sizing import partitions_for_rows
from rakeweave.storage import list_children, remove_own, scratch_path

_log = logging.getLogger(__name__)

_PID = "_pid"
_W = "_w"
_PREV = "_prev"


@dataclass
class RakeResult:
    """The fitted cells, the convergence log and the number of sweeps run."""

    fitted: DataFrame
    history: DataFrame
    sweeps: int
    deltas: list[float]
    finished: bool = True  # False when `stop_after` ended the run before the stop rule did
    blocks: CellBlocks | None = None  # the fitted cells as lists, if the seed was given so


def _factor(total: Column, target: Column, on_zero: str, name: str) -> Column:
    """``target / total``; for a group total of 0 it is 0 (``keep``) or a job failure (``error``)."""
    if on_zero == "error":
        zero = F.raise_error(F.lit(f"margin {name}: a group has zero total weight"))
    elif on_zero == "keep":
        zero = F.lit(0.0)
    else:
        raise ValueError("on_zero must be 'keep' or 'error'")
    return F.when(total == 0, zero).otherwise(target / total)


def rake_step(cells: DataFrame | CellBlocks, margin: Margin, weight: str = "persons", on_zero: str = "keep") -> DataFrame | CellBlocks:
    """Fit ``cells`` to one margin; unmatched cells are dropped, a zero group stays 0.

    Group totals are an aggregate, combined before the shuffle, that is joined back to the cells, so
    a margin with few groups costs no shuffle or sort of the cells. Blocks of cells stay blocks.
    """
    if isinstance(cells, CellBlocks):
        if on_zero == "keep":
            return cells.with_margins([margin]).sweep(None, measured=False)
        cells = cells.cells()
    keys = list(margin.keys)
    targets = margin.df.select(*keys, F.col(margin.value).cast("double").alias("_target"))
    totals = cells.groupBy(*keys).agg(F.sum(weight).alias("_total")).join(targets, keys)
    factors = totals.select(*keys, _factor(F.col("_total"), F.col("_target"), on_zero, margin.name).alias("_factor"))
    return cells.join(factors, keys).withColumn(weight, F.col(weight) * F.col("_factor")).select(*cells.columns)


class _Step:
    """One margin of a fitting: its stored rows with group numbers, and how pages hold its values."""

    def __init__(self, number: int, margin: Margin, partition_keys: Sequence[str]):
        self.number = number
        self.margin = margin
        self.keys = list(margin.keys)
        self.local = bool(partition_keys) and all(k in self.keys for k in partition_keys)
        self.g = f"_g{number}"
        self.ids = [_PID, self.g] if self.local else [self.g]
        self.table: DataFrame | None = None  # keys, group number, target, and the partition id if local
        self.link: DataFrame | None = None  # which groups occur in which partition id, if not local
        self.entries = 0  # values on all pages together

    def page(self, groups: DataFrame, value: Column, name: str) -> DataFrame:
        """``value`` of every group, as one row per partition id.

        ``groups`` has a row for each row of the margin, so local group numbers are positions.
        """
        entry = F.struct(F.col(self.g), value.alias("value"))
        if self.local:
            return groups.groupBy(_PID).agg(F.sort_array(F.collect_list(entry))["value"].alias(name))
        placed = self.link.join(groups, self.g)
        return placed.groupBy(_PID).agg(F.map_from_entries(F.collect_list(entry)).alias(name))

    def value(self, name: str) -> Column:
        """A cell's own value on the page ``name``."""
        return F.get(F.col(name), F.col(self.g) - 1) if self.local else F.col(name)[F.col(self.g)]


class _Plan:
    """The compact working table and what is needed to rebuild labelled output from it."""

    def __init__(self, seed: DataFrame, margins: Sequence[Margin], weight: str, partition_keys: Sequence[str], num_partitions: int):
        self.seed = seed
        self.weight = weight
        self.pk = list(partition_keys)
        self.n = num_partitions
        self.labels = [c for c in seed.columns if c != weight]
        self.steps = [_Step(i, m, self.pk) for i, m in enumerate(margins)]
        self.pids: DataFrame | None = None
        for s in self.steps:
            missing = [k for k in s.keys if k not in self.labels]
            if missing:
                raise ValueError(f"margin {s.margin.name}: keys {missing} are not seed columns")
        # Each label comes back from one margin, from a local one where possible.
        self.owner: dict[str, _Step] = {}
        for s in sorted(self.steps, key=lambda s: not s.local):
            for k in s.keys:
                if k not in self.pk:
                    self.owner.setdefault(k, s)
        self.carried = [c for c in self.labels if c not in self.owner and c not in self.pk]

    def number_groups(self, store: _StateStore) -> None:
        """Stores the margins with group numbers, and a dense id for every partition key.

        They are written once per fitting: every sweep reads the small tables instead of re-deriving
        them from the deliveries, and a restart sees the same numbers.
        """
        if self.pk:
            local = [s.margin.df.select(*self.pk) for s in self.steps if s.local]
            known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in self.pk])
            self.pids = store.stored_ids(
                lambda: reduce(DataFrame.union, local).where(known).distinct().withColumn("_mid", F.monotonically_increasing_id()),
                self.pk,
            )
        for s in self.steps:
            rows = s.margin.df.select(*s.keys, F.col(s.margin.value).cast("double").alias("_t"))
            if s.local:
                order = [F.col(k).asc_nulls_last() for k in s.keys if k not in self.pk] or [F.lit(1)]
                number = F.row_number().over(Window.partitionBy(*self.pk).orderBy(*order))
                rows = rows.withColumn(s.g, number).join(self.pids, self.pk)
            else:
                rows = rows.withColumn(s.g, F.monotonically_increasing_id())
            s.table = store.stored_table(f"margin_{s.number}", rows)

    def working_table(self) -> DataFrame:
        """Cells with the number of their group in every margin (null when the margin lacks it),
        partitioned on the partition id.

        Cells whose partition keys no margin has get ids below 0. They drop out at the first margin
        with those keys, but count in the steps before it.
        """
        if self.pk:
            spare = -1 - F.pmod(F.xxhash64(*self.pk), F.lit(self.n))
            cells = self.seed.repartition(self.n, *self.pk).join(self.pids, self.pk, "left")
            cells = cells.withColumn(_PID, F.coalesce(F.col(_PID), spare))
        else:
            cells = self.seed.withColumn(_PID, F.pmod(F.xxhash64(*self.labels), F.lit(self.n)))
        for s in self.steps:
            cells = cells.join(s.table.select(*s.keys, s.g), s.keys, "left")
        narrow = cells.select(_PID, *self.carried, *[s.g for s in self.steps], F.col(self.weight).cast("double").alias(_W))
        return narrow.repartition(self.n, _PID)

    def link_groups(self, store: _StateStore, cells: DataFrame) -> None:
        """Stores which groups of the margins without all partition keys occur in which partition id."""
        for s in self.steps:
            if not s.local:
                s.link = store.stored_table(f"link_{s.number}", cells.where(F.col(s.g).isNotNull()).select(_PID, s.g).distinct())
            s.entries = (s.table if s.local else s.link).count()

    def labelled(self, work: DataFrame, broadcast_rows: int) -> DataFrame:
        """Restore the label columns from pages of labels and return the seed's column layout."""
        pages, found, rows = self.pids, {}, 0
        for s in self.steps:
            wanted = [k for k, owner in self.owner.items() if owner is s]
            if not wanted:
                continue
            name = f"_l{s.number}"
            page = s.page(s.table, F.struct(*wanted), name)
            pages = page if pages is None else pages.join(page, _PID)
            rows += s.entries
            found |= {k: s.value(name)[k] for k in wanted}
        out = work if pages is None else work.join(_moved(pages, rows, broadcast_rows // 10), _PID)
        return out.select(*[F.col(_W).alias(c) if c == self.weight else found.get(c, F.col(c)).alias(c) for c in self.seed.columns])


def _moved(pages: DataFrame, entries: int, bound: int) -> DataFrame:
    """Pages as the side of a join that moves: broadcast within the bound, else shuffled to the cells."""
    return F.broadcast(pages) if entries <= bound else pages.hint("shuffle_hash")


def _stored_partitions(spark: SparkSession, root: str, count) -> int:
    """The partition count that a fitting's stored tables are bucketed by.

    It is decided once, when the state folder is new. A resumed run may have other session
    settings; with another count Spark would skip buckets of the stored cells.
    """
    path = f"{root}/layout"
    if "_SUCCESS" not in list_children(spark, path):
        spark.createDataFrame([(int(count()),)], "partitions INT").coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()[0]


class _StateStore:
    """Per-sweep tables under one folder: bucketed working tables plus one log row per sweep."""

    def __init__(self, spark: SparkSession, root: str, pk: Sequence[str], n: int):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pk = list(pk)
        self.n = n
        self.tag = uuid.uuid4().hex[:10]
        self.own: list[str] = []  # working tables written by this run
        self.pages: list[str] = []

    def _table_name(self, label: str) -> str:
        return f"rakeweave_{self.tag}_{label}"

    def stored_ids(self, build, keys: Sequence[str]) -> DataFrame:
        """The dense partition id table of this fitting: read if stored, else built and stored."""
        path = f"{self.root}/partition_ids"
        if "_SUCCESS" not in list_children(self.spark, path):
            raw_path = f"{self.root}/partition_keys"
            build().write.mode("overwrite").parquet(raw_path)
            raw = self.spark.read.parquet(raw_path)
            part = F.shiftright(F.col("_mid"), 33)
            counts = sorted((r["p"], r["n"]) for r in raw.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
            offsets, running = [], 0
            for p, n in counts:
                offsets.append((p, running))
                running += n
            table = self.spark.createDataFrame(offsets, "p BIGINT, offset BIGINT")
            dense = raw.join(F.broadcast(table), part == F.col("p")).select(
                *keys, (F.col("offset") + F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))).alias("_pid")
            )
            dense.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def stored_table(self, label: str, df: DataFrame) -> DataFrame:
        """A small table of this fitting, written on first use and read afterwards."""
        path = f"{self.root}/{label}"
        if "_SUCCESS" not in list_children(self.spark, path):
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def write_work(self, df: DataFrame, label: str) -> DataFrame:
        path = f"{self.root}/{label}"
        name = self._table_name(label)
        writer = df.write.mode("overwrite").format("parquet").option("path", path)
        writer.bucketBy(self.n, _PID).saveAsTable(name)
        self.own.append(label)
        return self.spark.table(name)

    def forget_work(self) -> None:
        """Removes this run's working tables but the last two, from which a stopped run can resume."""
        while len(self.own) > 2:
            label = self.own.pop(0)
            self.spark.sql(f"DROP TABLE IF EXISTS {self._table_name(label)}")
            remove_own(self.spark, f"{self.root}/{label}")

    def write_pages(self, pages: DataFrame) -> DataFrame:
        """Pages of the running sweep as a stored table; ``forget_pages`` removes them."""
        self.pages.append(f"{self.root}/pages_{self.tag}_{len(self.pages)}")
        pages.write.parquet(self.pages[-1])
        return self.spark.read.parquet(self.pages[-1])

    def forget_pages(self, keep: int) -> None:
        """Removes pages written since there were ``keep``; their names are not used again."""
        for number in range(keep, len(self.pages)):
            remove_own(self.spark, self.pages[number])

    def has_work(self, label: str) -> bool:
        return "_SUCCESS" in list_children(self.spark, f"{self.root}/{label}")

    def read_work(self, label: str) -> DataFrame:
        path = f"{self.root}/{label}"
        name = self._table_name(label)
        # Bucketing lives in the catalog, not in the files: register the stored table again
        # with its columns and bucket spec so the resumed sweep reads it co-partitioned.
        stored = self.spark.read.parquet(path).schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"CLUSTERED BY (_pid) INTO {self.n} BUCKETS LOCATION '{path}'"
        )
        return self.spark.table(name)

    def write_log(self, sweep: int, delta: float) -> None:
        row = self.spark.createDataFrame([(sweep, float(delta))], "sweep INT, delta DOUBLE")
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/log_{sweep:04d}")

    def logged(self) -> dict[int, float]:
        # A log row counts once its write is complete; a stop may leave an unfinished folder.
        names = sorted(
            n for n in list_children(self.spark, self.root)
            if n.startswith("log_") and "_SUCCESS" in list_children(self.spark, f"{self.root}/{n}")
        )
        if not names:
            return {}
        df = self.spark.read.parquet(*[f"{self.root}/{n}" for n in names])
        return {r["sweep"]: r["delta"] for r in df.collect()}


def _history(spark: SparkSession, deltas: list[float]) -> DataFrame:
    rows = [(i, float(d)) for i, d in enumerate(deltas)]
    return spark.createDataFrame(rows, "sweep INT, delta DOUBLE")


def _first_delta(margins: Sequence[Margin], log_from: str | None) -> float:
    """The log's first value: the mean target of the first margin or of the one named."""
    first = next(m for m in margins if log_from in (None, m.name))
    value = first.df.agg(F.avg(F.col(first.value).cast("double"))).first()[0]
    return float(value) if value is not None else float("nan")


def _keep_going(done: int, deltas: list[float], max_sweeps: int | None, tol: float | None) -> bool:
    if max_sweeps is not None and done >= max_sweeps:
        return False
    return tol is None or min(deltas) > tol  # also stops on NaN from an empty first margin


def _rake_blocks(seed: CellBlocks, margins: Sequence[Margin], root: str, max_sweeps: int | None, tol: float | None,
                 round_to: int | None, stop_after: int | None, log_from: str | None) -> RakeResult:
    """``rake`` for a seed of blocks: a sweep reads the stored state and writes the next one."""
    spark = seed.table.sparkSession
    store = _StateStore(spark, root, [], 0)
    logged = store.logged()
    done = max(logged, default=0)
    deltas = [logged[i] for i in range(done + 1)] if logged else [_first_delta(margins, log_from)]
    going = lambda: _keep_going(done, deltas, max_sweeps, tol)
    if not logged:
        store.write_log(0, deltas[0])
    if done == 0 and not going():
        return RakeResult(fitted=seed.cells(), history=_history(spark, deltas), sweeps=0, deltas=deltas, blocks=seed)

    # stored first: the lists are counted, dealt and joined, and each use would derive them again
    current = replace(seed, table=store.stored_table("lists", seed.table)).with_margins(margins)
    if done == 0 and not store.has_work("work_0000"):
        current.table.write.mode("overwrite").parquet(f"{root}/work_0000")
    current = replace(current, table=spark.read.parquet(f"{root}/work_{done:04d}"), decimals=round_to, fitted=done > 0)
    per_file = -(-current.table.count() // partitions_for_rows(spark, current.count(), CELLS_PER_TASK)) or 1
    ran = 0
    while going() and (stop_after is None or ran < stop_after):
        started, done, ran = time.time(), done + 1, ran + 1
        label = f"work_{done:04d}"
        # files stay small, so that the next sweep can deal them out evenly
        swept = current.sweep(round_to)
        swept.table.write.mode("overwrite").option("maxRecordsPerFile", per_file).parquet(f"{root}/{label}")
        current = replace(swept, table=spark.read.parquet(f"{root}/{label}"))
        delta = current.change().first()["mean"]
        deltas.append(float(delta) if delta is not None else float("nan"))
        store.write_log(done, deltas[-1])
        store.own.append(label)
        while len(store.own) > 2:
            remove_own(spark, f"{root}/{store.own.pop(0)}")
        _log.info("sweep %d: delta %.6g in %.1f s", done, deltas[-1], time.time() - started)
    return RakeResult(fitted=current.dealt().cells(), history=_history(spark, deltas), sweeps=done, deltas=deltas, finished=not going(), blocks=current)


def rake(
    seed: DataFrame | CellBlocks,
    margins: Sequence[Margin],
    weight: str = "persons",
    max_sweeps: int | None = 5,
    tol: float | None = 0.4,
    round_to: int | None = 1,
    on_zero: str = "keep",
    partition_keys: Sequence[str] | None = None,
    num_partitions: int | None = None,
    state_dir: str | None = None,
    stop_after: int | None = None,
    broadcast_rows: int = 2_000_000,
    log_from: str | None = None,
) -> RakeResult:
    """Rake ``seed`` to ``margins`` in order.

    The log starts with the mean target of the first margin, or of the one named ``log_from``. While fewer than ``max_sweeps``
    sweeps are done (``None``: no cap) and the smallest logged value exceeds ``tol``
    (``None``: no test), one sweep runs: every margin in order, then rounding to ``round_to``
    decimals (``None``: none), halves away from zero. After each sweep the mean absolute
    change over the cells that survive it is logged. ``tol`` is absolute, so margins given as
    proportions need a smaller one. A repeated margin key is an error.

    ``state_dir`` keeps one table and one log row per finished sweep; running again with the
    same folder and inputs resumes after the last finished sweep and returns the same result
    as an uninterrupted run. ``stop_after`` ends the run after that many sweeps of this call,
    as if the job had been stopped. Without ``state_dir`` a fresh folder under the session's
    checkpoint folder is used.

    Margins may have any number of rows and any of the seed's columns as keys. ``broadcast_rows``
    bounds the factors that are broadcast; beyond it they are shuffled to the cells, which stay.

    A seed of ``CellBlocks`` is fitted without making its rows, if the first margin has the block column.
    """
    if not margins:
        raise ValueError("need at least one margin")
    if max_sweeps is None and tol is None:
        raise ValueError("with no sweep cap a tolerance is required")
    together(margins[0].df.sparkSession, assert_unique_keys, margins)
    if isinstance(seed, CellBlocks):
        # cells outside all blocks have no block value, so such a first margin drops them
        if on_zero == "keep" and weight == seed.layout.value and seed.layout.block in margins[0].keys:
            root = (state_dir or scratch_path(seed.table.sparkSession, "rake")).rstrip("/")
            return _rake_blocks(seed, margins, root, max_sweeps, tol, round_to, stop_after, log_from)
        seed = seed.cells()
    spark = seed.sparkSession
    if partition_keys is None:
        first = set(margins[0].keys)
        shared = [m for m in margins if first & set(m.keys)]
        common = set.intersection(*[set(m.keys) for m in shared])
        partition_keys = [k for k in margins[0].keys if k in common]
    root = (state_dir or scratch_path(spark, "rake")).rstrip("/")
    n = _stored_partitions(spark, root, lambda: num_partitions or partitions_for_rows(spark, seed.count()))
    plan = _Plan(seed, margins, weight, partition_keys, n)
    store = _StateStore(spark, root, plan.pk, n)
    plan.number_groups(store)

    logged = store.logged()
    done = max(logged) if logged else 0
    if logged:
        deltas = [logged[i] for i in range(done + 1)]
    else:
        deltas = [_first_delta(margins, log_from)]

    def keep_going(sweeps_done: int) -> bool:
        return _keep_going(sweeps_done, deltas, max_sweeps, tol)

    if done == 0 and not keep_going(0):
        if not logged:
            store.write_log(0, deltas[0])
        fitted = seed.withColumn(weight, F.col(weight).cast("double"))
        return RakeResult(fitted=fitted, history=_history(spark, deltas), sweeps=0, deltas=deltas)

    if done == 0 and not store.has_work("work_0000"):
        current = store.write_work(plan.working_table(), "work_0000")
    else:
        current = store.read_work(f"work_{done:04d}")
    if not logged:
        store.write_log(0, deltas[0])

    plan.link_groups(store, current)

    ran = 0
    while keep_going(done) and (stop_after is None or ran < stop_after):
        started = time.time()
        # The sweep reads the stored cells once per step; keep them in the columnar cache
        # (spilling to disk when memory is short) for the sweep only. The written table, not
        # the cache, is what cuts the lineage and what a restart reads.
        source, before = current.cache(), len(store.pages)
        swept = _sweep(source, plan, store, on_zero, round_to, broadcast_rows)
        factored = time.time()
        current = store.write_work(swept, f"work_{done + 1:04d}")
        _log.debug("sweep %d: factors in %.1f s, written in %.1f s", done + 1, factored - started, time.time() - factored)
        store.forget_pages(before)
        source.unpersist()
        delta = current.agg(F.avg(F.abs(F.col(_W) - F.col(_PREV)))).first()[0]
        done += 1
        ran += 1
        deltas.append(float(delta) if delta is not None else float("nan"))
        store.write_log(done, deltas[-1])
        store.forget_work()
        _log.info("sweep %d: delta %.6g in %.1f s", done, deltas[-1], time.time() - started)

    fitted = plan.labelled(current, broadcast_rows)
    return RakeResult(fitted=fitted, history=_history(spark, deltas), sweeps=done, deltas=deltas, finished=not keep_going(done))


def _sweep(cells: DataFrame, plan: _Plan, store: _StateStore, on_zero: str, round_to: int | None, broadcast_rows: int) -> DataFrame:
    """One sweep by pages of factors: no sort and no shuffle of the cells.

    The group sums of a step are an aggregate of the stored cells, weighted with the factors of the
    steps before it. Sums of local groups need no shuffle at all, as the cells of such a group share a
    partition. Sums of other groups are combined before their shuffle, so a national group costs one
    row per task. Cells whose group a margin lacks drop out before that step. The pages are written
    after each step, which keeps the plans of later steps short.
    """
    base = cells.drop(_PREV)
    pages: DataFrame | None = None
    entries = 0
    weight, alive = F.col(_W), F.lit(True)

    def weighted() -> DataFrame:
        return base.where(alive) if pages is None else base.where(alive).join(_moved(pages, entries, broadcast_rows), _PID)

    for s in plan.steps:
        alive = alive & F.col(s.g).isNotNull()
        sums = weighted().groupBy(*s.ids).agg(F.sum(weight).alias("_s"))
        groups = s.table.select(*s.ids, "_t").join(sums, s.ids, "left")
        name = f"_f{s.number}"
        page = s.page(groups, _factor(F.col("_s"), F.col("_t"), on_zero, s.margin.name), name)
        pages = store.write_pages(page if pages is None else pages.join(page, _PID))
        entries += s.entries
        weight = weight * s.value(name)

    out = weighted()
    if round_to is not None:
        weight = F.round(weight, round_to)
    return out.select(*[c for c in base.columns if c != _W], weight.alias(_W), F.col(_W).alias(_PREV))


def rake_sweep(
    cells: DataFrame | CellBlocks,
    margins: Sequence[Margin],
    weight: str = "persons",
    round_to: int | None = 1,
    on_zero: str = "keep",
    **kwargs,
) -> DataFrame:
    """One sweep over ``margins`` in order followed by rounding."""
    return rake(cells, margins, weight, max_sweeps=1, tol=None, round_to=round_to, on_zero=on_zero, **kwargs).fitted
