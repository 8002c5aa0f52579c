"""Tables of cells kept as lists instead of rows.

A seed holds every combination of a few short lists within each area and sex. Written out, the
combinations are thousands of times larger than the lists. ``CellBlocks`` keeps the lists: one row for
each value of a *block* column (the area), with a *part* for each value of the other shared keys (the
sex), and in it one list of labels for each table that the seed was made from.

The weights of a part are a product of factors, one table for each margin, until they are first rounded.
The total of a margin's group is then a sum over small tables, so it does not touch the cells. Rounding
leaves most cells of a detailed table at 0, where they stay; after it, only the others are listed.
Only factors are stored, those of every sweep: they give the rounded weights again, and are far smaller.

A block is bounded by the labels of its margins, not by the number of areas. Rows of cells are made only
where a caller asks for cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from rakeweave.operators.margins import Margin
from rakeweave.operators.seed import list_product
from rakeweave.sizing import partitions_for_rows

CELLS_PER_TASK = 4_000_000
STATE = {
    "_groups": "array<array<int>>",  # for each margin, the group of every combination of its labels, -1 for none
    "_targets": "array<array<double>>",  # for each margin, the target of every group
    "_factors": "array<array<array<double>>>",  # for each sweep and margin, the factor of every group; one product of all sweeps without rounding
    "_cells": "bigint",
    "_change": "double",
    "_largest": "double",
}


@dataclass(frozen=True)
class Layout:
    """The columns of some blocks: the block column, those that a part shares, and those of each list."""

    block: str
    shared: tuple[str, ...]
    lists: tuple[tuple[str, ...], ...]
    order: tuple[str, ...]  # label columns as callers see them
    value: str = "persons"

    def axes(self, keys: Sequence[str]) -> tuple[int, ...]:
        """The lists that hold some of ``keys``."""
        return tuple(i for i, columns in enumerate(self.lists) if any(k in columns for k in keys))


@dataclass(frozen=True)
class Step:
    """One margin of a fitting. ``rows`` holds the targets of a margin without the block column."""

    number: int
    name: str
    keys: tuple[str, ...]
    rows: tuple | None = None

    @property
    def column(self) -> str:
        return f"_m{self.number}"


def _arrays(values: pa.Array) -> np.ndarray | list:
    """The numbers of an array, in lists as they are nested there."""
    return [_arrays(x.values) for x in values] if pa.types.is_list(values.type) else values.to_numpy()


def _tuples(columns: Sequence[pa.Array], n: int) -> list[tuple]:
    return list(zip(*(x.to_pylist() for x in columns))) if columns else [()] * n


class _Part:
    """One product of lists. Its cells are numbered with the last list running fastest."""

    def __init__(self, layout: Layout, block: str, parts: pa.StructArray, number: int):
        self.same = {layout.block: block} | {c: parts.field(c)[number].as_py() for c in layout.shared}
        self.columns = layout.lists
        self.lists = []
        for i, columns in enumerate(layout.lists):
            found = parts.field(f"_l{i}")[number].values
            # A list that is missing has one entry without labels.
            self.lists.append(found if found is not None and len(found) else pa.array([dict.fromkeys(columns)], pa.struct([(c, pa.string()) for c in columns])))
        self.shape = tuple(len(x) for x in self.lists)
        self.size = int(np.prod(self.shape))

    def among(self, axes: Sequence[int]) -> tuple[int, ...]:
        """The shape of values for the combinations of some lists, such that they meet all cells."""
        return tuple(n if i in axes else 1 for i, n in enumerate(self.shape))

    def labels(self, keys: Sequence[str], axes: Sequence[int], at: np.ndarray) -> list[pa.Array]:
        """The values of each of ``keys`` for the combinations ``at`` of the lists that hold them."""
        places = np.unravel_index(at, self.among(axes))
        out = []
        for k in keys:
            axis = next((a for a in axes if k in self.columns[a]), None)
            out.append(pa.repeat(pa.scalar(self.same[k], pa.string()), len(at)) if axis is None else self.lists[axis].field(k).take(pa.array(places[axis])))
        return out


class _Factored:
    """Weights that are a product of one table of factors for each margin."""

    def __init__(self, parts: Sequence[_Part], steps: int):
        self.parts = parts
        self.tables = [[np.ones((1,) * len(part.shape)) for _ in range(steps)] for part in parts]

    def sums(self, number: int, axes: Sequence[int], some: bool = False) -> np.ndarray:
        """Totals of part ``number`` for each combination of some lists; with ``some``, how many cells are above 0.

        The other lists are summed out one by one, each over the tables that depend on it.
        """
        part, tables = self.parts[number], self.tables[number]
        if some:
            tables = [(x != 0).astype(float) for x in tables]
        for axis, n in enumerate(part.shape):
            if axis not in axes and n > 1:
                mine = [x for x in tables if x.shape[axis] > 1]
                total = reduce(np.multiply, mine).sum(axis, keepdims=True) if mine else np.full((1,) * len(part.shape), float(n))
                tables = [total, *(x for x in tables if x.shape[axis] == 1)]
        return np.broadcast_to(reduce(np.multiply, tables, np.ones((1,) * len(part.shape))), part.among(axes)).ravel()

    def scale(self, number: int, step: int, axes: Sequence[int], factors: np.ndarray) -> None:
        tables = self.tables[number]
        tables[step] = tables[step] * factors.reshape(self.parts[number].among(axes))

    def values(self) -> np.ndarray:
        """The weights of all cells."""
        return np.concatenate([np.broadcast_to(reduce(np.multiply, tables, np.ones(())), part.shape).ravel() for part, tables in zip(self.parts, self.tables)])


class _Listed:
    """Weights of the cells numbered ``at``; all others weigh 0."""

    def __init__(self, parts: Sequence[_Part], at: np.ndarray, weights: np.ndarray):
        self.parts = parts
        self.at = at
        starts = np.cumsum([0, *(part.size for part in parts)])
        cuts = np.searchsorted(at, starts[1:-1])
        self.weights = np.split(weights, cuts)
        self.places = [np.unravel_index(x - first, part.shape) for x, first, part in zip(np.split(at, cuts), starts, parts)]
        self.found: dict[tuple, np.ndarray] = {}

    def _combinations(self, number: int, axes: Sequence[int]) -> np.ndarray:
        if (number, axes) not in self.found:
            out = np.zeros(len(self.weights[number]), np.int64)
            for axis in axes:
                out = out * self.parts[number].shape[axis] + self.places[number][axis]
            self.found[number, axes] = out
        return self.found[number, axes]

    def sums(self, number: int, axes: Sequence[int], some: bool = False) -> np.ndarray:
        weights = self.weights[number]
        return np.bincount(self._combinations(number, axes), (weights != 0).astype(float) if some else weights, int(np.prod(self.parts[number].among(axes))))

    def scale(self, number: int, step: int, axes: Sequence[int], factors: np.ndarray) -> None:
        self.weights[number] = self.weights[number] * factors[self._combinations(number, axes)]

    def values(self) -> np.ndarray:
        """The weights of the listed cells."""
        return np.concatenate(self.weights)


class _Block:
    """The parts of one row, the groups that its cells are in, and the fitting of one sweep."""

    def __init__(self, row: pa.RecordBatch, layout: Layout, steps: Sequence[Step]):
        self.row, self.layout, self.steps = row, layout, steps
        parts, name = row.column("_parts").flatten(), row.column(layout.block)[0].as_py()
        self.parts = [_Part(layout, name, parts, i) for i in range(len(parts))]
        self.axes = [layout.axes(step.keys) for step in steps]
        self.groups: list[list[np.ndarray]] = []
        self.targets: list[np.ndarray] = []
        if steps and (stored := self.held("_groups")) is not None:
            for axes, groups in zip(self.axes, stored):
                sizes = [int(np.prod(part.among(axes))) for part in self.parts]
                self.groups.append(np.split(groups, np.cumsum(sizes)[:-1]))
            self.targets = self.held("_targets")

    def held(self, column: str) -> list | None:
        """The arrays that the row has in ``column``."""
        values = self.row.column(column)[0].values
        return None if values is None else _arrays(values)

    def changed(self, new: dict) -> pa.RecordBatch:
        """The row with new values in some columns of its state, without the rows of the margins."""
        names = [c for c in self.row.schema.names if c not in {step.column for step in self.steps}]
        columns = [pa.array([new[c]], self.row.schema.field(c).type) if c in new else self.row.column(c) for c in names]
        return pa.RecordBatch.from_arrays(columns, names)

    def numbered(self) -> pa.RecordBatch:
        """The row with the group of each combination of labels in place of the margins' rows."""
        groups, targets = [], []
        for step, axes in zip(self.steps, self.axes):
            keys = [k for k in step.keys if k != self.layout.block]
            if step.rows is None:
                rows = self.row.column(step.column)[0].values
                found = [] if rows is None else _tuples([rows.field(k) for k in keys], len(rows))
                targets.append(np.zeros(0) if rows is None else rows.field("_t").to_numpy())
            else:
                found = [x[:-1] for x in step.rows]
                targets.append(np.array([x[-1] for x in step.rows], float))
            number = {x: i for i, x in enumerate(found)}
            mine = []
            for part in self.parts:
                n = int(np.prod(part.among(axes)))
                mine += [number.get(x, -1) for x in _tuples(part.labels(keys, axes, np.arange(n)), n)]
            groups.append(np.array(mine, np.int32))
        return self.changed({"_groups": groups, "_targets": targets})

    def alive(self) -> _Factored:
        """1 for the cells that every margin has a target for, 0 for the others."""
        out = _Factored(self.parts, len(self.steps))
        for step, (axes, groups) in enumerate(zip(self.axes, self.groups)):
            for i, group in enumerate(groups):
                out.scale(i, step, axes, (group >= 0).astype(float))
        return out

    def totals(self, step: int, weights: _Factored | _Listed) -> np.ndarray:
        out = np.zeros(len(self.targets[step]))
        for i, group in enumerate(self.groups[step]):
            known = group >= 0
            out += np.bincount(group[known], weights.sums(i, self.axes[step])[known], len(out))
        return out

    def scale(self, step: int, weights: _Factored | _Listed, factors: np.ndarray) -> None:
        """Multiplies the cells of each group; cells without a group become 0 and stay so."""
        padded = np.append(factors, 0.0)
        for i, group in enumerate(self.groups[step]):
            weights.scale(i, step, self.axes[step], padded[group])

    def fit(self, weights: _Factored | _Listed, given: dict[int, np.ndarray], until: int) -> list[np.ndarray]:
        """Fits ``weights`` to the first ``until`` margins; returns the factors."""
        factors = []
        for step in range(until):
            if step in given:
                factors.append(given[step])
            else:
                total = self.totals(step, weights)
                factors.append(np.divide(self.targets[step], total, out=np.zeros(len(total)), where=total != 0))
            self.scale(step, weights, factors[-1])
        return factors

    def weights(self, decimals: int | None) -> _Factored | _Listed:
        """The weights after the sweeps whose factors are stored; 1 before the first."""
        out = _Factored(self.parts, len(self.steps))
        for factors in (self.held("_factors") if self.steps else None) or []:
            for step, found in enumerate(factors):
                self.scale(step, out, found)
            if decimals is not None:
                units = np.floor(out.values() * 10.0**decimals + 0.5)
                kept = np.flatnonzero(units)
                out = _Listed(self.parts, out.at[kept] if isinstance(out, _Listed) else kept, units[kept] / 10.0**decimals)
        return out

    def swept(self, given: dict[int, np.ndarray], decimals: int | None, measured: bool) -> pa.RecordBatch:
        """The row after one sweep; its change takes the weights of all cells and is found if ``measured``."""
        weights, stored = self.weights(decimals), self.held("_factors") or []
        before = weights.values() if measured else None
        factors = self.fit(weights, given, len(self.steps))
        if decimals is None:
            new = {"_factors": [[x * y for x, y in zip(factors, stored[0])] if stored else factors]}
        else:
            new = {"_factors": [*stored, factors]}
        if not measured:
            return self.changed(new)
        after = weights.values()
        if decimals is not None:
            after = np.floor(after * 10.0**decimals + 0.5) / 10.0**decimals
        moved = np.abs(after - before)
        if isinstance(weights, _Factored):  # a listed cell is never one that was dropped
            alive = self.alive().values()
            moved *= alive
            new["_cells"] = int(alive.sum())
        return self.changed(new | {"_change": float(moved.sum()), "_largest": float(moved.max(initial=0.0))})


def _blocks(batches: Iterator[pa.RecordBatch], layout: Layout, steps: Sequence[Step]) -> Iterator[_Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield _Block(batch.slice(i, 1), layout, steps)


@dataclass(frozen=True)
class CellBlocks:
    """Cells as one row of lists for each block; the cells that fit no block are rows in ``rest``."""

    table: DataFrame
    layout: Layout
    cells_by_rows: Callable[[], DataFrame] | None = None
    rest: DataFrame | None = None
    steps: tuple[Step, ...] = ()
    decimals: int | None = None
    fitted: bool = field(default=False)

    def count(self) -> int:
        """How many cells the blocks hold, counted from the lengths of the lists."""
        sizes = [F.greatest(F.size(f"_part._l{i}"), F.lit(1)).cast("long") for i in range(len(self.layout.lists))]
        return self.table.select(F.explode("_parts").alias("_part")).agg(F.sum(reduce(Column.__mul__, sizes))).first()[0] or 0

    def with_margins(self, margins: Sequence[Margin]) -> CellBlocks:
        """The blocks with the targets of their own groups, dealt out evenly. Margins without the block
        column are collected and go to every task, so they must be small, as national tables are."""
        block, steps = self.layout.block, []
        table = self.dealt().table
        for number, m in enumerate(margins):
            rows = m.df.select(*m.keys, F.col(m.value).cast("double").alias("_t")).dropna(subset=m.keys)
            step = Step(number, m.name, tuple(m.keys))
            if block in m.keys:
                own = F.collect_list(F.struct(*[c for c in rows.columns if c != block]))
                table = table.join(rows.groupBy(block).agg(own.alias(step.column)), block, "left")
            else:
                step = replace(step, rows=tuple(tuple(r) for r in rows.collect()))
            steps.append(step)
        table = table.select("*", *[F.lit(None).cast(kind).alias(c) for c, kind in STATE.items()])
        layout = self.layout

        def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for found in _blocks(batches, layout, steps):
                yield found.numbered()

        kept = table.drop(*[step.column for step in steps]).schema
        return replace(self, table=table.mapInArrow(numbered, kept), steps=tuple(steps))

    def sweep(self, decimals: int | None, measured: bool = True) -> CellBlocks:
        """The blocks after one sweep. Totals of margins without the block column are added up over all
        blocks first, which takes a pass of its own for each such margin. ``change`` needs a measured sweep."""
        layout, steps, given = self.layout, self.steps, {}
        for step in steps:
            if step.rows is None:
                continue
            known, until = dict(given), step.number

            def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                total = np.zeros(len(steps[until].rows))
                for block in _blocks(batches, layout, steps):
                    weights = block.weights(decimals)
                    block.fit(weights, known, until)
                    total += block.totals(until, weights)
                yield pa.RecordBatch.from_arrays([np.arange(len(total)), total], ["g", "s"])

            sums = dict(self.table.mapInArrow(totals, "g long, s double").groupBy("g").agg(F.sum("s")).collect())
            total = np.array([sums.get(g, 0.0) for g in range(len(step.rows))])
            targets = np.array([x[-1] for x in step.rows], float)
            given[until] = np.divide(targets, total, out=np.zeros(len(total)), where=total != 0)

        def swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches, layout, steps):
                yield block.swept(given, decimals, measured)

        return replace(self, table=self.table.mapInArrow(swept, self.table.schema), decimals=decimals, fitted=True)

    def dealt(self) -> CellBlocks:
        """The same blocks in partitions that hold a few million cells each, and whole blocks."""
        n = partitions_for_rows(self.table.sparkSession, self.count(), CELLS_PER_TASK)
        return replace(self, table=self.table.repartition(n, self.layout.block))

    def change(self) -> DataFrame:
        """Cells that the last sweep kept, and the mean and the largest absolute change among them."""
        return self.table.agg(
            F.sum("_cells").alias("n"), (F.sum("_change") / F.sum("_cells")).alias("mean"), F.max(F.when(F.col("_cells") > 0, F.col("_largest"))).alias("largest")
        )

    def cells(self) -> DataFrame:
        """One row for each cell.

        Tasks hand over the weights of a part as one array, null for dropped cells; Spark then makes the
        rows from the lists.
        """
        if not self.fitted:
            return self.cells_by_rows()
        layout, steps, decimals = self.layout, self.steps, self.decimals
        fields = self.table.schema["_parts"].dataType.elementType

        def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches, layout, steps):
                weights, alive = block.weights(decimals), block.alive().values() != 0
                values = weights.values()
                if isinstance(weights, _Listed):
                    values = np.zeros(len(alive))
                    values[weights.at] = weights.values()
                parts = block.row.column("_parts").flatten()
                ends = pa.array(np.cumsum([0, *(part.size for part in block.parts)]), pa.int32())
                name = pa.repeat(block.row.column(layout.block)[0], len(parts))
                weights = pa.ListArray.from_arrays(ends, pa.array(values, mask=~alive))
                yield pa.RecordBatch.from_arrays([name, *parts.flatten(), weights], [layout.block, *fields.names, "_weights"])

        kept = self.table.select(layout.block).schema
        for f in fields:
            kept = kept.add(f)
        parts = self.table.mapInArrow(weighed, kept.add("_weights", ArrayType(DoubleType())))
        same = [layout.block, *layout.shared]
        lists = [(F.col(f"_l{i}"), columns) for i, columns in enumerate(layout.lists)]
        first, others = list_product(lists[:1]), list_product(lists[1:])
        outer = parts.select(*same, "_weights", others.alias("_others"), first.alias("_first")).select(*same, "_weights", "_others", F.posexplode("_first").alias("_i", "_x"))
        inner = outer.select(*same, "_weights", "_i", "_x", F.size("_others").alias("_n"), F.posexplode("_others").alias("_j", "_y"))
        source = {c: F.col(c) for c in same} | {c: F.col("_x" if c in layout.lists[0] else "_y")[c] for columns in layout.lists for c in columns}
        weight = F.get("_weights", F.col("_i") * F.col("_n") + F.col("_j"))
        return inner.select(*[source[c].alias(c) for c in layout.order], weight.alias(layout.value)).where(F.col(layout.value).isNotNull())

    def sums(self, *keys: str) -> DataFrame:
        """Cells grouped by ``keys``: their summed weights, their number, and how many weigh 0."""
        values = [F.get("_keys", F.lit(i)).alias(k) for i, k in enumerate(keys)]
        return self.sums_of_each([keys]).select(*values, self.layout.value, "n_cells", "zero_cells")

    def sums_of_each(self, groupings: Sequence[Sequence[str]]) -> DataFrame:
        """``sums`` for several lists of keys in one pass over the blocks.

        ``_grouping`` is the number of the list, from 0, and ``_keys`` has the values of its keys. Each
        block adds up its own cells, so no rows of cells are made.
        """
        layout, decimals, fitted = self.layout, self.decimals, self.fitted
        steps = self.steps if fitted else ()
        groupings = [(number, keys, layout.axes(keys)) for number, keys in enumerate(groupings)]

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches, layout, steps):
                weights, alive = block.weights(decimals), block.alive()
                for number, keys, axes in groupings:
                    for i, part in enumerate(block.parts):
                        n = alive.sums(i, axes)
                        some = np.flatnonzero(n)
                        zero = n - weights.sums(i, axes, some=True)
                        turned = np.arange(len(keys) * len(some)).reshape(len(keys), -1).T.ravel()  # from columns to rows
                        labels = pa.concat_arrays(part.labels(keys, axes, some)).take(pa.array(turned))
                        found = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * len(keys), pa.int32()), labels)
                        numbers = [weights.sums(i, axes)[some], n[some].astype(np.int64), zero[some].astype(np.int64)]
                        columns = [pa.repeat(pa.scalar(number, pa.int32()), len(some)), found, *map(pa.array, numbers)]
                        yield pa.RecordBatch.from_arrays(columns, ["_grouping", "_keys", layout.value, "n_cells", "zero_cells"])

        found = self.table.mapInArrow(rows, f"_grouping int, _keys array<string>, {layout.value} double, n_cells long, zero_cells long")
        if not self.fitted and self.rest is not None:
            ones = [F.lit(1.0).alias(layout.value), F.lit(1).cast("long").alias("n_cells"), F.lit(0).cast("long").alias("zero_cells")]
            for number, keys, _ in groupings:
                found = found.unionByName(self.rest.select(F.lit(number).alias("_grouping"), F.array(*keys).alias("_keys"), *ones))
        return found.groupBy("_grouping", "_keys").agg(*[F.sum(c).alias(c) for c in (layout.value, "n_cells", "zero_cells")])


def product_blocks(base: DataFrame, others: Sequence[DataFrame], on: Sequence[str], order: Sequence[str], cells: Callable[[], DataFrame]) -> CellBlocks:
    """The cells of ``chained_full_join(base, others, on)``, each of weight 1, as blocks of the first key.

    All labels are text. ``cells`` gives the same cells as rows.
    """
    block, *shared = on
    lists = [tuple(c for c in df.columns if c not in on) for df in (base, *others)]

    def listed(df: DataFrame, number: int) -> DataFrame:
        return df.groupBy(*on).agg(F.collect_list(F.struct(*lists[number])).alias(f"_l{number}"))

    parts = listed(base.where(F.col(block).isNotNull()), 0)
    for number, other in enumerate(others, 1):
        parts = parts.join(listed(other, number), list(on), "left")
    table = parts.groupBy(block).agg(F.collect_list(F.struct(*shared, *[f"_l{i}" for i in range(len(lists))])).alias("_parts"))
    known = base.select(*on).dropna().distinct()
    loose = [base.where(F.col(block).isNull()), *[other.join(known, list(on), "left_anti").drop(*on) for other in others]]
    rest = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), loose).select(*order)
    return CellBlocks(table, Layout(block, tuple(shared), tuple(lists), tuple(order)), cells, rest)
