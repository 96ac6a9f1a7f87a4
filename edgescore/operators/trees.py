"""Decision trees, forests and boosted trees for long vectors that are mostly zero.

Spark ML's trees hold all 10,005 slots of every row; here a row costs what its
non-zero slots cost.  Trees grow level by level: each level is one Spark job
that counts rows by node, slot and value range, and picks every node's split
from these counts.  All trees of a forest or a search grow in the same jobs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgescore.functions.vectors import nonzero_entries, vector_size
from edgescore.plans.workspace import run_folder, write_table

#: Value ranges of a slot.
BINS = 32
#: Rows that the ranges are cut from, about, as Spark ML does it.
CUT_ROWS = 10_000
#: Rows and counts that a task works on at once.
CHUNK_ROWS, CHUNK_COUNTS = 1000, 4_000_000
#: Up to so many possible counts, a task keeps a place for each one instead of sorting.
COUNT_PLACES = 8_000_000
#: Chance that a row is drawn at most 0, 1, 2... times when as many rows are drawn as there are.
DRAWN = np.cumsum(np.exp(-1) / np.cumprod([1, 1, 2, 3, 4, 5, 6, 7, 8, 9]))


@dataclass(frozen=True)
class Tree:
    """How one tree is grown: its number, the fold that it leaves out and how its rows are drawn."""

    number: int
    left_out: int = -1
    draw: str = "all"  # or 'again' (with replacement), or 'part' (four fifths)


@dataclass(frozen=True)
class Nodes:
    """The nodes of all trees, children after their parents; leaves have slot -1."""

    slot: np.ndarray
    bin: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: np.ndarray

    def columns(self) -> dict[str, np.ndarray]:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @cached_property
    def used(self) -> np.ndarray:
        """The slots that any node splits by."""
        return np.unique(self.slot[self.slot >= 0])

    def reached(self, rows: np.ndarray, slots: np.ndarray, values: np.ndarray, size: int, roots: Sequence[int],
                cuts: np.ndarray, zeros: np.ndarray) -> np.ndarray:
        """The leaf that each of ``size`` rows, given by their non-zero slots, reaches from each root."""
        used = self.used
        column = np.full(len(zeros), -1)
        column[used] = np.arange(len(used))
        dense = np.tile(zeros[used], (size, 1))
        at = column[slots]
        dense[rows[at >= 0], at[at >= 0]] = values[at >= 0]
        found = np.empty((len(roots), size), np.int64)
        for i, root in enumerate(roots):
            node, moving = np.full(size, root), np.arange(size)
            while len(moving := moving[self.slot[node[moving]] >= 0]):
                here = node[moving]
                right = dense[moving, column[self.slot[here]]] > cuts[here]
                node[moving] = np.where(right, self.right[here], self.left[here])
            found[i] = node
        return found

    def cut_at(self, depth: int) -> "Nodes":
        """The trees as if grown to ``depth``; leaves side by side with the same class become one."""
        slot = np.where(self.depth < depth, self.slot, -1)
        for level in range(depth - 1, -1, -1):
            at = np.flatnonzero((self.depth == level) & (slot >= 0))
            left, right = self.left[at], self.right[at]
            same = (self.value[left] > 0.5) == (self.value[right] > 0.5)
            slot[at[(slot[left] < 0) & (slot[right] < 0) & same]] = -1
        return replace(self, slot=slot)

    def below(self, roots: Sequence[int]) -> "Nodes":
        """The trees of ``roots`` alone; tree i has node i as its root."""
        level, kept = np.array(roots), []
        while len(level):
            kept.append(level)
            level = level[self.slot[level] >= 0]
            level = np.column_stack([self.left[level], self.right[level]]).ravel()
        kept = np.concatenate(kept)
        number = np.zeros(len(self.slot), int)
        number[kept] = np.arange(len(kept))
        part = {name: column[kept] for name, column in self.columns().items()}
        return Nodes(**part | {name: np.where(part["slot"] >= 0, number[part[name]], 0) for name in ("left", "right")})


def _mixed(*parts, start: np.ndarray = np.uint64(0)) -> np.ndarray:
    """64-bit numbers that look random, the same for the same integers; ``start`` is the result for earlier parts."""
    x = start
    with np.errstate(over="ignore"):
        for part in parts:
            x = (x ^ np.asarray(part).astype(np.uint64)) + np.uint64(0x9E3779B97F4A7C15)
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
            x = x ^ (x >> np.uint64(31))
    return x


def _chunks(batches: Iterator[pa.RecordBatch], slots: str, values: str) -> Iterator[tuple]:
    """Batches of few rows, with the row, slot and value of their entries."""
    for whole in batches:
        for start in range(0, whole.num_rows, CHUNK_ROWS):
            batch = whole.slice(start, CHUNK_ROWS)
            lists = batch.column(slots)
            rows = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            yield batch, rows, lists.flatten().to_numpy(), batch.column(values).flatten().to_numpy()


def _cuts(entries: pa.Table, width: int) -> list[np.ndarray]:
    """Upper ends of each slot's value ranges, all but the last, from a sample of rows."""
    lists = entries["slots"].combine_chunks()
    slots, values = lists.flatten().to_numpy(), entries["entries"].combine_chunks().flatten().to_numpy()
    order = np.argsort(slots, kind="stable")
    ends = np.searchsorted(slots[order], np.arange(width + 1))
    cuts, total = [], len(lists)
    for start, end in zip(ends, ends[1:]):
        found, n = np.unique(np.append(values[order[start:end]], np.zeros(total - (end - start))), return_counts=True)
        middle = (found[1:] + found[:-1]) / 2
        if len(middle) >= BINS:
            keep, target, below = [], total / BINS, np.cumsum(n)
            for i in range(len(middle)):
                if abs(below[i] - target) < abs(below[i + 1] - target):
                    keep.append(i)
                    target += total / BINS
            middle = middle[keep]
        cuts.append(middle)
    return cuts


def _starts(*sorted_by: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin in sorted columns."""
    changes = np.ones(len(sorted_by[0]), bool)
    changes[1:] = np.any([column[1:] != column[:-1] for column in sorted_by], axis=0)
    return np.flatnonzero(changes)


def _added(key: np.ndarray, n: np.ndarray, y: np.ndarray, places: int | None = None) -> tuple:
    """Different keys, ascending, with the sums of ``n`` and ``y``; keys are below ``places``, if given."""
    if places is not None and places <= COUNT_PLACES:
        n, y = np.bincount(key, n, places), np.bincount(key, y, places)
        key = np.flatnonzero(n)
        return key, n[key], y[key]
    order = np.argsort(key)
    key = key[order]
    first = _starts(key)
    return key[first], np.add.reduceat(n[order], first), np.add.reduceat(y[order], first)


def _best_splits(key: np.ndarray, n: np.ndarray, y: np.ndarray, first: np.ndarray, zeros: np.ndarray) -> pa.RecordBatch:
    """The split of every node that parts its labels best; ties go to the first slot and range.

    A key is the node's number times ``size`` plus a range, or its last one for all rows of the node.  The
    ranges of a slot start at ``first``.
    """
    size = first[-1] + 1
    key, n, y = _added(key, n, y)
    node, cell = np.divmod(key, size)
    at = np.repeat(np.arange(len(begin := _starts(node))), np.diff(np.append(begin, len(node))))
    whole = cell == first[-1]
    nodes, total, sum_y = node[whole], n[whole], y[whole]
    key, cell, at, n, y = (x[~whole] for x in (key, cell, at, n, y))
    slots = np.repeat(np.arange(len(zeros)), np.diff(first))
    slot = slots[cell]
    # Zeros were not counted: they are what the other ranges leave.
    start = _starts(at, slot)
    if len(start):
        owner = at[start]
        key = np.append(key, key[start] - cell[start] + first[slot[start]] + zeros[slot[start]])
        n = np.append(n, total[owner] - np.add.reduceat(n, start))
        y = np.append(y, sum_y[owner] - np.add.reduceat(y, start))
        slot, at = np.append(slot, slot[start]), np.append(at, owner)
        order = np.argsort(key, kind="stable")
        key, n, y, slot, at = (x[order] for x in (key, n, y, slot, at))
    begin = _starts(at, slot)
    length = np.diff(np.append(begin, len(key)))
    n_left, y_left = (sums - np.repeat(sums[begin] - x[begin], length) for x in (n, y) for sums in [np.cumsum(x)])
    ok = (n_left > 0.5) & (total[at] - n_left > 0.5)
    key, slot, at, n_left, y_left = (x[ok] for x in (key, slot, at, n_left, y_left))
    gain = np.round(y_left**2 / n_left + (sum_y[at] - y_left)**2 / (total[at] - n_left) - (sum_y**2 / total)[at], 9)
    best = np.zeros(len(nodes))
    if len(gain):
        begin = _starts(at)
        best[at[begin]] = np.maximum.reduceat(gain, begin)
    best = np.flatnonzero((gain == best[at]) & (gain > 1e-9))
    best = best[_starts(at[best])]
    found = {"node": nodes, "value": sum_y / total, "slot": np.full(len(nodes), -1), "bin": np.zeros(len(nodes), int),
             "low": np.zeros(len(nodes)), "high": np.zeros(len(nodes))}
    owner = at[best]
    found["slot"][owner] = slot[best]
    found["bin"][owner] = key[best] % size - first[slot[best]]
    found["low"][owner] = y_left[best] / n_left[best]
    found["high"][owner] = (sum_y[owner] - y_left[best]) / (total[owner] - n_left[best])
    return pa.RecordBatch.from_pydict(found)


class TreeRows:
    """Labelled rows made ready for growing trees: their non-zero slots as value ranges, written once."""

    def __init__(self, train: DataFrame, width: int, features: str = "features", label: str = "label"):
        slots, entries = nonzero_entries(features)
        fold = F.col("fold") if "fold" in train.columns else F.lit(0)
        self.folder = run_folder(train.sparkSession, "trees")
        self.width = width
        rows = write_table(train.select(F.monotonically_increasing_id().alias("row"), F.col(label).alias("label"),
                                        fold.alias("fold"), slots.alias("slots"), entries.alias("entries")),
                           f"{self.folder}/rows")
        total = rows.count()
        sample = rows if total <= CUT_ROWS else rows.sample(False, CUT_ROWS / total, 1)
        self.cuts = cuts = _cuts(sample.select("slots", "entries").toArrow(), width)
        self.zeros = zeros = np.array([np.searchsorted(c, 0.0) for c in cuts], np.int8)
        ends = np.concatenate(cuts) if width else np.array([])
        starts = np.cumsum([0, *map(len, cuts)])

        def ranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, rows, slots, values in _chunks(batches, "slots", "entries"):
                at = np.zeros(len(slots), np.int32)
                for step in range(BINS - 1):
                    place = starts[slots] + step
                    inside = place < starts[slots + 1]
                    at[inside] += values[inside] > ends[place[inside]]
                keep = at != zeros[slots]
                offsets = np.append(0, np.cumsum(np.bincount(rows[keep], minlength=batch.num_rows))).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(x[keep].astype(np.int32)))
                         for x in (slots, at)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "label", "fold")), *lists],
                                                 ["row", "label", "fold", "slots", "bins"])

        self.rows = write_table(rows.mapInArrow(ranged, "row long, label double, fold int, slots array<int>, bins array<int>"),
                                f"{self.folder}/ranges")

    def grow(self, trees: Sequence[Tree], depth: int, *, seed: int, share: float = 1.0,
             before: tuple[Nodes, Sequence[int], Sequence[float]] | None = None, signed: bool = False) -> Nodes:
        """Trees of up to ``depth`` splits in a row; tree i has node i as its root.

        ``share`` is the part of all slots that each node may split by.  With
        ``signed``, labels are -1 and 1, or what ``before``, earlier trees with
        their roots and weights, leave of them.
        """
        zeros, first = self.zeros, np.cumsum([0, *(len(c) + 1 for c in self.cuts)])
        size, ranges = len(trees), first[-1] + 1
        nodes = Nodes(np.full(size, -1), *(np.zeros(size, t) for t in (int, float, int, int, float, int)))
        growing = np.ones(size, bool)
        for level in range(depth):
            if not growing.any():
                break

            numbers = np.flatnonzero(growing)
            places = len(numbers) * ranges

            def counted(batches: Iterator[pa.RecordBatch], nodes=nodes, growing=growing, places=places) -> Iterator[pa.RecordBatch]:
                place, waiting, held = np.cumsum(growing) - 1, [], 0

                def summed() -> pa.RecordBatch:
                    key, n, y = _added(*(np.concatenate(x) for x in zip(*waiting)), places)
                    return pa.RecordBatch.from_arrays([pa.array(x) for x in (key // ranges, key, n, y)], ["at", "key", "n", "y"])

                for batch, rows, slots, at in _chunks(batches, "slots", "bins"):
                    label, fold, row = (batch.column(c).to_numpy() for c in ("label", "fold", "row"))
                    if signed:
                        label = 2 * label - 1
                    if before:
                        earlier, roots, weights = before
                        leaves = earlier.reached(rows, slots, at, len(label), roots, earlier.bin, zeros)
                        label = 4 * label / (1 + np.exp(2 * label * (np.array(weights) @ earlier.value[leaves])))
                    reached = nodes.reached(rows, slots, at, len(label), range(size), nodes.bin, zeros)
                    cells = first[slots] + at
                    for tree, node in zip(trees, reached):
                        times = ((fold != tree.left_out) & growing[node]).astype(float)
                        if tree.draw != "all":
                            chance = _mixed(seed, tree.number, row) / 2.0**64
                            times *= np.searchsorted(DRAWN, chance) if tree.draw == "again" else chance < 0.8
                        some = np.flatnonzero(times)
                        if not len(some):
                            continue
                        entry = np.flatnonzero(times[rows])
                        if share < 1:
                            start = _mixed(seed, tree.number, node)
                            entry = entry[_mixed(slots[entry], start=start[rows[entry]]) / 2.0**64 < share]
                        at_row, base = rows[entry], place[node] * ranges
                        key = np.append(base[at_row] + cells[entry], base[some] + ranges - 1)
                        n, y = (np.append(x[at_row], x[some]) for x in (times, times * label))
                        waiting.append((key, n, y))
                        held += len(key)
                        if held > CHUNK_COUNTS:
                            waiting = [_added(*(np.concatenate(x) for x in zip(*waiting)), places)]
                            held = len(waiting[0][0])
                            if held > CHUNK_COUNTS // 2:
                                yield summed()
                                waiting, held = [], 0
                if waiting:
                    yield summed()

            def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                counts = [[c.to_numpy() for c in batch.columns[1:]] for batch in batches]
                if counts:
                    yield _best_splits(*(np.concatenate(x) for x in zip(*counts)), first, zeros)

            found = (self.rows.mapInArrow(counted, "at long, key long, n double, y double").repartition("at")
                     .mapInArrow(split, "node long, value double, slot long, bin long, low double, high double")
                     .toArrow().sort_by("node"))
            node, value, slot, at, low, high = (c.to_numpy() for c in found.columns)
            node = numbers[node]
            nodes.value[node] = value
            split = slot >= 0
            node, slot, at = node[split], slot[split], at[split]
            children = len(nodes.slot) + np.arange(2 * len(node))
            for column, new in ((nodes.slot, slot), (nodes.bin, at), (nodes.left, children[::2]), (nodes.right, children[1::2]),
                                (nodes.cut, [self.cuts[s][b] for s, b in zip(slot, at)])):
                column[node] = new
            values = np.column_stack([low[split], high[split]]).ravel()
            none = np.zeros(len(children), int)
            nodes = Nodes(*(np.append(old, new) for old, new in zip(
                (nodes.slot, nodes.bin, nodes.cut, nodes.left, nodes.right, nodes.value, nodes.depth),
                (none - 1, none, none, none, none, values, none + level + 1))))
            growing = np.append(np.zeros(len(growing), bool), signed | ((values > 0) & (values < 1)))
        return nodes


@dataclass(frozen=True)
class TreeModel:
    """Fitted trees: the roots that vote, their weights, and whether the sum is a margin or a share."""

    nodes: Nodes
    roots: tuple[int, ...]
    weights: tuple[float, ...]
    width: int
    margin: bool = False
    features: str = "features"

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``probability`` of both classes and ``prediction``."""
        nodes, roots, weights, margin = self.nodes, self.roots, np.array(self.weights), self.margin
        zeros = np.zeros(self.width)

        @F.arrow_udf("double")
        def chance(slots: pa.Array, entries: pa.Array) -> pa.Array:
            found = [np.array([])]
            for batch, rows, at, values in _chunks([pa.RecordBatch.from_arrays([slots, entries], ["s", "e"])], "s", "e"):
                leaves = nodes.reached(rows, at, values, batch.num_rows, roots, nodes.cut, zeros)
                found.append(weights @ nodes.value[leaves])
            total = np.concatenate(found)
            return pa.array(1 / (1 + np.exp(-2 * total)) if margin else total)

        one = F.col("prediction")
        return (rows.withColumn("prediction", chance(*nonzero_entries(self.features)))
                .withColumn("probability", array_to_vector(F.array(1 - one, one)))
                .withColumn("prediction", F.when(one > 0.5, 1.0).otherwise(0.0)))

    @property
    def toDebugString(self) -> str:
        """A line on the model, then one for each node: its number, slot, cut, children and value."""
        nodes = self.nodes
        rows = zip(range(len(nodes.slot)), nodes.slot, nodes.cut, nodes.left, nodes.right, nodes.value)
        return "\n".join([f"{len(self.roots)} trees over {self.width} slots", *[" ".join(map(str, row)) for row in rows]])

    def save(self, path: str) -> None:
        """Write the trees as a table of nodes; ``load`` reads them."""
        spark = SparkSession.active()
        columns = {name: pa.array(column) for name, column in self.nodes.columns().items()}
        write_table(spark.createDataFrame(pa.table({"node": pa.array(range(len(self.nodes.slot))), **columns})), f"{path}/nodes")
        write_table(spark.createDataFrame([(list(self.roots), list(self.weights), self.width, self.margin, self.features)],
                                          "roots array<int>, weights array<double>, width int, margin boolean, features string"),
                    f"{path}/model")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TreeModel":
        nodes = spark.read.parquet(f"{path}/nodes").orderBy("node").drop("node").toArrow()
        roots, weights, *rest = spark.read.parquet(f"{path}/model").first()
        return TreeModel(Nodes(*(c.to_numpy() for c in nodes.columns)), tuple(roots), tuple(weights), *rest)


@dataclass
class TreeClassifier:
    """A tree, a forest or boosted trees, with ``fit`` as Spark ML's classifiers have it."""

    kind: str
    max_depth: int
    trees: int = 1
    seed: int = 0
    features: str = "features"
    label: str = "label"
    step: float = 0.1

    def _grown(self, group: int, left_out: int) -> list[Tree]:
        draw = "again" if self.kind == "random_forest" else "all"
        return [Tree(group * self.trees + i, left_out, draw) for i in range(self.trees)]

    def fit(self, train: DataFrame) -> TreeModel:
        if self.kind != "gradient_boosted_trees":
            return self.fit_folds(train, [-1], [self.max_depth])[0][0]
        rows = TreeRows(train, self._width(train), self.features, self.label)
        nodes, roots, weights = None, [], []
        for i in range(self.trees):
            new = rows.grow([Tree(i, draw="part")], self.max_depth, seed=self.seed, signed=True,
                            before=(nodes, roots, weights) if roots else None)
            roots.append(len(nodes.slot) if roots else 0)
            nodes, weights = _joined(nodes, new), [*weights, self.step if weights else 1.0]
        return TreeModel(nodes, tuple(roots), tuple(weights), rows.width, True, self.features)

    def fit_folds(self, train: DataFrame, left_out: Sequence[int], depths: Sequence[int]) -> list[list[TreeModel]]:
        """For each fold left out (-1: none), a model of every depth; all grow together, and only once."""
        rows = TreeRows(train, self._width(train), self.features, self.label)
        share = np.ceil(np.sqrt(rows.width)) / rows.width if self.kind == "random_forest" else 1.0
        trees = [tree for group, fold in enumerate(left_out) for tree in self._grown(group, fold)]
        nodes = rows.grow(trees, max(depths), seed=self.seed, share=share)
        at_depth = [nodes.cut_at(depth) for depth in depths]
        groups = [range(g * self.trees, (g + 1) * self.trees) for g in range(len(left_out))]
        return [[TreeModel(cut.below(group), tuple(range(self.trees)), (1 / self.trees,) * self.trees,
                           rows.width, features=self.features) for cut in at_depth] for group in groups]

    def _width(self, train: DataFrame) -> int:
        return int(train.schema[self.features].metadata.get("ml_attr", {}).get("num_attrs", 0)) or (
            train.agg(F.max(vector_size(self.features))).first()[0] or 0)



def _joined(first: Nodes | None, new: Nodes) -> Nodes:
    """The nodes of both, the new ones behind the others."""
    if first is None:
        return new
    size = len(first.slot)
    new = replace(new, left=new.left + size, right=new.right + size)
    return Nodes(*(np.append(a, b) for a, b in zip(first.columns().values(), new.columns().values())))
