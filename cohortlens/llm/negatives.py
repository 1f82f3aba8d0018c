"""Hard negatives for training embeddings: rows of another label that an anchor nearly takes for its own.

Rows are searched through a tree of split points (GNAT). A node divides its rows among its split points by the
nearest one, which cuts space by hyperplanes, and remembers for each split point how near and how far the rows of
every sibling lie. A search asks for scores (inner products) within a window. With the lengths of the vectors that
is a ring around the anchor, and siblings whose distances don't meet the ring are left out. The rows of the leaves
that remain are scored exactly.

The tree's split points come from a bounded sample; distances are taken over all rows, so no result is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

#: Components are scaled by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: Split points of a node and levels of nodes; the tree has WAYS ** LEVELS leaves at most. Expected size of the sample.
WAYS, LEVELS, SAMPLE = 8, 2, 8192
#: Most rows and anchors, on average, that are scored against each other at once.
PART_ROWS, PART_ANCHORS = 16384, 4096
FARTHEST = (1 << 63) - 1


@dataclass
class SplitTree:
    """Nodes with their split points; ``children`` holds node numbers, or -1 - leaf. Ranges are filled in by ``measured``."""

    points: list[np.ndarray]  # of each node, split points x dimensions
    children: list[list[int]]
    near: dict[int, np.ndarray]  # of each node, split points x siblings: least distance of the sibling's rows
    far: dict[int, np.ndarray]
    lengths: dict[int, np.ndarray]  # of each node, siblings x 2: least and greatest squared length of its rows
    leaves: int = 0

    def paths(self, vectors: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(node, child, places of the vectors that it gets, their distances to the node's split points), from the root on."""
        waiting = [(0, np.arange(len(vectors)))] if self.points else []
        while waiting:
            node, rows = waiting.pop()
            distances = distances_between(vectors[rows], self.points[node])
            nearest = distances.argmin(axis=1)
            for child, next_node in enumerate(self.children[node]):
                own = nearest == child
                if own.any():
                    yield node, child, rows[own], distances[own]
                    if next_node >= 0:
                        waiting.append((next_node, rows[own]))

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        out = np.zeros(len(vectors), np.int32)
        for node, child, rows, _ in self.paths(vectors):
            if self.children[node][child] < 0:
                out[rows] = -1 - self.children[node][child]
        return out

    def reachable(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, places of the anchors with a possible score from ``low`` to ``high`` there)."""
        if not self.points:
            yield 0, np.arange(len(vectors))
        squares = (vectors ** 2).sum(axis=1)
        waiting = [(0, np.arange(len(vectors)))] if self.points else []
        while waiting:
            node, rows = waiting.pop()
            distances = distances_between(vectors[rows], self.points[node])
            for child, next_node in enumerate(self.children[node]):
                if node not in self.lengths or self.lengths[node][child, 0] > self.lengths[node][child, 1]:
                    continue  # no row is there
                shortest, longest = self.lengths[node][child]
                outer = squares[rows] + longest - 2 * low[rows]
                inner = np.sqrt(np.maximum(squares[rows] + shortest - 2 * high[rows], 0))
                ring = np.sqrt(np.maximum(outer, 0))
                slack = 1e-6 * (1 + distances.max(axis=1) + np.where(np.isfinite(ring), ring, 0))
                least = np.maximum(distances - ring[:, None], inner[:, None] - distances) - slack[:, None]
                most = distances + (ring + slack)[:, None]
                met = (outer >= -slack) & ((least <= self.far[node][:, child]) & (most >= self.near[node][:, child])).all(axis=1)
                if met.any():
                    if next_node < 0:
                        yield -1 - next_node, rows[met]
                    else:
                        waiting.append((next_node, rows[met]))


def distances_between(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T, 0))


def grow(sample: np.ndarray) -> SplitTree:
    """A tree over a sample; split points are chosen far from each other. Equal vectors stay in one leaf."""
    tree = SplitTree([], [], {}, {}, {})

    def add(rows: np.ndarray, level: int) -> int:
        chosen = [0]
        if level < LEVELS and len(rows):
            apart = distances_between(rows, rows[:1])[:, 0]
            while len(chosen) < WAYS and apart.max() > 1e-3:
                chosen.append(int(apart.argmax()))
                apart = np.minimum(apart, distances_between(rows, rows[chosen[-1:]])[:, 0])
        if len(chosen) < 2:
            tree.leaves += 1
            return -tree.leaves
        node, points = len(tree.points), rows[chosen]
        tree.points.append(points)
        tree.children.append([])
        nearest = distances_between(rows, points).argmin(axis=1)
        tree.children[node] = [add(rows[nearest == child], level + 1) for child in range(len(points))]
        return node

    add(sample, 0)
    return tree


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays of whole numbers as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1)).astype(np.float64)


def prepared_rows(rows: DataFrame, is_anchor: Column, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """id, label, anchor and the scaled vector of every row that takes part."""
    vector = F.col(vector_col).cast("array<double>")
    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"),
                         is_anchor.alias("anchor")).filter(
        F.expr("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"))
    scaled = usable.withColumn("vector", F.expr(f"transform(vector, x -> floor({SCALE} * x))")).filter(
        F.expr("aggregate(vector, 0D, (sum, x) -> sum + double(x) * x) < power(2D, 53)"))
    first = scaled.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    return first


def _with_leaves(rows: DataFrame, tree: SplitTree) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.leaf_of(_matrix(batch["vector"])), pa.int32())], [*batch.schema.names, "leaf"])

    return rows.mapInArrow(run, "id long, label long, vector array<long>, anchor boolean, leaf int")


def measured(rows: DataFrame, tree: SplitTree) -> SplitTree:
    """``tree`` with the distances and lengths of all rows; the driver gets one line for each pair of siblings at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            vectors = _matrix(batch["vector"])
            squares = (vectors ** 2).sum(axis=1)
            for node, child, own, distances in tree.paths(vectors):
                values = np.column_stack([distances, squares[own]])
                ends = np.stack([values.min(axis=0), values.max(axis=0)])
                old = found.get((node, child), ends)
                found[node, child] = np.stack([np.minimum(old[0], ends[0]), np.maximum(old[1], ends[1])])
        rows = [(node, child, at, *ends) for (node, child), both in found.items() for at, ends in enumerate(both.T.tolist())]
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int32()) for c in columns[:3]), *(pa.array(c, pa.float64()) for c in columns[3:])],
                                         ["node", "child", "point", "low", "high"])

    for node, points in enumerate(tree.points):
        tree.near[node] = np.full((len(points), len(points)), np.inf)
        tree.far[node] = np.full((len(points), len(points)), -np.inf)
        tree.lengths[node] = np.tile([np.inf, -np.inf], (len(points), 1))
    ends = rows.mapInArrow(run, "node int, child int, point int, low double, high double").groupBy("node", "child", "point").agg(
        F.min("low").alias("low"), F.max("high").alias("high"))
    for node, child, point, low, high in ends.collect():
        if point == len(tree.points[node]):
            tree.lengths[node][child] = low, high
        else:
            tree.near[node][point, child], tree.far[node][point, child] = low, high
    return tree


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, equal ones by id."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def search(anchors: DataFrame, rows: DataFrame, tree: SplitTree, same_label: bool, count: int, parts: int, home_only: bool = False) -> DataFrame:
    """The ``count`` best rows of every window: id, positive, positive_score, found, score.

    ``anchors`` has id, label, vector, leaf and ``windows``, an array of (positive, positive_score, low, high); rows whose
    score lies from low to high count. ``rows`` is cut into parts for each leaf and the anchors into ``parts``, and every
    part of one meets every part of the other that the tree can't rule out.
    """
    sizes = {r["leaf"]: -(-r["n"] // PART_ROWS) for r in rows.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).collect()}
    windows = "windows array<struct<positive:long,positive_score:long,low:long,high:long>>"

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, vectors = batch["windows"], _matrix(batch["vector"])
            if not len(lists.flatten()):
                continue
            ends = [lists.flatten().field(name).to_numpy().astype(np.float64) for name in ("low", "high")]
            starts = np.asarray(lists.offsets)[:-1] - lists.offsets[0].as_py()
            low, high = np.minimum.reduceat(ends[0], starts), np.maximum.reduceat(ends[1], starts)
            low, high = np.where(low <= -FARTHEST, -np.inf, low), np.where(high >= FARTHEST, np.inf, high)
            home = batch["leaf"].to_numpy()
            for leaf, own in ((leaf, np.flatnonzero(home == leaf)) for leaf in np.unique(home)) if home_only else tree.reachable(vectors, low, high):
                own = pa.array(own)
                for part in range(sizes.get(int(leaf), 0)):
                    yield pa.RecordBatch.from_arrays(
                        [*(batch[name].take(own) for name in ("id", "label", "vector", "windows")),
                         *(pa.array([value] * len(own), pa.int32()) for value in (leaf, part))], ["id", "label", "vector", "windows", "leaf", "part"])

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if len(left) and len(right):
            ids, labels = right["id"].to_numpy(), right["label"].to_numpy()
            scores = _matrix(left["vector"]) @ _matrix(right["vector"]).T
            for row, anchor, label, ranges in zip(scores, left["id"].to_pylist(), left["label"].to_pylist(), left["windows"].to_pylist()):
                allowed = np.flatnonzero((labels == label) & (ids != anchor) if same_label else labels != label)
                for window in ranges:
                    within = allowed[(row[allowed] >= window["low"]) & (row[allowed] <= window["high"])]
                    out += [(anchor, window["positive"], window["positive_score"], int(ids[at]), int(row[at]))
                            for at in within[_best(row[within], ids[within], count)]]
        columns = list(zip(*out)) or [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["id", "positive", "positive_score", "found", "score"])

    asked = anchors.select("id", "label", "vector", "windows", "leaf").filter(F.size("windows") > 0).mapInArrow(
        visits, f"id long, label long, vector array<long>, {windows}, leaf int, part int")
    part_of = F.create_map(*[F.lit(x) for leaf, n in sizes.items() for x in (leaf, n)]) if sizes else F.create_map(F.lit(0), F.lit(1))
    left = asked.withColumn("anchors", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    right = rows.select("id", "label", "vector", "leaf", F.pmod(F.xxhash64("id"), part_of[F.col("leaf")]).cast("int").alias("part"),
                        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("anchors"))
    keys = ["leaf", "part", "anchors"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(scored, "id long, positive long, positive_score long, found long, score long")
    order = Window.partitionBy("id", "positive").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
         id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    An anchor's positives are the best ``positives`` other rows of its label. For each of them, the negatives are the
    best ``negatives`` rows of other labels that score from ``least`` to ``most`` percent of it. Of equal scores the
    smaller id comes first. Rows without an id, a label or a finite vector take no part, nor do those whose scaled
    vector has a squared length of 2^53 or more, as sums would be rounded. Of rows with one id, only the least by label
    and vector takes part. Shorter vectors are filled up with zeros. A positive without a negative has no row.
    """
    usable = prepared_rows(rows, is_anchor, id_col, label_col, vector_col)
    total = usable.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("size"), F.count_if("anchor").alias("anchors")).first()
    size, parts = max(total["size"] or 0, 1), max(1, -(-total["anchors"] // PART_ANCHORS))
    usable = usable.withColumn("vector", F.expr(f"IF(size(vector) = {size}, vector, concat(vector, array_repeat(0L, {size} - size(vector))))"))
    drawn = usable.filter(F.pmod(F.xxhash64("id", F.lit("split points")), F.lit(1 << 30)) < (1 << 30) * min(1.0, SAMPLE / max(total["n"], 1)))
    sample = drawn.select("id", "vector").toArrow().sort_by("id")
    tree = grow(_matrix(sample["vector"]))
    indexed = cut_lineage(_with_leaves(usable, tree), cache=False)
    tree = measured(indexed, tree)

    def windows(positive: Column, score: Column, low: Column, high: Column) -> Column:
        return F.struct(*[c.cast("long").alias(name) for name, c in (("positive", positive), ("positive_score", score), ("low", low), ("high", high))])

    anchors = indexed.filter("anchor")
    anywhere = anchors.withColumn("windows", F.array(windows(F.lit(0), F.lit(0), F.lit(-FARTHEST), F.lit(FARTHEST))))
    # The last positive of the anchor's own leaf bounds what other leaves must offer.
    bounds = search(anywhere, indexed, tree, True, positives, parts, home_only=True).filter(F.col("rank") == positives).select("id", F.col("score").alias("bound"))
    bounded = anchors.join(bounds, "id", "left").withColumn("windows", F.array(windows(
        F.lit(0), F.lit(0), F.coalesce("bound", F.lit(-FARTHEST)), F.lit(FARTHEST))))
    near = cut_lineage(search(bounded, indexed, tree, True, positives, parts).select("id", "found", "score"), cache=False)
    asked = near.filter("score >= 0").groupBy("id").agg(F.collect_list(windows(
        F.col("found"), F.col("score"), F.expr(f"(score * {least} + 99) DIV 100"), F.expr(f"score * {most} DIV 100"))).alias("windows"))
    return search(anchors.join(asked, "id"), indexed, tree, False, negatives, parts).select(
        F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
