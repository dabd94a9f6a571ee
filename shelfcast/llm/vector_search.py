"""Approximate nearest neighbours by inner product, over a hierarchical k-means tree.

Vectors are extended by one component that gives all of them the same length;
the largest inner product then belongs to the smallest distance, which k-means
can partition. The tree is fitted on a bounded sample, but every vector is put
into a leaf. A query takes the leaves best bin first: of the branches passed by,
the nearest is opened next. How many leaves a query visits is calibrated against
exact search until the wanted recall is reached; it goes on while the visited
leaves hold too few vectors for a full answer.

The leaves are dealt to a fixed number of sections. A section reads its vectors
leaf by leaf and keeps only the best found so far of every query, so neither its
memory nor the rows it returns grow with the leaves that a query visits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIT_ROWS = 50_000
CALIBRATION_QUERIES = 200
BRANCHES = 8
LEAF_ROWS = 400
SECTIONS = 16
GROUP_VALUES = 4_000_000
CHUNK_VALUES = 8_000_000
_SCHEMA = "query_id long, vec_id long, score double"


@dataclass
class Tree:
    """Nodes of the k-means tree; leaves have no children and carry a number."""

    longest: float
    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0
    visits: int = 1

    def extend(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (x * x).sum(axis=1), 0))
        return np.concatenate([x, rest[:, None]], axis=1)

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """Leaf number of each vector."""
        x, found = self.extend(x), np.zeros(len(x), np.int64)
        todo = [(0, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if not self.children[node]:
                found[rows] = self.leaf[node]
            elif len(rows):
                nearest = _distances(x[rows], self.centres[node]).argmin(axis=1)
                todo += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return found

    def best_bins(self, queries: np.ndarray) -> np.ndarray:
        """Leaves of each query, in the order of a best-bin-first walk.

        A leaf is reached once the farthest branch on its path is opened; the
        nearest child of an opened node costs nothing more.
        """
        queries, cost = np.pad(queries, ((0, 0), (0, 1))), np.zeros((len(queries), self.leaves))
        todo = [(0, np.zeros(len(queries)))]
        while todo:
            node, reached = todo.pop()
            if not self.children[node]:
                cost[:, self.leaf[node]] = reached
                continue
            distance = _distances(queries, self.centres[node])
            distance[np.arange(len(queries)), distance.argmin(axis=1)] = 0
            todo += [(child, np.maximum(reached, distance[:, i])) for i, child in enumerate(self.children[node])]
        return cost.argsort(axis=1, kind="stable")

    def visited(self, queries: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
        """Whether each query visits each leaf: its first ``visits``, and more until they hold ``least`` vectors by ``sizes``."""
        order, visited = self.best_bins(queries), np.zeros((len(queries), self.leaves), bool)
        held = sizes[order].cumsum(axis=1) - sizes[order]
        np.put_along_axis(visited, order, (np.arange(self.leaves) < self.visits) | (held < least), axis=1)
        return visited


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres * centres).sum(axis=1) - 2 * x @ centres.T + (x * x).sum(axis=1)[:, None]


def fit_tree(sample: np.ndarray, longest: float, total_rows: int, seed: int = 5) -> Tree:
    """Split the sample by k-means until a leaf stands for about ``LEAF_ROWS`` of ``total_rows`` vectors."""
    tree, rng = Tree(longest), np.random.default_rng(seed)
    x = tree.extend(sample) if len(sample) else np.zeros((0, 1))
    least = max(BRANCHES, LEAF_ROWS * len(x) // max(total_rows, 1))

    def grow(rows: np.ndarray) -> int:
        node = len(tree.children)
        tree.children.append([])
        tree.centres.append(np.zeros((0, x.shape[1])))
        tree.leaf.append(-1)
        if len(rows) > least:
            centres = x[rng.choice(rows, BRANCHES, replace=False)]
            for _ in range(12):
                nearest = _distances(x[rows], centres).argmin(axis=1)
                centres = np.stack([x[rows[nearest == i]].mean(axis=0) for i in np.unique(nearest)])
            nearest = _distances(x[rows], centres).argmin(axis=1)
            if len(np.unique(nearest)) > 1:  # equal vectors cannot be split
                tree.centres[node] = centres
                tree.children[node] = [grow(rows[nearest == i]) for i in range(len(centres))]
                return node
        tree.leaf[node] = tree.leaves
        tree.leaves += 1
        return node

    grow(np.arange(len(x)))
    return tree


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)


class _Best:
    """The ``k`` best vectors seen so far of every query, ties to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)

    def add(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare the queries at ``rows`` with more vectors."""
        step = max(1, CHUNK_VALUES // max(vectors.size, 1))
        for a in range(0, len(rows), step):
            self._add(rows[a:a + step], ids, vectors)

    def _add(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.queries[rows] @ vectors.T
        own = np.flatnonzero(np.isin(self.query_ids[rows], ids))
        scores[own] = np.where(self.query_ids[rows[own], None] == ids, -np.inf, scores[own])
        least = self.scores[rows, -1]
        if len(ids) > self.k:
            new = np.flatnonzero(np.isinf(least))
            least[new] = np.partition(scores[new], len(ids) - self.k, axis=1)[:, len(ids) - self.k]
        row, col = np.nonzero((scores >= least[:, None] - 1e-9) & np.isfinite(scores))
        # A product's last digits depend on its place in the matrix; equal vectors must score equal.
        exact = np.einsum("nd,nd->n", self.queries[rows[row]], vectors[col])
        changed, row = np.unique(row, return_inverse=True)
        held = rows[changed]
        row = np.concatenate([row, np.repeat(np.arange(len(held)), self.k)])
        near = np.concatenate([ids[col], self.ids[held].ravel()])
        exact = np.concatenate([exact, self.scores[held].ravel()])
        best = np.lexsort((near, -exact, row))
        best = best[np.arange(len(best)) - np.searchsorted(row[best], row[best]) < self.k]
        self.ids[held], self.scores[held] = near[best].reshape(-1, self.k), exact[best].reshape(-1, self.k)

    def found(self) -> pa.RecordBatch:
        row, rank = np.nonzero(np.isfinite(self.scores))
        return pa.RecordBatch.from_arrays([pa.array(self.query_ids[row]), pa.array(self.ids[row, rank]),
                                           pa.array(self.scores[row, rank])], names=["query_id", "vec_id", "score"])


def _top(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _exact(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Exact neighbours of a bounded set of queries: every task compares its own rows."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(*shared.value, k)
        for batch in batches:
            best.add(np.arange(len(best.queries)), batch.column(0).to_numpy(), _matrix(batch.column(1), best.queries.shape[1]))
        yield best.found()

    return _top(vectors.select("id", "vector").mapInArrow(compare, _SCHEMA), k)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .where(finite & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id, and a query never finds its own id. ``recall`` is the share
    of exact neighbours that calibration has to reach.

    Vectors that are null, zero, of another length than the first, or hold null
    or non-finite components take no part. An empty table gives no rows.
    """
    usable = _usable(vectors, id_col, vector_col)
    width = usable.agg(F.mode(F.size("vector"), True)).first()[0]
    if width is None:
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == width)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows, longest = usable.agg(F.count("*"), F.max(length)).first()
    head = usable.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).toArrow()
    tree = fit_tree(_matrix(head.column("vector").combine_chunks(), width), longest, rows)
    asked = _usable(queries, id_col, vector_col).where(F.size("vector") == width)
    tree.visits = _calibrate(tree, usable, asked, k, recall)
    shared = usable.sparkSession.sparkContext.broadcast(tree)

    def to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(shared.value.leaf_of(_matrix(batch.column(1), width))))

    members = usable.mapInArrow(to_leaves, "id long, vector array<double>, leaf long")
    # At most one row per leaf of the tree, which the sample bounds.
    sizes = np.zeros(tree.leaves, np.int64)
    for leaf, n in members.groupBy("leaf").count().collect():
        sizes[leaf] = n
    starts = sizes.cumsum() - sizes
    # Sections are equal shares of all vectors in the order of their leaves, so a large leaf spreads over several.
    first, last = starts * SECTIONS // rows, (starts + sizes - 1) * SECTIONS // rows
    spans = (first[:, None] <= np.arange(SECTIONS)) & (np.arange(SECTIONS) <= last[:, None]) & (sizes[:, None] > 0)
    groups = max(1, -(-asked.count() * width // GROUP_VALUES))

    def to_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 256):
                part = batch.slice(a, 256)
                visited = shared.value.visited(_matrix(part.column(1), width), sizes, k + 1)
                row, section = np.nonzero(visited @ spans)
                bins = pa.array([bits.tobytes() for bits in np.packbits(visited, axis=1)], pa.binary())
                yield (part.append_column("bins", bins).take(pa.array(row))
                       .append_column("section", pa.array(section)))

    shares = F.broadcast(usable.sparkSession.createDataFrame(
        [(i, int(starts[i]), int(n)) for i, n in enumerate(sizes) if n], "leaf long, start long, n long"))
    members = members.join(shares, "leaf").selectExpr(
        "id", "vector", "leaf", "cast(null as binary) bins",
        f"(start + pmod(xxhash64(id), n)) * {SECTIONS} div {rows} section", f"explode(sequence(0, {groups - 1})) group")
    asking = asked.mapInArrow(to_sections, "id long, vector array<double>, bins binary, section long").withColumns(
        {"leaf": F.lit(-1).cast("long"), "group": F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One section and group of queries: first the queries, then the vectors leaf by leaf."""
        asks, best = [], None
        for batch in batches:
            leaves = batch.column("leaf").to_numpy()
            cuts = np.flatnonzero(np.diff(leaves, prepend=-2, append=-2))
            for a, b in zip(cuts, cuts[1:]):
                part, leaf = batch.slice(a, b - a), leaves[a]
                if leaf < 0:
                    asks.append(part)
                elif asks:
                    if best is None:
                        table = pa.Table.from_batches(asks).combine_chunks()
                        best = _Best(table.column("id").to_numpy(), _matrix(table.column("vector").combine_chunks(), width), k)
                        bins = np.frombuffer(b"".join(table.column("bins").to_pylist()), np.uint8).reshape(len(table), -1)
                    rows = np.flatnonzero(bins[:, leaf // 8] >> (7 - leaf % 8) & 1)
                    best.add(rows, part.column("id").to_numpy(), _matrix(part.column("vector"), width))
        if best:
            yield best.found()

    part = F.col("group") * SECTIONS + F.col("section")
    found = (members.unionByName(asking).repartitionById(groups * SECTIONS, part.cast("int"))
             .sortWithinPartitions("leaf").mapInArrow(search, _SCHEMA))
    return _top(found, k)


def _calibrate(tree: Tree, usable: DataFrame, asked: DataFrame, k: int, recall: float) -> int:
    """Fewest leaves to visit so that a sample of queries finds ``recall`` of its exact neighbours."""
    trial = asked.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(CALIBRATION_QUERIES).toArrow()
    if not len(trial):
        return 1
    ids = trial.column("id").to_numpy()
    queries = _matrix(trial.column("vector").combine_chunks(), len(trial.column("vector")[0]))
    truth = _exact(usable, ids, queries, k).select("query_id", F.col("vec_id").alias("id"))
    near = truth.join(usable, "id").select("query_id", "vector").toArrow()
    if not len(near):
        return 1
    leaf = tree.leaf_of(_matrix(near.column("vector").combine_chunks(), queries.shape[1]))
    place = dict(zip(ids, tree.best_bins(queries).argsort(axis=1)))
    needed = np.sort([place[i][b] for i, b in zip(near.column("query_id").to_pylist(), leaf)])
    return int(needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1]) + 1
