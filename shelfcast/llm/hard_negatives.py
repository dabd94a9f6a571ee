"""Hard negatives: rows of another label that an anchor resembles nearly as much as its own kind.

Scores are integer inner products of rounded vectors, so they are exact and ties
are decided alike everywhere. Every row stores its angles to a few reference
directions. Rows are laid out in runs of similar angles. By the triangle
inequality, the angles of an anchor and of a run bound the cosine between them,
and with the norms the score. A run is scored only if its interval can hold what
the anchor looks for: first its positives, then the negatives in a window below
each positive's score.

Anchors meet all other rows block by block. Both kinds of block have a fixed size,
so memory is bounded however many rows or anchors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import new_work_dir

REFERENCES = 8
#: Rows that the reference directions are chosen from.
REFERENCE_ROWS = 2_000
BLOCK_ROWS = 8_192
BLOCK_ANCHORS = 2_048
RUN_ROWS = 64
#: Radians by which intervals are widened: more than an arc cosine of doubles can be off.
ANGLE_SLACK = 1e-6
_NONE = np.iinfo(np.int64).min


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _directions(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def choose_references(sample: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Directions of the sample that lie far apart: each next one has the largest angle to those before."""
    directions = _directions(sample[np.linalg.norm(sample, axis=1) > 0])
    if not len(directions):
        return np.eye(1, sample.shape[1])
    chosen, nearest = [0], directions @ directions[0]
    while len(chosen) < min(count, len(directions)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, directions @ directions[chosen[-1]])
    return directions[chosen]


def angles_to(references: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_directions(x) @ references.T, -1, 1))


def score_bounds(anchor_angles: np.ndarray, anchor_norms: np.ndarray, angles: np.ndarray, norms: np.ndarray,
                 runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor can have with a row of each run (runs start at ``runs``)."""
    low, high = np.minimum.reduceat(angles, runs), np.maximum.reduceat(angles, runs)
    least, most = np.zeros((len(anchor_angles), len(runs))), np.full((len(anchor_angles), len(runs)), np.pi)
    for mine, a, b in zip(anchor_angles.T[:, :, None], low.T, high.T):
        least = np.maximum(least, np.maximum(a - mine, mine - b))
        most = np.minimum(most, np.minimum(mine + b, 2 * np.pi - mine - a))
    most = np.maximum(most, least)
    lowest = np.cos(np.minimum(most + ANGLE_SLACK, np.pi))
    highest = np.cos(np.maximum(least - ANGLE_SLACK, 0))
    small, large = np.minimum.reduceat(norms, runs), np.maximum.reduceat(norms, runs)
    return (np.minimum(lowest * small, lowest * large) * anchor_norms[:, None] * (1 + 1e-12) ** np.sign(-lowest) - 1e-6,
            np.maximum(highest * small, highest * large) * anchor_norms[:, None] * (1 + 1e-12) ** np.sign(highest) + 1e-6)


def _scores(anchors: np.ndarray, x: np.ndarray, runs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Integer scores of the (anchor, run) pairs that are ``wanted``; all others get the lowest integer."""
    found = np.full((len(anchors), len(x)), _NONE)
    largest = np.linalg.norm(anchors, axis=1).max(initial=0) * np.linalg.norm(x, axis=1).max(initial=0)
    if largest >= 2**52:  # doubles would round
        anchors, x = anchors.astype(np.int64), x.astype(np.int64)
    for a, b, asked in zip(runs, np.append(runs[1:], len(x)), wanted.T):
        if asked.any():
            found[asked, a:b] = anchors[asked] @ x[a:b].T
    return found


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest scores of every row, ties to the smaller id."""
    take = min(k, scores.shape[1])
    border = np.partition(scores, -take, axis=1)[:, -take]
    row, column = np.nonzero((scores >= border[:, None]) & (scores > _NONE))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _positives(k: int):
    def search(anchors: dict, rows: dict, runs: np.ndarray, low: np.ndarray, high: np.ndarray) -> dict:
        """The ``k`` best rows of the anchor's label. ``k`` of them surely reach a certain lower bound; runs below it are left out."""
        same = anchors["label"][:, None] == rows["label"]
        same &= anchors["id"][:, None] != rows["id"]
        counts = np.add.reduceat(same, runs, axis=1, dtype=np.int64)
        order = np.argsort(-low, axis=1)
        enough = np.cumsum(np.take_along_axis(counts, order, 1), axis=1) >= k
        reached = np.take_along_axis(low, np.take_along_axis(order, enough.argmax(axis=1)[:, None], 1), 1)
        reached[~enough.any(axis=1)] = -np.inf
        scores = _scores(anchors["vector"], rows["vector"], runs, (high >= reached) & (counts > 0))
        row, column = _best(np.where(same, scores, _NONE), rows["id"], k)
        return {"anchor_id": anchors["id"][row], "place": np.zeros(len(row), np.int64), "found": rows["id"][column],
                "score": scores[row, column]}
    return search


def _negatives(k: int, low_percent: int, high_percent: int):
    def search(anchors: dict, rows: dict, runs: np.ndarray, low: np.ndarray, high: np.ndarray) -> dict:
        """For each positive, the ``k`` best rows of other labels in the window below its score."""
        positives = anchors["positives"]  # padded with the lowest integer
        known = positives > _NONE
        whole, rest = np.divmod(positives, 100)  # apart, so that large scores don't overflow
        floor, ceiling = low_percent * whole - (-low_percent * rest) // 100, high_percent * whole + high_percent * rest // 100
        wanted = np.zeros(low.shape, bool)
        for place in range(positives.shape[1]):
            wanted |= known[:, place, None] & (high >= floor[:, place, None]) & (low <= ceiling[:, place, None])
        scores = _scores(anchors["vector"], rows["vector"], runs, wanted)
        scores[anchors["label"][:, None] == rows["label"]] = _NONE
        found = {"anchor_id": [], "place": [], "found": [], "score": []}
        for place in range(positives.shape[1]):
            inside = known[:, place, None] & (scores >= floor[:, place, None]) & (scores <= ceiling[:, place, None])
            row, column = _best(np.where(inside, scores, _NONE), rows["id"], k)
            for name, values in zip(found, (anchors["id"][row], np.full(len(row), place), rows["id"][column], scores[row, column])):
                found[name].append(values)
        return {name: np.concatenate([np.zeros(0, np.int64), *values]) for name, values in found.items()}
    return search


_FOUND = "anchor_id long, place long, found long, score long"


def _compare(search: Callable):
    """Arrow function for one block of rows and one block of anchors."""
    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("positives").is_valid().to_numpy()
        sides = []
        for side in (table.filter(pa.array(asks)), table.filter(pa.array(~asks))):
            sides.append({c: side.column(c).to_numpy() for c in ("id", "label")} | {c: _matrix(side.column(c)) for c in ("vector", "angles")})
        anchors, rows = sides
        found = []
        if len(anchors["id"]) and len(rows["id"]):
            given = table.filter(pa.array(asks)).column("positives").to_pylist()
            width = max(map(len, given))
            anchors["positives"] = np.array([p + [_NONE] * (width - len(p)) for p in given], np.int64).reshape(len(given), width)
            nearest = rows["angles"].argmin(axis=1)
            order = np.lexsort((rows["angles"].min(axis=1), nearest))
            rows = {c: x[order] for c, x in rows.items()}
            runs = np.arange(0, len(order), RUN_ROWS)
            norms = np.linalg.norm(rows["vector"], axis=1)
            for i in range(0, len(anchors["id"]), 256):
                some = {c: x[i:i + 256] for c, x in anchors.items()}
                bounds = score_bounds(some["angles"], np.linalg.norm(some["vector"], axis=1), rows["angles"], norms, runs)
                found.append(pa.table(search(some, rows, runs, *bounds)))
        empty = pa.schema([(c, pa.int64()) for c in ("anchor_id", "place", "found", "score")])
        return pa.concat_tables([empty.empty_table(), *found])
    return compare


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, search: Callable, k: int) -> DataFrame:
    """Bring every block of anchors together with every block of rows; the ``k`` best of each (anchor, place) stay."""
    parts = max(-(-anchors.count() // BLOCK_ANCHORS), 1)
    columns = ["id", "label", "vector", "angles"]
    members = rows.select(*columns, F.lit(None).cast("array<long>").alias("positives"), "block",
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    asking = anchors.select(*columns, "positives", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                            F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"))
    found = members.union(asking).groupBy("block", "part").applyInArrow(_compare(search), _FOUND)
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low_percent: int = 30,
                        high_percent: int = 90, scale: int = 256, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding") -> DataFrame:
    """For every row of ``anchors``: its best rows of the same label, and below each the best rows of other labels.

    Vectors are rounded down to ``floor(scale * x)``; scores are their inner
    products, higher first, ties to the smaller id. A negative of a positive has
    ``low_percent`` to ``high_percent`` of its score. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1, for each positive), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows take no part if id, label or vector is null, or if the vector is empty,
    has a null or non-finite component or another length than most. An anchor
    never finds its own id. Repeated rows are found each for itself, but asked
    for once. An empty table gives no rows. Scores have to fit into a long.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "hard-negatives")

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
        rounded = F.transform(vector, lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
        return df.where(finite & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(label_col).cast("string")).alias("label"), rounded.alias("vector"))

    count, width = usable(vectors).agg(F.count("*"), F.mode(F.size("vector"), True)).first()
    if not count:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    fitting = F.size("vector") == width
    sample = usable(vectors).where(fitting).orderBy(F.xxhash64("id"), "id").limit(REFERENCE_ROWS).toArrow()
    references = choose_references(_matrix(sample.column("vector")))

    def with_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = angles_to(references, _matrix(batch.column("vector"))) if len(batch) else np.zeros((0, len(references)))
            yield batch.append_column("angles", pa.array(list(angles), pa.list_(pa.float64())))

    def stored(df: DataFrame, name: str) -> DataFrame:
        """Write the rows with their angles, dealt out over blocks of equal size whatever their ids."""
        rows = df.mapInArrow(with_angles, "id long, label long, vector array<double>, angles array<double>")
        rows.withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int")).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    blocks = -(-count // BLOCK_ROWS)
    rows = stored(usable(vectors).where(fitting), "rows")
    once = usable(anchors).where(fitting).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    asked = stored(once, "anchors")
    _search(rows, asked.withColumn("positives", F.array().cast("array<long>")), blocks, _positives(positives), positives).select(
        "anchor_id", (F.col("rank") - 1).cast("long").alias("place"), F.col("found").alias("positive_id"),
        F.col("score").alias("positive_score")).write.parquet(f"{folder}/positives")
    near = spark.read.parquet(f"{folder}/positives")
    listed = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "positive_score"))), lambda p: p["positive_score"]).alias("positives"))
    mined = _search(rows, asked.join(listed, "id"), blocks, _negatives(negatives, low_percent, high_percent), negatives)
    return mined.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
