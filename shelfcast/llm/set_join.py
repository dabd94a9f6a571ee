"""N-gram Jaccard join: documents whose word shingles overlap by a given share, exactly.

Three steps narrow the comparisons without losing a link:

1. Tokens. Two sets that are similar enough differ in at most d shingles. When
   the shingles are dealt into more than d parts by hash, all but d parts are
   therefore equal in both. Sets with fewer parts in common with all others
   together have no partner; the rest form families over the parts they share.
2. Token-group matrix. Inside a family, similar documents form small groups,
   and each group's token union is stored. The tokens that a document shares
   with a union bound its overlap with every member.
3. Only groups whose bound reaches the threshold are opened, and their members
   are compared exactly. Groups that a document is already linked with stay
   closed: they cannot change its component.

Equal sets are compared once. Large families are cut into chunks by set size,
and only chunks whose sizes can match meet in a task, so memory is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.id_filter import split_by_ids
from shelfcast.llm.shared_keys import rows_seen_earlier
from shelfcast.llm.text_arrays import first_windows, mix, runs, window_hashes, words
from shelfcast.session import new_work_dir

GROUP_DOCS = 32
CHUNK_SHINGLES = 2_000_000
_NO_ID = (1 << 63) - 1


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, starts, hashes): the distinct shingles of text ``i``, sorted, are ``starts[i]:starts[i+1]``.

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle; a text without words has none. A-Z count as a-z.
    """
    for w in words(column, lower=True):
        counts = np.diff(w.starts)
        position, text = first_windows(w.starts, size)
        hashes = window_hashes(w.hashes, size)[position]
        for short in range(1, size):
            rows = np.flatnonzero(counts == short)
            if len(rows):
                text = np.concatenate([text, rows])
                whole = mix(window_hashes(w.hashes, short)[w.starts[rows]] + np.uint64(short))
                hashes = np.concatenate([hashes, whole])
        order = np.lexsort((hashes, text))
        text, hashes = text[order], hashes[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        text, hashes = text[new], hashes[new]
        yield w.first_row, np.searchsorted(text, np.arange(len(counts) + 1)), hashes


def _set_keys(starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key per set, equal for equal sets; 0 for empty ones."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes), out=sums[1:])
    sizes = np.diff(starts)
    keys = mix(sums[starts[1:]] - sums[starts[:-1]] + sizes.astype(np.uint64))
    return np.where(sizes > 0, keys, 0).view(np.int64)


def _levels(percent: int, largest: int) -> np.ndarray:
    """Smallest set size of each size class; similar sets lie in one class or in neighbouring ones."""
    bounds = [1, 2]
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array([*bounds, bounds[-1] * 100 // percent + 1, bounds[-1] ** 2 + 2])


def _spare_share(percent: int) -> float:
    """Parts beyond the largest difference, as a share of it, so that hardly any set has as many empty parts."""
    p = percent / 100
    least = p * p * (1 + p) / (2 * (1 - p)) if percent < 100 else np.inf  # shingles per difference in the smallest set
    shares = np.arange(0, 1, 0.02)
    enough = shares >= 2 * (1 + shares) * np.exp(-least / (1 + shares))
    return float(shares[enough.argmax()]) if enough.any() else 0.0


def _part_keys(starts: np.ndarray, hashes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(set index, key of one part) for the parts of every set, at both levels where it meets similar sets.

    Similar sets differ in at most d shingles, so all but d parts are equal. A
    set with fewer empty parts than that shares parts with shingles in them and
    needs no key for its empty ones; the others get those keys too. The third
    array holds, for even and odd levels, how many keys a set has in common with
    any similar one at least. A key is odd at odd levels.
    """
    sizes = np.diff(starts)
    least = np.ones((2, len(sizes)), np.int64)
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), least
    bounds = _levels(percent, int(sizes.max()))
    classes = np.searchsorted(bounds, sizes, "right") - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    mixed = mix(hashes + np.uint64(1))
    share = _spare_share(percent)
    found = []
    for step in (0, 1):
        level = classes + step
        largest = bounds[np.minimum(level + 1, len(bounds) - 1)] - 1
        differ = 2 * largest * (100 - percent) // (100 + percent)
        parts = np.where(sizes > 0, differ + 1 + np.ceil(share * differ).astype(np.int64), 0)
        offsets = np.concatenate([[0], np.cumsum(parts)])
        part = (((hashes >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        slot = offsets[owner] + part  # rises with the position, because a set's hashes are sorted
        sums, filled = np.zeros(offsets[-1], np.uint64), np.zeros(offsets[-1], bool)
        begin = runs(slot)[:-1]
        sums[slot[begin]] = np.add.reduceat(mixed, begin)
        filled[slot[begin]] = True
        of = np.repeat(np.arange(len(sizes)), parts)
        empty = parts - np.bincount(of[filled], minlength=len(sizes))
        number = np.arange(offsets[-1]) - offsets[of]
        keys = mix(sums + mix((level[of] * 1_000_003 + number).astype(np.uint64) + np.uint64(7)))
        keys = keys & ~np.uint64(1) | (level[of] & 1).astype(np.uint64)
        needed = filled | (empty >= parts - differ)[of]
        found.append((of[needed], keys[needed]))
        least[level & 1, np.arange(len(sizes))] = np.maximum(parts - differ - empty, 1)
    return *map(np.concatenate, zip(*found)), least


def _describe(size: int, percent: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("_doc")
            for row, starts, hashes in shingle_sets(batch.column("_text"), size):
                _, _, least = _part_keys(starts, hashes, percent)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, len(starts) - 1), pa.array(np.diff(starts)), pa.array(_set_keys(starts, hashes)),
                     *map(pa.array, least)], names=["_doc", "n_shingles", "set_key", "least_even", "least_odd"])
    return sets


def _parts_of_texts(size: int, percent: int):
    """Part keys with their set, made from the texts: all keys of a corpus would need more room than its texts."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        passed = np.zeros(0, np.int64)  # a task passes equal sets once
        for batch in batches:
            for _, starts, hashes in shingle_sets(batch.column("_text"), size):
                sets = _set_keys(starts, hashes)
                distinct, first = np.unique(sets, return_index=True)
                new = np.zeros(len(sets), bool)
                new[first[~np.isin(distinct, passed)]] = True
                passed = np.union1d(passed, distinct)
                of, keys, _ = _part_keys(starts, hashes, percent)
                keys, of = keys[new[of]], of[new[of]]
                yield keys, sets[of], np.zeros(len(keys), np.int64)
    return parts


def _families(texts: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, root) over the set keys that may be similar: those with enough parts that other sets have too.

    Of a set's k shared parts, a similar set has at least ``least``. In any common
    order, the first part that both have is therefore among the first
    k - least + 1 of each. Only these connect sets, the rarest first: frequent
    passages would chain a growing share of a corpus into one family.
    """
    shared = rows_seen_earlier(texts.select("_text"), _parts_of_texts(size, percent)).select("key", "doc", "first").checkpoint()
    odd = F.col("key").bitwiseAND(F.lit(1)) == 1
    owners = shared.select("key", F.explode(F.array("doc", "first")).alias("set_key")).distinct()
    counts = owners.groupBy("set_key").agg(F.count_if(~odd).alias("even"), F.count_if(odd).alias("odd"))
    enough = (counts.join(sets.select("set_key", "least_even", "least_odd").distinct(), "set_key")
              .where("even >= least_even or odd >= least_odd"))
    own = [F.when(odd, F.col(a)).otherwise(F.col(b)) for a, b in (("odd", "even"), ("least_odd", "least_even"))]
    owners = (owners.join(enough, "set_key").where(own[0] >= own[1])
              .select("key", "set_key", own[1].alias("least"), odd.alias("is_odd")).checkpoint())
    frequency = owners.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    of_set = Window.partitionBy("set_key", "is_odd")
    rarest = (owners.join(frequency, "key").withColumn("place", F.row_number().over(of_set.orderBy("sets", "key")))
              .withColumn("k", F.count("*").over(of_set)).where("place <= k - least + 1").select("key", "set_key").checkpoint())
    first = rarest.groupBy("key").agg(F.min("set_key").alias("first"), F.count("*").alias("sets")).where("sets > 1")
    return connected_components(rarest.join(first, "key").select(F.col("set_key").alias("a"), F.col("first").alias("b")))


def _linked(starts: np.ndarray, hashes: np.ndarray, percent: int) -> np.ndarray:
    """Component of each set among the given ones, found through a token-group matrix."""
    n, sizes = len(starts) - 1, np.diff(starts)
    label = np.arange(n)
    smallest = hashes[np.minimum(starts[:-1], len(hashes) - 1)]
    order = np.lexsort((sizes, smallest))  # equal minimum hashes: likely similar
    group = np.empty(n, np.int64)
    group[order] = np.arange(n) // GROUP_DOCS
    groups = int(group.max()) + 1
    vocabulary, token = np.unique(hashes, return_inverse=True)
    matrix = np.unique(token * groups + np.repeat(group, sizes))
    row = np.searchsorted(matrix // groups, np.arange(len(vocabulary) + 1))
    column = matrix % groups
    members, tokens, heads = [], [], []
    for g in range(groups):
        own = order[g * GROUP_DOCS:(g + 1) * GROUP_DOCS]
        members.append(own)
        tokens.append(np.concatenate([token[starts[i]:starts[i + 1]] for i in own]))
        heads.append(np.concatenate([[0], np.cumsum(sizes[own])[:-1]]))
    mine = np.zeros(len(vocabulary), bool)
    for i in order:
        own = token[starts[i]:starts[i + 1]]
        lengths = row[own + 1] - row[own]
        at = np.arange(lengths.sum()) + np.repeat(row[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        bound = np.bincount(column[at], minlength=groups)
        mine[own] = True
        for g in np.flatnonzero(100 * bound >= percent * sizes[i]):
            others = members[g]
            if g < group[i] or (label[others] == label[i]).all():
                continue
            overlap = np.add.reduceat(mine[tokens[g]], heads[g], dtype=np.int64)
            union = sizes[i] + sizes[others] - overlap
            for j in others[100 * overlap >= percent * union]:
                if label[j] != label[i]:
                    label[label == max(label[i], label[j])] = min(label[i], label[j])
        mine[own] = False
    return label


def _links_of_family(size: int, percent: int):
    def compare(table: pa.Table) -> pa.Table:
        keys, counts, hashes = [], [], []
        for _, starts, found in shingle_sets(table.column("_text"), size):
            keys.append(_set_keys(starts, found))
            counts.append(np.diff(starts))
            hashes.append(found)
        keys, counts, hashes = map(np.concatenate, (keys, counts, hashes))
        label = _linked(np.concatenate([[0], np.cumsum(counts)]), hashes, percent)
        linked = label != np.arange(len(label))
        return pa.table({"a": keys[linked], "b": keys[label[linked]]})
    return compare


def _chunks(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Cut families into chunks of bounded size; returns the members with their chunk, and the chunks that meet."""
    per_size = members.groupBy("family", "n_shingles").agg(F.sum("n_shingles").alias("own"), F.count("*").alias("n"))
    so_far = Window.partitionBy("family").orderBy("n_shingles").rowsBetween(Window.unboundedPreceding, -1)
    per_size = (per_size.withColumn("before", F.coalesce(F.sum("own").over(so_far), F.lit(0)))
                .withColumn("sets", F.sum("n").over(Window.partitionBy("family"))).where("sets > 1"))
    placed = members.join(per_size, ["family", "n_shingles"]).withColumn(
        "chunk", F.floor(F.col("before") / CHUNK_SHINGLES)
        + F.pmod(F.hash("set_key"), F.ceil(F.col("own") / CHUNK_SHINGLES).cast("int")))
    chunks = placed.groupBy("family", "chunk").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    other = chunks.select("family", F.col("chunk").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"))
    meet = (chunks.withColumnRenamed("chunk", "a").join(other, "family")
            .where((F.col("a") <= F.col("b")) & (100 * F.col("high_b") >= percent * F.col("low"))
                   & (100 * F.col("high") >= percent * F.col("low_b")))
            .select("family", "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("chunk")))
    return placed.select("family", "chunk", "_doc"), meet


def link_similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """Component of every document under links of at least ``percent`` shingle overlap.

    Two documents link when 100 * |intersection| >= percent * |union| of their
    shingle sets. Returns one row per input row: ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, itself included).

    Null and wordless texts have no shingles and stay alone. A row without an
    id never names a component that has another id. Rows with equal texts are
    linked, also when they repeat an id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("_doc"), F.col(text_col).cast("string").alias("_text"))
    folder = new_work_dir(spark, "shingle-sets")
    texts.mapInArrow(_describe(shingle_words, percent),
                     "_doc long, n_shingles long, set_key long, least_even long, least_odd long").write.parquet(folder)
    sets = spark.read.parquet(folder)
    families = _families(texts, sets.where("n_shingles > 0"), shingle_words, percent)
    known = F.coalesce("_doc", F.lit(_NO_ID))
    classes = sets.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(known).alias("_doc"), F.first("n_shingles").alias("n_shingles"))
    members = classes.join(families.select(F.col("node").alias("set_key"), F.col("root").alias("family")), "set_key")
    placed, meet = _chunks(members.checkpoint(), percent)
    placed = placed.checkpoint()
    candidates, _ = split_by_ids(texts.withColumn("_doc", known), placed, "_doc")
    compared = (candidates.join(placed, "_doc").join(meet, ["family", "chunk"])
                .select("family", "a", "b", "_text").groupBy("family", "a", "b")
                .applyInArrow(_links_of_family(shingle_words, percent), "a long, b long"))
    roots = connected_components(compared).checkpoint()
    labelled = classes.join(roots.withColumnRenamed("node", "set_key"), "set_key")
    names = labelled.groupBy("root").agg(F.min("_doc").alias("smallest"))
    linked = labelled.join(names, "root").select("set_key", "smallest")
    smallest = classes.select("set_key", F.col("_doc").alias("own")).join(linked, "set_key", "left").select(
        "set_key", F.coalesce("smallest", "own").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.nullif("component_id", F.lit(_NO_ID))).otherwise(F.col("_doc"))
    return (sets.select("_doc", "n_shingles", "set_key").join(smallest, "set_key", "left")
            .select(F.col("_doc").alias(id_col), "n_shingles", component.alias("component_id")))
