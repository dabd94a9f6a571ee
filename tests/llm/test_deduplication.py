"""Passage removal and the shingle join against brute force on whole tables."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.set_join import link_similar_documents
from shelfcast.llm.substring_dedup import remove_repeated_passages


def cut_by_hand(rows, window):
    first = {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        parts = text.encode().split()
        for i in range(len(parts) - window + 1):
            first.setdefault(tuple(parts[i:i + window]), doc)
    found = {}
    for doc, text in rows:
        parts = text.encode().split()
        cut = {i + j for i in range(len(parts) - window + 1) if first[tuple(parts[i:i + window])] < doc for j in range(window)}
        found[doc] = (len(parts), len(cut), b" ".join(p for i, p in enumerate(parts) if i not in cut).decode())
    return found


def groups_by_hand(rows, size, percent):
    sets, owners, root = {}, defaultdict(list), {}
    for doc, text in rows:
        parts = text.encode().lower().split()
        sets[doc] = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} or ({tuple(parts)} if parts else set())
        root[doc] = doc

    def find(doc):
        return doc if root[doc] == doc else find(root[doc])

    for doc, own in sets.items():
        for other, common in Counter(o for s in own for o in owners[s]).items():
            if 100 * common >= percent * (len(own) + len(sets[other]) - common):
                a, b = sorted((find(doc), find(other)))
                root[b] = a
        for s in own:
            owners[s].append(doc)
    return {doc: (len(own), find(doc)) for doc, own in sets.items()}


def test_passages_match_brute_force(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for window in (13, 5):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, window=window).collect()}
        assert got == cut_by_hand(rows, window)


def test_passages_of_odd_rows(odd_docs):
    got = remove_repeated_passages(odd_docs)
    assert got.columns == ["doc_id", "text", "kept_text", "n_words", "n_removed"]
    rows = got.collect()
    assert len(rows) == odd_docs.count()
    removed = defaultdict(list)
    for r in rows:
        removed[r.doc_id].append(r.n_removed)
    assert removed[1] == [0] and removed[2] == [40, 40] and removed[None] == [40] and removed[3] == removed[4] == [0]
    assert sorted(removed[9]) == [0, 0]
    assert remove_repeated_passages(odd_docs.limit(0)).count() == 0


def test_groups_match_brute_force(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for size, percent in ((3, 90), (5, 80)):
        got = link_similar_documents(docs, shingle_words=size, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_hand(rows, size, percent)


def test_chain_of_near_copies_is_one_group(spark):
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(f"edit{j}" if j < 4 * i else w for j, w in enumerate(words))) for i in range(12)]
    got = link_similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == {k: v[1] for k, v in groups_by_hand(rows, 3, 90).items()}


def test_groups_of_odd_rows(odd_docs):
    rows = link_similar_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    component = {(r.doc_id, r.n_shingles): r.component_id for r in rows}
    assert component[(7, 1)] == 6 and component[(3, 0)] == 3 and component[(4, 0)] == 4 and component[(None, 39)] == 1
    assert link_similar_documents(odd_docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(500, 501), (7, 7), (900, 900), (None, 3)], "a long, b long"))
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}
