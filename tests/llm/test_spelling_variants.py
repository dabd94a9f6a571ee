"""Near words, forms and roots against brute force."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from shelfcast.llm.spelling_variants import choose_pivots, count_words, group_spellings

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def variants_by_hand(texts, min_letters=5, min_count=3):
    counts = Counter(run for text in texts for run in RUN.findall((text or "").translate(LOWER)))
    n = {w: c for w, c in counts.items() if len(w) >= min_letters and c >= min_count}
    gaps, near = defaultdict(set), defaultdict(set)
    for word in n:  # near words meet where one letter is left out of one of them or of both at the same place
        for i in range(len(word)):
            gaps[word[:i], word[i + 1:]].add(word)
            shorter = word[:i] + word[i + 1:]
            if shorter in n:
                near[word].add(shorter)
                near[shorter].add(word)
    for group in gaps.values():
        for a, b in combinations(group, 2):
            near[a].add(b)
            near[b].add(a)
    form = {w: min(near[w], key=lambda v: (-n[v], v)) if near[w] else None for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def found(docs, **settings):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(docs, **settings).collect()}


def test_whole_table_matches_brute_force(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    assert found(docs) == variants_by_hand([r.text for r in docs.collect()])


def test_dense_and_odd_words(spark, odd_docs):
    # Made up for the test: few letters, so that bigrams repeat inside words and chains of forms arise.
    rng = np.random.default_rng(2)
    pool = ["".join(rng.choice(list("abÉ"), rng.integers(4, 9))) for _ in range(400)]
    often = 1 / np.arange(1, 401) / sum(1 / np.arange(1, 401))
    texts = [" ".join(rng.choice(pool, 50, p=often)) for _ in range(300)] + [None, "", "×÷×÷×! Ábcde", "aaaaa " * 40 + "aaaab " * 9 + "aaabb " * 4]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    for settings in ({}, {"min_letters": 4, "min_count": 1}):
        want = variants_by_hand(texts, **settings)
        assert found(docs, **settings) == want
        assert any(root != form for form, root, *_ in want.values() if form)
    assert found(odd_docs) == variants_by_hand([r.text for r in odd_docs.collect()])
    assert found(docs.limit(0)) == {}


def test_long_texts_are_counted_whole(spark):
    docs = spark.createDataFrame([("Wörter " * 900_000 + "ende",)], "text string")
    assert [tuple(r) for r in count_words(docs).collect()] == [("wörter", 900_000)]


def test_pivots_are_the_cheapest_that_do_not_overlap():
    rng = np.random.default_rng(4)
    for _ in range(500):
        places = sorted(rng.choice(12, rng.integers(3, 7), replace=False).tolist())
        cost = dict(zip(places, rng.integers(1, 9, len(places)).tolist()))
        a, b = choose_pivots(places, list(cost.values()))
        assert b - a >= 2 and cost[a] + cost[b] == min(cost[x] + cost[y] for x, y in combinations(places, 2) if y - x >= 2)
