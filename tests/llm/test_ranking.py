import math
import os
from collections import Counter

import numpy as np

from martflow.llm.ranking import Best, ImpactLists, benchmark_search, rank_documents
from tests.llm.plain import alnum_words

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def brute(docs, items, best=10):
    """Score every document for every item."""
    counts = [(d, Counter(alnum_words(t))) for d, t in docs]
    n, words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            if doc_id is None or not c:
                continue
            m = 25 + 75 * sum(c.values()) * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in alnum_words(text) if w in c)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


def ranked(spark, docs, items):
    found = rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_matches_brute_force_on_odd_rows(spark):
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(200)]
    docs = [(i, " ".join(words[int(x) % 200] for x in random.zipf(1.3, int(random.integers(1, 60))))) for i in range(600)]
    docs += [(1000 + i, "same text here") for i in range(30)] + [(5, "w1 W1 w2"), (5, "w1 W1 w2"), (None, "w1 same"), (7000, None)]
    docs += [(7001, ""), (7002, "..."), (7003, "w3 " * 100_000 + "rare"), (7004, "É é Straße")]
    items = [(1, "w1 w2 w3 w1"), (2, "same"), (3, "Rare, é!"), (4, None), (5, ""), (6, "unknown"), (7, " ".join(words)), (7, "w9"), (None, "w8 w8")]
    assert ranked(spark, docs, items) == brute(docs, items)


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "a")]) == [] == ranked(spark, [(1, "a")], [])


def test_other_columns_do_not_clash(spark):
    docs = spark.createDataFrame([(1, "a b", 5, 6, 7)], f"{DOCS}, item_id int, score int, terms int")
    items = spark.createDataFrame([("x", "a", 8)], "item_id string, text string, doc_id int")
    assert [tuple(r)[:3] for r in rank_documents(docs, items).collect()] == [("x", 1, 1)]


def test_reading_stops_before_the_lists_end():
    docs = 5000
    impact = np.concatenate([np.arange(docs) + 1, np.arange(docs) + 1])
    lists = ImpactLists(np.repeat([0, 1], docs), np.tile(np.arange(docs), 2), impact, 2, docs)

    class Counting(Best):
        looked = 0

        def offer(self, scores, found):
            self.looked += len(found)
            super().offer(scores, found)

    best = Counting(10)
    best.names = np.arange(docs)
    lists.search(np.array([0, 1]), np.array([1, 2]), best)
    assert list(best.ids) == list(range(docs - 1, docs - 11, -1))
    assert best.looked < 100


def test_benchmark_table(spark, small_dir):
    docs, items = ([tuple(r) for r in spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted((tuple(r) for r in benchmark_search(spark, small_dir).collect()), key=str) == brute(docs, items)
