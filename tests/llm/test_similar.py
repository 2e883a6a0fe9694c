import os
import random

import pytest

from martflow.llm import similar
from martflow.llm.components import connected_components
from tests.llm.plain import similar as plain_similar


def copies(seed: int) -> list[tuple]:
    """Families of texts of many lengths with more and more words changed."""
    r, docs = random.Random(seed), []
    for size in [1, 2, 3, 4, 6, 9, 12, 20, 40, 90, 250]:
        for _ in range(2):
            first = [f"w{r.randrange(3000)}" for _ in range(size)]
            for changes in [0, 0, 1, 1, 2, 3, 5, 8, 12]:
                text = list(first)
                for _ in range(min(changes, size)):
                    text[r.randrange(size)] = f"x{r.randrange(3000)}"
                docs.append((len(docs), " ".join(text)))
    return docs + [(900, None), (901, ""), (902, " \t"), (3, docs[3][1]), (None, docs[5][1].upper()), (903, "long " * 60_000)]


def found(spark, docs, n, percent):
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    rows = similar.group_similar(df, ["doc_id"], n, percent).collect()
    least = {}
    for r in rows:
        if r.group_id is not None and r.doc_id is not None:
            least[r.group_id] = min(least.get(r.group_id, r.doc_id), r.doc_id)
    return sorted(((r.doc_id, r.n_shingles, r.doc_id if r.group_id is None else least.get(r.group_id)) for r in rows), key=str)


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_matches_brute_force(spark, n, percent):
    docs = copies(n)
    assert found(spark, docs, n, percent) == plain_similar(docs, n, percent)


def test_large_regions_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(similar, "REGION_SHINGLES", 2_000)
    r = random.Random(5)
    first, docs = [f"w{i}" for i in range(120)], []
    for i in range(150):
        text = list(first)
        for _ in range(r.randrange(9)):
            text[r.randrange(120)] = f"x{r.randrange(10_000)}"
        docs.append((i, " ".join(text)))
    assert found(spark, docs, 3, 90) == plain_similar(docs, 3, 90)


def test_empty_table(spark):
    assert found(spark, [], 3, 90) == []


def test_components(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(chain, "a long, b long"), "a", "b").collect())
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 130)}}


def test_documents_table(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()]
    assert sorted(map(tuple, similar.similar_documents(spark, small_dir).collect()), key=str) == plain_similar(docs, 3, 90)


def test_filter_holds_sets_and_not_their_shingles(spark, monkeypatch):
    # A set has hundreds of keys: a filter of keys fills up long before one of sets does.
    entries, build = [], similar.membership_filter
    monkeypatch.setattr(similar, "membership_filter", lambda df, column: (entries.append(df.count()), build(df, column))[1])
    r, docs = random.Random(8), []
    for i in range(20):
        text = [f"w{r.randrange(100_000)}" for _ in range(600)]
        docs += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(text[:-1]))]
    assert found(spark, docs, 3, 90) == plain_similar(docs, 3, 90)
    assert entries and max(entries) <= len(docs)
