import os
import random

import numpy as np
import pyarrow as pa

from martflow.llm import repeats
from martflow.llm.shared import text_bytes
from tests.llm.plain import without_repeats


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def odd_texts() -> list[tuple]:
    r = random.Random(3)
    noise = lambda n: "".join(r.choice("abcdeé \n") for _ in range(n))
    shared, exact = noise(900), noise(1200)
    docs = [noise(300) + shared[r.randrange(300):r.randrange(600, 900)] + noise(r.randrange(400)) for _ in range(25)]
    docs += [exact, exact, exact[:700] + "X" + exact[700:], exact[:399], exact[:400].encode()[:400].decode(errors="ignore")]
    docs += ["a" * 399, "a" * 401, "b" * 3000, "ab" * 500, None, "", noise(500) * 2, noise(50) * 30]
    docs += [shared[:450] + noise(10) + shared[400:], noise(5000)]
    return [(i, t) for i, t in enumerate(docs)] + [(3, docs[3]), (None, exact[100:900])]


def test_matches_brute_force(spark):
    docs = odd_texts()
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert found(repeats.remove_repeats(df, ["doc_id"])) == without_repeats(docs)


def test_long_texts_are_named_in_pieces(spark, monkeypatch):
    docs = odd_texts()
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    data, offsets = text_bytes(pa.array([t for _, t in docs]))
    whole = [s.passage[s.low] for _, s in repeats.samples(data, offsets)]
    monkeypatch.setattr(repeats, "PIECE_BYTES", 700)
    pieces = [s.passage[s.low] for _, s in repeats.samples(data, offsets)]
    assert len(pieces) > len(whole) and set(np.concatenate(whole)) <= set(np.concatenate(pieces))
    assert found(repeats.remove_repeats(df, ["doc_id"])) == without_repeats(docs)


def test_equal_texts_in_partitions_of_their_own(spark):
    r = random.Random(5)
    text, long = ("".join(r.choices("abcdefgh ", k=n)) for n in (5_000, (1 << 20) + 5_000))
    docs = [(1, text), (2, text), (3, text[:1_000] + "X"), (4, long), (5, long)]
    df = spark.createDataFrame(spark.sparkContext.parallelize(docs, len(docs)), "doc_id long, text string")
    got = found(repeats.remove_repeats(df, ["doc_id"]))
    assert got[:3] == without_repeats(docs[:3])
    assert [r[:4] for r in got[3:]] == [(i, len(long), len(long), 1) for i in (4, 5)]


def test_each_document_returns_with_the_text_that_is_left(spark, tmp_path):
    r = random.Random(8)
    passage, *own = ("".join(r.choices("abcdefgh é", k=n)) for n in (600, 300, 200, 700))
    docs = [(1, own[0] + "|" + passage + "|" + own[1]), (2, "|" + passage + "|"), (3, own[2]), (4, passage[:100]), (5, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.text for r in repeats.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert got == {1: own[0] + own[1], 2: "", 3: own[2], 4: passage[:100], 5: ""}


def test_empty_table(spark):
    assert found(repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"])) == []


def test_documents_table(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()]
    assert found(repeats.documents_without_repeats(spark, small_dir)) == without_repeats(docs)
