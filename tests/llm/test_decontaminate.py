import os

from martflow.llm.decontaminate import benchmark_overlap, find_passages
from tests.llm.plain import overlap


def run(spark, docs, items):
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame(items, "item_id long, text string"), ["doc_id"])
    return sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found.collect()), key=str)


def test_matches_brute_force_on_odd_rows(spark):
    words = [f"w{i}" for i in range(60)]
    items = [(1, " ".join(words[:15])), (2, " ".join(words[5:30])), (3, "Short Item"), (4, None), (5, ""),
             (None, "no id here"), (6, " ".join(["la"] * 14)), (2, " ".join(words[40:52]))]
    docs = [(1, "x y " + " ".join(words[:12]).upper() + " z"), (1, "x y " + " ".join(words[:12]).upper() + " z"),
            (2, " ".join(words[3:12])), (3, " ".join(words[5:15])), (4, None), (5, ""), (None, "a short, item!"),
            (7, "there is no id here"), (8, " ".join(["la"] * 40)), (9, " ".join(words) * 3),
            (10, "filler " * 50_000 + " ".join(words[20:30])), (11, "...")]
    assert run(spark, docs, items) == overlap(docs, items)


def test_empty_tables(spark):
    assert run(spark, [], [(1, "some item")]) == []
    assert run(spark, [(1, "a b")], []) == [(1, 2, 0, ())]


def test_other_columns_do_not_clash(spark):
    docs = spark.createDataFrame([(1, "short item", 5, 6)], "doc_id long, text string, row_id int, n_hit int")
    row = find_passages(docs, spark.createDataFrame([("a", "short item")], "item_id string, text string"),
                        ["doc_id"]).first()
    assert (row.n_hit, row.item_ids) == (2, ["a"])


def test_documents_table(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).select("item_id", "text").collect()]
    want = {r[0]: r[1:3] + (len(r[3]),) for r in overlap(docs, items)}
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in benchmark_overlap(spark, small_dir).collect()}
    assert got == want
    assert any(v[1] for v in got.values())
