import os

import corpus_pipeline
from martflow.llm.pii import find_personal_data


def test_each_stage_keeps_the_columns_and_the_last_mixes(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    out = corpus_pipeline.run(spark, small_dir)
    assert set(docs.columns) < set(out.columns)
    rows = out.collect()
    assert 0 < len(rows) < docs.count() and len({r.doc_id for r in rows}) == len(rows)
    assert [r.mix_position for r in rows] == sorted(r.mix_position for r in rows)
    assert find_personal_data(out).where("size(spans) > 0").isEmpty()


def test_stages_on_odd_rows(spark, small_dir):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text, "en", "a", 1), (1, text, "en", "a", 1), (2, text + " more", None, None, None),
            (3, None, "en", "a", None), (4, "", "en", None, 0), (None, "!!!", None, "b", 3), (5, "mail a@b.cd now", "en", "b", 15)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        left = {}
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, small_dir)
            left[name] = out.count()
            if name != "mixture":
                assert out.schema.names == docs.schema.names
        assert left == ({"language": 4, "similar": 5, "benchmark": 7, "personal data": 7, "mixture": 7}
                        if docs.count() else dict.fromkeys(left, 0))


def test_short_benchmark_items_drop_only_their_copies(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(12))
    items = [("a", "The"), ("b", "yes it is"), ("c", passage)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = [(1, "the cat sat on the mat"), (2, "the"), (3, "Yes, it is! Yes, it is! Or no"), (4, "he said yes it is late now"),
            (5, "a long text about " + passage + " and much more " * 20), (6, "nothing of it"), (7, None), (8, "the " * 9 + "end " * 10)]
    out = corpus_pipeline.drop_benchmark_texts(spark, spark.createDataFrame(docs, "doc_id int, text string"), str(tmp_path))
    assert sorted(r.doc_id for r in out.collect()) == [1, 4, 6, 7, 8]


def test_only_texts_with_others_in_their_group_move(spark, small_dir, monkeypatch):
    moved, build = [], corpus_pipeline.membership_filter
    monkeypatch.setattr(corpus_pipeline, "membership_filter",
                        lambda df, column: (moved.append({r[0] for r in df.select(column).collect()}), build(df, column))[1])
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcde"]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0], texts[1] + " more"])), "doc_id int, text string")
    left = corpus_pipeline.keep_one_of_similar(spark, docs, small_dir).collect()
    assert len(left) == 5 and {r.text[0] for r in left} == set("abcde")
    assert [len(keys) for keys in moved] == [3]
