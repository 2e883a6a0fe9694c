"""Word counts and the title search page.

The rows these tests build (log bodies, change messages, torn or malformed
bodies and lines, readings, titles) are made up for the tests.
"""

import pytest

from martflow.operators import text as T
from martflow.plans import text as P
from tests.oracle import assert_same


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def test_space_split_rules(spark):
    df = _lines(spark, [" x  y ", "   ", "", "a\tb c d", "Spark spark"])
    got = {r.word: r["count"] for r in T.word_counts(df).collect()}
    assert got == {"x": 1, "y": 1, "": 3, "a\tb": 1, "c d": 1, "Spark": 1, "spark": 1}
    running = {r.word: r["count"] for r in T.word_counts(df, drop_empty=True).collect()}
    assert "" not in running and running["x"] == 1


def test_nonempty_keeps_space_lines(spark):
    df = _lines(spark, ["", " ", "a"])
    assert sorted(r.line_id for r in T.nonempty_lines(df).collect()) == [1, 2]


def test_search_tokens(spark):
    docs = spark.createDataFrame(
        [("d1", "Red box", 5.0), ("d2", "bored", 1.0), ("d3", "RED,", None), ("d4", "red-eye", 2.0),
         ("d5", "redo", 0.5), ("d6", "réd", 0.1), ("d7", None, 0.0), ("d8", "", 0.0)],
        "doc_key string, name string, score double")
    page = [(r.rank, r.doc_key) for r in T.search_page(docs, "red", 0, 20).collect()]
    assert page == [(1, "d4"), (2, "d1"), (3, "d3")]
    second = [(r.rank, r.doc_key) for r in T.search_page(docs, "red", 1, 1).collect()]
    assert second == [(2, "d1")]


@pytest.mark.parametrize("name", ["word_count_file", "word_lines_nonempty", "movie_search_page"])
def test_matches_sql(spark, odd_dir, name):
    assert_same(getattr(P, name)(spark, odd_dir), odd_dir, getattr(P, name.upper() + "_SQL"))


def test_text_file_source(spark, tmp_path):
    from martflow.sources.text import read_text_lines

    p = tmp_path / "words.txt"
    p.write_text("hello world\n\nhello  spark\n")
    df = read_text_lines(spark, str(p))
    got = {r.word: r["count"] for r in T.word_counts(df).collect()}
    assert got == {"hello": 2, "world": 1, "": 2, "spark": 1}
