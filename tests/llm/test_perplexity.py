import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest

from martflow.llm.perplexity import (document_perplexity, learn_and_score, pack_counts, pack_sorted, score_texts,
                                     train_language_model, unpack_counts, unpack_sorted)
from tests.llm.plain import spaced_words


@pytest.mark.parametrize("bits", [29, 32, 64])
@pytest.mark.parametrize("n", [0, 1, 2, 300, 70_000])
def test_sorted_numbers_come_back(bits, n):
    values = np.unique(np.random.default_rng(n).integers(0, 1 << bits, n, dtype=np.uint64, endpoint=False) if bits < 64
                       else np.random.default_rng(n).integers(0, (1 << 64) - 1, n, dtype=np.uint64))
    packed = pack_sorted(values, bits)
    assert (unpack_sorted(packed) == values).all() and len(packed) < 64 + n * bits // 8 + n


def test_counts_come_back():
    for counts in ([], [0], [3, 0, 2, 1, 70_000], [1] * 9):
        assert unpack_counts(pack_counts(np.array(counts, np.int64)), len(counts)).tolist() == counts


def plain_scores(train: list, texts: list, prior: float = 50) -> list[float]:
    """log10 probabilities of texts by a model kept in dictionaries."""
    def tokens(text):  # each with the two before it; None ends a text
        words = [None, None, *spaced_words(text), None]
        return list(zip(words, words[1:], words[2:]))

    every = [t for text in train for t in tokens(text)]
    ones, twos, threes = Counter(t[2] for t in every), Counter(t[1:] for t in every), Counter(every)
    after, kinds = Counter(t[:2] for t in every), Counter(t[:2] for t in threes)

    def probability(t):
        alone = (ones[t[2]] + 0.5) / (len(every) + 0.5 * (len(ones) + 1))
        one = (min(twos[t[1:]], ones[t[1]]) + prior * alone) / (ones[t[1]] + prior)
        context = t[:2]
        return (threes[t] + kinds[context] * one) / (after[context] + kinds[context]) if after[context] else one

    return [sum(math.log10(probability(t)) for t in tokens(text)) for text in texts]


def assert_close(got: list, want: list, n_tokens: list) -> None:
    """Equal but for the rounding down of stored probabilities and counts."""
    for g, w, n in zip(got, want, n_tokens, strict=True):
        assert w - n * math.log10(2) * (1 / 8 + 1 / 16) - 1e-6 <= g <= w + 1e-6


def base(train: list, texts: list) -> list[tuple]:
    counts = Counter(t for text in train for t in [*spaced_words(text), None])
    n, v = sum(counts.values()), len(counts)
    return [(len(t), sum(counts[x] > 0 for x in t), n, round(sum(
        math.log10((counts[x] + 0.5) / (n + 0.5 * (v + 1))) for x in t), 6))
        for t in ([*spaced_words(text), None] for text in texts)]


def test_scores_of_odd_texts(spark):
    train = ["a b a b a c", "a b", None, "", "The the THE é", "a b a b a c"]
    texts = ["a b", "b a", "zzz", None, "", " \n", "the " * 70_000, "a b"]
    model = train_language_model(spark.createDataFrame([(t,) for t in train], "text string"))
    rows = score_texts(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), model, ["id"]).collect()
    rows = sorted(rows, key=lambda r: r.id)
    assert [(r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows] == base(train, texts)
    assert rows[0].score > rows[1].score and rows[0].score == rows[7].score
    assert_close([r.score for r in rows], plain_scores(train, texts), [r.n_tokens for r in rows])


def test_learning_while_scoring_equals_a_stored_model(spark):
    texts = ["a b c", "a b d", "b c", "a b c d", None, "", "a b c", "x"]
    docs = spark.createDataFrame([(i, i % 4 != 1, t, 0) for i, t in enumerate(texts)], "learn int, bucket boolean, text string, chunk int")
    stored = score_texts(docs, train_language_model(docs.where("bucket")), ["learn", "chunk"])
    assert sorted(learn_and_score(docs, docs["bucket"], ["learn", "chunk"]).collect()) == sorted(stored.collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id int, text string")
    model = train_language_model(none)
    assert score_texts(none, model, ["id"]).collect() == [] == learn_and_score(none, none["id"] > 0, ["id"]).collect()
    row = score_texts(spark.createDataFrame([("a b",)], "text string"), model, []).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0)


def test_documents_table(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()
    train = [r.text for r in docs if zlib.crc32(str(r.doc_id).encode()) % 5 != 1]
    want = dict(zip([r.doc_id for r in docs], base(train, [r.text for r in docs])))
    got = document_perplexity(spark, small_dir).collect()
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got} == want
    got.sort(key=lambda r: r.doc_id)
    texts = dict(zip([r.doc_id for r in docs], [r.text for r in docs]))
    assert_close([r.score for r in got], plain_scores(train, [texts[r.doc_id] for r in got]), [r.n_tokens for r in got])
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)
