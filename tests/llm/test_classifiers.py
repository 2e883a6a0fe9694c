"""Language, toxicity and quality on texts and labels made up for the tests."""

import random

import numpy as np

from martflow.llm.language import _best_path, label_languages, learn_languages
from martflow.llm.quality import learn_quality, score_quality
from martflow.llm.toxicity import learn_toxicity, score_toxicity

ODD = [None, "", "12 … !", "word " * 20_000]


def texts(n, words, seed, extra=()):
    r = random.Random(seed)
    return [" ".join(r.choices(words, k=30) + list(extra)) for _ in range(n)]


ENGLISH, GERMAN = "the and with house water light".split(), "der und mit haus wasser licht".split()


def test_languages(spark):
    rows = [(t, "en") for t in texts(40, ENGLISH, 1)] + [(t, "de") for t in texts(40, GERMAN, 2)] + [(None, "en"), ("x", None)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = texts(5, ENGLISH, 3) + texts(5, GERMAN, 4) + [" ".join(ENGLISH * 3 + GERMAN * 4)] + ODD
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(asked)], "id int, text string, score int")
    out = sorted(label_languages(docs, model).collect(), key=lambda r: r.id)
    assert [r.lang_pred for r in out[:14]] == ["en"] * 5 + ["de"] * 6 + ["und"] * 3
    assert [s.lang for s in out[10].lang_spans] == ["en", "de"] and all(0 <= r.score <= 1 for r in out)
    unknown = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in label_languages(docs, unknown).collect()} == {"und"}


def test_more_languages_than_a_byte_can_number():
    scores = np.zeros((3, 300), np.float32)
    scores[:, 299] = 1
    assert list(_best_path(scores, np.array([0, 1, 3]), 2.0)) == [299] * 3


def test_toxicity(spark):
    rows = [(t, 0) for t in texts(80, ENGLISH, 1)] + [(t, 1) for t in texts(80, ENGLISH, 2, ["idiot"])] + [(None, 1), ("x", None)]
    model = learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    asked = texts(5, ENGLISH, 3) + texts(5, ENGLISH, 4, ["idiots"]) + ODD
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(asked)], "id int, text string, toxicity int")
    out = [r.toxicity for r in sorted(score_toxicity(docs, model).collect(), key=lambda r: r.id)]
    assert max(out[:5]) < 0.5 < min(out[5:10]) and all(0 <= s <= 1 for s in out)
    none = learn_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert {r.toxicity for r in score_toxicity(docs, none).collect()} == {0.5}


def test_toxicity_in_a_language_with_few_toxic_texts(spark):
    # Made up for the test: German insults come in as many endings as ordinary words.
    endings = "er es en em e ling heit lich ung ig isch sam bar haft los".split()
    def insults(seed):
        return [f"mistkopf{e}" for e in random.Random(seed).sample(endings, 3)]

    plain = [f"{stem}{e}" for stem in ("haus", "wasser", "licht", "kopf", "misch") for e in endings]
    rows = [(t, 0) for t in texts(150, ENGLISH, 1)] + [(t, 1) for t in texts(150, ENGLISH, 2, ["idiot", "moron", "scum"])]
    rows += [(t, 0) for t in texts(150, plain, 3)] + [(t, 1) for i in range(25) for t in texts(1, plain, 4 + i, insults(i))]
    model = learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    asked = texts(20, plain, 50) + [t for i in range(20) for t in texts(1, plain, 60 + i, insults(60 + i))]
    docs = spark.createDataFrame(list(enumerate(asked)), "id int, text string")
    out = [r.toxicity >= 0.5 for r in sorted(score_toxicity(docs, model).collect(), key=lambda r: r.id)]
    assert sum(out[:20]) <= 1 and sum(out[20:]) >= 18


def test_quality(spark):
    rows = [(t, 1) for t in texts(60, ENGLISH, 1)] + [(t.replace(" ", " ### "), 0) for t in texts(60, ENGLISH, 2)]
    weights = learn_quality(spark.createDataFrame(rows, "text string, quality int"))
    asked = texts(5, ENGLISH, 3) + [t.replace(" ", " ### ") for t in texts(5, ENGLISH, 4)] + ODD
    docs = spark.createDataFrame([(i, t, "a" if i % 2 else None, None) for i, t in enumerate(asked)],
                                 "doc_id int, text string, source string, lang string")
    out = [r.quality_score for r in sorted(score_quality(docs, weights).collect(), key=lambda r: r.doc_id)]
    assert len(out) == len(asked) and min(out[:5]) > 0.5 > max(out[5:10]) and all(0 <= s <= 1 for s in out)
    assert score_quality(docs.limit(0), weights).collect() == []
