"""Scoring texts for toxicity with two Kneser-Ney letter models that share their backoff."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.shared import (LOWER, Words, byte_classes, chunks, document_table, fold,
                                 materialize, sample_labels)

SAMPLE_ROWS = 12_000  # labelled texts of each class that the models are fitted on
ORDER = 8  # letters of the longest n-gram, the predicted one included
DISCOUNT = 0.75

_WORD = byte_classes(lambda b: b >= 0x80 or chr(b).isalpha())
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(ORDER + 1)], np.uint64)


def _word_grams(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of each word, packed into integers, and the word of each. A blank
    stands before and after a word; nothing reaches beyond it."""
    letters = np.full(len(data) + 1, 32, np.uint64)
    letters[:-1] = np.where(_WORD[data], LOWER[data], 32)
    size = end - start + 1
    word = np.repeat(np.arange(len(start)), size)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
    at = start[word] + nth
    grams = letters[at]
    for back in range(1, ORDER):
        inside = nth >= back
        prior = np.where(inside, letters[np.maximum(at - back, 0)], np.uint64(32))
        prior[nth < back - 1] = 0
        grams |= prior << np.uint64(8 * back)
    return grams, word


def _grouped(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    unique, group = np.unique(keys, return_inverse=True)
    return unique, group, np.bincount(group, weights, len(unique))


class ToxicityModel:
    """How much likelier each n-gram is in toxic than in ordinary words.

    Each class has its own discounted counts of the longest n-grams. What the discount
    leaves goes to one Kneser-Ney model of shorter n-grams for both classes, so an
    expression too rare to judge counts for neither.
    """

    def __init__(self, grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray):
        self.weights = np.zeros(4)
        self.grams, group, toxic = _grouped(grams, toxic)
        ordinary = np.bincount(group, ordinary, len(self.grams))
        shared = self._shared(self.grams, ORDER - 1)
        self.contexts, context = np.unique(self.grams >> np.uint64(8), return_inverse=True)
        logs, rests, known = [], [], np.ones(len(self.contexts), bool)
        for count in (toxic, ordinary):
            total = np.bincount(context, count, len(self.contexts))
            spare = np.bincount(context, np.minimum(count, DISCOUNT), len(self.contexts))
            rest = np.where(total > 0, spare / np.maximum(total, 1), 1.0)
            own = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[context]
            logs.append(np.log(own + rest[context] * shared))
            rests.append(np.log(rest))
            known &= total > 0
        self.gram_ratio = (logs[0] - logs[1]).astype(np.float32)
        # A new ending tells nothing where only one class knows the stem.
        self.context_ratio = np.where(known, rests[0] - rests[1], 0).astype(np.float32)

    def _shared(self, grams: np.ndarray, n: int) -> np.ndarray:
        """Probability of the last letter given up to n - 1 before it, by the number of
        distinct longer n-grams each one ends."""
        if n == 0:
            return np.full(len(grams), 1 / 256)
        keys, group, count = _grouped(grams & _MASKS[n], np.ones(len(grams)))
        _, context, total = _grouped(keys >> np.uint64(8), count)
        spare = np.bincount(context, np.full(len(keys), DISCOUNT), len(total))
        p = (count - DISCOUNT + spare[context] * self._shared(keys, n - 1)) / total[context]
        return p[group]

    def word_ratios(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Log-likelihood as toxic less that as ordinary, per letter of each word."""
        grams, word = _word_grams(data, start, end)
        if not len(self.grams) or not len(grams):
            return np.zeros(len(start))
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        ratio = np.where(self.grams[at] == grams, self.gram_ratio[at], np.nan)
        new = np.flatnonzero(np.isnan(ratio))
        before = grams[new] >> np.uint64(8)
        at = np.minimum(np.searchsorted(self.contexts, before), len(self.contexts) - 1)
        ratio[new] = np.where(self.contexts[at] == before, self.context_ratio[at], 0)
        return np.bincount(word, ratio, len(start)) / (end - start + 1)

    def evidence(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text: 1, how far its five most toxic words and the first of them stand out
        from its median word, and the log of its length (without words: 0).

        A text in a language that is rare among toxic ones looks ordinary as a whole, so
        its words are compared with each other.
        """
        words = Words(data, offsets, _WORD)
        out = np.zeros((len(offsets) - 1, 4))
        out[:, 0] = 1
        if len(words.start):
            _, once, which = np.unique(words.hash, return_index=True, return_inverse=True)
            ratio = self.word_ratios(data, words.start[once], words.end[once])[which]
            ratio = ratio[np.lexsort([ratio, words.owner()])]
            some = np.flatnonzero(words.counts())
            first, last = words.first[some], words.first[some + 1] - 1
            median = ratio[(first + last) // 2]
            for nth in range(5):
                out[some, 1] += np.where(last - nth >= first, ratio[np.maximum(last - nth, 0)] - median, 0)
            out[some, 2] = ratio[last] - median
            out[some, 3] = np.log1p(words.counts()[some]) / 5
        return out

    def fit_weights(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression of the label on the evidence, by Newton's method."""
        for _ in range(30 if len(toxic) else 0):
            p = 1 / (1 + np.exp(-np.clip(evidence @ self.weights, -30, 30)))
            slope = evidence.T @ (toxic - p) - 1e-2 * self.weights
            curve = (evidence * (p * (1 - p))[:, None]).T @ evidence + 1e-2 * np.eye(4)
            self.weights += np.linalg.solve(curve, slope)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(data, offsets) @ self.weights, -30, 30)))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in chunks(batches):
        words = Words(data, offsets, _WORD)
        grams, word = _word_grams(data, words.start, words.end)
        toxic = np.array(rows.column("toxic").to_pylist(), bool)[words.owner()][word]
        unique, _, count = _grouped(grams, toxic.astype(float))
        total = _grouped(grams, np.ones(len(grams)))[2]
        yield pa.RecordBatch.from_arrays(
            [pa.array(unique.view(np.int64)), pa.array(count.astype(np.int64)), pa.array((total - count).astype(np.int64))],
            names=["gram", "toxic", "ordinary"])


def _evidence(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            found = shared.value.evidence(data, offsets)
            yield pa.RecordBatch.from_arrays([rows.column("toxic"), *map(pa.array, found.T)],
                                             names=["toxic", "e0", "e1", "e2", "e3"])
    return run


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of rows with ``text`` and ``toxic`` (0 or 1; rows with a null
    are left out): three of four texts for the n-gram counts, the others to weigh the
    evidence on texts the counts have not seen."""
    sample = materialize(labelled.select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic"))
                         .dropna(), "labelled-texts")
    weigh = F.pmod(F.xxhash64("text", F.lit("weigh")), F.lit(4)) == 0
    counts = (sample.where(~weigh).mapInArrow(_counted, "gram long, toxic long, ordinary long")
              .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toArrow())
    model = ToxicityModel(counts["gram"].to_numpy().view(np.uint64), counts["toxic"].to_numpy(),
                          counts["ordinary"].to_numpy())
    shared = labelled.sparkSession.sparkContext.broadcast(model)
    seen = sample.where(weigh).mapInArrow(
        _evidence(shared), "toxic int, e0 double, e1 double, e2 double, e3 double").toPandas()
    model.fit_weights(seen[["e0", "e1", "e2", "e3"]].to_numpy(), seen["toxic"].to_numpy())
    return model


def _scored(shared, carried: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:carried], pa.array(shared.value.score(data, offsets))],
                names=[*rows.schema.names[:carried], "toxicity"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability (0 to 1) that a reader marks the text
    as toxic.

    Words are compared under the two models per letter, so long ones do not weigh more;
    how far the most toxic words stand out from the rest of the text decides. Null and empty texts get the
    score of a text without evidence. Rows stay as they are; an existing column
    ``toxicity`` is replaced.
    """
    own = docs.drop("toxicity")
    moved = own.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(own.columns)],
                       F.col(text).cast("string").alias("text"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in moved.schema.fields[:-1])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return moved.mapInArrow(_scored(shared, len(own.columns)), f"{schema}, toxicity double").withColumnsRenamed(
        {f"c{i}": c for i, c in enumerate(own.columns)})


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learned from the labelled ones of four folds of five."""
    docs = document_table(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    labels = document_table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    sample = sample_labels(labels, "toxic", SAMPLE_ROWS)
    model = learn_toxicity(docs.join(F.broadcast(sample), "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
