"""Document quality from the text and from what its site and path usually hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.shared import (SPACED_WORD, Words, byte_classes, chunks, document_table, fold,
                                 materialize, sample_labels)

SAMPLE_ROWS = 10_000  # labelled texts of each class that the text classifier is fitted on
SITE_LEVELS = [["source"], ["source", "lang"]]  # site, then the paths within it

_SYMBOL = byte_classes(lambda b: chr(b) in "#$%&*+/<=>@[\\]^_`{|}~")
_ENDING = byte_classes(lambda b: chr(b) in ".,;:!?\"'()-")
_DIGIT = byte_classes(lambda b: 48 <= b <= 57)
_UPPER = byte_classes(lambda b: 65 <= b <= 90)
_FEATURES = 10


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: 1, log of its words, their mean length, shares of symbols, punctuation,
    digits and capitals, of words that repeat the one before or stand earlier in the
    text, and of words without a letter."""
    words, size = Words(data, offsets, SPACED_WORD), np.maximum(np.diff(offsets), 1)
    counts, text = np.maximum(words.counts(), 1), words.owner()

    def share(of: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(of[data])])
        return (total[offsets[1:]] - total[offsets[:-1]]) / size

    again = np.zeros(len(text), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort([words.hash, text])
    seen = np.zeros(len(text), bool)
    seen[1:] = (words.hash[order][1:] == words.hash[order][:-1]) & (text[order][1:] == text[order][:-1])
    letters = np.concatenate([[0], np.cumsum((data >= 0x80) | (data | 32) - 97 < 26)])
    blank = letters[words.end] == letters[words.start]

    def per_word(of: np.ndarray) -> np.ndarray:
        return np.bincount(text, of, len(counts)) / counts

    return np.column_stack([
        np.ones(len(counts)), np.log1p(words.counts()) / 5, per_word(words.end - words.start) / 10,
        10 * share(_SYMBOL), 10 * share(_ENDING), 10 * share(_DIGIT), 10 * share(_UPPER),
        per_word(again) * 5, per_word(seen), per_word(blank) * 5])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in chunks(batches):
        found = text_features(data, offsets)
        yield pa.RecordBatch.from_arrays(
            [rows.column("quality"), pa.array(list(found), pa.list_(pa.float64()))], names=["quality", "features"])


def learn_quality(labelled: DataFrame) -> np.ndarray:
    """Weights of the text features, by logistic regression on a bounded sample of rows with
    ``text`` and ``quality`` (0 or 1; rows with a null are left out)."""
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("quality").cast("int").alias("quality")).dropna()
    seen = rows.mapInArrow(_features, "quality int, features array<double>").toPandas()
    weights = np.zeros(_FEATURES)
    if len(seen):
        x, y = np.vstack(seen["features"]), seen["quality"].to_numpy()
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(_FEATURES)
            weights += np.linalg.solve(curve, x.T @ (y - p) - 1e-2 * weights)
    return weights


def _evidence(weights: np.ndarray, carried: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            p = 1 / (1 + np.exp(-np.clip(text_features(data, offsets) @ weights, -12, 12)))
            yield pa.RecordBatch.from_arrays([*rows.columns[:carried], pa.array(p)],
                                             names=[*rows.schema.names[:carried], "text_quality"])
    return run


def _logit(p):
    return F.log(p / (1 - p))


def site_posteriors(scored: DataFrame, levels: list[list[str]]) -> list[DataFrame]:
    """Per level, the expected quality of each group of sites: its documents' mean pulled
    towards the group above it, the more so the fewer documents it has.

    How strongly is itself estimated from the level (empirical Bayes): the less its
    groups differ beyond what chance explains, the heavier the pull.
    """
    above, upper = None, []
    overall = F.greatest(F.least(F.coalesce(F.avg("text_quality"), F.lit(0.5)), F.lit(0.999)), F.lit(0.001))
    top = scored.agg(overall.alias("p")).first()["p"]
    out = []
    for keys in levels:
        groups = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("text_quality").alias("mean"))
        if above is None:
            groups = groups.withColumn("prior", F.lit(top))
        else:
            # Null keys are groups too.
            parent = above.select(*[F.col(k).alias(f"up_{k}") for k in upper], F.col("expected").alias("prior"))
            match = [groups[k].eqNullSafe(parent[f"up_{k}"]) for k in upper]
            groups = groups.join(parent, match).drop(*[f"up_{k}" for k in upper])
        spread = groups.agg(
            F.sum(F.col("n") * (F.col("mean") - F.col("prior")) ** 2).alias("between"),
            F.sum(F.col("prior") * (1 - F.col("prior"))).alias("chance"), F.sum("n").alias("n")).first()
        excess = max(((spread["between"] or 0) - (spread["chance"] or 0)) / max(spread["n"] or 1, 1), 1e-6)
        pull = min(max(top * (1 - top) / excess, 1.0), 1e6)
        above = groups.withColumn("expected", (F.col("n") * F.col("mean") + pull * F.col("prior")) / (F.col("n") + pull))
        out.append(above.select(*keys, "expected"))
        upper = keys
    return out


def score_quality(docs: DataFrame, weights: np.ndarray, levels: list[list[str]] = SITE_LEVELS,
                  carry: list[str] = ["doc_id"], text: str = "text") -> DataFrame:
    """Per row: the ``carry`` columns, ``text_quality`` (the text alone), ``site_quality``
    (what its site and path lead one to expect) and ``quality_score``, which combines them.

    ``levels`` lists grouping columns from the widest to the narrowest, each level
    containing the one before. Null values form groups of their own; null and empty
    texts are scored as texts without words; repeated rows stay and count each.
    """
    names = sorted({c for keys in levels for c in keys})
    columns = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carry)]
    moved = docs.select(*columns, *[F.col(f"`{c}`").cast("string").alias(f"s{i}") for i, c in enumerate(names)],
                        F.col(text).cast("string").alias("text"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in moved.schema.fields[:-1])
    scored = materialize(moved.mapInArrow(_evidence(weights, len(moved.columns) - 1),
                                          f"{schema}, text_quality double"), "text-quality")
    keys = [[f"s{names.index(c)}" for c in level] for level in levels]
    top = scored.agg(F.avg("text_quality")).first()[0] or 0.5
    narrowest = site_posteriors(scored, keys)[-1]
    site = narrowest.select(*[F.col(k).alias(f"of_{k}") for k in keys[-1]], F.col("expected").alias("site_quality"))
    joined = scored.join(site, [scored[k].eqNullSafe(site[f"of_{k}"]) for k in keys[-1]])
    total = _logit(F.col("text_quality")) + _logit(F.col("site_quality")) - float(np.log(top / (1 - top)))
    return joined.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(carry)], "text_quality", "site_quality",
                         (1 / (1 + F.exp(-total))).alias("quality_score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, and whether it is good enough to keep, learned from the
    labelled ones of four folds of five."""
    docs = document_table(spark, folder)
    labels = document_table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    sample = sample_labels(labels, "quality", SAMPLE_ROWS)
    weights = learn_quality(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    return score_quality(docs, weights).select(
        "*", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), (F.col("quality_score") >= 0.5).alias("keep"))
