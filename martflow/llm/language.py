"""Labelling the languages of texts: spans by Viterbi over per-word scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.shared import (LOWER, Words, byte_classes, chunks, document_table, fold,
                                 labelled_sample, nested)

SAMPLE_ROWS = 20_000  # labelled texts that the letter statistics are taken from
SWITCH_PENALTY = 12.0  # what a change of language within a text costs, in nats
MIN_SHARE = 0.5  # of a text's letters; a text with less of any language is rejected
UNKNOWN = "und"

_SLOTS = 1 << 16  # places of hashed letter triples
_WORD = byte_classes(lambda b: b >= 0x80 or chr(b).isalpha())

# Script by the lead byte of a character in UTF-8: 1 Latin, 2 Greek, 3 Cyrillic, 4 Hebrew
# and Armenian, 5 Arabic and Syriac, 6 scripts of South Asia, 7 of South-East Asia and the
# Caucasus, 8 Chinese and Japanese, 9 Korean, 10 others. 0 tells nothing.
_SCRIPT = np.zeros(256, np.uint8)
for _first, _last, _script in [
        (0x41, 0x5A, 1), (0x61, 0x7A, 1), (0xC3, 0xCA, 1), (0xCD, 0xCF, 2), (0xD0, 0xD4, 3),
        (0xD5, 0xD7, 4), (0xD8, 0xDF, 5), (0xE0, 0xE0, 6), (0xE1, 0xE1, 7), (0xE3, 0xE9, 8),
        (0xEA, 0xED, 9), (0xF0, 0xF4, 10)]:
    _SCRIPT[_first:_last + 1] = _script
_SCRIPTS = 11


def _triples(words: Words) -> np.ndarray:
    """Slot of the letter triple that ends at each byte; word limits are blanks."""
    letters = np.full(len(words.data) + 3, 32, np.uint32)
    letters[2:-1] = np.where(_WORD[words.data], LOWER[words.data], 32)
    code = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def _scripts(words: Words) -> np.ndarray:
    return np.maximum.reduceat(_SCRIPT[words.data], words.start) if len(words.start) else np.zeros(0, np.uint8)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for rows, data, offsets in chunks(batches):
        words = Words(data, offsets, _WORD)
        slots, text = _triples(words), words.owner()
        names = np.array(rows.column("lang").to_pylist())
        for lang in np.unique(names):
            own = totals.setdefault(str(lang), np.zeros(_SLOTS + _SCRIPTS, np.int64))
            of = names[text] == lang
            inside = np.zeros(len(data) + 1, np.int8)
            inside[words.start[of]] += 1
            inside[words.end[of]] -= 1
            inside = np.cumsum(inside[:-1]) > 0
            own[:_SLOTS] += np.bincount(slots[:len(data)][inside], minlength=_SLOTS)
            own[_SLOTS:] += np.bincount(_scripts(words)[of], minlength=_SCRIPTS)
    for lang, own in totals.items():
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(own[at])],
                                         names=["lang", "slot", "n"])


class LanguageModel:
    """Log-probabilities of letter triples and the usual scripts, by language."""

    def __init__(self, names: list[str], counts: np.ndarray):
        self.names = names
        triples = counts[:, :_SLOTS] + 0.1
        self.score = np.log(triples / triples.sum(1, keepdims=True)).astype(np.float32)
        if names:
            self.score -= self.score.mean(0)
        scripts = counts[:, _SLOTS:]
        self.writes = scripts >= 0.01 * np.maximum(scripts.sum(1, keepdims=True), 1)


def learn_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Letter statistics from rows with a text and a ``lang``."""
    known = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).dropna()
    counted = (labelled_sample(known, sample_rows).mapInArrow(_count, "lang string, slot long, n long")
               .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counted["lang"].unique())
    counts = np.zeros((len(names), _SLOTS + _SCRIPTS))
    counts[np.searchsorted(names, counted["lang"]), counted["slot"]] = counted["n"]
    return LanguageModel(names, counts)


def _best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The likeliest language of each word, for all texts at once, word by word."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, length = first[:-1][order], counts[order]
    longest = int(length[0]) if len(length) else 0
    live = np.searchsorted(-length, -np.arange(longest), "left")  # texts longer than t words
    number = np.min_scalar_type(scores.shape[1])  # small, but wide enough for every language
    came = np.zeros(scores.shape, number)
    own = np.arange(scores.shape[1], dtype=number)
    best = scores[begin[:live[0]]].copy() if longest else scores[:0]
    ends = np.zeros(len(order), number)
    for t in range(1, longest):
        n = live[t]
        if n < len(best):
            ends[n:len(best)] = best[n:].argmax(1)
            best = best[:n]
        top = best.argmax(1)
        switched = best[np.arange(n), top] - penalty
        stay = best >= switched[:, None]
        at = begin[:n] + t
        came[at] = np.where(stay, own, top[:, None])
        best = np.where(stay, best, switched[:, None]) + scores[at]
    ends[:len(best)] = best.argmax(1)
    path = np.zeros(len(scores), number)
    now = ends.copy()
    for t in range(longest - 1, -1, -1):
        n = live[t]
        at = begin[:n] + t
        path[at] = now[:n]
        now[:n] = came[at, now[:n]]
    return path


def _label(shared, penalty: float, carried: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.names, UNKNOWN], object)
        for rows, data, offsets in chunks(batches):
            words = Words(data, offsets, _WORD)
            has_letter = np.zeros(rows.num_rows, bool)
            ascii_letter = np.concatenate([[0], np.cumsum(_WORD[data] & (data < 0x80))])
            has_letter[:] = ascii_letter[offsets[1:]] > ascii_letter[offsets[:-1]]
            for i in np.flatnonzero(~has_letter & (words.counts() > 0)):
                has_letter[i] = any(map(str.isalpha, rows.column("text")[i].as_py()))
            scores = np.zeros((len(words.start), max(len(model.names), 1)), np.float32)
            slots = _triples(words)
            for k in range(len(model.names)):
                total = np.concatenate([[0.0], np.cumsum(model.score[k][slots], dtype=np.float64)])
                scores[:, k] = total[words.end + 1] - total[words.start]
            if model.names:
                # Languages not written in a word's script are out, unless all are.
                fits = model.writes[:, _scripts(words)].T
                scores[~fits & fits.any(1)[:, None]] -= 1e4
            path = _best_path(scores, words.first, penalty)
            text, size = words.owner(), (words.end - words.start).astype(float)
            letters = np.zeros((rows.num_rows, scores.shape[1]))
            np.add.at(letters, (text, path), size)
            best = letters.argmax(1)
            share = letters.max(1) / np.maximum(letters.sum(1), 1)
            known = has_letter & bool(model.names)
            lang = names[np.where(known, best, len(model.names))]

            new = np.ones(len(path), bool)
            new[1:] = (path[1:] != path[:-1]) | (text[1:] != text[:-1])
            new &= known[text]
            begins = np.flatnonzero(new)
            last = np.append(begins[1:], len(path)) - 1
            last = np.minimum(last, words.first[text[begins] + 1] - 1)
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            base = chars[offsets[text[begins]]]
            spans = pa.StructArray.from_arrays(
                [pa.array((chars[words.start[begins]] - base).astype(np.int32)),
                 pa.array((chars[words.end[last]] - base).astype(np.int32)),
                 pa.array(names[path[begins]], pa.string())], ["start", "end", "lang"])
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:carried], pa.array(lang, pa.string()), pa.array(np.where(known, share, 0.0)),
                 nested(spans, np.bincount(text[begins], minlength=rows.num_rows))],
                names=[*rows.schema.names[:carried], "lang_pred", "score", "lang_spans"])
    return run


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                    switch_penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with ``lang_pred`` (the language of most letters, or ``und``), ``score``
    (its share of the letters) and ``lang_spans`` (start and end in code points and
    language of each run of words).

    Each word is scored by its letter triples under the languages usually written in
    its script; the likeliest sequence pays a penalty for each change of language.
    A null or empty text, or one without a letter, is ``und`` with score 0 and no
    spans, and so is every text if the model knows no language. Rows stay as they
    are, repeated ones included; existing columns of the three names are replaced.
    """
    own = docs.drop("lang_pred", "score", "lang_spans")
    # Columns go by position, so that a column of any name can pass through.
    moved = own.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(own.columns)],
                       F.col(text).cast("string").alias("text"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in moved.schema.fields[:-1])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return moved.mapInArrow(
        _label(shared, switch_penalty, len(own.columns)),
        f"{schema}, lang_pred string, score double, lang_spans array<struct<start:int,end:int,lang:string>>"
    ).withColumnsRenamed({f"c{i}": c for i, c in enumerate(own.columns)})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labelled ones of three folds of four."""
    docs = document_table(spark, folder)
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", F.size("lang_spans").alias("n_spans"))
