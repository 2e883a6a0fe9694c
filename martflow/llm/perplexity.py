"""Scoring texts with a language model over three words, kept as a trie of compact sorted levels."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.shared import SPACED_WORD, Words, chunks, document_table, fold, materialize, mix, text_bytes

CHUNK_BYTES = 4 << 20  # text whose n-grams are sent together
PART_BYTES = 32 << 20  # text behind one part of a model; its arrays take about 15 times that
PRIOR = 50.0  # how many observations the probability of a word alone is worth after another
_END = np.uint64(0x5851F42D4C957F2D)  # ends each text, and stands before the next

# Hash bits that tell words, word pairs, and the successors of one pair apart.
WORD_BITS, PAIR_BITS, NEXT_BITS = 56, 40, 24
_COUNT_STEPS = 16  # quantisation steps for each doubling of a pair's count
_STEPS = 8  # and of a probability


def pack_sorted(values: np.ndarray, bits: int) -> bytes:
    """Sorted whole numbers below 2**bits in Elias-Fano form: their low bytes as they are,
    the rest as monotone pointers in unary."""
    n = max(len(values), 1)
    low = min(bits, -(-max(bits - n.bit_length(), 0) // 8) * 8)
    top = (values >> np.uint64(low)).astype(np.int64) if low < 64 else np.zeros(len(values), np.int64)
    unary = np.zeros(int(top[-1]) + n if len(values) else 0, np.uint8)
    unary[top + np.arange(len(values))] = 1
    head = np.array([len(values), low], np.int64).tobytes()
    lows = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-low // 8)]
    return head + np.ascontiguousarray(lows).tobytes() + np.packbits(unary).tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    n, low = np.frombuffer(packed, np.int64, 2)
    width = -(-low // 8)
    stop = 16 + n * width
    out = np.zeros((n, 8), np.uint8)
    out[:, :width] = np.frombuffer(packed[16:stop], np.uint8).reshape(n, width)
    top = np.flatnonzero(np.unpackbits(np.frombuffer(packed[stop:], np.uint8))) - np.arange(n)
    out = out.reshape(-1).view("<u8")
    return out | top.astype(np.uint64) << np.uint64(low) if low < 64 else out


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts in two bits each; those of three and more follow in full."""
    codes = np.zeros(-(-len(counts) // 4) * 4, np.uint8)
    codes[:len(counts)] = np.minimum(counts, 3)
    return (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, np.uint8).tobytes() + counts[counts >= 3].astype("<i4").tobytes()


def unpack_counts(packed: bytes, n: int) -> np.ndarray:
    stop = -(-n // 4)
    codes = np.frombuffer(packed, np.uint8, stop)[:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3
    counts = codes.reshape(-1)[:n].astype(np.int64)
    counts[counts == 3] = np.frombuffer(packed[stop:], "<i4")
    return counts


class Grams:
    """The distinct words, pairs and triples of some texts in sorted order, and for each token
    which of them end with it. A triple is a successor of a pair: its number holds the
    place of the pair above the hash of the word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        found, n = Words(data, offsets, SPACED_WORD), len(offsets) - 1
        owner = found.owner()
        tokens = np.full(len(owner) + n, _END, np.uint64)
        tokens[np.arange(len(owner)) + owner] = found.hash
        self.text = np.repeat(np.arange(n), found.counts() + 1)
        first = found.first[:-1] + np.arange(n)
        before = np.append(_END, tokens[:-1])
        pairs = np.append(mix(before, tokens), mix(np.array([_END]), _END)) >> np.uint64(64 - PAIR_BITS)
        self.words, self.word = np.unique(tokens >> np.uint64(64 - WORD_BITS), return_inverse=True)
        self.pairs, pair = np.unique(pairs, return_inverse=True)
        self.pair, start = pair[:-1], pair[-1]
        # The pair before each token; every text begins as if after two ends.
        self.context = np.append(start, self.pair[:-1])
        self.context[first] = start
        following = tokens & np.uint64((1 << NEXT_BITS) - 1)
        self.triples, self.triple = np.unique(self.context.astype(np.uint64) << np.uint64(NEXT_BITS) | following, return_inverse=True)


def _edges(values: np.ndarray, bits: int, buckets: int) -> tuple[np.ndarray, int]:
    """Where each of ``buckets`` equal ranges starts among sorted values, and their width."""
    width = -(-(1 << bits) // buckets)
    starts = np.array([min(i * width, 1 << bits) for i in range(buckets + 1)], np.uint64)
    return np.searchsorted(values, starts), width


_MESSAGE = ("chunk long, bucket long, words binary, word_counts binary, pairs binary, pair_counts binary, "
            "fanout binary, following binary, following_counts binary")


def _send(buckets: int):
    """The n-grams of each chunk of texts, dealt to the parts of the model that know them,
    with how often they occur in texts to learn from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, size=CHUNK_BYTES):
            g = Grams(data, offsets)
            learn = rows.column("learn").to_numpy(zero_copy_only=False).astype(float)[g.text]
            counts = [np.bincount(which, learn, len(names)).astype(np.int64) for which, names in
                      ((g.word, g.words), (g.pair, g.pairs), (g.triple, g.triples))]
            fanout = np.bincount((g.triples >> np.uint64(NEXT_BITS)).astype(np.int64), minlength=len(g.pairs))
            behind = np.append(0, np.cumsum(fanout))
            following = np.ascontiguousarray(g.triples.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :NEXT_BITS // 8])
            word_edges, word_width = _edges(g.words, WORD_BITS, buckets)
            pair_edges, pair_width = _edges(g.pairs, PAIR_BITS, buckets)
            out = []
            for b in range(buckets):
                w, p = slice(*word_edges[b:b + 2]), slice(*pair_edges[b:b + 2])
                t = slice(behind[p.start], behind[p.stop])
                out.append((pack_sorted(g.words[w] - np.uint64(b * word_width), word_width.bit_length()), pack_counts(counts[0][w]),
                            pack_sorted(g.pairs[p] - np.uint64(b * pair_width), pair_width.bit_length()), pack_counts(counts[1][p]),
                            pack_counts(fanout[p]), following[t].tobytes(), pack_counts(counts[2][t])))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_chunk_name(data, offsets)] * buckets), pa.array(np.arange(buckets)), *[pa.array(c, pa.binary()) for c in zip(*out)]],
                names=[field.split()[0] for field in _MESSAGE.split(", ")])
    return run


def _chunk_name(data: np.ndarray, offsets: np.ndarray) -> int:
    name = hashlib.blake2b(data.tobytes(), digest_size=8)
    name.update(offsets.tobytes())
    return int.from_bytes(name.digest(), "little", signed=True)


def _following(message: dict) -> np.ndarray:
    words = np.frombuffer(message["following"], np.uint8).reshape(-1, NEXT_BITS // 8)
    out = np.zeros((len(words), 8), np.uint8)
    out[:, :NEXT_BITS // 8] = words
    return out.reshape(-1).view("<u8")


def _sum_up(names: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names with their summed counts, without those never seen in training."""
    every, n = np.concatenate(names), np.concatenate(counts)
    unique, which = np.unique(every[n > 0], return_inverse=True)
    return unique, np.bincount(which, n[n > 0], len(unique)).astype(np.int64)


def _code(probability: np.ndarray) -> np.ndarray:
    """Probabilities in one byte, rounded down so that they never add up to more than one."""
    return (1 + np.minimum(np.ceil(-np.log2(probability) * _STEPS - 1e-9), 254)).astype(np.uint8)


def _probability(code: np.ndarray, unknown: float) -> np.ndarray:
    return np.where(code > 0, 2 ** ((1 - code.astype(float)) / _STEPS), unknown)


_MODEL = ("bucket long, total long, distinct long, words binary, word_counts binary, pairs binary, pair_steps binary, "
          "rest binary, following binary, shares binary")


def _levels(messages: pa.Table) -> dict:
    """One part of the model: the levels of a trie from the n-grams that all chunks sent."""
    names, seen = {"words": [], "pairs": [], "triples": []}, {"words": [], "pairs": [], "triples": []}
    contexts = []
    for row in (r for batch in messages.to_batches() for r in batch.to_pylist()):
        words, pairs, following = unpack_sorted(row["words"]), unpack_sorted(row["pairs"]), _following(row)
        contexts.append(np.repeat(pairs, unpack_counts(row["fanout"], len(pairs))))
        for level, found, counts in (("words", words, "word_counts"), ("pairs", pairs, "pair_counts"), ("triples", following, "following_counts")):
            names[level].append(found)
            seen[level].append(unpack_counts(row[counts], len(found)))
    words, word_counts = _sum_up(names["words"], seen["words"])
    # The context of a text's start is a pair that need not occur anywhere else.
    known = np.concatenate(seen["triples"]) > 0
    context = np.concatenate(contexts)
    pairs = np.unique(np.concatenate([np.concatenate(names["pairs"])[np.concatenate(seen["pairs"]) > 0], context[known]]))
    _, pair_counts = _sum_up([*names["pairs"], pairs], [*seen["pairs"], np.full(len(pairs), 1)])
    pair_counts -= 1
    place = np.searchsorted(pairs, context).astype(np.uint64) << np.uint64(NEXT_BITS)
    triples, triple_counts = _sum_up([place | np.concatenate(names["triples"])], [np.concatenate(seen["triples"])])
    context = (triples >> np.uint64(NEXT_BITS)).astype(np.int64)
    kinds = np.bincount(context, minlength=len(pairs))
    all_after = np.bincount(context, triple_counts, len(pairs)) + kinds
    # A pair keeps as much for other successors as it has different ones.
    rest = np.where(kinds > 0, _code(np.maximum(kinds, 1) / np.maximum(all_after, 1)), 0).astype(np.uint8)
    steps = np.where(pair_counts > 0, 1 + np.minimum(np.log2(np.maximum(pair_counts, 1)) * _COUNT_STEPS + 1e-9, 65_534), 0)
    return {"bucket": messages.column("bucket")[0].as_py(), "total": int(word_counts.sum()), "distinct": len(words),
            "words": pack_sorted(words, WORD_BITS), "word_counts": word_counts.tobytes(),
            "pairs": pack_sorted(pairs, PAIR_BITS), "pair_steps": steps.astype(np.uint16).tobytes(), "rest": rest.tobytes(),
            "following": pack_sorted(triples, NEXT_BITS + len(pairs).bit_length()),
            "shares": _code(triple_counts / all_after[context]).tobytes()}


def _build(messages: pa.Table) -> pa.Table:
    return pa.table({name: [value] for name, value in _levels(messages).items()})


def _find(level: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted level, and whether it does."""
    if not len(level):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
    return at, level[at] == keys


def _values(values: np.ndarray, at: np.ndarray, found: np.ndarray) -> bytes:
    out = np.zeros(len(at), values.dtype)
    out[found] = values[at[found]]
    # Bytes of equal weight stand together, since most high ones are zero.
    return out.view(np.uint8).reshape(-1, out.itemsize).T.tobytes()


_ANSWER = "chunk long, bucket long, total long, distinct long, counts binary, steps binary, rest binary, shares binary"


def _answers(asked: pa.Table, part: dict | None) -> pa.Table:
    """What one part of the model knows of the n-grams of each chunk. A triple is searched
    among the successors of its pair alone."""
    out = []
    if part:
        words, pairs, triples = (unpack_sorted(part[level]) for level in ("words", "pairs", "following"))
        counts, steps = np.frombuffer(part["word_counts"], np.int64), np.frombuffer(part["pair_steps"], np.uint16)
        rest, shares = np.frombuffer(part["rest"], np.uint8), np.frombuffer(part["shares"], np.uint8)
    else:
        words = pairs = triples = np.zeros(0, np.uint64)
        counts, steps, rest, shares = np.zeros(0, np.int64), np.zeros(0, np.uint16), np.zeros(0, np.uint8), np.zeros(0, np.uint8)
    for row in (r for batch in asked.to_batches() for r in batch.to_pylist()):
        word = _find(words, unpack_sorted(row["words"]))
        at, found = pair = _find(pairs, unpack_sorted(row["pairs"]))
        fanout = unpack_counts(row["fanout"], len(at))
        place, known = np.repeat(at, fanout).astype(np.uint64), np.repeat(found, fanout)
        triple, there = _find(triples, place << np.uint64(NEXT_BITS) | _following(row))
        out.append((row["chunk"], row["bucket"], part["total"] if part else 0, part["distinct"] if part else 0,
                    _values(counts, *word), _values(steps, *pair), _values(rest, *pair), _values(shares, triple, there & known)))
    types = [pa.int64()] * 4 + [pa.binary()] * 4
    columns = list(zip(*out)) or [()] * 8
    return pa.table({field.split()[0]: pa.array(c, t) for field, c, t in zip(_ANSWER.split(", "), columns, types)})


def _answer_from_table(asked: pa.Table, model: pa.Table) -> pa.Table:
    return _answers(asked, model.to_pylist()[0] if model.num_rows else None)


def _learn_and_answer(messages: pa.Table) -> pa.Table:
    return _answers(messages, _levels(messages))


def _named_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in chunks(batches, size=CHUNK_BYTES):
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array([_chunk_name(data, offsets)] * rows.num_rows)], names=[*rows.schema.names, "chunk"])


_RESULT = {"n_tokens": pa.int64(), "n_known": pa.int64(), "train_tokens": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}


def _score(buckets: int, prior: float, carried: int):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        own = {c: texts.column(c) for c in texts.column_names[:carried]}
        if not texts.num_rows:
            return pa.table(own | {k: pa.nulls(0, t) for k, t in _RESULT.items()})
        data, offsets = text_bytes(texts.column("text").combine_chunks())
        g = Grams(data, offsets)
        # Two chunks of equal content get the same answers; the first of each part will do.
        parts = {r["bucket"]: r for r in answers.to_pylist()}
        if len(parts) < buckets:
            raise RuntimeError("a chunk of texts was not the same when it was read again")

        def answered(column: str, kind) -> np.ndarray:
            size = np.dtype(kind).itemsize
            return np.concatenate([np.ascontiguousarray(np.frombuffer(parts[b][column], np.uint8).reshape(size, -1).T).reshape(-1).view(kind)
                                   for b in range(buckets)])

        total, distinct = (sum(p[name] for p in parts.values()) for name in ("total", "distinct"))
        count = answered("counts", np.int64)[g.word]
        steps = answered("steps", np.uint16)[g.pair].astype(float)
        alone = (count + 0.5) / (total + 0.5 * (distinct + 1))
        before = np.append(count[-1], count[:-1])  # the last token is an end
        together = np.where(steps > 0, 2 ** ((steps - 1) / _COUNT_STEPS), 0)
        after_one = (np.minimum(together, before) + prior * alone) / (before + prior)
        after_two = (_probability(answered("shares", np.uint8), 0)[g.triple]
                     + _probability(answered("rest", np.uint8), 1)[g.context] * after_one)
        n = len(offsets) - 1
        values = [np.bincount(g.text, minlength=n), np.bincount(g.text, count > 0, n).astype(np.int64), np.full(n, total),
                  np.bincount(g.text, np.log10(alone), n), np.bincount(g.text, np.log10(after_two), n)]
        return pa.table(own | dict(zip(_RESULT, map(pa.array, values))))
    return run


def _buckets(source: DataFrame) -> int:
    """How many parts a model has: as many as tasks, and more if they would be too large."""
    size = source.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(int(source.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))


def _source(docs: DataFrame, carry: list[str], text: str, learn: Column) -> DataFrame:
    return docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carry)],
                       F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))


def train_language_model(docs: DataFrame, text: str = "text") -> DataFrame:
    """A model of ``docs`` as a table on shared storage, one row for each part of the n-grams.

    Words are lower-case (A-Z) and separated by white space; each text, null and empty
    ones too, ends with a token of its own. A part is a trie: sorted word pairs, and for each
    the words that follow it, in Elias-Fano form with smoothed probabilities of one byte.
    """
    source = _source(docs, [], text, F.lit(True))
    messages = source.mapInArrow(_send(_buckets(source)), _MESSAGE)
    return materialize(messages.groupBy("bucket").applyInArrow(_build, _MODEL), "language-model")


def _scores(source: DataFrame, carry: list[str], answers: DataFrame, buckets: int, prior: float) -> DataFrame:
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields]
    named = source.mapInArrow(_named_texts, ", ".join([*fields, "chunk long"]))
    scored = named.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _score(buckets, prior, len(carry)),
        ", ".join([*fields[:-2], "n_tokens long, n_known long, train_tokens long, base_score double, score double"]))
    return scored.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(carry)], *_RESULT)


def score_texts(docs: DataFrame, model: DataFrame, carry: list[str], text: str = "text",
                prior: float = PRIOR) -> DataFrame:
    """Per document row: the ``carry`` columns, ``n_tokens``, ``n_known`` (tokens the model
    has seen), ``train_tokens``, ``base_score`` (log10 probability from word counts alone)
    and ``score`` (log10 probability given the two words before each).

    Null and empty texts consist of their end. Repeated rows get the same scores. With a
    model of no texts every token is unknown. Other columns of ``docs`` may have any name.
    Texts ask each part of the model for the n-grams they hold, so neither a model nor a
    common word has to fit into one task.
    """
    buckets = (model.agg(F.max("bucket")).first()[0] or 0) + 1
    source = _source(docs, carry, text, F.lit(False))
    answers = source.mapInArrow(_send(buckets), _MESSAGE).groupBy("bucket").cogroup(model.groupBy("bucket")).applyInArrow(
        _answer_from_table, _ANSWER)
    return _scores(source, carry, answers, buckets, prior)


def learn_and_score(docs: DataFrame, learn: Column, carry: list[str], text: str = "text",
                    prior: float = PRIOR) -> DataFrame:
    """:func:`score_texts` of all ``docs`` with a model of those where ``learn`` is true.

    The n-grams of a text are sent once, both to be counted and to be looked up.
    """
    source = _source(docs, carry, text, learn)
    buckets = _buckets(source)
    answers = source.mapInArrow(_send(buckets), _MESSAGE).groupBy("bucket").applyInArrow(_learn_and_answer, _ANSWER)
    return _scores(source, carry, answers, buckets, prior)


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is, by a model of four folds of five."""
    docs = document_table(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 1, F.lit(False))
    scored = learn_and_score(docs, ~held_out, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
