"""Removing long passages that occur more than once, byte for byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.shared import (chunks, document_table, in_filter, materialize, membership_filter,
                                 mix, text_bytes)

PASSAGE_BYTES = 400
PIECE_BYTES = 1 << 20  # positions that are named together
_SPREAD = 128  # neighbouring positions of which one is sampled
_CORE = PASSAGE_BYTES - _SPREAD + 1  # bytes after a sample that all its passages share

_BYTE_NAMES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _triples(names: np.ndarray, size: int) -> np.ndarray:
    """Names of strings three times as long: of the triple of names they consist of."""
    n = len(names) - 2 * size
    with np.errstate(over="ignore"):
        x = names[:n] * _MULTIPLIERS[0]
        x += names[size:size + n] * _MULTIPLIERS[1]
        x += names[2 * size:] * _MULTIPLIERS[2]
        x ^= x >> np.uint64(32)
        x *= _MULTIPLIERS[3]
        x ^= x >> np.uint64(29)
    return x


class Samples:
    """The passages that start in a piece of text, by their sampled position.

    ``low`` to ``high`` are the starts of passages in whose first bytes the same position
    was sampled, ``core`` names the bytes after it that they all hold, ``whole`` all the
    bytes they cover together, ``passage[i]`` the passage that starts at i.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.low = self.high = np.zeros(0, np.int64)
        self.core = self.whole = self.passage = np.zeros(0, np.uint64)
        starts = np.flatnonzero(starts)
        if not len(starts):
            return
        names, size = _BYTE_NAMES[data], 1
        while size < 243:
            names, size = _triples(names, size), size * 3
            if size == 27:
                # The sample is the position with the least name among its neighbours,
                # so equal passages sample the same place wherever they stand.
                least = names >> np.uint64(36) << np.uint64(36) | np.arange(len(names), dtype=np.uint64)
        for step in (1, 2, 4, 8, 16, 32, 64):
            least = np.minimum(least[:-step], least[step:])
        count = len(data) - PASSAGE_BYTES + 1
        shift = PASSAGE_BYTES - 243
        self.passage = mix(names[:count], names[shift:shift + count])
        at = (least[starts] & np.uint64((1 << 36) - 1)).astype(np.int64)
        new = np.ones(len(starts), bool)
        new[1:] = (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)
        first = np.flatnonzero(new)
        self.low, self.high = starts[first], starts[np.append(first[1:], len(starts)) - 1]
        at = at[first]
        self.core = mix(names[at], names[at + _CORE - 243])
        self.whole = mix(mix(self.passage[self.low], self.passage[self.high]),
                         ((self.high - self.low) << 8 | (at - self.low)).astype(np.uint64))


def samples(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, Samples]]:
    """All passages within the texts, piece by piece, with the position of each piece."""
    edge = np.zeros(len(data) + 1, np.int8)
    long = np.diff(offsets) >= PASSAGE_BYTES
    edge[offsets[:-1][long]] += 1
    edge[offsets[1:][long] - PASSAGE_BYTES + 1] -= 1
    starts = np.cumsum(edge[:-1], dtype=np.int8) > 0
    for base in range(0, len(data), PIECE_BYTES):
        stop = min(base + PIECE_BYTES, len(data))
        yield base, Samples(data[base:stop + PASSAGE_BYTES - 1], starts[base:stop])


def _cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in chunks(batches):
        for _, found in samples(data, offsets):
            whole, first, n = np.unique(found.whole, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.core[first].view(np.int64)), pa.array(whole.view(np.int64)), pa.array(n)],
                names=["core", "whole", "n"])


def _to_compare(found: Samples, repeated: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names to look for elsewhere, with the first and last passage start each stands for:
    one for all passages of a sample if they always occur together, else one for each."""
    again = in_filter(repeated, found.core)
    each = again & in_filter(mixed, found.core)
    together = again & ~each
    size = (found.high - found.low + 1)[each]
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(found.low[each], size)
    return (np.concatenate([mix(found.whole[together], np.uint64(1)), found.passage[at]]),
            np.concatenate([found.low[together], at]), np.concatenate([found.high[together], at]))


_RESULT = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string(),
           "kept_text": pa.string()}


def _finish(data: np.ndarray, offsets: np.ndarray, removed: np.ndarray) -> dict[str, pa.Array]:
    total = np.concatenate([[0], np.cumsum(removed)])
    new = removed.copy()
    new[1:] &= ~removed[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    new[edges] = removed[edges]
    spans = np.concatenate([[0], np.cumsum(new)])
    kept = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
    return dict(zip(_RESULT, [pa.array(np.diff(offsets)), pa.array(total[offsets[1:]] - total[offsets[:-1]]),
                              pa.array(spans[offsets[1:]] - spans[offsets[:-1]]),
                              pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                              pa.array([k.decode(errors="ignore") for k in kept], pa.string())]))


def _by_bucket(values: list[np.ndarray], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Names to compare by bucket, and where each bucket starts. One that is there twice
    already stands twice; more often tells no more."""
    values = np.sort(np.concatenate([np.zeros(0, np.uint64), *values]))
    third = np.zeros(len(values), bool)
    third[2:] = values[2:] == values[:-2]
    values = values[~third]
    bucket = values % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return values[order], np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))


def _chunk_name(data: np.ndarray, offsets: np.ndarray) -> int:
    name = hashlib.blake2b(data.tobytes(), digest_size=8)
    name.update(offsets.tobytes())
    return int.from_bytes(name.digest(), "little", signed=True)


def _ask(shared, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in chunks(batches):
            values, edges = _by_bucket([_to_compare(found, *shared.value)[0] for _, found in samples(data, offsets)], buckets)
            sent = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_chunk_name(data, offsets)] * len(sent), pa.int64()), pa.array(sent),
                 pa.array([values[edges[b]:edges[b + 1]].tobytes() for b in sent], pa.binary())],
                names=["chunk", "bucket", "names"])
    return run


def _twice(bucket: pa.Table) -> pa.Table:
    """For each chunk, which of the names it sent occur twice or more in all, as bits."""
    sent = [np.frombuffer(v.as_buffer(), np.uint64) for v in bucket.column("names")]
    values = np.sort(np.concatenate(sent))
    # The last place stands for names that are higher than all repeated ones.
    again = np.append(np.unique(values[1:][values[1:] == values[:-1]]), np.uint64(0))
    hits = [again[np.searchsorted(again[:-1], v)] == v for v in sent]
    return pa.table({"chunk": bucket.column("chunk"), "bucket": bucket.column("bucket"),
                     "again": pa.array([np.packbits(h).tobytes() for h in hits], pa.binary())})


def _first_look(shared, carried: int):
    """Finish texts without anything to compare; the others have no ``kept_sha256`` yet.

    ``copy`` differs between chunks, also between those of equal content.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copy = TaskContext.get().partitionId() << 33
        for rows, data, offsets in chunks(batches):
            open_ = np.zeros(rows.num_rows, bool)
            for base, found in samples(data, offsets):
                low = _to_compare(found, *shared.value)[1]
                open_[np.searchsorted(offsets, base + low, "right") - 1] = True
            sums = [None if o else hashlib.sha256(data[a:b].tobytes()).hexdigest()
                    for o, a, b in zip(open_, offsets[:-1], offsets[1:])]
            copy += 1
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:carried], rows.column("text"),
                 pa.array([_chunk_name(data, offsets)] * rows.num_rows, pa.int64()),
                 pa.array([copy] * rows.num_rows, pa.int64()),
                 pa.array(np.diff(offsets)), pa.array(sums, pa.string())],
                names=[*rows.schema.names[:carried], "text", "chunk", "copy", "n_bytes", "kept_sha256"])
    return run


def _second_look(shared, buckets: int, carried: int):
    def run(texts: pa.Table, replies: pa.Table) -> pa.Table:
        own = {c: texts.column(c) for c in texts.column_names[:carried]}
        if not texts.num_rows:
            return pa.table(own | {k: pa.nulls(0, t) for k, t in _RESULT.items()})
        data, offsets = text_bytes(texts.column("text").combine_chunks())
        looked = [(base, *_to_compare(found, *shared.value)) for base, found in samples(data, offsets)]
        names, edges = _by_bucket([names for _, names, _, _ in looked], buckets)
        parts = {r["bucket"]: r["again"] for r in replies.to_pylist()}
        again = []
        for b in np.flatnonzero(np.diff(edges)):
            part = names[edges[b]:edges[b + 1]]
            bits = np.unpackbits(np.frombuffer(parts.get(int(b), b""), np.uint8))
            if not len(part) <= len(bits) < len(part) + 8:
                raise RuntimeError("a chunk of texts was not the same when it was read again")
            again.append(part[bits[:len(part)] > 0])
        again = np.unique(np.concatenate([np.zeros(0, np.uint64), *again]))
        edge = np.zeros(len(data) + 1, np.int32)
        for base, values, low, high in looked:
            hit = np.isin(values, again)
            np.add.at(edge, base + low[hit], 1)
            np.add.at(edge, base + high[hit] + PASSAGE_BYTES, -1)
        return pa.table(own | _finish(data, offsets, np.cumsum(edge[:-1]) > 0))
    return run


def remove_repeats(docs: DataFrame, carry: list[str], text: str = "text") -> DataFrame:
    """Per document row: the ``carry`` columns, ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept_sha256`` and ``kept_text`` once each byte is gone that lies in a passage of 400
    bytes that also starts somewhere else, in the same text or another.

    All copies of a passage go, overlapping ones too; passages do not reach from one text
    into the next. Null texts count as empty. Repeated rows are copies of each other.
    The hash is that of all bytes left; the text lacks characters that were cut in two.

    As in suffix sorting by a difference cover, a sample of positions is compared first
    and tells the order of work for all others: strings get names, triples of names get
    names again, until a name stands for a whole passage. The sample is chosen by
    content, one position in about 64, so that copies sample alike. Samples that occur
    once end the matter for all passages around them; where all copies agree on the
    surroundings one comparison serves for all; only the rest are compared one by one.
    """
    spark = docs.sparkSession
    source = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carry)],
                         F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    cores = materialize(
        source.select("text").mapInArrow(_cores, "core long, whole long, n long").groupBy("core")
        .agg((F.min("whole") < F.max("whole")).alias("mixed"), F.sum("n").alias("n")).where("n > 1").select("core", "mixed"),
        "sampled-passages")
    shared = spark.sparkContext.broadcast(
        (membership_filter(cores, "core"), membership_filter(cores.where("mixed"), "core")))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    carried = [f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    # Names and texts come from two readings of the same rows, so neither is stored.
    replies = (source.mapInArrow(_ask(shared, buckets), "chunk long, bucket long, names binary").groupBy("bucket")
               .applyInArrow(_twice, "chunk long, bucket long, again binary"))
    first = source.mapInArrow(_first_look(shared, len(carry)), ", ".join(
        [*carried, "text string, chunk long, copy long, n_bytes long, kept_sha256 string"]))
    own = [f"c{i}" for i in range(len(carry))]
    first = materialize(first, "texts-to-compare")
    # Chunks of equal content share a name. Each of their texts stands in another chunk
    # too, so all of its passages are repeated and there is nothing left to compare.
    copied = first.groupBy("chunk").agg((F.min("copy") < F.max("copy")).alias("copied")).where("copied").select("chunk")
    gone = first.where("kept_sha256 is null").join(copied, "chunk", "left_semi").select(
        *own, "n_bytes", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
        F.lit(hashlib.sha256().hexdigest()).alias("kept_sha256"), F.lit("").alias("kept_text"))
    single = first.where("kept_sha256 is null").join(copied, "chunk", "left_anti")
    second = single.select(*own, "text", "chunk").groupBy("chunk").cogroup(
        replies.groupBy("chunk")).applyInArrow(_second_look(shared, buckets, len(carry)), ", ".join(
            [*carried, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"]))
    none = F.lit(0).cast("long")
    done = first.where("kept_sha256 is not null").select(
        *own, "n_bytes", none.alias("n_removed"), none.alias("n_spans"), "kept_sha256", F.col("text").alias("kept_text"))
    return done.union(gone).union(second).withColumnsRenamed({f"c{i}": c for i, c in enumerate(carry)})


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without repeated passages, and what they took from it."""
    return remove_repeats(document_table(spark, folder), ["doc_id"]).withColumnRenamed("kept_text", "text")
