"""Pieces that several corpus operators share: tables on shared storage, fixed-size
membership filters and word hashes computed over whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.session import new_work_dir

# Bytes of text that one round of array work covers; its arrays take about 50 times that.
CHUNK_BYTES = 1 << 20

# A filter has this many bits however much data it describes: 16 MB to broadcast. A
# fuller filter lets more rows through to the exact join behind it, never fewer.
FILTER_BITS = 1 << 27
_BITS_PER_ROW = 32768


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The result no longer depends on executors that held its shuffle files. The
    folder is removed when the session's JVM ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def document_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def membership_filter(df: DataFrame, column: str) -> np.ndarray:
    """Bits of a fixed-size filter over a bigint column, for use inside tasks."""
    slot = F.expr(f"pmod({column}, {FILTER_BITS}L)")
    rows = (df.select(slot.alias("slot"))
            .groupBy(F.expr(f"slot div {_BITS_PER_ROW}").alias("part"))
            .agg(F.bitmap_construct_agg(F.col("slot") % _BITS_PER_ROW).alias("bits"))
            .collect())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows:
        at = row["part"] * (_BITS_PER_ROW // 8)
        bits[at:at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bits


def in_filter(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which int64/uint64 ``values`` may be members (no member is missed)."""
    slot = values.view(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (bits[(slot >> np.uint64(3)).astype(np.int64)]
            >> (slot & np.uint64(7)).astype(np.uint8)) & 1 != 0


# ---------------------------------------------------------------- words as arrays

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = {"n": 0}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _powers["n"] < n:
        size = max(n, CHUNK_BYTES * 2)
        up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        tables = np.multiply.accumulate(up), np.multiply.accumulate(down)
        if n > CHUNK_BYTES * 2:  # one very long text: do not keep its tables
            return tables
        _powers.update(n=size, tables=tables)
    return _powers["tables"]


def mix(a: np.ndarray, b: np.ndarray | int = 0) -> np.ndarray:
    """Order-dependent 64-bit hash of two hashes."""
    with np.errstate(over="ignore"):
        x = a * np.uint64(0xBF58476D1CE4E5B9) + b
        x ^= x >> np.uint64(31)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(29)
    return x


def byte_classes(keep) -> np.ndarray:
    return np.array([bool(keep(b)) for b in range(256)])


# Anything but white space of the ASCII range.
SPACED_WORD = byte_classes(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Letters and digits; every non-ASCII character counts as a letter.
ALNUM_WORD = byte_classes(lambda b: b >= 0x80 or chr(b).isalnum())
# A-Z count as a-z; each byte value has a fixed random weight.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_WEIGHT = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]


class Words:
    """The words of some consecutive texts: ``start`` and ``end`` (byte positions in
    ``data``) and ``hash`` per word; ``first[i]:first[i + 1]`` are those of text i."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray):
        inside = word_byte[data]
        before, after = np.empty_like(inside), np.empty_like(inside)
        if len(data):
            before[0], before[1:] = False, inside[:-1]
            after[-1], after[:-1] = False, inside[1:]
            edges = offsets[(offsets > 0) & (offsets < len(data))]
            before[edges], after[edges - 1] = False, False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.data = data

    @cached_property
    def hash(self) -> np.ndarray:
        size = len(self.data)
        up, down = _power_tables(size + 1)
        with np.errstate(over="ignore"):
            total = np.zeros(size + 1, np.uint64)
            np.cumsum(_WEIGHT[self.data] * up[:size], out=total[1:])
            return mix((total[self.end] - total[self.start]) * down[self.start],
                       (self.end - self.start).astype(np.uint64))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of n consecutive words by the position of the first, and which
        positions hold a gram that stays within its text."""
        size = len(self.hash)
        left = np.repeat(self.first[1:], self.counts()) - np.arange(size)
        out = self.hash.copy()
        for i in range(1, n):
            out[:max(size - i, 0)] = mix(out[:max(size - i, 0)], self.hash[i:])
        return out, left >= n


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts (null: empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in runs of about ``size`` bytes of text (a longer text comes alone):
    the rows, their bytes and the offsets of their texts."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            yield (batch.slice(row, stop - row), data[offsets[row]:offsets[stop]],
                   offsets[row:stop + 1] - offsets[row])
            row = stop


def nested(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """A list column whose row i takes the next ``counts[i]`` values."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)


def labelled_sample(df: DataFrame, rows: int, key: str = "text") -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer, chosen by a hash of
    ``key``: a bounded sample to fit a classifier on, the same on every run."""
    share = rows / max(df.count(), 1)
    if share >= 1:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))


def sample_labels(labels: DataFrame, label: str, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of each class (0 and 1) of ``label``, or all if it has fewer: a
    bounded sample of ``key`` and ``label`` to fit a classifier on, the same on every run.

    It is small enough to broadcast, so only the texts of its rows have to be moved.
    """
    known = labels.select(F.col(f"`{key}`").alias(key), F.col(f"`{label}`").cast("int").alias(label)).dropna()
    sizes = known.agg(*[F.count_if(F.col(label) == c) for c in (0, 1)]).first()
    ranges = 1 << 30
    chance = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(ranges))
    share = F.when(F.col(label) == 1, int(rows / max(sizes[1], rows) * ranges)).when(
        F.col(label) == 0, int(rows / max(sizes[0], rows) * ranges))
    return known.where(chance < share)


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by its key's text; null for a null key."""
    return F.crc32(F.col(key).cast("string")) % folds
