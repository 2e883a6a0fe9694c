"""Finding passages of benchmark items in documents by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.shared import (ALNUM_WORD, Words, chunks, document_table, in_filter,
                                 materialize, membership_filter, mix, nested)

PASSAGE_WORDS = 10  # a shared run of this many words is a hit
GRAM_WORDS = 5  # words of one fingerprint
SALTS = 32  # parts of the rows that share one very common passage

_ITEM = "item_row long, item_id string, fingerprints array<long>, windows array<long>, length int"
_FOUND = ("row_id long, n_words long, "
          "candidates array<struct<start:int, length:int, window:long>>")


def _select(grams: np.ndarray, valid: np.ndarray, width: int) -> np.ndarray:
    """Winnowing: positions that hold the smallest gram of some ``width`` neighbours."""
    at = np.flatnonzero(valid)
    best, where = grams[at], at.copy()
    for i in range(1, width):
        other = grams[at + i]
        less = other < best
        best[less], where[less] = other[less], at[less] + i
    return np.unique(where)


def _passages(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, which are whole, and the positions of
    the fingerprints. A shorter run than a full passage is its own fingerprint."""
    windows, whole = words.grams(length)
    windows = mix(windows, np.uint64(length))
    if length < PASSAGE_WORDS:
        return windows, whole, np.flatnonzero(whole)
    grams, _ = words.grams(GRAM_WORDS)
    return windows, whole, _select(grams, whole, PASSAGE_WORDS - GRAM_WORDS + 1)


def _fingerprints(words: Words, length: int, windows: np.ndarray, at: np.ndarray) -> np.ndarray:
    return windows[at] if length < PASSAGE_WORDS else words.grams(GRAM_WORDS)[0][at]


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done = TaskContext.get().partitionId() << 33
    for rows, data, offsets in chunks(batches):
        for i in range(rows.num_rows):
            words = Words(data[offsets[i]:offsets[i + 1]],
                          np.array([0, offsets[i + 1] - offsets[i]]), ALNUM_WORD)
            if not len(words.hash):
                continue
            length = min(PASSAGE_WORDS, len(words.hash))
            windows, whole, at = _passages(words, length)
            done += 1
            yield pa.RecordBatch.from_pylist([{
                "item_row": done, "item_id": rows.column("item_id")[i].as_py(),
                "fingerprints": _fingerprints(words, length, windows, at).view(np.int64),
                "windows": np.unique(windows[whole]).view(np.int64), "length": length,
            }], schema=pa.schema([("item_row", pa.int64()), ("item_id", pa.string()),
                                  ("fingerprints", pa.list_(pa.int64())),
                                  ("windows", pa.list_(pa.int64())), ("length", pa.int32())]))


def _document_candidates(known, lengths: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = TaskContext.get().partitionId() << 33
        bits = known.value
        for rows, data, offsets in chunks(batches):
            words = Words(data, offsets, ALNUM_WORD)
            starts, sizes, hashes = [], [], []
            for length in lengths:
                windows, whole, at = _passages(words, length)
                at = at[in_filter(bits, _fingerprints(words, length, windows, at))]
                # Extend: every passage of this length around a known fingerprint.
                reach = PASSAGE_WORDS - GRAM_WORDS if length == PASSAGE_WORDS else 0
                around = np.unique(at[:, None] - np.arange(reach + 1))
                around = around[around >= 0]
                around = around[whole[around]]
                starts.append(around)
                sizes.append(np.full(len(around), length, np.int32))
                hashes.append(windows[around])
            starts, sizes = np.concatenate(starts), np.concatenate(sizes)
            order = np.argsort(starts, kind="stable")
            starts, sizes = starts[order], sizes[order]
            hashes = np.concatenate(hashes)[order]
            text = np.searchsorted(words.first, starts, "right") - 1
            found = pa.StructArray.from_arrays(
                [pa.array((starts - words.first[text]).astype(np.int32)), pa.array(sizes),
                 pa.array(hashes.view(np.int64))], ["start", "length", "window"])
            row_id = pa.array(done + np.arange(rows.num_rows))
            done += rows.num_rows
            yield pa.RecordBatch.from_arrays(
                [rows.column(i) for i in range(rows.num_columns - 1)]
                + [row_id, pa.array(words.counts()),
                   nested(found, np.bincount(text, minlength=rows.num_rows))],
                names=rows.schema.names[:-1] + ["row_id", "n_words", "candidates"])
    return run


def find_passages(docs: DataFrame, items: DataFrame, carry: list[str],
                  text: str = "text") -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    ``items`` has ``item_id`` and ``text``. Texts are compared by their lower-case
    words of letters and digits; a passage is ten consecutive words of an item, or
    the whole item if it has fewer. Both sides keep the smallest five-word hash of
    every six neighbours, which leaves at least one in each shared passage. Known
    fingerprints are extended to the passages around them, and an exact join on
    passages confirms these and names their items.

    Returns one row per document row: the ``carry`` columns, ``n_words``, ``spans``
    (start and end word of each hit run), ``n_hit``, ``item_ids`` (sorted, distinct) and
    ``leaks``: whether it holds a passage of ten words, or one shorter item fills more
    than half of it. A short item may be a common phrase, which alone says little.
    Null and empty texts have no words; repeated rows each get their own result;
    an item without an id marks words but is not named. Other columns are ignored.
    """
    spark = docs.sparkSession
    bench = materialize(
        items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_item_windows, _ITEM), "benchmark-passages")
    lengths = sorted(r[0] for r in bench.select("length").distinct().collect())  # ten at most
    known = spark.sparkContext.broadcast(
        membership_filter(bench.select(F.explode("fingerprints").alias("f")), "f"))

    columns = [F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]
    source = docs.select(*columns, F.col(text).cast("string").alias("text"))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    found = materialize(
        source.mapInArrow(_document_candidates(known, lengths or [PASSAGE_WORDS]),
                          f"{kept}, {_FOUND}"), "document-passages")

    candidates = (found.where(F.size("candidates") > 0)
                  .select("row_id", F.explode("candidates").alias("c")).select("row_id", "c.*")
                  .withColumn("salt", F.pmod(F.xxhash64("row_id"), F.lit(SALTS))))
    # One row per passage text: how often items share it does not multiply the documents.
    passages = (bench.select(F.explode("windows").alias("window"), "item_id")
                .groupBy("window").agg(F.collect_set("item_id").alias("ids"))
                .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    hits = candidates.join(passages.withColumn("salt", F.col("salt").cast("long")), ["window", "salt"])
    filled = F.lit(0).cast("long")
    if lengths and lengths[0] < PASSAGE_WORDS:
        # Words that one item covers: its places may overlap.
        item = Window.partitionBy("row_id", "window")
        hits = hits.withColumn("fresh", F.least("length", F.lead("start").over(item.orderBy("start")) - F.col("start")))
        filled = F.sum("fresh").over(item)
    hits = (hits.withColumn("filled", filled).groupBy("row_id")
            .agg(F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("runs"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("item_ids"),
                 F.max("length").alias("longest"), F.max("filled").alias("filled")))
    merged = """aggregate(runs, cast(array() as array<struct<start:int,end:int>>), (done, r) ->
        if(size(done) > 0 and r.start <= element_at(done, -1).end,
           concat(slice(done, 1, size(done) - 1), array(named_struct(
               'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, r.end)))),
           concat(done, array(r))))"""
    hits = hits.select("row_id", F.expr(merged).alias("spans"), "item_ids", "longest", "filled")
    joined = found.drop("candidates").join(hits, "row_id", "left")
    return joined.select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(carry)], "n_words",
        F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("spans"),
        F.coalesce(F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.expr("cast(array() as array<string>)")).alias("item_ids"),
        F.coalesce((F.col("longest") >= PASSAGE_WORDS) | (2 * F.col("filled") > F.col("n_words")), F.lit(False)).alias("leaks"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = find_passages(document_table(spark, folder), document_table(spark, folder, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
