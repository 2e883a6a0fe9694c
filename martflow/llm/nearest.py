"""Exact search for the vectors with the highest inner product, by columnar branch and bound."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.shared import document_table, materialize

SCALE = 256  # components are compared as floor(SCALE * x)
BLOCK_VECTORS = 4_096  # candidates that are scanned together
GROUP_BLOCKS = 16  # blocks that a task searches at most
GROUP_QUERIES = 4_096  # queries that a task looks for, about
DIMENSIONS = 16  # dimensions added between two looks at the bounds
_PROBES = 32  # promising candidates scored in full to get a first bound

_BLOCK = "block long, dims int, n int, ids binary, vectors binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scaled vectors as blocks in vertical layout: all first components, then all second
    ones. Vectors that are null or hold anything but finite numbers are left out."""
    done = TaskContext.get().partitionId() << 33
    waiting: dict[int, list] = {}

    def block(dims: int, rows: list) -> pa.RecordBatch:
        nonlocal done
        done += 1
        ids = np.array([r[0] for r in rows], np.int64)
        vectors = np.ascontiguousarray(np.stack([r[1] for r in rows]).T)
        return pa.RecordBatch.from_pylist(
            [{"block": done, "dims": dims, "n": len(ids), "ids": ids.tobytes(), "vectors": vectors.tobytes()}],
            schema=pa.schema([("block", pa.int64()), ("dims", pa.int32()), ("n", pa.int32()),
                              ("ids", pa.binary()), ("vectors", pa.binary())]))

    for batch in batches:
        for key, vector in zip(batch.column("id").to_pylist(), batch.column("vector")):
            if key is None or not vector.is_valid or vector.values.null_count or not len(vector.values):
                continue
            x = np.floor(vector.values.to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
            if np.isfinite(x).all():
                rows = waiting.setdefault(len(x), [])
                rows.append((key, x))
                if len(rows) == BLOCK_VECTORS:
                    yield block(len(x), waiting.pop(len(x)))
    for dims, rows in waiting.items():
        yield block(dims, rows)


def _arrays(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"]).reshape(row["dims"], row["n"])


def _take_queries(every: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors = _arrays(row)
                at = np.flatnonzero(ids % every == 0)
                for i in range(0, len(at), GROUP_QUERIES):
                    part = at[i:i + GROUP_QUERIES]
                    yield pa.RecordBatch.from_pydict({
                        "q_block": [row["block"]], "q_first": [int(part[0])], "q_dims": pa.array([row["dims"]], pa.int32()),
                        "q_n": pa.array([len(part)], pa.int32()), "q_ids": [ids[part].tobytes()],
                        "q_at": [part.astype(np.int64).tobytes()],
                        "q_vectors": [np.ascontiguousarray(vectors[:, part]).tobytes()]})
    return run




def search_block(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, tails: np.ndarray,
                 alive: np.ndarray, floor: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the k best of the candidates ``alive``, or fewer if the rest
    score below ``floor``.

    Scores grow by some dimensions at a time. What the others can still add is at most
    the product of the lengths of the two rests (``tails``), so a candidate that cannot
    reach the k-th best score any more is taken out and costs no further work.
    """
    dims = len(query)
    score = np.zeros(len(alive))
    whole = len(alive) == vectors.shape[1]
    for step, begin in enumerate(range(0, dims, DIMENSIONS)):
        end = min(begin + DIMENSIONS, dims)
        part = vectors[begin:end] if whole else vectors[begin:end, alive]
        score = score + query[begin:end] @ part
        if end == dims:
            break
        if step == 0 and len(alive) > 4 * _PROBES >= 4 * k:
            probe = alive[np.argpartition(-score, _PROBES)[:_PROBES]]
            floor = max(floor, np.sort(query @ vectors[:, probe])[-k])
        rest = np.sqrt(query[end:] @ query[end:]) * tails[step + 1][alive]
        keep = score + rest * (1 + 1e-9) + 1e-6 >= floor
        if not keep.all():
            alive, score, whole = alive[keep], score[keep], False
    keep = score >= floor
    alive, score = alive[keep], score[keep]
    if len(alive) > k:
        cut = score >= np.partition(score, len(score) - k)[len(score) - k]
        alive, score = alive[cut], score[cut]
    order = np.lexsort([ids[alive], -score])[:k]
    return ids[alive[order]], score[order]


_FOUND = {"q_block": pa.int64(), "q_place": pa.int64(), "query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}


def _search(k: int):
    """The k best of some blocks for some queries. What one block gives is the bar for the next."""
    def run(blocks: pa.Table, queries: pa.Table) -> pa.Table:
        best: dict[tuple[int, int], list] = {}
        asked = queries.to_pylist()
        for row in (r for batch in blocks.to_batches() for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            ids, vectors = _arrays(row)
            tails = [np.sqrt((vectors[d:] ** 2).sum(0)) for d in range(0, row["dims"], DIMENSIONS)]
            everyone = np.arange(len(ids))
            for q in (q for q in asked if q["q_dims"] == row["dims"]):
                wanted = np.frombuffer(q["q_vectors"]).reshape(q["q_dims"], q["q_n"])
                names = np.frombuffer(q["q_ids"], np.int64)
                for j, place in enumerate(np.frombuffer(q["q_at"], np.int64)):
                    top = best.setdefault((q["q_block"], int(place)), [int(names[j]), np.zeros(0, np.int64), np.zeros(0)])
                    floor = top[2][-1] if len(top[2]) == k else -np.inf
                    alive = np.delete(everyone, place) if row["block"] == q["q_block"] else everyone
                    found, score = search_block(np.ascontiguousarray(wanted[:, j]), vectors, ids, tails, alive, floor, k)
                    found, score = np.append(top[1], found), np.append(top[2], score)
                    order = np.lexsort([found, -score])[:k]
                    top[1:] = found[order], score[order]
        rows = [(block, place, query, int(v), int(x)) for (block, place), (query, found, score) in best.items()
                for v, x in zip(found, score)]
        return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(_FOUND.items())})
    return run


def nearest_vectors(vectors: DataFrame, k: int = 5, every: int = 50, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    Queries are the rows whose ``key`` is divisible by ``every``; candidates are all
    other rows, repeated ones included. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, with ties to the smaller id. Components count as
    ``floor(256 * x)``; sums are exact up to 2**53. A row without a key, or whose vector
    is null, empty or not finite throughout, takes no part; vectors of different lengths
    are not compared. Repeated queries each get their own ranks.

    Candidates and queries are dealt into numbered groups. Each pair of groups is one task,
    of bounded size however many vectors there are, and returns only the best few of each
    query.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    parts = max(1, -(-rows.count() // BLOCK_VECTORS))
    blocks = materialize(rows.repartition(parts).mapInArrow(_pack, _BLOCK), "vector-blocks")
    queries = materialize(blocks.mapInArrow(
        _take_queries(every), "q_block long, q_first long, q_dims int, q_n int, q_ids binary, q_at binary, q_vectors binary"),
        "query-blocks")
    # The upper bits of a block's number count from 0 to the number of parts.
    wide = max(-(-parts // GROUP_BLOCKS), min(parts, vectors.sparkSession.sparkContext.defaultParallelism))
    deep = max(1, -(-(queries.agg(F.sum("q_n")).first()[0] or 0) // GROUP_QUERIES))

    def dealt(rows: DataFrame, block: str, own: int, others: int, step: tuple[int, int]) -> DataFrame:
        """One copy of each row for every group of the other side."""
        mine = F.pmod(F.shiftright(block, 33), F.lit(own)) * step[0]
        tile = F.explode(F.transform(F.sequence(F.lit(0), F.lit(others - 1)), lambda other: mine + other * step[1]))
        return rows.withColumn("tile", tile).repartition(2 * wide * deep, "tile")

    candidates = dealt(blocks, "block", wide, deep, (deep, 1))
    wanted = dealt(queries, "q_block", deep, wide, (1, deep))
    found = candidates.groupBy("tile").cogroup(wanted.groupBy("tile")).applyInArrow(
        _search(k), "q_block long, q_place long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("q_block", "q_place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return nearest_vectors(document_table(spark, folder, "embeddings"))
