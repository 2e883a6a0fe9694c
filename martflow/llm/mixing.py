"""Mixing the documents of several sources to target weights, in blocks, by proportionate
fair scheduling. Built-in column functions only."""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.shared import document_table, materialize

BLOCK_DOCS = 16  # documents of one source that stay together
PERIOD = 10_000  # slots after which the schedule repeats; weights are parts of it
MAX_SOURCES = 1_000  # sources with this part of all weight are scheduled one by one, the rest in a pool
FLATTEN = 0.7  # a source's weight is its number of documents to this power
_BUCKET_DOCS = 4_096  # documents that are numbered together


def target_weights(docs: DataFrame, source: str = "source", flatten: float = FLATTEN,
                   period: int = PERIOD) -> dict[str, int]:
    """Weights that lift small sources, as whole parts of ``period``. Sources with less than
    one part in ``MAX_SOURCES`` of all weight, and null ones, are pooled under the empty
    name, which has the sum of their weights."""
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    sizes = docs.groupBy(name.alias("name")).agg(F.pow(F.count(F.lit(1)), F.lit(flatten)).alias("weight"))
    total = sizes.agg(F.sum("weight")).first()[0] or 0
    alone = (F.col("name") != "") & (F.col("weight") * MAX_SOURCES >= total)
    pooled = F.when(alone, F.col("name")).otherwise("")
    rows = sizes.groupBy(pooled.alias("name")).agg(F.sum("weight").alias("weight")).collect()
    return whole_parts({r["name"]: r["weight"] for r in rows}, period)


def whole_parts(weights: dict[str, float], period: int = PERIOD) -> dict[str, int]:
    """Weights scaled to whole numbers, one at least, that add up to ``period``."""
    parts, rest = {}, dict(weights)
    while rest:
        spare, total = period - len(parts), sum(rest.values())
        least = [k for k, w in rest.items() if spare * w < total]
        if not least:
            break
        for k in least:
            parts[k] = 1
            del rest[k]
    exact = {k: spare * w / total for k, w in rest.items()}
    parts.update({k: int(x) for k, x in exact.items()})
    by_rest = sorted(exact, key=lambda k: (-(exact[k] % 1), k))
    for k in by_rest[:period - sum(parts.values())]:
        parts[k] += 1
    return parts


def block_slots(weights: dict[str, int]) -> dict[str, list[int]]:
    """The slot of each source's 1st, 2nd, ... block within one period.

    Block j of a source with weight w is released at floor(j * period / w) and due at
    ceil((j + 1) * period / w); each slot takes the released block that is due first.
    All blocks meet their deadlines, so at any time each source is less than one block
    away from its share, and a period ends with all shares exact.
    """
    period = sum(weights.values())
    slots: dict[str, list[int]] = {k: [] for k in weights}
    waiting = [(0, k) for k in sorted(weights)]
    due: list[tuple[int, str]] = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, k = heapq.heappop(waiting)
            heapq.heappush(due, (-(-(len(slots[k]) + 1) * period // weights[k]), k))
        _, k = heapq.heappop(due)
        slots[k].append(slot)
        if len(slots[k]) < weights[k]:
            heapq.heappush(waiting, (len(slots[k]) * period // weights[k], k))
    return slots


def shared_turns(weights: dict[int, int]) -> dict[int, list[tuple[int, int, int]]]:
    """Steps that lead from a key's 1st, 2nd, ... turn to its place among the turns of all.

    The two lightest keys are merged until one is left. A merge of weights a and b gives
    the first floor(n * a / (a + b) + 1/2) of its first n turns and the second the others,
    so turn i of a key of weight w is turn ((2i + 1)(a + b) - first) div 2w of both. Each
    place is taken once, and each key stays less than two turns from its share, however
    many keys there are.
    """
    heap = [(w, i) for i, w in enumerate(weights.values())]
    heapq.heapify(heap)
    up: dict[int, tuple[int, tuple[int, int, int]]] = {}
    for node in range(len(heap), 2 * len(heap) - 1):
        (a, i), (b, j) = heapq.heappop(heap), heapq.heappop(heap)
        up[i], up[j] = (node, (a, a + b, 1)), (node, (b, a + b, 0))
        heapq.heappush(heap, (a + b, node))
    steps = {}
    for at, key in enumerate(weights):
        steps[key] = []
        while at in up:
            at, step = up[at]
            steps[key].append(step)
    return steps


def _numbered(rows: DataFrame, group: str, order: str, about: DataFrame | None = None) -> DataFrame:
    """``rows`` with their number ``at`` within the group, and what ``about`` says of it.
    A group is numbered bucket by bucket, so no task holds a whole one."""
    sizes = rows.groupBy(group, "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.selectExpr(
        group, "bucket", f"coalesce(sum(n) over (partition by {group} order by bucket"
        " rows between unbounded preceding and 1 preceding), 0) as earlier")
    if about is not None:
        before = before.join(about, group, "left")
    return rows.join(before, [group, "bucket"]).selectExpr(
        "*", f"earlier + row_number() over (partition by {group}, bucket order by {order}) - 1 as at").drop("earlier", "bucket")


def _pool(names: DataFrame, buckets: int, flatten: float) -> DataFrame | None:
    """How the sources of the pool take turns; nothing if there are fewer than two.

    Sources of equal size have equal weights and go round by ``rank``; the sizes, of
    which there are few, take turns by weight.
    """
    members = names.groupBy("name").agg(F.count(F.lit(1)).alias("size"))
    sizes = {r["size"]: r["count"] for r in members.groupBy("size").count().collect()}
    if sum(sizes.values()) < 2:
        return None
    steps = shared_turns({n: max(1, round(1000 * m * n ** flatten)) for n, m in sorted(sizes.items())})
    turns = names.sparkSession.createDataFrame(
        [(n, sizes[n], s) for n, s in steps.items()],
        "size long, members long, steps array<struct<own:long,both:long,first:int>>")
    ranked = _numbered(members.withColumn("bucket", F.pmod(F.hash("name"), F.lit(buckets))), "size", "name")
    return ranked.withColumnRenamed("at", "rank").join(turns, "size").drop("size")


def mix_sources(docs: DataFrame, weights: dict[str, int], source: str = "source", key: str = "doc_id",
                block_docs: int = BLOCK_DOCS, flatten: float = FLATTEN) -> DataFrame:
    """``docs`` with ``mix_block`` (number of the block within its source), ``mix_slot``
    (place of the block in the mixture) and ``mix_position``; sorting by the last one
    gives the mixture.

    Every row appears once. While all sources last, each is less than a block from its
    share; when one runs out, its slots stay empty and the others go on in proportion.
    Sources without a weight, and rows without a source, form a pool that has the weight
    of the empty name, or one if there is none. Within the pool each source has its number
    of documents to the power ``flatten`` as its weight, and is less than three blocks from
    its share. Within a source the order is a fixed shuffle by ``key``; repeated and null
    keys are placed next to each other. Existing columns of the three names are replaced.
    """
    weights = {**weights, **({} if "" in weights else {"": 1})}
    slots, period = block_slots(weights), sum(weights.values())
    own = docs.drop("mix_block", "mix_slot", "mix_position")
    names = F.from_json(F.lit(json.dumps({k: w for k, w in weights.items()})), "map<string,int>")
    places = F.from_json(F.lit(json.dumps(slots)), "map<string,array<int>>")
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    buckets = max(1, -(-own.count() // _BUCKET_DOCS))
    spread = F.xxhash64(F.col(key).cast("string"))
    placed = own.select(F.struct("*").alias("row"), name.alias("name"), spread.alias("shuffled"),
                        F.pmod(F.hash(spread), F.lit(buckets)).alias("bucket"))
    alone = (F.col("name") != "") & F.map_contains_key(names, F.col("name"))
    pool = _pool(placed.where(~alone).select("name"), buckets, flatten)
    numbered = _numbered(placed, "name", "shuffled", pool).withColumn("block", F.expr(f"at div {block_docs}"))
    turn = F.col("block")
    if pool is not None:
        turn = F.when(alone, turn).otherwise(F.expr(
            "aggregate(steps, block * members + rank, (i, s) ->"
            " (cast(2 * i + 1 as decimal(19,0)) * cast(s.both as decimal(18,0)) - s.first) div (2 * s.own))"))
    group = F.when(alone, F.col("name")).otherwise("")
    placed = numbered.select("row", "at", "block", turn.alias("turn"), group.alias("name"))
    weight = F.element_at(names, F.col("name"))
    slot = (F.col("turn") / weight).cast("long") * period + F.get(
        F.element_at(places, F.col("name")), F.pmod("turn", weight).cast("int"))
    return placed.select("row.*", F.col("block").alias("mix_block"), slot.alias("mix_slot"),
                         (slot * block_docs + F.col("at") % block_docs).alias("mix_position"))


def mixing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in a mixture that lifts small sources."""
    docs = document_table(spark, folder).select("doc_id", "source")
    return mix_sources(docs, target_weights(docs))
