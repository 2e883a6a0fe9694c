"""Groups of documents with similar word shingles, by an exact join in Jaccard distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.components import connected_components
from martflow.llm.shared import (SPACED_WORD, Words, chunks, document_table, in_filter, materialize,
                                 membership_filter, mix, nested)

REGION_SHINGLES = 4_000_000  # of the documents compared in one task
PIVOTS = 4  # documents that split a larger region
SPLITS = 2  # times a region is split by pivots before it is split in blocks
_SALTS = 32

# A set in a region: how many shingles it has, the keys it shares, shingles others may hold.
_MEMBER = ["region", "set_id", "size", "keys", "shingles"]
_MEMBER_SCHEMA = "region long, set_id long, size long, keys array<long>, shingles array<long>"

# Shingles are counted in this many slots, at one byte each when broadcast. Shingles that
# share a slot share a count, which makes an order less apt but never wrong.
_SLOT_BITS = 24
_PART_BITS = 14  # slots counted in one group
_SHORT = np.uint64(24)  # bits that keys and names of sets do without where only their number matters
_NEED = (1 << 23) - 1  # the most keys a partner can be asked to share


def _distinct(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort([values, owner])
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], owner[new]


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and the text of each. A text with
    fewer words than a shingle has one of all its words."""
    grams, whole = words.grams(size)
    owner, counts = words.owner(), words.counts()
    values, of = [grams[whole]], [owner[whole]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        values.append(mix(words.grams(n)[0][words.first[short]], np.uint64(n)))
        of.append(short)
    return _distinct(np.concatenate(values), np.concatenate(of))


def _slots(values: np.ndarray) -> np.ndarray:
    return (mix(values, np.uint64(3)) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _size_classes(percent: int) -> np.ndarray:
    """The least size of each class, such that a set and one ``percent`` alike are of the
    same class or of neighbouring ones."""
    least = [1]
    while least[-1] < 1 << 40:
        least.append(max(least[-1] + 1, least[-1] * 100 // percent))
    return np.array(least)


def region_keys(values: np.ndarray, owner: np.ndarray, sets: int, percent: int,
                levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys through which any two different sets that are ``percent`` alike meet.

    With all shingles in one order, the first ones of each set suffice: as many as can be
    missing from the other set, and as many more as the two then surely share. Rare
    shingles come first, by the ``levels`` of their slots, so that passages many texts
    share bring few sets together. A key is such a shingle with the size class of the
    smaller set of a pair. Set i is the smaller one in group 2 i and the larger one in
    group 2 i + 1. Returned are the keys, their groups, and how many keys of each group
    a partner shares at least.
    """
    size = np.bincount(owner, minlength=sets)
    fewest = -(-size * percent // 100)
    place = (levels[_slots(values)].astype(np.uint64) << np.uint64(56)) | (mix(values, np.uint64(4)) >> np.uint64(8))
    order = np.lexsort([place, owner])
    rank = np.arange(len(values)) - np.repeat(np.cumsum(size) - size, size)
    least = _size_classes(percent)
    own = np.searchsorted(least, size, "right") - 1
    keys, groups, need = [], [], np.ones(2 * sets, np.int64)
    for larger in (0, 1):
        joined = np.maximum(own - larger, 0)
        shared = 1 + least[joined] * percent // 5000
        use = size * (100 - percent) >= percent
        if larger:
            use &= fewest < least[own]
        first = order[rank < np.repeat(np.where(use, size - fewest + shared, 0), size)]
        keys.append(mix(values[first], joined[owner[first]].astype(np.uint64)))
        groups.append(2 * owner[first] + larger)
        need[larger::2] = shared
    keys, groups = np.concatenate(keys), np.concatenate(groups)
    order = np.argsort(groups, kind="stable")
    return keys[order], groups[order], need


def _set_ids(values: np.ndarray, owner: np.ndarray, sets: int) -> np.ndarray:
    ids = np.zeros(sets, np.uint64)
    np.add.at(ids, owner, mix(values, np.uint64(5)))
    return mix(ids, np.bincount(owner, minlength=sets).astype(np.uint64))


def _slots_by_part(size: int):
    """The slot of every shingle, as two bytes within its part of the slots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in chunks(batches):
            slots = np.sort(_slots(shingle_sets(Words(data, offsets, SPACED_WORD), size)[0]))
            parts, starts = np.unique(slots >> _PART_BITS, return_index=True)
            within = np.split((slots & ((1 << _PART_BITS) - 1)).astype(np.uint16), starts[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.int32()), pa.array([w.tobytes() for w in within[:len(parts)]], pa.binary())], names=["part", "slots"])
    return run


def _levels_of_part(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _PART_BITS, np.int64)
    for batch in batches:
        slots = np.frombuffer(b"".join(batch.column("slots").to_pylist()), np.uint16)
        counts += np.bincount(slots, minlength=len(counts))
    levels = np.minimum(4 * np.log2(np.maximum(counts, 1)), 255).astype(np.uint8)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([levels.tobytes()])], names=["part", "levels"])


def frequency_levels(source: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each slot are, on a scale of logarithms: 16 MB for any corpus."""
    levels = np.zeros((1 << _SLOT_BITS - _PART_BITS, 1 << _PART_BITS), np.uint8)
    for row in (source.select("text").mapInArrow(_slots_by_part(size), "part int, slots binary")
                .groupBy("part").applyInArrow(_levels_of_part, "part int, levels binary").collect()):
        levels[row["part"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.reshape(-1)


def _keys(size: int, percent: int, levels):
    """The keys of every set. ``side`` holds the first 40 bits of its id, whether it is the
    larger set of a pair (one bit), and how many keys a partner shares at least (23 bits)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            values, owner = shingle_sets(Words(data, offsets, SPACED_WORD), size)
            keys, groups, need = region_keys(values, owner, rows.num_rows, percent, levels.value)
            sides = np.repeat((_set_ids(values, owner, rows.num_rows) >> _SHORT) << _SHORT, 2)
            sides |= np.minimum(need, _NEED).astype(np.uint64)
            sides[1::2] |= np.uint64(_NEED + 1)
            yield pa.RecordBatch.from_arrays([pa.array(((keys << _SHORT) >> _SHORT).view(np.int64)),
                                              pa.array(sides[groups].view(np.int64))], names=["key", "side"])
    return run


def _met_sets(source: DataFrame, size: int, percent: int, levels) -> DataFrame:
    """Links (``part_id``, ``first``) that connect all sets which may be alike, by the first
    40 bits of their ids: those that share enough keys with others.

    Keys are counted where they meet and not looked up in a filter: a set has so many that
    the errors of any filter of fixed size would soon let every set through.
    """
    part = F.shiftrightunsigned("side", int(_SHORT))
    keys = source.select("text").mapInArrow(_keys(size, percent, levels), "key long, side long")
    same_key = Window.partitionBy("key")
    shared = materialize(keys.select("key", "side", F.min(part).over(same_key).alias("low"), F.max(part).over(same_key).alias("high"))
                         .where("low < high").select("key", "side").distinct(), "shared-keys")
    enough = shared.groupBy("side").count().where(F.col("count") >= F.col("side").bitwiseAND(_NEED)).select("side")
    by_key = shared.join(enough, "side", "left_semi").select("key", part.alias("part_id"))
    first = by_key.groupBy("key").agg(F.min("part_id").alias("first"), F.max("part_id").alias("last")).where("first < last")
    return by_key.join(first, "key").where("part_id != first").select("part_id", "first").distinct()


def _members(size: int, percent: int, levels, met, carried: int):
    """The set of each text; keys and shingles only of those that may have ``met`` others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            n = rows.num_rows
            values, owner = shingle_sets(Words(data, offsets, SPACED_WORD), size)
            ids, sizes = _set_ids(values, owner, n), np.bincount(owner, minlength=n)
            open_sets = in_filter(met.value, ids >> _SHORT) & (sizes > 0)
            kept = open_sets[owner]
            # Keys are needed for open sets only, so they are found among their shingles.
            number = np.cumsum(open_sets) - 1
            keys, groups, _ = region_keys(values[kept], number[owner[kept]], int(open_sets.sum()), percent, levels.value)
            hits = np.zeros(n, np.int64)
            hits[open_sets] = np.bincount(groups // 2, minlength=int(open_sets.sum()))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:carried], pa.array(ids.view(np.int64)), pa.array(sizes),
                 nested(pa.array(keys.view(np.int64)), hits),
                 nested(pa.array(values[kept].view(np.int64)), np.where(open_sets, sizes, 0))],
                names=[*rows.schema.names[:carried], "set_id", "n_shingles", "keys", "shingles"])
    return run


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy().view(np.uint64), sizes


def _common_shingles(shared):
    """Leave only shingles that other sets may hold too; ``size`` keeps the full number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, sizes = _flat(batch.column("shingles"))
            kept = in_filter(shared.value, values)
            owner = np.repeat(np.arange(len(sizes)), sizes)[kept]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], nested(pa.array(values[kept].view(np.int64)), np.bincount(owner, minlength=len(sizes)))],
                names=_MEMBER)
    return run


def _by_pivots(percent: int):
    """Give each set to the region of its nearest pivot, and to others near the border.

    If x lies in the region of p and y is within the distance e of x, then y is at most
    2 e farther from p than from its own pivot; all such sets are copied into the region.
    """
    window = 2 * (1 - percent / 100) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, sizes = _flat(batch.column("shingles"))
            begin, rows, places = np.cumsum(sizes) - sizes, [], []
            full = batch.column("size").to_pylist()
            for i, pivots in enumerate(batch.column("pivots")):
                own, distance = values[begin[i]:begin[i] + sizes[i]], []
                for pivot in pivots:
                    other = pivot["shingles"].values.to_numpy().view(np.uint64)
                    common = len(np.intersect1d(own, other, assume_unique=True))
                    distance.append(1 - common / (full[i] + pivot["size"].as_py() - common))
                near = np.flatnonzero(np.array(distance) <= min(distance) + window)
                rows += [i] * len(near)
                places += near.tolist()
            taken = batch.select(_MEMBER).take(pa.array(rows, pa.int64()))
            region = mix(taken.column("region").to_numpy().view(np.uint64), np.array(places, np.uint64) + np.uint64(1))
            yield pa.RecordBatch.from_arrays([pa.array(region.view(np.int64)), *taken.columns[1:]], names=_MEMBER)
    return run


def link_region(values: np.ndarray, sizes: np.ndarray, full: np.ndarray, keys: np.ndarray, of: np.ndarray,
                percent: int) -> np.ndarray:
    """For each of some sets the first one it is connected to by links, itself included.

    Set i has ``full[i]`` shingles, of which the next ``sizes[i]`` values may be in others
    too. Only sets that share one of the ``keys`` (of set ``of``) can be linked.
    """
    n, label = len(sizes), np.arange(len(sizes))
    begin = np.cumsum(sizes) - sizes
    names, number = np.unique(values, return_inverse=True)
    mark = np.zeros(len(names), bool)
    order = np.argsort(keys, kind="stable")
    keys, of = keys[order], of[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    stops = np.append(starts[1:], len(keys))
    many = stops - starts > 1
    groups = sorted(zip(starts[many], stops[many]), key=lambda g: g[0] - g[1])
    tested: set[tuple[int, int]] = set()
    for start, stop in groups:
        members = np.unique(of[start:stop])
        while len(members) > 1:
            pivot, members = members[0], members[1:]
            others = members[label[members] != label[pivot]]
            if len(others) <= 8:
                others = np.array([o for o in others.tolist() if (int(pivot), o) not in tested], np.int64)
                tested.update((int(pivot), o) for o in others.tolist())
            if not len(others):
                if (label[members] == label[pivot]).all() and len(np.unique(label[members])) == 1:
                    break
                continue
            mark[number[begin[pivot]:begin[pivot] + sizes[pivot]]] = True
            size = sizes[others]
            first = np.cumsum(size) - size
            at = np.arange(size.sum()) - np.repeat(first, size) + np.repeat(begin[others], size)
            total = np.concatenate([[0], np.cumsum(mark[number[at]])])
            common = total[first + size] - total[first]
            mark[number[begin[pivot]:begin[pivot] + sizes[pivot]]] = False
            linked = others[100 * common >= percent * (full[pivot] + full[others] - common)]
            if len(linked):
                joined = np.unique(np.append(label[linked], label[pivot]))
                label[np.isin(label, joined)] = joined[0]
    return label


def _links(percent: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("set_id")
        ids = group.column("set_id").to_numpy()
        values, sizes = _flat(group.column("shingles"))
        keys, counts = _flat(group.column("keys"))
        label = link_region(values, sizes, group.column("size").to_numpy(), keys, np.repeat(np.arange(len(ids)), counts), percent)
        joined = label != np.arange(len(ids))
        return pa.table({"a": ids[joined], "b": ids[label[joined]]})
    return run


def _split_by_pivots(members: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    salt = F.pmod(F.xxhash64("set_id"), F.lit(_SALTS))
    return (members.withColumn("salt", salt).join(pivots, ["region", "salt"]).select(*_MEMBER, "pivots")
            .mapInArrow(_by_pivots(percent), _MEMBER_SCHEMA))


def _pivots(members: DataFrame, level: int) -> DataFrame:
    place = F.pmod(F.xxhash64("set_id", F.lit(level)), F.lit(PIVOTS))
    return (members.groupBy("region", place.alias("place"))
            .agg(F.min_by(F.struct("size", "shingles"), "set_id").alias("pivot"))
            .groupBy("region").agg(F.collect_list("pivot").alias("pivots"))
            .withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SALTS - 1).cast("long")))))


def _large(members: DataFrame) -> DataFrame:
    return materialize(members.groupBy("region").agg(F.sum(F.size("shingles").cast("long")).alias("total"))
                       .where(F.col("total") > REGION_SHINGLES), "large-regions")


def _regions(sets: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """The sets of each region, with regions too large for one task split: around pivots
    as long as that separates them, then in pairs of blocks."""
    large = materialize(places.groupBy("region").agg(F.sum("size").alias("total"))
                        .where(F.col("total") > REGION_SHINGLES), "large-regions")
    places = places.select("set_id", "region")
    if large.isEmpty():
        return sets.join(places, "set_id").select(_MEMBER)
    done = sets.join(places.join(large, "region", "left_anti"), "set_id").select(_MEMBER)
    rest = materialize(sets.join(places.join(large, "region", "left_semi"), "set_id").select(_MEMBER), "large-region-sets")
    common = rest.select(F.explode("shingles").alias("s")).groupBy("s").count().where("count > 1")
    shared = rest.sparkSession.sparkContext.broadcast(membership_filter(common, "s"))
    rest = materialize(rest.mapInArrow(_common_shingles(shared), _MEMBER_SCHEMA), "common-shingles")
    for level in range(SPLITS):
        pivots = materialize(_pivots(rest, level), "pivots")
        # A look at some of the sets tells whether distances separate them at all; if most
        # are near every border, copying them around would gain nothing.
        some = rest.where(F.pmod(F.xxhash64("set_id", F.lit("look")), F.lit(16)) == 0)
        if _split_by_pivots(some, pivots, percent).count() > 0.6 * PIVOTS * some.count():
            break
        split = materialize(_split_by_pivots(rest, pivots, percent), "split-regions")
        large = _large(split)
        done = done.union(split.join(large, "region", "left_anti"))
        rest = split.join(large, "region", "left_semi")
    # Each pair of blocks becomes a region, so that every two sets still meet.
    large = _large(rest)
    blocks = F.ceil(2 * F.col("total") / REGION_SHINGLES).cast("long")
    own = rest.join(large, "region").withColumn("blocks", blocks).withColumn(
        "own", F.pmod(F.xxhash64("set_id", F.lit("block")), F.col("blocks")))
    pairs = own.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    part = F.xxhash64("region", F.least("own", "with"), F.greatest("own", "with"))
    return done.union(rest.join(large, "region", "left_anti").select(_MEMBER)).union(
        pairs.select(part.alias("region"), *_MEMBER[1:]))


def group_similar(docs: DataFrame, carry: list[str], shingle_words: int = 5, percent: int = 80,
                  text: str = "text") -> DataFrame:
    """Per document row: the ``carry`` columns, ``n_shingles`` and ``group_id``, the same for
    all documents that chains of links connect.

    Two documents are linked when their sets of shingles (runs of ``shingle_words``
    words, lower-case) have a Jaccard similarity of ``percent`` or more. A text with
    fewer words is one shingle; null texts and texts without words have none, and their
    ``group_id`` is null. Repeated rows and equal sets are one group.

    Equal sets are one node, however many copies there are. Unrelated documents are all
    at distance one from any pivot, where the triangle inequality cannot tell them
    apart; so sets first meet through rare shingles that alike sets are sure to share. What is
    connected that way is a region of the metric space. Large regions are split around
    pivots, with copies of what lies near a border, again and again, and in blocks where
    all distances are alike. Each part is joined exactly within a task.
    """
    source = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carry)],
                         F.col(text).cast("string").alias("text"))
    context = docs.sparkSession.sparkContext
    levels = context.broadcast(frequency_levels(source, shingle_words))
    near = materialize(_met_sets(source, shingle_words, percent, levels), "met-sets")
    regions = materialize(connected_components(near, "part_id", "first"), "regions")
    met = context.broadcast(membership_filter(regions, "node"))
    schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in source.schema.fields[:-1])
    base = materialize(source.mapInArrow(
        _members(shingle_words, percent, levels, met, len(carry)),
        f"{schema}set_id long, n_shingles long, keys array<long>, shingles array<long>"), "shingle-sets")

    open_sets = base.where(F.size("keys") > 0).groupBy("set_id")
    places = open_sets.agg(F.first("n_shingles").alias("size")).join(
        regions.select(F.col("node"), F.col("component").alias("region")),
        F.shiftrightunsigned("set_id", int(_SHORT)) == F.col("node")).drop("node")
    sets = open_sets.agg(F.first(F.struct(F.col("n_shingles").alias("size"), "keys", "shingles")).alias("set")).select(
        "set_id", "set.*")
    links = _regions(sets, materialize(places, "regions"), percent).groupBy("region").applyInArrow(
        _links(percent), "a long, b long")
    groups = connected_components(links, "a", "b")
    return base.drop("keys", "shingles").join(groups, base["set_id"] == groups["node"], "left").select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(carry)], "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("group_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest id among the documents that share nine of ten three-word shingles."""
    found = materialize(group_similar(document_table(spark, folder), ["doc_id"], 3, 90), "similar-documents")
    least = found.where("group_id is not null").groupBy("group_id").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "group_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
