"""Ranked search: the documents that match a query's words best, found exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.shared import (ALNUM_WORD, Words, chunks, document_table, in_filter, materialize,
                                 membership_filter, nested)

BEST = 10
QUERIES_AT_ONCE = 4096  # about as many are broadcast together; further ones take another pass
_TILE = 64  # queries that share the impact lists of some documents
_CELLS = 1 << 22  # list entries by word and document that one tile holds at once
_FIRST_STEP = 64  # positions that every list is read before the first stop


def _term_counts(known=None):
    """Per text its words (``length``) and how often each one that ``known`` may hold occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            words = Words(data, offsets, ALNUM_WORD)
            text, term = words.owner(), words.hash
            if known is not None:
                kept = in_filter(known.value, term)
                text, term = text[kept], term[kept]
            order = np.lexsort([term, text])
            text, term = text[order], term[order]
            new = np.ones(len(term), bool)
            new[1:] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
            first = np.flatnonzero(new)
            per_text = np.bincount(text[first], minlength=rows.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array(words.counts()), nested(pa.array(term[first].view(np.int64)), per_text),
                 nested(pa.array(np.diff(np.append(first, len(term)))), per_text)],
                names=[*rows.schema.names[:-1], "length", "terms", "counts"])
    return run


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        term, n = np.unique(rows.column("terms").flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(n)], names=["term", "df"])


class ImpactLists:
    """For each word, the documents that hold it by falling impact, and for each word and
    document the impact and the position in that list."""

    def __init__(self, word: np.ndarray, doc: np.ndarray, impact: np.ndarray, words: int, docs: int):
        order = np.lexsort([-impact, word])
        self.doc, self.impact = doc[order], impact[order]
        self.first = np.searchsorted(word[order], np.arange(words + 1))
        self.impact_of = np.zeros((words, docs), np.int32)
        self.position_of = np.zeros((words, docs), np.int32)
        self.impact_of[word, doc] = impact
        self.position_of[word[order], self.doc] = np.arange(len(order)) - self.first[word[order]]

    def search(self, words: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Offer ``best`` every document whose score may reach it, by the best position
        algorithm: read all lists in step, look up each new document in all of them, and
        stop once the impacts behind the contiguously seen positions add up to less than
        the last of the best."""
        start, size = self.first[words], np.diff(self.first)[words]
        seen_docs = np.zeros(self.impact_of.shape[1], bool)
        # One flag beyond each list's end stays unset: the place where reading has to stop.
        seen = np.zeros((len(words), int(size.max(initial=0)) + 1), bool)
        read, step = 0, _FIRST_STEP
        while read < size.max(initial=0):
            at = np.arange(read, min(read + step, seen.shape[1] - 1))
            inside = at < size[:, None]
            new = self.doc[(start[:, None] + at)[inside]]
            new = np.unique(new[~seen_docs[new]])
            seen_docs[new] = True
            impacts = self.impact_of[words[:, None], new]
            best.offer(weights @ impacts.astype(np.int64), new)
            row, column = np.nonzero(impacts)
            seen[row, self.position_of[words[row], new[column]]] = True
            unseen = np.argmin(seen, axis=1)
            left = unseen < size
            bound = int(weights[left] @ self.impact[(start + unseen)[left]].astype(np.int64))
            if bound < best.least():
                return
            read, step = read + step, step * 2


class Best:
    """The highest scores above 0 so far; of equal ones those with the smaller ids."""

    def __init__(self, size: int):
        self.size = size
        self.scores = self.ids = np.zeros(0, np.int64)
        self.names = None

    def least(self) -> int:
        """A score below this one cannot enter."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def offer(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.least()
        if good.any():
            scores = np.concatenate([self.scores, scores[good]])
            ids = np.concatenate([self.ids, self.names[docs[good]]])
            order = np.lexsort([ids, -scores])[:self.size]
            self.scores, self.ids = scores[order], ids[order]


def _search(shared, documents: int, words: int, best: int):
    """The best documents of a task for each query. Later ones have to beat earlier ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        found = [Best(best) for _ in queries]
        tiles = []
        for i in range(0, len(queries), _TILE):
            terms = np.unique(np.concatenate([q[1] for q in queries[i:i + _TILE]]))
            tiles.append((terms, [(np.searchsorted(terms, q[1]), q[2], b) for q, b in
                                  zip(queries[i:i + _TILE], found[i:i + _TILE])]))
        for rows in batches:
            ids, length = (rows.column(c).to_numpy() for c in ("id", "length"))
            # 75 * length * documents may pass 64 bits for the longest texts.
            share = np.array([75 * int(n) * documents // words for n in length], np.int64) + 25
            lists = rows.column("terms")
            edge = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            term, count = lists.flatten().to_numpy(), rows.column("counts").flatten().to_numpy()
            for terms, members in tiles:
                docs = max(_CELLS // len(terms), 1)
                for a in range(0, len(ids), docs):
                    b = min(a + docs, len(ids))
                    own = slice(edge[a], edge[b])
                    doc = np.repeat(np.arange(b - a), np.diff(edge[a:b + 1]))
                    word = np.minimum(np.searchsorted(terms, term[own]), len(terms) - 1)
                    held = terms[word] == term[own]
                    doc, word, tf = doc[held], word[held], count[own][held]
                    index = ImpactLists(word, doc, 1_000_000_000 * tf // (1000 * tf + 8 * share[a:b][doc]), len(terms), b - a)
                    for at, weights, top in members:
                        top.names = ids[a:b]
                        index.search(at, weights, top)
        for (row, _, _), top in zip(queries, found):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(top.ids), row)), pa.array(top.ids), pa.array(top.scores)],
                names=["query", "doc_id", "score"])
    return run


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, doc_id: str = "doc_id",
                   query_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``best`` documents for each row of ``queries``: ``query_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``, by falling score, then rising ``doc_id``.

    Both tables have a ``text``; words are runs of letters and digits, upper and lower
    case of A to Z alike. A word scores more the fewer documents hold it and the more
    often it occurs in a short document; words that a query repeats count as often. A
    query gets fewer rows if fewer documents share a word with it, and none without
    words (null and empty texts). Repeated rows are documents and queries of their own.
    Documents with a null id cannot be named: they count in the statistics only. Other
    columns are ignored.

    Each task reads the impact lists of its documents and keeps its best ones for every
    query; these few rows meet per query in the end.
    """
    spark = docs.sparkSession
    asked = materialize(
        queries.select(F.monotonically_increasing_id().alias("query"), F.col(f"`{query_id}`").alias("name"),
                       F.col(f"`{text}`").cast("string").alias("text"))
        .mapInArrow(_term_counts(), f"query long, name {queries.schema[query_id].dataType.simpleString()}, "
                                    "length long, terms array<long>, counts array<long>"), "queries")
    known = spark.sparkContext.broadcast(membership_filter(asked.select(F.explode("terms").alias("term")), "term"))
    found = materialize(
        docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
        .mapInArrow(_term_counts(known), "id long, length long, terms array<long>, counts array<long>"), "query-words")
    total = found.agg(F.count_if(F.col("length") > 0).alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("words")).first()

    held = found.select("terms").mapInArrow(_document_counts, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * total.documents + 2) / (2 * F.col("df") + 1)))
    weighed = (asked.select("query", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
               .select("query", F.col("t.terms").alias("term"), F.col("t.counts").alias("n")).join(held, "term")
               .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("term", (F.col("n") * weight).alias("weight")))).alias("words")))
    weighed = materialize(weighed.select("query", "words.term", "words.weight"), "weighted-queries")

    passes = -(-weighed.count() // QUERIES_AT_ONCE)
    results = spark.createDataFrame([], "query long, doc_id long, score long")
    for i in range(passes):
        part = weighed.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == i).toArrow().to_pylist()
        shared = spark.sparkContext.broadcast(
            [(q["query"], np.array(q["term"], np.int64), np.array(q["weight"], np.int64)) for q in part])
        results = results.union(found.where("id is not null").mapInArrow(
            _search(shared, total.documents, total.words, best), "query long, doc_id long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(asked.select("query", "name"), "query").select(
        F.col("name").alias(query_id), "rank", F.col("doc_id").alias(doc_id), "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return rank_documents(document_table(spark, folder), document_table(spark, folder, "benchmark"))
