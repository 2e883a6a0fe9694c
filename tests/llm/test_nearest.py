import math
import os

import numpy as np

from martflow.llm.nearest import embedding_neighbours, nearest_vectors


def brute(rows, k=5, every=50):
    good = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (q, x) in enumerate(good):
        if q % every == 0:
            scores = sorted((-sum(s * t for s, t in zip(x, y)), i) for b, (i, y) in enumerate(good)
                            if a != b and len(x) == len(y))
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def found(df):
    return sorted((r.query_id, r.rank, r.vec_id, r.score) for r in df.collect())


def test_matches_brute_force_on_odd_rows(spark):
    random = np.random.default_rng(1)
    rows = [(i, [float(x) for x in random.normal(size=40).astype(np.float32)]) for i in range(700)]
    rows += [(900 + i, rows[3][1]) for i in range(30)]  # ties
    rows += [(50, rows[50][1]), (100, None), (150, []), (None, rows[1][1]), (2000, [1.0, None] * 20),
             (2050, [float("nan")] * 40), (2100, [float("inf")] * 40), (3000, [0.5, -0.25]), (3001, [0.5, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found(nearest_vectors(df)) == brute(rows)


def test_groups_of_blocks_and_queries_miss_nothing(spark, monkeypatch):
    from martflow.llm import nearest

    for name, size in (("BLOCK_VECTORS", 40), ("GROUP_BLOCKS", 3), ("GROUP_QUERIES", 20)):
        monkeypatch.setattr(nearest, name, size)
    random = np.random.default_rng(2)
    rows = [(i, [float(x) for x in random.normal(size=20)]) for i in range(900)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found(nearest_vectors(df, every=10)) == brute(rows, every=10)


def test_few_and_no_rows(spark):
    one = spark.createDataFrame([(0, [1.0])], "vec_id long, embedding array<float>")
    assert found(nearest_vectors(one)) == [] == found(nearest_vectors(one.limit(0)))


def test_embeddings_table(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "embeddings.parquet")).select("vec_id", "embedding").collect()]
    assert found(embedding_neighbours(spark, small_dir)) == brute(rows)
