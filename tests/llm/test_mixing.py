from collections import Counter

import pytest

from martflow.llm.mixing import block_slots, mix_sources, target_weights, whole_parts


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 5, "b": 3, "c": 2}, {"a": 1, "b": 1, "c": 98},
                                     {f"s{i}": i + 1 for i in range(30)}, {"a": 500, **{f"s{i}": 25 for i in range(20)}}])
def test_every_prefix_is_within_one_block_of_its_share(weights):
    period, slots = sum(weights.values()), block_slots(weights)
    assert sorted(s for own in slots.values() for s in own) == list(range(period))
    turn = {s: k for k, own in slots.items() for s in own}
    done = Counter()
    for t in range(period):
        done[turn[t]] += 1
        assert all(abs(done[k] - (t + 1) * w / period) < 1 for k, w in weights.items())


def test_whole_parts():
    assert whole_parts({}) == {}
    parts = whole_parts({"a": 1e9, "b": 1, "c": 1}, 100)
    assert sum(parts.values()) == 100 and parts["b"] == parts["c"] == 1


def test_documents_follow_the_weights(spark):
    rows = [(i, "big") for i in range(6000)] + [(i, "small") for i in range(6000, 8000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    mixed = mix_sources(docs, {"big": 3000, "small": 1000}, block_docs=10).orderBy("mix_position").collect()
    assert sorted(r.doc_id for r in mixed) == list(range(8000))
    assert len({r.mix_position for r in mixed}) == 8000
    small = 0
    for i, r in enumerate(mixed[:7000], 1):
        small += r.source == "small"
        assert abs(small - i / 4) < 20


def test_odd_rows(spark):
    rows = [(1, "a", 7), (1, "a", 7), (None, "a", 0), (2, None, 1), (3, "unknown", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_slot int")
    out = mix_sources(docs, {"a": 2}).collect()
    assert sorted(map(str, (r.doc_id for r in out))) == ["1", "1", "2", "3", "None"]
    assert len({r.mix_position for r in out}) == 5
    empty = docs.limit(0)
    assert target_weights(empty) == {} and mix_sources(empty, {}).collect() == []


def test_weights_lift_small_sources(spark):
    docs = spark.createDataFrame([("a",)] * 900 + [("b",)] * 90 + [(None,)] * 10, "source string")
    w = target_weights(docs)
    assert sum(w.values()) == 10_000 and w["a"] < 9_000 and w["b"] > 900 and w[""] > 100


def test_many_small_sources_keep_their_own_weights(spark):
    sizes = {"big": 2000, **{f"s{i}": (8, 12, 21)[i % 3] for i in range(1500)}}
    docs = spark.createDataFrame([(f"{k}-{i}", k) for k, n in sizes.items() for i in range(n)], "doc_id string, source string")
    weights, total = target_weights(docs), sum(n ** 0.7 for n in sizes.values())
    assert abs(weights["big"] - 10_000 * 2000 ** 0.7 / total) < 1 and sum(weights.values()) == 10_000
    mixed = mix_sources(docs, weights, block_docs=1).select("source", "mix_position").collect()
    assert len({r.mix_position for r in mixed}) == len(mixed) == sum(sizes.values())
    pool, done = total - 2000 ** 0.7, Counter()
    for r in sorted(mixed, key=lambda r: r.mix_position):
        part = weights["big"] if r.source == "big" else weights[""] * sizes[r.source] ** 0.7 / pool
        assert abs(done[r.source] - r.mix_position * part / 10_000) < (1 if r.source == "big" else 3)
        done[r.source] += 1
