"""Customer summaries, attribution of orders to visits, and erasure.

The messages, logs and personal data that these tests build are made up.
"""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from martflow.operators import customers as Cu
from martflow.plans import customers as P
from martflow.plans.backfill import read_newest_version, write_version
from tests.oracle import assert_same, normalise


@pytest.mark.parametrize("name", ["customer_summary_build", "order_attribution_build"])
def test_matches_sql(spark, odd_dir, small_dir, name):
    for folder in (odd_dir, small_dir):
        assert_same(getattr(P, name)(spark, folder), folder, getattr(P, f"{name.upper()}_SQL"))


def _orders(spark, *rows):
    return spark.createDataFrame(rows, "order_id long, user_id long, t long").select(
        "order_id", "user_id", F.timestamp_seconds("t").alias("create_time"))


def test_latest_touch_before_an_order_counts(spark):
    touches = spark.createDataFrame(
        [(7, 5_000, 1, "a", 1, "web"), (7, 5_000, 2, "b", 1, None), (7, 9_001, 3, "a", 2, "app"), (8, 1, 4, "c", 1, "app"),
         (None, 5_000, 5, "d", 1, "app")], "user_id long, ts long, msg_offset long, mid string, visit_no long, ch string")
    orders = _orders(spark, (1, 7, 5), (2, 7, 9), (3, 7, 4), (4, 7, 40_000_000), (5, None, 9), (6, 8, None), (7, 9, 9))
    got = {r.order_id: (r.mid, r.visit_no, r.ch, r.touch_ts) for r in Cu.attribute_orders(orders, touches).collect()}
    none = (None, None, None, None)
    assert got == {1: ("b", 1, None, 5_000), 2: ("b", 1, None, 5_000), 3: none, 4: ("a", 2, "app", 9_001), 5: none, 6: none, 7: none}


def test_unfinished_version_is_not_read(spark):
    table = f"{tempfile.mkdtemp(prefix='martflow-version-test-')}/t"
    write_version(spark.range(3), table)
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/version=2")
    assert read_newest_version(spark, table).count() == 3
    write_version(spark.range(0), table)
    assert read_newest_version(spark, table).count() == 0


def _plain_erasure(body: str, deleted: set[int]):
    """The message as JSON without the data of deleted customers, or None."""
    try:
        message = json.loads(body)
    except ValueError:
        return None
    if not isinstance(message, dict):
        return None
    key = {"user_info": "id", "order_info": "user_id"}.get(message.get("table"))
    data, old = message.get("data"), message.get("old")
    pairs = [(data, old)] if isinstance(data, dict) else [
        (d, old[i] if isinstance(old, list) and i < len(old) else None) for i, d in enumerate(data or [])]
    for row, before in pairs:
        owner = row.get(key) if isinstance(row, dict) else None
        if isinstance(owner, (int, str)) and str(owner).isdigit() and int(owner) in deleted:
            for part in (row, before):
                for field in set(part or ()) & set(Cu.PERSONAL_FIELDS):
                    part[field] = None
    return message


MESSAGES = [
    {"table": "user_info", "type": "update", "data": {"id": 1, "name": "Ann", "level": 1.50}, "old": {"name": "An", "level": 2}},
    {"table": "user_info", "type": "update", "data": {"id": 2, "name": "Bob"}, "old": None},
    {"table": "order_info", "data": [{"id": "5", "user_id": "1", "consignee": "Ann"}, {"id": "6", "user_id": "2", "consignee": "Bob"},
                                     7, {"user_id": "1", "email": None}], "old": [{"consignee": "A"}, {"consignee": "B"}]},
    {"table": "order_info", "data": {"id": 1, "user_id": 3, "consignee": "Cy"}},
    {"table": "order_info", "data": {"id": 9, "user_id": 1, "final_total_amount": 3.10}},
    {"table": "sku_info", "data": {"id": 1, "name": "pen"}}, {"table": "user_info", "data": []}, {"table": "user_info"}, {}]


def test_erasure_leaves_all_else(spark):
    bodies = [json.dumps(m) for m in MESSAGES] + ["", "[1]", '{"table": "user_info", "data": {"id": 1, "na']
    raw = spark.createDataFrame([("log", i, b) for i, b in enumerate(bodies)], "feed string, msg_offset long, body string")
    got = Cu.erase_customers(raw, spark.createDataFrame([(1,), (4,)], "user_id long")).collect()
    assert len(got) == len(bodies)
    for r in got:
        want = _plain_erasure(bodies[r.msg_offset], {1, 4})
        assert (None if r.body is None else json.loads(r.body)) == want
        assert r.erased == (want is None or want != json.loads(bodies[r.msg_offset]))
    assert sorted(r.msg_offset for r in got if r.erased) == [0, 2, 9, 10, 11]


def test_erasure_of_the_feeds(spark, odd_dir):
    # Some of the customers stand for deleted ones, which the small tables lack.
    feeds, customers = P.stored_feeds(spark, odd_dir), spark.range(1, 60).select(F.col("id").alias("user_id"))
    want = []
    for r in feeds.select("feed", "msg_offset", "body").collect():
        clean = _plain_erasure(r.body, set(range(1, 60)))
        want.append((r.feed, r.msg_offset, json.dumps(clean) if clean is not None else None, clean is None or clean != json.loads(r.body)))
    got = Cu.erase_customers(feeds, customers).select("feed", "msg_offset", "body", "erased").collect()
    assert normalise(tuple(r) for r in got) == normalise(want) and sum(w[3] and w[2] is not None for w in want) > 100


def test_feeds_without_deleted_customers_keep_their_text(spark, small_dir):
    before = {(r.feed, r.msg_offset): r.body for r in P.stored_feeds(spark, small_dir).collect()}
    after = P.customer_erasure(spark, small_dir).collect()
    assert len(after) == len(before) and all(r.body == before[r.feed, r.msg_offset] for r in after if not r.erased)
    assert all(r.body is None for r in after if r.erased)
