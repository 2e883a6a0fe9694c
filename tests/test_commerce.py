"""Change-feed routing, dimensions, order flags, enrichment and payment allocation.

The rows these tests build (log bodies, change messages, torn or malformed
bodies and lines, readings, titles) are made up for the tests.
"""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martflow.operators import cdc as C
from martflow.operators import orders as O
from martflow.operators import wide as Wd
from martflow.plans import commerce as P
from tests.oracle import assert_same

LOG_SCHEMA = "msg_offset bigint, log_partition int, arrived_at timestamp, body string"


def _feed(spark, bodies):
    import datetime as dt

    t = dt.datetime(2026, 3, 2, 12, 0, 0)
    return spark.createDataFrame([(i, 0, t, b) for i, b in enumerate(bodies)], LOG_SCHEMA)


def _single(table, type_, data, ts=1772409600):
    return json.dumps({"database": "mall", "table": table, "type": type_, "ts": ts, "data": data})


def test_single_row_routing_rules(spark):
    bodies = [
        _single("order_info", "insert", {"id": 1}),            # kept
        _single("order_info", "update", {"id": 1}),            # fact update: dropped
        _single("order_detail", "bootstrap-insert", {"id": 2}),  # dropped
        _single("base_province", "update", {"id": 3}),         # dimension change: kept
        _single("user_info", "delete", {"id": 4}),             # kept
        _single("sku_info", "bootstrap-insert", {"id": 5}),    # kept
        _single("order_info", "insert", {}),                   # empty data: dropped
        _single("payment_info", "insert", {"id": 6}),          # other table: dropped
        _single("order_info", "INSERT", {"id": 7}),            # wrong case: dropped
        '{"table": "order_info", "type": "ins',               # torn: quarantine
    ]
    r = {x.msg_offset: x for x in C.route_single_row_feed(_feed(spark, bodies)).collect()}
    kept = sorted(k for k, v in r.items() if v.topic is not None)
    assert kept == [0, 3, 4, 5]
    assert r[0].topic == "ODS_ORDER_INFO" and r[3].topic == "ODS_BASE_PROVINCE"
    assert r[9].ok is False


def test_batched_routing_explodes_inserts(spark):
    def env(table, type_, data, ddl=False):
        return json.dumps({"data": data, "database": "mall", "table": table, "type": type_,
                           "isDdl": ddl, "ts": 1, "es": 1})
    bodies = [env("order_detail", "INSERT", [{"id": "1"}, {"id": "2"}]),
              env("order_detail", "UPDATE", [{"id": "1"}]),
              env("order_detail", "insert", [{"id": "1"}]),
              env("base_province", "INSERT", [{"id": "1"}]),
              env("order_info", "INSERT", []),
              env("order_info", "ALTER", None, True)]
    rows = C.route_batched_feed(_feed(spark, bodies)).where("ok").collect()
    assert sorted((r.msg_offset, r.pos) for r in rows) == [(0, 0), (0, 1)]


def test_dimension_state_applies_deletes_and_order(spark):
    bodies = [
        _single("base_province", "bootstrap-insert", {"id": 1, "name": "A"}, ts=10),
        _single("base_province", "update", {"id": 1, "name": "B"}, ts=20),
        _single("base_province", "update", {"id": 1, "name": "C"}, ts=15),   # older, loses
        _single("base_province", "insert", {"id": 2, "name": "X"}, ts=10),
        _single("base_province", "delete", {"id": 2, "name": "X"}, ts=30),
        _single("base_province", "insert", {"id": "3", "name": " Y"}, ts=10),  # digit-string id
    ]
    feed = _feed(spark, bodies)
    state = {(r.tab, r.id): json.loads(r.row)["name"]
             for r in C.dimension_state(C.dimension_changes(feed)).collect()}
    assert state == {("base_province", 1): "B", ("base_province", 3): " Y"}


def _order(i, user, created, paid="10.00", orig="30.00", province=1):
    return _single("order_info", "insert", {
        "id": i, "user_id": user, "province_id": province, "create_time": created,
        "final_total_amount": float(paid), "original_total_amount": float(orig),
        "benefit_reduce_amount": 0, "feight_fee": 0, "order_status": "1001"})


def test_first_order_flag_one_per_user(spark):
    bodies = [
        _order(1, 7, "2026-03-02 10:00:00"),
        _order(2, 7, "2026-03-02 10:00:00"),   # tie on time: lower id wins
        _order(3, 8, "2026-03-03 09:00:00"),
        _order(4, 8, "2026-03-02 09:00:00"),
        _order(5, None, "2026-03-02 09:00:00"),
    ]
    orders = O.typed_orders(_feed(spark, bodies))
    flags = {r.id: r.if_first_order for r in O.first_order_flags(orders).collect()}
    assert flags == {1: "1", 2: "0", 3: "0", 4: "1", 5: "0"}


ALLOCATION_CASES = [
    # (original total, paid, line amounts, expected allocation)
    ("30.00", "10.00", ["10", "10", "10"], ["3.33", "3.33", "3.34"]),
    ("2.00", "0.05", ["1", "1"], ["0.03", "0.02"]),
    ("30.00", "10.00", ["10", "10"], ["3.33", "3.33"]),          # a line missing
    ("30.00", "10.00", ["10", "10", "10", "0"], ["3.33", "3.33", "3.34", "0.00"]),
    ("4.00", "0.02", ["1", "1", "1", "1"], ["0.01", "0.01", "0.01", "-0.01"]),
    ("0.00", "5.00", ["0", "0"], ["5.00", "0.00"]),
]


@pytest.mark.parametrize("orig,paid,lines,expected", ALLOCATION_CASES)
def test_payment_allocation_cases(spark, orig, paid, lines, expected):
    rows = [(1, 100 + i, Decimal(a), 1, Decimal(paid), Decimal(orig)) for i, a in enumerate(lines)]
    df = spark.createDataFrame(rows, "order_id bigint, order_detail_id bigint, "
                                     "sku_price decimal(18,2), sku_num bigint, "
                                     "final_total_amount decimal(18,2), "
                                     "original_total_amount decimal(18,2)")
    got = [str(r.final_detail_amount) for r in
           Wd.allocate_payments(df).orderBy("order_detail_id").collect()]
    assert got == expected


def test_allocations_reconcile_for_complete_orders(spark, odd_dir):
    wide = P.order_wide_backfill(spark, odd_dir)
    per_order = wide.groupBy("order_id").agg(
        F.sum("final_detail_amount").alias("s"), F.first("final_total_amount").alias("paid"),
        F.sum(F.col("sku_price") * F.col("sku_num")).alias("lines"),
        F.first("original_total_amount").alias("orig"))
    complete = per_order.where(F.col("lines") == F.col("orig"))
    assert complete.count() > 0
    assert complete.where(F.col("s") != F.col("paid")).count() == 0


def test_province_matched_on_province_id(spark, small_dir):
    out = P.order_province_enrich(spark, small_dir)
    orders = P.order_info_typed(spark, small_dir)
    assert out.count() == orders.count()


@pytest.mark.parametrize("name", [
    "order_info_typed", "order_detail_normalize", "order_time_parts", "first_order_flag",
    "order_prior_buyer_lookup", "order_user_enrich", "order_info_enrich",
    "order_detail_enrich", "order_detail_full_outer", "order_wide_window_join",
    "join_pair_dedup", "sliding_row_window", "payment_allocation", "order_wide_backfill",
    "order_amount_by_hour", "order_amount_by_category_day", "new_buyers_by_day",
    "maxwell_cdc_route", "canal_cdc_route", "dimension_upsert",
])
def test_matches_sql(spark, small_dir, name):
    assert_same(getattr(P, name)(spark, small_dir), small_dir,
                getattr(P, name.upper() + "_SQL"))


def test_wide_rows_match_sql(spark, small_dir):
    assert_same(P.order_wide_rows(spark, small_dir), small_dir, P.ORDER_WIDE_BUILD_SQL)


def test_feeds_reconcile(spark, odd_dir):
    rec = P.cdc_feed_reconcile(spark, odd_dir)
    single = P.maxwell_cdc_route(spark, odd_dir).where(
        F.col("topic").isin("ODS_ORDER_INFO", "ODS_ORDER_DETAIL"))
    batched = P.canal_cdc_route(spark, odd_dir)
    # Copies per identity equal the routed rows of each feed.
    assert rec.agg(F.sum("maxwell_copies")).collect()[0][0] == single.count()
    assert rec.agg(F.sum("canal_copies")).collect()[0][0] == batched.count()
    # Brute force: compare the parsed rows of each identity in Python.
    def rows(df):
        out = {}
        for r in df.collect():
            d = json.loads(r.data, parse_float=Decimal)
            tab = r.topic[4:].lower()
            norm = {k: (str(Decimal(str(v)).normalize()) if v is not None and
                        _numeric(str(v)) else v) for k, v in d.items() if v is not None}
            out.setdefault((tab, int(d["id"])), []).append(norm)
        return out
    a, b = rows(single), rows(batched)
    want = {}
    for key in set(a) | set(b):
        both = a.get(key, []) + b.get(key, [])
        want[key] = bool(a.get(key)) and bool(b.get(key)) and all(x == both[0] for x in both)
    got = {(r.tab, r.id): r.same for r in rec.collect()}
    assert got == want


def _numeric(text):
    import re

    return re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) is not None
