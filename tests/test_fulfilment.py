"""Order stages, payments, dimension versions and repeat purchases.

The change messages that these tests build are made up.
"""

import datetime as dt
import json
import os
import tempfile

import pytest

from martflow.operators import facts as Ft
from martflow.plans import fulfilment as P
from martflow.streaming import history_jobs as HJ
from tests.oracle import assert_same
from tests.test_streams import split_table

LOG_SCHEMA = "msg_offset bigint, log_partition int, arrived_at timestamp, body string"


@pytest.mark.parametrize("name", ["order_lifecycle_build", "dimension_history_build", "order_status_funnel",
                                  "payment_vs_order_reconcile", "brand_repurchase", "unpaid_order_alert"])
def test_matches_sql(spark, odd_dir, name):
    assert_same(getattr(P, name)(spark, odd_dir), odd_dir, getattr(P, f"{name.upper()}_SQL"))


def _change(table, op, data, ts):
    return json.dumps({"table": table, "type": op, "ts": ts, "data": data})


def _feed(spark, bodies):
    at = dt.datetime(2026, 3, 2, 12)
    return spark.createDataFrame([(i, 0, at, b) for i, b in enumerate(bodies)], LOG_SCHEMA)


def test_repeated_old_messages_change_nothing(spark):
    paid = _change("order_info", "update", {"id": 1, "order_status": "1002"}, 50)
    bodies = [_change("order_info", "insert", {"id": "1", "order_status": "1001", "user_id": 4}, 10), paid,
              _change("order_info", "update", {"id": 1, "order_status": "1004"}, 50), paid,
              _change("order_info", "delete", {"id": 1}, 60), '{"table": "order_info', _change("order_info", "update", {}, 1)]
    feed = _feed(spark, bodies)
    row = Ft.order_lifecycle(Ft.fact_changes(feed, "order_info", ("insert", "update"))).first()
    assert (row.order_status, row.paid_at.timestamp(), row.shipped_at.timestamp(), row.received_at) == ("1004", 50, 50, None)
    assert sorted(r.msg_offset for r in Ft.unusable_orders(feed).collect()) == [5, 6]


def test_payments_add_up_to_the_cent(spark):
    orders = spark.createDataFrame([(1, "10.00"), (2, "10.00"), (3, "10.00"), (4, "10.00"), (5, None)], "id long, t string")
    orders = orders.selectExpr("id", "cast(t as decimal(18,2)) as final_total_amount")
    payments = spark.createDataFrame([(1, "4.99"), (1, "5.01"), (2, "9.99"), (3, "12.00"), (3, "-1.99"), (6, None), (None, "1")],
                                     "order_id long, t string")
    payments = payments.selectExpr("order_id", "cast(t as decimal(18,2)) as total_amount")
    got = {r.order_id: (r.payments, str(r.paid_amount), r.status) for r in Ft.reconcile_payments(orders, payments).collect()}
    assert got == {1: (2, "10.00", "match"), 2: (1, "9.99", "short"), 3: (2, "10.01", "over"), 4: (0, "0.00", "unpaid"),
                   5: (0, "0.00", "unknown"), 6: (1, "0.00", "unknown")}


def test_history_and_lifecycle_do_not_depend_on_arrival(spark, small_dir):
    work = tempfile.mkdtemp(prefix="martflow-history-test-")
    for log in ("maxwell_log", "fulfil_log"):
        parts = split_table(os.path.join(small_dir, f"{log}.parquet"), f"{work}/{log}", 3, "msg_offset")
        for i, path in enumerate(parts):  # the newest part arrives first
            os.utime(path, (1_700_000_000 - i, 1_700_000_000 - i))
    for _ in range(2):  # the second run finds nothing new
        HJ.run_order_lifecycle(spark, [f"{work}/fulfil_log", f"{work}/maxwell_log"], f"{work}/orders", f"{work}/ck/orders",
                               alerts=True, max_files_per_trigger=1)
        HJ.run_dimension_history(spark, os.path.join(small_dir, "dim_bootstrap.parquet"), f"{work}/maxwell_log",
                                 f"{work}/dims", f"{work}/ck/dims", max_files_per_trigger=1)
    assert_same(HJ.read_order_lifecycle(spark, f"{work}/orders"), small_dir, P.ORDER_LIFECYCLE_BUILD_SQL)
    assert_same(HJ.read_unpaid_alerts(spark, f"{work}/orders"), small_dir, P.UNPAID_ORDER_ALERT_SQL)
    assert_same(HJ.read_dimension_history(spark, f"{work}/dims"), small_dir, P.DIMENSION_HISTORY_BUILD_SQL)
