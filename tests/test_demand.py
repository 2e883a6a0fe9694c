"""Page views and cart additions of made-up logs and change messages."""

import json

from martflow.plans.demand import cart_adds, cart_adds_by_sku_day, page_views, page_views_by_page_day

DAY = 86_400_000


def page(mid, ts, page_id="home", **rest):
    return json.dumps({"common": {"mid": mid}, "page": {"page_id": page_id, **rest}, "ts": ts})


def test_page_views(spark):
    bodies = [page("a", 5, during_time=10), page("a", 5, during_time=10), page("a", 6, during_time=1), page("b", 7),
              page("b", DAY, during_time="x"), page("b", 8, "Home", during_time=2), page("", 9), page("c", 9, None), "{"]
    bodies.append(json.dumps({"common": {"mid": "a"}, "start": {"entry": "icon"}, "ts": 5}))
    rows = page_views(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    assert sorted(map(tuple, rows)) == [("1970-01-01", "Home", 1, 1, 2), ("1970-01-01", "home", 3, 2, 11),
                                        ("1970-01-02", "home", 1, 1, 0)]


def cart(kind="insert", table="cart_info", **data):
    return json.dumps({"database": "shop", "table": table, "type": kind, "ts": 1, "data": data})


def test_cart_adds(spark):
    made = {"create_time": "2026-03-02 23:59:59"}
    bodies = [cart(id=1, sku_id=7, sku_num=2, user_id=5, **made), cart(id=1, sku_id=7, sku_num=2, user_id=5, **made),
              cart(id="2", sku_id=7, sku_num=None, user_id=5, **made), cart("delete", id=1, sku_id=7, **made),
              cart(id=3, sku_id=7, sku_num=1, user_id=None, create_time=None), cart(id=None, sku_id=7, **made),
              cart(table="order_info", id=9, sku_id=7, **made), cart(id=4, sku_num=3, user_id=6, **made)]
    raw = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "msg_offset long, body string")
    rows = cart_adds(raw).collect()
    assert sorted(map(tuple, rows), key=str) == [("2026-03-02", 7, 2, 2, 1), ("2026-03-02", None, 1, 3, 1), (None, 7, 1, 1, 0)]


def test_tables(spark, small_dir):
    for report in (page_views_by_page_day, cart_adds_by_sku_day):
        assert report(spark, small_dir).count() > 0
