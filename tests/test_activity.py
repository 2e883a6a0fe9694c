"""App-log parsing, routing, first launch per day and the device reports.

The rows these tests build (log bodies, change messages, torn or malformed
bodies and lines, readings, titles) are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from martflow.operators import activity as A
from martflow.plans import activity as P
from martflow.sources.applog import parse_app_log
from tests.oracle import assert_same

LOG_SCHEMA = "msg_offset bigint, log_partition int, arrived_at timestamp, body string"


def _log(spark, rows):
    import datetime as dt

    arrived = dt.datetime(2026, 3, 2, 12, 0, 0)
    return spark.createDataFrame(
        [(i, 0, arrived, b) for i, b in enumerate(rows)], LOG_SCHEMA)


def _body(mid="m1", ts=1772409600000, start=..., **extra):
    d = {"common": {"mid": mid, "ar": "110000", "ch": "web", "vc": "v1"}, "ts": ts}
    if start is not ...:
        d["start"] = start
    d.update(extra)
    return json.dumps(d)


def test_route_cases(spark):
    bodies = [
        _body(start={"entry": "icon"}),       # launch
        _body(start={}),                      # empty object still a launch
        _body(),                              # no start: page/event log
        _body(start=None),                    # JSON null
        _body(start=""),                      # empty string
        '{"common":{"mid":"m1"',             # torn body
        "",                                   # empty body
        "[1,2]",                              # not an object
    ]
    got = {r.msg_offset: r.topic for r in A.route_app_log(_log(spark, bodies)).collect()}
    assert got == {0: "startup", 1: "startup", 2: "event", 3: "event", 4: "event",
                   5: "quarantine", 6: "quarantine", 7: "quarantine"}


def test_parse_marks_unusable(spark):
    bodies = [
        _body(ts="1772409600000"),            # digit string accepted
        _body(ts="17724x"),                   # not digits
        _body(ts=1.5),                        # not an integer
        _body(mid=""),                        # empty device id
        json.dumps({"ts": 1}),                # no common
        "not json",
    ]
    rows = {r.msg_offset: r for r in parse_app_log(_log(spark, bodies)).collect()}
    assert rows[0].ok and rows[0].ts == 1772409600000
    assert not rows[1].ok and rows[1].ts is None
    assert not rows[2].ok
    assert not rows[3].ok
    assert not rows[4].ok and rows[4].mid is None
    assert not rows[5].ok and rows[5].is_start is None


def test_first_launch_keeps_event_day_and_earliest(spark):
    base = 1772409600000  # 2026-03-02 00:00 UTC
    hour = 3600 * 1000
    bodies = [_body(ts=base + 9 * hour, start={}),
              _body(ts=base + 8 * hour, start={}),
              _body(ts=base + 24 * hour, start={}),
              _body(ts=base + 8 * hour, start={})]   # a redelivered copy
    rows = A.daily_devices(_log(spark, bodies)).orderBy("dt").collect()
    assert [(r.dt, r.hr) for r in rows] == [("2026-03-02", "08"), ("2026-03-03", "00")]


def test_zone_parameter_moves_the_day(spark):
    bodies = [_body(ts=1772409600000 - 3600 * 1000, start={})]  # 2026-03-01 23:00 UTC
    rows = A.daily_devices(_log(spark, bodies), zone="Asia/Shanghai").collect()
    assert [(r.dt, r.hr) for r in rows] == [("2026-03-02", "07")]


@pytest.mark.parametrize("fn,sql", [
    (P.applog_parse, P.APPLOG_PARSE_SQL),
    (P.dau_backfill, P.DAILY_DEVICES_SQL),
    (P.dau_by_hour, P.DAU_BY_HOUR_SQL),
    (P.dau_hour_vs_yesterday, P.DAU_HOUR_VS_YESTERDAY_SQL),
    (P.realtime_totals, P.REALTIME_TOTALS_SQL),
    (P.new_devices_by_day, P.NEW_DEVICES_BY_DAY_SQL),
    (P.dau_by_channel, P.DAU_BY_CHANNEL_SQL),
    (P.dau_by_province, P.DAU_BY_PROVINCE_SQL),
])
def test_reports_match_sql(spark, small_dir, fn, sql):
    assert_same(fn(spark, small_dir), small_dir, sql)


def test_hours_sum_to_total(spark, odd_dir):
    for day in ["2026-03-03", "2026-03-05"]:
        total = P.dau_total(spark, odd_dir, day).collect()[0].dau
        hours = P.dau_by_hour(spark, odd_dir, day).agg(F.sum("dau")).collect()[0][0]
        assert total == (hours or 0)


def test_hour_vs_yesterday_rules(spark, small_dir):
    assert P.dau_hour_vs_yesterday(spark, small_dir, metric="orders").count() == 0
    with pytest.raises(ValueError):
        P.dau_hour_vs_yesterday(spark, small_dir, day="2026-13-45")


def test_new_devices_sum_to_distinct_devices(spark, odd_dir):
    new = P.new_devices_by_day(spark, odd_dir).agg(F.sum("new_devices")).collect()[0][0]
    distinct = P.dau_backfill(spark, odd_dir).select("mid").distinct().count()
    assert new == distinct


def test_approx_dau_within_three_percent(spark, odd_dir):
    exact = {r.dt: r.n for r in P.dau_backfill(spark, odd_dir).groupBy("dt")
             .agg(F.count("*").alias("n")).collect()}
    approx = {r.dt: r.dau_estimate for r in P.dau_approx_by_day(spark, odd_dir).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.03 * n


def test_parts_ignore_the_session_zone(spark):
    # 2026-03-08 02:34 UTC lies in New York's daylight-saving gap.
    bodies = [_body(ts=1772937284147, start={})]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = A.daily_devices(_log(spark, bodies)).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r.dt, r.hr, r.mi) == ("2026-03-08", "02", "34")
