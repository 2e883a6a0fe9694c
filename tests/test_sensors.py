"""Sensor parsing, per-sensor scans, windows, lateness classes and rise alerts.

The rows these tests build (log bodies, change messages, torn or malformed
bodies and lines, readings, titles) are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from martflow.operators import scan
from martflow.operators import windows as W
from martflow.plans import sensors as P
from martflow.sources.sensor import parse_sensor_lines, valid_readings
from tests.oracle import assert_same

LINE_SCHEMA = "line_no bigint, arrived_at timestamp, line string"

# (seq, id, ts, temperature) of a small hand-made run of two sensors.
EXAMPLE = [(1, "a", 100, 30.0), (2, "a", 103, 40.0), (3, "b", 104, 12.0), (4, "a", 109, 29.0),
           (5, "a", 102, 25.0), (6, "b", 170, 31.0), (7, "a", 101, 20.0), (8, "a", 171, 20.0)]


def _lines(spark, lines):
    t = dt.datetime(2026, 3, 4, 9, 0, 0)
    return spark.createDataFrame([(i + 1, t, s) for i, s in enumerate(lines)], LINE_SCHEMA)


@pytest.fixture(scope="module")
def example(spark):
    raw = _lines(spark, [f"{i},{ts},{t}" for _, i, ts, t in EXAMPLE])
    return valid_readings(raw).persist()


def test_parse_rules(spark):
    lines = ["s1,100,20.5", "s1,100,20.5,extra", "s1, 100,20.5", "s1,100.5,20", "s1,100,NaN",
             ",100,20", "s1;100;20", "", "S1,100,-3", "s1,100", "s1,99999999999999999999,1",
             "s1,100,1e3", "s1,100,5."]
    got = [(r.id, r.ts, r.temperature, r.ok) for r in
           parse_sensor_lines(_lines(spark, lines)).orderBy("line_no").collect()]
    valid = [g[3] for g in got]
    assert valid == [True, True, False, False, False, False, False, False, True, False, False,
                     False, False]
    assert got[8][:3] == ("S1", 100, -3.0)


def test_event_time_windows(example):
    tumbling = W.tumbling_min(example)
    assert tumbling.count() == 5
    w = tumbling.where("id = 'a' AND window_start = timestamp_seconds(100)").collect()[0]
    assert (w.min_temperature, w.ts) == (20.0, 101)
    sessions = sorted((r.id, r.session_start, r.session_end) for r in
                      W.session_min(example).collect())
    secs = [(i, int(s.replace(tzinfo=dt.timezone.utc).timestamp()),
             int(e.replace(tzinfo=dt.timezone.utc).timestamp())) for i, s, e in sessions]
    assert secs == [("a", 100, 119), ("a", 171, 181), ("b", 104, 114), ("b", 170, 180)]
    counts = [(r.id, r.min_temperature, r.ts) for r in W.count_window_min(example, 4).collect()]
    assert counts == [("a", 25.0, 102)]


def test_lateness(example):
    classes = {r.line_no: r["class"] for r in W.lateness_classes(example).collect()}
    assert classes[5] == "late" and classes[7] == "too_late"
    assert all(c == "on_time" for k, c in classes.items() if k not in (5, 7))
    w = W.allowed_lateness_min(W.lateness_classes(example)).where(
        "id = 'a' AND window_start = timestamp_seconds(100)").collect()[0]
    assert (w.min_temperature, w.ts) == (25.0, 102)


def _brute_rise(readings, interval=10):
    out = []
    by_id = {}
    for line_no, i, ts, t in readings:
        by_id.setdefault(i, []).append((ts, line_no, t))
    for i, rows in by_id.items():
        rows.sort()
        prev, armed = None, None
        for ts, _, t in rows:
            if armed is not None and armed + interval <= ts:
                out.append((i, armed, armed + interval))
                armed = None
            if prev is not None:
                if t > prev and armed is None:
                    armed = ts
                elif t < prev:
                    armed = None
            prev = t
        if armed is not None:
            out.append((i, armed, armed + interval))
    return sorted(out)


def test_sustained_rise_example(spark):
    pts = [(0, 20), (2, 21), (5, 21), (9, 22), (13, 23), (15, 19), (20, 25)]
    raw = _lines(spark, [f"k,{ts},{t}" for ts, t in pts])
    got = sorted((r.armed_at, r.fired_at) for r in
                 W.sustained_rise_alerts(valid_readings(raw)).collect())
    assert got == [(2, 12), (20, 30)]


def test_sustained_rise_matches_brute_force(spark, small_dir):
    readings = P._readings(spark, small_dir)
    rows = [(r.line_no, r.id, r.ts, r.temperature) for r in readings.collect()]
    want = _brute_rise(rows)
    got = sorted(tuple(r) for r in W.sustained_rise_alerts(readings).collect())
    assert got == want
    # Small chunks and runs split every sensor many times; the result must not change.
    got_small = sorted(tuple(r) for r in
                       W.sustained_rise_alerts(readings, chunk_s=7, segments_per_task=2).collect())
    assert got_small == want


@pytest.mark.parametrize("name", [
    "sensor_csv_ingest", "sensor_running_min", "sensor_jump_alert", "keyed_state_profile",
    "window_tumbling_min", "window_sliding_min", "window_session_min", "window_count_min",
    "sensor_lateness_class", "window_allowed_lateness", "window_late_side_output",
    "connect_comap", "union_streams",
])
def test_matches_sql(spark, odd_dir, name):
    assert_same(getattr(P, name)(spark, odd_dir), odd_dir, getattr(P, name.upper() + "_SQL"))


def test_quantiles_within_two_percent(spark, odd_dir):
    readings = P._readings(spark, odd_dir)
    temps = {}
    for r in readings.select("id", "temperature").collect():
        temps.setdefault(r.id, []).append(r.temperature)

    def exact(values, p):
        values = sorted(values)
        return values[max(0, math.ceil(p * len(values)) - 1)]

    for r in P.sensor_temperature_quantiles(spark, odd_dir).collect():
        vals = temps[r.id]
        assert r.readings == len(vals)
        for p, est in ((0.5, r.p50), (0.95, r.p95)):
            q = exact(vals, p)
            assert abs(est - q) <= 0.02 * abs(q) + 1e-9
