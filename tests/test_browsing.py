"""Visits, funnel, retention, page events and product figures.

The logs and messages that these tests build are made up.
"""

import datetime as dt
import json
import os
import tempfile

import pytest
from martflow.operators import visits as V


def _logs(spark, *bodies):
    at = dt.datetime(2026, 3, 2, 12)
    rows = [(i, 0, at, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "msg_offset bigint, log_partition int, arrived_at timestamp, body string")


def _page(minute, page, mid="m", **more):
    return {"common": {"mid": mid}, "page": {"page_id": page}, "ts": 1_772_409_600_000 + int(minute * 60_000), **more}


def test_visits_start_at_launches_and_after_gaps(spark):
    launch = {"common": {"mid": "m"}, "start": {"entry": "icon"}, "ts": 1_772_409_600_000 + 40 * 60_000}
    logs = V.numbered_logs(_logs(spark, _page(0, "home"), _page(30, "cart"), _page(60.01, "cart"), launch, _page(39, "trade"),
                                 _page(0, "home"), _page(45, "payment"), _page(20, "good_detail"), _page(5, "x", mid="other")))
    got = sorted((r.mid, r.visit_no, r.launched, r.pages, r.entry_page, r.exit_page) for r in V.visits(logs).collect())
    assert got == [("m", 1, False, 4, "home", "trade"), ("m", 2, True, 2, "payment", "cart"), ("other", 1, False, 1, "x", "x")]
    funnel = sorted((r.step_no, r.visits) for r in V.conversion_by_day(logs).collect())
    assert funnel == [(1, 1), (2, 1), (3, 1), (4, 0)]
