"""Ingest jobs write typed rows and the quarantine in one pass; number texts and tokens."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martflow.functions.numtext import double_text
from martflow.operators import cdc as C
from martflow.operators import text as T
from martflow.plans import activity, commerce, ingest, sensors
from tests.oracle import assert_same


@pytest.mark.parametrize("name, module, text", [("applog_parse", activity, "body"), ("sensor_csv_ingest", sensors, "line"),
                                                ("order_info_typed", commerce, "body")])
def test_typed_rows_and_quarantine(spark, odd_dir, name, module, text):
    table = os.path.join(tempfile.mkdtemp(prefix="martflow-ingest-test-"), "rows")
    assert_same(getattr(ingest, name)(spark, odd_dir, table=table), odd_dir, getattr(module, f"{name.upper()}_SQL"))
    aside = spark.read.parquet(table).where("not ok")
    assert aside.where(f"{text} is null").count() == 0
    if name != "order_info_typed":
        assert aside.count() > 0


def test_numbers_as_text(spark):
    values = [30.0, -0.5, 1e7, 12345678.9, -1.5e20, 1e300, 1e-4, 1.25e-7, -5e-324, 0.0, None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(double_text(
        F.col("x"))).collect()]
    assert got[:5] == ["30.0", "-0.5", "10000000.0", "12345678.9", "-150000000000000000000.0"] and got[-1] is None
    assert all("E" not in g for g in got[:-1]) and [float(g) for g in got[:-1]] == values[:-1]


def test_search_lowers_tokens_after_splitting(spark):
    docs = spark.createDataFrame([("a", "İstanbul", 1.0), ("b", "I am", 2.0)], "doc_key string, name string, score double")
    assert [r.doc_key for r in T.search_page(docs, "i").collect()] == ["b"]


def test_text_fields_are_compared_as_text(spark):
    rows = spark.createDataFrame([('{"id": 7, "tracking_no": "007"}', '{"id": "7", "tracking_no": "7"}'),
                                  ('{"id": 7, "order_price": 1.50}', '{"id": "007", "order_price": "1.5"}')], "a string, b string")
    same = rows.select(C.canonical_fields(rows["a"]) == C.canonical_fields(rows["b"])).collect()
    assert [r[0] for r in same] == [False, True]
