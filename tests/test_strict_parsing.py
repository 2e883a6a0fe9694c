"""Inputs that look almost right. All bodies and lines are made up for the tests."""

from pyspark.sql import functions as F

from martflow.functions.json import integer, json_object
from martflow.operators.orders import age_band
from martflow.operators.text import space_tokens
from martflow.sources.applog import parse_app_log
from martflow.sources.sensor import parse_sensor_lines


def test_only_a_single_json_object_counts(spark):
    bodies = ['{"a":1}', ' {"a":1}\n', '{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},0', "[1]", "{", "", None]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(json_object(F.col("body")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True, True] + [False] * 8


def test_device_ids_are_text_and_times_digits(spark):
    bodies = ['{"common":{"mid":"m"},"ts":1}', '{"common":{"mid":123},"ts":1}', '{"common":{"mid":{"a":1}},"ts":1}',
              '{"common":{"mid":""},"ts":1}', '{"common":{"mid":"m"},"ts":"12"}', '{"common":{"mid":"m"},"ts":"12\\n"}']
    raw = spark.createDataFrame(list(enumerate(bodies)), "msg_offset long, body string")
    assert [r.ok for r in parse_app_log(raw).orderBy("msg_offset").collect()] == [True, False, False, False, True, False]
    number = spark.createDataFrame([('{"n":"7\\n"}',)], "body string").select(integer(json_object(F.col("body")), "$.n"))
    assert number.first()[0] is None


def test_readings_are_not_trimmed(spark):
    lines = ["s,1,2.5", "s,1,2.5\r", "s,1,2.5\n", "s,1\n,2.5"]
    raw = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    assert [r.ok for r in parse_sensor_lines(raw).orderBy("line_no").collect()] == [True, False, False, False]


def test_words_are_split_at_spaces_only(spark):
    row = spark.createDataFrame([("hello \r",)], "line string").select(space_tokens(F.col("line"))).first()
    assert row[0] == ["hello", "\r"]


def test_first_age_band_has_no_lower_bound(spark):
    ages = spark.createDataFrame([(-1,), (19,), (20,), (29,), (30,), (None,)], "age int")
    assert [r[0] for r in ages.select(age_band(F.col("age"))).collect()] == ["<20", "<20", "20-29", "20-29", "30+", None]
