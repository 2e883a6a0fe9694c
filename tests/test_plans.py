"""Physical-plan properties: no Python in the batch hot paths, pushed-down
filters and pruned columns at the scan, no unpartitioned windows."""

import pytest

from martflow.plans import activity as PA
from martflow.plans import commerce as PC
from martflow.plans import sensors as PS
from martflow.plans import text as PT


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    PA.dau_by_hour, PA.dau_by_channel, PC.order_wide_backfill, PC.payment_allocation,
    PC.first_order_flag, PS.sensor_jump_alert, PS.window_count_min, PS.sensor_lateness_class,
    PT.word_count_file,
])
def test_no_python_in_batch_plans(spark, small_dir, fn):
    p = plan(fn(spark, small_dir))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "FlatMapGroupsInPandas" not in p


def test_scan_reads_only_needed_columns(spark, small_dir):
    p = plan(PS.window_tumbling_min(spark, small_dir))
    assert "ReadSchema: struct<line_no:bigint,line:string>" in p


def test_dimension_lookups_are_broadcast(spark, small_dir):
    p = plan(PC.order_info_enrich(spark, small_dir))
    assert "BroadcastHashJoin" in p
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_windows_are_partitioned(spark, small_dir):
    import re

    for fn in (PS.sensor_running_min, PS.sensor_jump_alert, PC.payment_allocation):
        p = plan(fn(spark, small_dir))
        specs = re.findall(r"Window \[.*?\], \[(.*?)\], \[", p)
        assert specs, p
        assert all(spec.strip() for spec in specs), specs


def test_ordered_scans_partition_by_key_and_range(spark, small_dir):
    """The per-sensor scans shuffle by (sensor, range of the order column), so a
    sensor holding a large share of the readings is spread over many tasks."""
    import re

    for fn in (PS.sensor_running_min, PS.sensor_jump_alert, PS.window_count_min,
               PS.window_session_min):
        p = plan(fn(spark, small_dir))
        specs = re.findall(r"Window \[.*?\], \[(.*?)\], \[", p)
        row_scans = [s for s in specs if "_chunk" in s]
        assert row_scans, (fn.__name__, specs)


def test_skewed_sensor_scan_matches_single_window(spark):
    """One sensor holds a third of made-up readings; the chunked scans agree
    with a plain window over the whole key."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from martflow.operators import scan

    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 7}", 1000 + i, float((i * 37) % 101))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "line_no bigint, id string, ts bigint, temperature double")
    w = Window.partitionBy("id").orderBy("line_no")
    want = df.select("line_no", F.min("temperature").over(
        w.rowsBetween(Window.unboundedPreceding, 0)).alias("m"),
        F.lag("temperature").over(w).alias("p"), F.row_number().over(w).alias("k"))
    got = scan.running_min(df, ["id"], ["line_no"], "temperature", "m", "line_no", 64)
    got = scan.previous_value(got, ["id"], ["line_no"], "temperature", "p", "line_no", 64)
    got = scan.running_count(got, ["id"], ["line_no"], "k", "line_no", 64)
    assert sorted(tuple(r) for r in got.select("line_no", "m", "p", "k").collect()) == \
        sorted(tuple(r) for r in want.collect())
