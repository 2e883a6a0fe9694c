"""Windows that go on from batch to batch: the same rows however the lines are cut up."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martflow.operators import windows as W
from martflow.plans import streams as PS
from martflow.sources.sensor import valid_readings
from martflow.sources.tables import read_table
from martflow.streaming import window_jobs as WJ
from tests.oracle import assert_same
from tests.test_streams import split_table

JOBS = {
    "revisions": (WJ.run_window_revisions, lambda s, out: WJ.read_window_revisions(s, out, ended=True),
                  PS.WINDOW_REVISION_FEED_SQL),
    "counts": (WJ.run_count_windows, WJ.read_count_windows, PS.WINDOW_COUNT_STREAM_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_parts_restart_and_replay_give_the_same_rows(spark, odd_dir, name):
    run, read, sql = JOBS[name]
    work = tempfile.mkdtemp(prefix="martflow-window-test-")
    parts = split_table(os.path.join(odd_dir, "sensor_log.parquet"), f"{work}/all", 5, "line_no")
    os.makedirs(f"{work}/in")
    for stop in (2, 5):  # the job stops after two parts and goes on with the rest
        for path in parts[:stop]:
            if not os.path.exists(target := f"{work}/in/{os.path.basename(path)}"):
                os.link(path, target)
        run(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    assert_same(read(spark, f"{work}/out"), odd_dir, sql)
    # The last micro-batch runs again, as after a crash before its commit.
    last = max((int(f) for f in os.listdir(f"{work}/ck/commits") if f.isdigit()))
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{work}/ck/commits/{name}")
    run(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    assert_same(read(spark, f"{work}/out"), odd_dir, sql)


def test_last_revision_is_the_final_value(spark, odd_dir):
    readings = valid_readings(read_table(spark, odd_dir, "sensor_log"))
    classified = W.lateness_classes(readings)
    rows = W.window_revisions(W.on_time_windows(classified), classified.where("class = 'late'"))
    last = rows.groupBy("id", "window_start").agg(F.max_by(F.struct("min_temperature", "ts"), "revision").alias("r")).select(
        "id", "window_start", "r.*")
    final = W.allowed_lateness_min(classified)
    assert last.exceptAll(final).count() == final.exceptAll(last).count() == 0


def test_readings_without_a_date_do_not_stop_windows(spark):
    rows = [(1, "a", 9_223_372_036_854_775_807, 1.0), (2, "a", 100, 2.0)]
    readings = spark.createDataFrame(rows, "line_no long, id string, ts long, temperature double")
    assert [r.ts for r in W.tumbling_min(readings).collect()] == [100]
