"""Stream jobs give the batch answer whatever the micro-batch boundaries, and
survive restarts and replayed micro-batches."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martflow.operators import activity as A
from martflow.operators import text as T
from martflow.plans import commerce as PC
from martflow.plans import streams as PS
from martflow.sources.sensor import valid_readings
from martflow.sources.tables import read_table, stream_table, table_path
from martflow.streaming import activity_jobs as AJ
from martflow.streaming import replay as RP
from martflow.streaming import runner
from martflow.streaming import text_jobs as TJ


def rows(df):
    """Rows as tuples in a fixed order (nulls sort last in each column)."""
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((v is None, v) for v in t))


def split_table(src: str, dest: str, parts: int, order: str) -> list[str]:
    """Write ``src`` as ``parts`` files of consecutive ``order`` ranges (arrival order)."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for k in range(parts):
        piece = table.slice(k * step, step)
        path = os.path.join(dest, f"part-{k:04d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="martflow-stream-test-")


def test_daily_devices_stream_equals_batch_with_restart_and_replay(spark, small_dir, work):
    src = table_path(small_dir, "app_log")
    staged = os.path.join(work, "in")
    parts = split_table(src, os.path.join(work, "all"), 4, "msg_offset")
    os.makedirs(staged)
    # First run sees two files, one per micro-batch.
    for p in parts[:2]:
        os.link(p, os.path.join(staged, os.path.basename(p)))
    table, ck = f"{work}/table", f"{work}/ck"
    AJ.run_daily_devices(spark, staged, table, ck, max_files_per_trigger=1)
    # Restart after more input arrived.
    for p in parts[2:]:
        os.link(p, os.path.join(staged, os.path.basename(p)))
    AJ.run_daily_devices(spark, staged, table, ck, max_files_per_trigger=1)
    want = rows(A.daily_devices(spark.read.parquet(src), late_limit_hours=48))
    assert rows(AJ.read_daily_devices(spark, table)) == want
    # Forget the last commit: the restart replays that micro-batch.
    commits = sorted(glob.glob(f"{ck}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    AJ.run_daily_devices(spark, staged, table, ck, max_files_per_trigger=1)
    assert rows(AJ.read_daily_devices(spark, table)) == want
    # Folding the committed batches into a base changes nothing for readers.
    AJ.compact_daily_devices(spark, table, upto=1)
    AJ.compact_daily_devices(spark, table, upto=2)
    assert rows(AJ.read_daily_devices(spark, table)) == want


def test_router_stream_equals_batch(spark, small_dir, work):
    src = table_path(small_dir, "app_log")
    staged = os.path.join(work, "in")
    split_table(src, staged, 3, "msg_offset")
    AJ.run_applog_router(spark, staged, f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    want = rows(A.route_app_log(spark.read.parquet(src)))
    assert rows(AJ.read_routed(spark, f"{work}/out")) == want
    archived = AJ.read_archive(spark, f"{work}/out").select("msg_offset", "dt", "body")
    assert rows(archived) == sorted((m, d, b) for m, _, d, b in want)


def _sensor_parts(spark, small_dir, work, n=4):
    staged = os.path.join(work, "in")
    split_table(table_path(small_dir, "sensor_log"), staged, n, "line_no")
    return staged, valid_readings(read_table(spark, small_dir, "sensor_log"))


def test_word_count_stream_equals_batch(spark, small_dir, work):
    staged = os.path.join(work, "in")
    split_table(table_path(small_dir, "word_lines"), staged, 3, "line_id")
    TJ.run_word_count(spark, staged, f"{work}/store", f"{work}/ck", max_files_per_trigger=1)
    want = rows(T.word_counts(read_table(spark, small_dir, "word_lines"), drop_empty=True))
    assert rows(TJ.read_word_counts(spark, f"{work}/store")) == want


def test_replay_positions_deliver_each_row_once(spark, small_dir, work):
    log = read_table(spark, small_dir, "app_log").select("msg_offset", "log_partition", "body")
    half = log.where(F.col("msg_offset") < 500)
    start = {0: 0, 1: 10}
    RP.consume(spark, half, start, f"{work}/store", f"{work}/out")
    RP.consume(spark, log, start, f"{work}/store", f"{work}/out")
    RP.consume(spark, log, start, f"{work}/store", f"{work}/out")
    got = RP.read_delivered(spark, f"{work}/out")
    assert got.count() == got.select("msg_offset").distinct().count()
    latest_p = {r.log_partition: r.m for r in half.groupBy("log_partition")
                .agg(F.max("msg_offset").alias("m")).collect()}
    want = log.where(
        ((F.col("log_partition") == 0) & (F.col("msg_offset") >= 0))
        | ((F.col("log_partition") == 1) & (F.col("msg_offset") >= 10))
        | (~F.col("log_partition").isin(0, 1)
           & (F.col("msg_offset") > F.coalesce(
               F.element_at(F.create_map(*[x for k, v in latest_p.items()
                                           for x in (F.lit(k), F.lit(v))]),
                            F.col("log_partition")), F.lit(-1)))))
    assert rows(got) == rows(want)


def test_order_streams_match_batch(spark, small_dir, work):
    got = PS.order_wide_build_stream(spark, small_dir, work_dir=work)
    assert rows(got) == rows(PC.order_wide_rows(spark, small_dir))


@pytest.mark.parametrize("reach", [15.0, 600.0])
def test_pair_join_stream_equals_batch(spark, small_dir, work, reach):
    from martflow.streaming import join_jobs as JJ

    staged = os.path.join(work, "in")
    split_table(table_path(small_dir, "maxwell_log"), staged, 3, "msg_offset")
    JJ.run_pair_join(spark, staged, f"{work}/out", f"{work}/ck", reach, max_files_per_trigger=1)
    want = PC.order_wide_window_join(spark, small_dir, reach)
    assert rows(JJ.read_pairs(spark, f"{work}/out")) == rows(want)


def test_backfill_replaces_only_its_days(spark, small_dir, work):
    from martflow.plans import backfill as B

    table = f"{work}/daily"
    B.backfill_daily_devices(spark, small_dir, table)
    full = rows(B.read_day_table(spark, table, B.DAILY_DEVICE_SCHEMA).select(*A.DAILY_DEVICE_COLUMNS))
    days = sorted({r[0] for r in full})
    # Rewriting one day leaves the other days' files alone and the table equal.
    B.backfill_daily_devices(spark, small_dir, table, days=days[:1])
    again = B.read_day_table(spark, table, B.DAILY_DEVICE_SCHEMA).select(*A.DAILY_DEVICE_COLUMNS)
    assert rows(again) == full
    want = A.daily_devices(read_table(spark, small_dir, "app_log")).select(*A.DAILY_DEVICE_COLUMNS)
    assert full == rows(want)


def _order_feed(spark, folder, *parts):
    """A change feed made up for the test, one file per part, each part a list of
    (table, row) inserts."""
    import datetime as dt
    import json

    offset, at = 0, dt.datetime(2026, 3, 2, 12)
    for n, part in enumerate(parts):
        rows = []
        for table, data in part:
            offset += 1
            rows.append((offset, 0, at, json.dumps({"database": "mall", "table": table, "type": "insert",
                                                    "ts": 1772409600, "data": data})))
        spark.createDataFrame(rows, "msg_offset bigint, log_partition int, arrived_at timestamp, body string").coalesce(
            1).write.mode("append").parquet(f"{folder}/{n}")
    return f"{folder}/*"


def _order(id_, at, user=7, paid=10.0, original=30.0):
    return ("order_info", {"id": id_, "user_id": user, "create_time": at, "final_total_amount": paid,
                           "original_total_amount": original})


def _line(id_, order_id, at, price=10.0):
    return ("order_detail", {"id": id_, "order_id": order_id, "order_price": price, "sku_num": 1, "create_time": at})


def test_pairs_survive_a_backlog_in_parts(spark, work):
    from martflow.streaming import join_jobs as JJ

    parts = [[_line(1, 1, "2026-03-02 12:00:05"), _order(2, "2026-03-06 12:00:00")], [_line(2, 2, "2026-03-06 12:00:10")],
             [_order(1, "2026-03-02 12:00:00")], [_line(3, 1, "2026-03-02 11:59:50"), _line(4, 1, "2026-03-02 13:00:00")]]
    feed = _order_feed(spark, f"{work}/in", *parts)
    for files in (1, None):
        JJ.run_pair_join(spark, feed, f"{work}/out{files}", f"{work}/ck{files}", max_files_per_trigger=files)
        assert sorted(r.order_detail_id for r in JJ.read_pairs(spark, f"{work}/out{files}").collect()) == [1, 2, 3]


def test_a_large_micro_batch_is_dealt_to_more_tasks_than_cores(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "ROWS_PER_TASK", 50)
    sizes = []
    runner.run_available(stream_table(spark, table_path(small_dir, "app_log"), "app_log"), str(tmp_path / "checkpoint"),
                         lambda df, _: sizes.extend(r[0] for r in df.groupBy(F.spark_partition_id()).count().select("count").collect()),
                         spread_key="msg_offset")
    assert sum(sizes) == read_table(spark, small_dir, "app_log").count()
    assert max(sizes) <= 100
