"""Readers for external tables and the stream path rule."""

from martflow.sources.jdbc import read_jdbc_table
from martflow.sources.tables import stream_path


def test_jdbc_partitioned_read(spark):
    url = "jdbc:derby:memory:source_test;create=true"
    spark.range(100).withColumnRenamed("id", "k").write.mode("overwrite").jdbc(url, "numbers")
    df = read_jdbc_table(spark, url, "numbers", '"k"', 0, 100, 4)
    assert df.rdd.getNumPartitions() == 4
    assert sorted(r.k for r in df.collect()) == list(range(100))


def test_stream_path_globs_single_files():
    assert stream_path("/data/app_log.parquet") == "/data/app_log.parque[t]"
    assert stream_path("/data/in/") == "/data/i[n]"
    assert stream_path("/data/*.parquet") == "/data/*.parquet"
