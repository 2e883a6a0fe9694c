"""Locating and reading the raw tables.

Each raw table is a Parquet dataset named ``<name>.parquet`` in one folder. The
batch readers let Catalyst prune columns and push filters into the scan; the
stream readers replay the same files as a file stream with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw message tables (stream sources need them up front).
MESSAGE_SCHEMA = "msg_offset bigint, log_partition int, arrived_at timestamp, body string"
SENSOR_LINE_SCHEMA = "line_no bigint, arrived_at timestamp, line string"
WORD_LINE_SCHEMA = "line_id bigint, line string"
SEARCH_DOC_SCHEMA = ("doc_key string, name string, score double, release_year int, "
                     "tags array<string>")

SCHEMAS = {
    "app_log": MESSAGE_SCHEMA,
    "maxwell_log": MESSAGE_SCHEMA,
    "canal_log": MESSAGE_SCHEMA,
    "fulfil_log": MESSAGE_SCHEMA,
    "dim_bootstrap": MESSAGE_SCHEMA,
    "sensor_log": SENSOR_LINE_SCHEMA,
    "word_lines": WORD_LINE_SCHEMA,
    "search_docs": SEARCH_DOC_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Unique key of each raw table, used to spread a table that arrives in too few splits.
TABLE_KEYS = {
    "app_log": "msg_offset", "maxwell_log": "msg_offset", "canal_log": "msg_offset",
    "fulfil_log": "msg_offset",
    "dim_bootstrap": "msg_offset", "sensor_log": "line_no", "word_lines": "line_id",
    "search_docs": "doc_key",
}


def read_table(spark: SparkSession, folder: str, name: str,
               min_partitions: int | None = None) -> DataFrame:
    """Batch read of one raw table.

    Parsing JSON or CSV bodies dominates the cost of most jobs, so a table that
    comes in fewer input splits than the cluster has cores (one large file, or
    a file with a single row group) is hash-spread on its unique key first. A
    large table already arrives in many splits and is read as it is.
    """
    df = spark.read.parquet(table_path(folder, name))
    key = TABLE_KEYS.get(name)
    return df if key is None else spread(df, key, min_partitions)


def spread(df: DataFrame, key: str, min_partitions: int | None = None) -> DataFrame:
    """Hash-spread a batch DataFrame on ``key`` when it has fewer partitions than
    the cluster has cores; otherwise return it unchanged."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, key)
    return df


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a dataset that may be a single
    file: the same path written as a one-match glob."""
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a raw table's files (new files become new micro-batches).

    ``path`` is the table's dataset path (a Parquet file, a folder of files or
    a glob); the declared schema of ``name`` is used so the stream never infers one.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))
