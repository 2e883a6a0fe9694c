"""Reading tables of an external SQL database in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table_or_query: str,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """A table (or ``(SELECT ...) alias`` query) of an external database.

    With ``partition_column`` and its bounds the read is split into
    ``partitions`` range queries run in parallel; column pruning and simple
    filters on the result are pushed into the queries by Spark.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table_or_query, properties=props)
    return spark.read.jdbc(url, table_or_query, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=props)
