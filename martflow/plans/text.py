"""Text and search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import text as T
from martflow.sources.tables import read_table


def word_count_file(spark: SparkSession, folder: str) -> DataFrame:
    return T.word_counts(read_table(spark, folder, "word_lines"))


def word_lines_nonempty(spark: SparkSession, folder: str) -> DataFrame:
    return T.nonempty_lines(read_table(spark, folder, "word_lines")).select("line_id", "line")


def movie_search_page(spark: SparkSession, folder: str, query: str = "red", start: int = 0,
                      size: int = 20) -> DataFrame:
    return T.search_page(read_table(spark, folder, "search_docs"), query, start, size)


# --- DuckDB statements stating the same results (used by the tests) ---------

WORD_COUNT_FILE_SQL = r"""
SELECT word, count(*)::BIGINT AS count FROM (
  SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM word_lines)
GROUP BY word
"""

WORD_LINES_NONEMPTY_SQL = "SELECT line_id, line FROM word_lines WHERE length(line) > 0"

MOVIE_SEARCH_PAGE_SQL = r"""
SELECT rank::INTEGER AS rank, doc_key, name, score FROM (
  SELECT doc_key, name, score,
         row_number() OVER (ORDER BY score ASC NULLS LAST, doc_key ASC) AS rank
  FROM search_docs
  WHERE name IS NOT NULL AND name <> ''
    AND list_contains(list_transform(regexp_extract_all(name, '[\p{L}\p{Nd}]+'), lambda t: lower(t)), 'red'))
WHERE rank BETWEEN 1 AND 20
"""
