"""Text jobs: word counts over lines and a title search page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Tokens of the title search: maximal runs of Unicode letters and decimal digits.
SEARCH_TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def space_tokens(line: Column) -> Column:
    """Tokens of a line split at every U+0020, trailing empty tokens dropped
    (leading and inner empty tokens stay as ''); only-space lines give none and
    the empty line gives one ''."""
    trimmed = F.regexp_replace(line, r" +\z", "")
    return (F.when((line != "") & (trimmed == ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def word_counts(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """``(word, count)`` over all lines; counts combine per task before the
    shuffle, so very frequent words cost one partial row per task."""
    words = lines.select(F.explode(space_tokens(F.col("line"))).alias("word"))
    if drop_empty:
        words = words.where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def nonempty_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.length("line") > 0)


def search_tokens(text: Column) -> Column:
    # Lower case comes last: it can turn one letter into a letter and a mark.
    return F.transform(F.regexp_extract_all(text, F.lit(SEARCH_TOKEN_PATTERN), 0), F.lower)


def search_page(docs: DataFrame, query: str = "red", start: int = 0, size: int = 20) -> DataFrame:
    """``(rank, doc_key, name, score)``: titles sharing a token with ``query``,
    by ascending score (nulls last) then ``doc_key``, rows ``start+1`` to
    ``start+size``.

    The page is a top-k: each task keeps its best ``start + size`` matches and
    only those are merged and ranked, so no global sort of the matches happens.
    """
    import re

    q_tokens = sorted({t.lower() for t in re.findall(r"[^\W_]+", query)})
    q = F.array(*[F.lit(t) for t in q_tokens]) if q_tokens else F.array().cast("array<string>")
    matches = docs.where(F.col("name").isNotNull() & (F.col("name") != "")
                         & F.arrays_overlap(search_tokens(F.col("name")), q))
    order = [F.col("score").asc_nulls_last(), F.col("doc_key").asc()]
    top = matches.select("doc_key", "name", "score").orderBy(*order).limit(start + size)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") > start).select("rank", "doc_key", "name", "score")
