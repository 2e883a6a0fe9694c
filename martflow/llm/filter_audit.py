"""What each quality filter removes in every order, and its fair share of the removals."""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.shared import document_table, materialize

REPEATED = "E"  # the filter that compares texts with each other


def text_failures(text: str = "text") -> dict[str, Column]:
    """Filters on one text by their letter: few words, few distinct words, many capitals,
    markup signs. Each column is true for a text that the filter removes."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.array_remove(F.split(value, r"[ \t-\r]+"), "")
    capitals = F.length(F.regexp_replace(value, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(value),
        "D": value.rlike("[#$%&*|]"),
    }


def count_failures(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], part: str = "lang",
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """How many documents of each part fail the same filters: ``part``, ``failed`` (one bit
    per filter in their order, then one for repeated texts), ``good``, ``toxic``, ``n``.

    A text is repeated if a row with a smaller ``key`` holds the same one; null texts count
    as empty. A row without a key has no smaller one and is smaller than none. ``labels``
    holds ``key``, ``quality`` and ``toxic``; a document is good or toxic if any of its rows
    says 1. A null part is the empty one. Rows that occur twice count twice; other columns
    are ignored.
    """
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())]
    again = 1 << len(bits)
    judged = labels.groupBy(F.col(f"`{key}`").alias("key")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    # Only the outcome of each filter and a digest of the text meet the labels.
    rows = docs.select(
        F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), F.col(f"`{key}`").alias("key"),
        F.unhex(F.sha2(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")), 256)).alias("content"),
        sum(bits, F.lit(0)).alias("failed"))
    rows = materialize(rows.join(judged, "key", "left").fillna(False, ["good", "toxic"]), "filter-failures")
    group = ["part", "failed", "good", "toxic"]
    alike = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    # The rows that no smaller key repeats, found per content by aggregates that combine
    # before each shuffle, so one text may fill a third of the table.
    first = (rows.where("key is not null").groupBy("content", "key", *group).agg(F.count(F.lit(1)).alias("n"))
             .groupBy("content", "key").agg(F.collect_list(F.struct(*group, "n")).alias("rows"))
             .groupBy("content").agg(F.min_by("rows", "key").alias("rows")).select(F.inline("rows"))
             .union(rows.where("key is null").select(*group, F.lit(1).cast("long"))))
    repeated = F.col("failed") + F.lit(again)
    return (alike.withColumn("failed", repeated).union(first)
            .union(first.withColumn("failed", repeated).withColumn("n", -F.col("n")))
            .groupBy(*group).agg(F.sum("n").alias("n")).where("n > 0"))


def audit_filters(counts: DataFrame, filters: str) -> DataFrame:
    """Per part and order of the filters, what each step removes, from ``count_failures``.

    ``filters`` has one letter per bit. Removing documents is a game that filters play
    together: a coalition wins the documents that fail any of its members. Its potential
    is its worth plus the potentials of the coalitions with one member less, over its
    size. A filter's Shapley value is the potential of all less that without the filter;
    ``shapley`` is that value times the number of orders, which is a whole number and
    equals what the filter removes summed over all orders. All other figures are
    differences between the coalitions before and after a step.

    Rows, zeros included: ``part``, ``filter_order``, ``step`` (from 1), ``kept``,
    ``removed``, ``redundant`` (failing the step's filter but removed before),
    ``unique_fails`` (failing no other filter), ``good_lost``, ``toxic_lost``, ``shapley``.
    A part without documents has no rows.
    """
    size = len(filters)
    orders, everyone = factorial(size), (1 << size) - 1
    won = F.when(F.col("failed").bitwiseAND(F.col("s")) != 0, F.col("n")).otherwise(0)
    games = (counts.withColumn("s", F.explode(F.sequence(F.lit(0), F.lit(everyone))))
             .groupBy("part", "s").agg(
                 F.sum("n").alias("all"), F.sum(won).alias("removed"),
                 F.sum(F.when(F.col("good"), won).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), won).otherwise(0)).alias("toxic"))
             .groupBy("part").agg(F.array_sort(F.collect_list(F.struct("s", "all", "removed", "good", "toxic"))).alias("v")))
    # Position s of both arrays belongs to the coalition with the bits of s.
    members = f"filter(sequence(0, {size - 1}), i -> (g.s & shiftleft(1, i)) != 0)"
    potentials = f"""aggregate(v, cast(array() as array<bigint>), (p, g) -> concat(p, array(if(g.s = 0, 0L,
        ({orders} * g.removed + aggregate({members}, 0L, (t, i) -> t + p[g.s - shiftleft(1, i)])) div bit_count(g.s)))))"""
    step = (games.withColumn("p", F.expr(potentials))
            .withColumn("filter_order", F.explode(F.lit(["".join(o) for o in permutations(filters)])))
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(size))))
            .withColumn("own", F.expr(f"shiftleft(1, instr('{filters}', substr(filter_order, step, 1)) - 1)"))
            .withColumn("before", F.expr(f"""aggregate(sequence(1, {size}), 0, (m, i) -> if(i < step,
                m + shiftleft(1, instr('{filters}', substr(filter_order, i, 1)) - 1), m))""")))
    removed = "v[before + own].removed - v[before].removed"
    return step.selectExpr(
        "part", "filter_order", "step", "v[0].all - v[before + own].removed as kept", f"{removed} as removed",
        f"v[own].removed - ({removed}) as redundant",
        f"v[{everyone}].removed - v[{everyone} - own].removed as unique_fails",
        "v[before + own].good - v[before].good as good_lost", "v[before + own].toxic - v[before].toxic as toxic_lost",
        f"p[{everyone}] - p[{everyone} - own] as shapley")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How five common filters share the removals among the documents of each language."""
    filters = text_failures()
    counts = count_failures(document_table(spark, folder), document_table(spark, folder, "labels"), filters)
    return audit_filters(counts, "".join(filters) + REPEATED)
