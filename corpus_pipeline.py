"""From raw documents to a training mixture: the stages, in order, and one call for all."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.decontaminate import find_passages
from martflow.llm.language import MIN_SHARE, UNKNOWN, label_languages, learn_languages
from martflow.llm.mixing import mix_sources, target_weights
from martflow.llm.pii import find_personal_data, redact
from martflow.llm.shared import document_table, in_filter, materialize, membership_filter
from martflow.llm.similar import group_similar


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and those in which no language has half of the letters."""
    labelled = label_languages(docs, learn_languages(docs))
    return labelled.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_SHARE)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four of five of its five-word shingles.

    Texts without words have nothing in common and all stay.
    """
    found = materialize(group_similar(docs.withColumn("text_key", F.xxhash64("text")), ["text_key"]), "similar-texts")
    groups = found.where("group_id is not null").groupBy("group_id").agg(
        F.min("text_key").alias("kept_key"), F.count(F.lit(1)).alias("rows"))
    company = found.join(groups.where("rows > 1"), "group_id", "left_semi")
    bits = spark.sparkContext.broadcast(membership_filter(company, "text_key"))

    @F.pandas_udf("boolean")
    def may_have_company(keys: pd.Series) -> pd.Series:
        return pd.Series(in_filter(bits.value, keys.to_numpy()))

    # Only texts that may have others in their group move; all others stay where they are.
    has_words = F.coalesce(docs["text"].rlike("[^\\x20\\x09-\\x0D]"), F.lit(False))
    keyed = docs.withColumn("kept_key", F.xxhash64("text")).withColumn("moves", may_have_company("kept_key") & has_words)
    single = keyed.where("moves").join(groups.select("kept_key"), "kept_key", "left_semi").dropDuplicates(["kept_key"])
    return single.select(*docs.columns).union(keyed.where("not moves").select(*docs.columns))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or that consist
    mostly of a shorter one."""
    found = find_passages(docs.withColumn("text_key", F.xxhash64("text")), document_table(spark, sf_dir, "benchmark"),
                          ["text_key"])
    bad = found.where("leaks").select("text_key").distinct()
    return docs.join(bad, F.xxhash64(docs["text"]) == bad["text_key"], "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place; correct the length column."""
    clean = redact(find_personal_data(docs, into="personal_spans"), spans="personal_spans").drop("personal_spans")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order the documents as a mixture that lifts small sources."""
    return mix_sources(docs, target_weights(docs)).orderBy("mix_position")


STAGES = [
    ("language", keep_known_languages),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmark_texts),
    ("personal data", redact_personal_data),
    ("mixture", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next."""
    docs = document_table(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
