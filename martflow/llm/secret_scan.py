"""Finding secrets in many versions of many texts, each distinct text scanned once per rule."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.shared import document_table, in_filter, materialize, membership_filter
from martflow.session import new_work_dir

SALTS = 32  # parts of the rows that share one very common text


class Rule(NamedTuple):
    """What a kind of secret looks like. Change ``version`` with the pattern, so that texts
    scanned before are scanned again."""

    kind: str
    version: int
    pattern: str
    least: int = 0  # characters that the last group, or else the match, needs
    any_case: bool = False

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, True),
    Rule("access", 1, "AKIA[A-Z0-9]+", 20),
    Rule("hex", 1, "[0-9a-f]{24,}"),
    # Keys and tokens that their issuers give a fixed form.
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    Rule("issued_token", 1, r"(?<![A-Za-z0-9])(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[0-9]+-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})"),
)

_SPAN = "struct<start:int,end:int,kind:string,rule:string>"
_LEDGER = f"content binary, rules array<string>, findings array<{_SPAN}>"


def find_secrets(text: str, rules: list[Rule]) -> list[dict]:
    """Places (in characters) where a rule matches; a match that is too short is passed over."""
    found = []
    for rule in rules:
        flags = re.ASCII | (re.IGNORECASE if rule.any_case else 0)
        for m in re.finditer(rule.pattern, text, flags):
            if len(m[m.re.groups]) >= rule.least:
                found.append({"start": m.start(), "end": m.end(), "kind": rule.kind, "rule": rule.name})
    return found


def _scan(shared, rules: dict[str, Rule]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("content", pa.binary()), ("rules", pa.list_(pa.string())), ("findings", pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("rule", pa.string())])))])
        for rows in batches:
            place = rows.column("place").to_numpy()
            out = []
            for names, bits in shared.value:
                for i in in_filter(bits, place).nonzero()[0]:
                    out.append({"content": rows.column("content")[i].as_py(), "rules": names,
                                "findings": find_secrets(rows.column("text")[i].as_py(), [rules[n] for n in names])})
            yield pa.RecordBatch.from_pylist(out, schema)
    return run


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """What is known of each content: the rules it was scanned with and all they found."""
    try:
        scans = spark.read.schema(_LEDGER).parquet(ledger)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        scans = spark.createDataFrame([], _LEDGER)
    return scans.groupBy("content").agg(
        F.array_distinct(F.flatten(F.collect_set("rules"))).alias("rules"),
        F.array_distinct(F.flatten(F.collect_set("findings"))).alias("findings"))


def scan_versions(versions: DataFrame, ledger: str, carry: list[str], rules: tuple[Rule, ...] = RULES,
                  text: str = "text") -> DataFrame:
    """The secrets in each row of ``versions``: the ``carry`` columns (such as path and
    revision), ``content`` (SHA-256 of the text) and ``findings`` (start, end, kind and rule
    of each span, by place).

    ``ledger`` is a folder that remembers which contents were scanned with which version of
    which rule, and what was found. Only what it lacks is scanned, one row for all that
    hold the same text, and added to it; then the findings go to every row. So a new commit
    costs its new texts, and a changed rule costs one scan with that rule alone. A run that
    fails adds nothing and can be repeated.

    Null texts count as empty. Repeated rows stay and get the same findings; other columns
    are ignored. The row to scan is marked in a filter of fixed size; when hundreds of
    millions of contents are new at once, some are scanned in more than one row, which
    changes no result.
    """
    spark = versions.sparkSession
    value = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    own = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carry)]
    content = F.unhex(F.sha2(value, 256))
    # Rows are told apart by what they carry; equal rows are as good as one.
    place = F.xxhash64(content, *[F.col(f"`{c}`") for c in carry])
    addressed = materialize(versions.select(*own, content.alias("content"), place.alias("place")), "addressed-texts")

    wanted = F.lit([r.name for r in rules])
    missing = F.array_except(wanted, F.coalesce("rules", F.array().cast("array<string>")))
    open_ = materialize(
        addressed.groupBy("content").agg(F.min("place").alias("place"))
        .join(_read_ledger(spark, ledger).select("content", "rules"), "content", "left")
        .select("place", missing.alias("rules")).where(F.size("rules") > 0), "texts-to-scan")
    # As many sets as the rules have had versions.
    sets = [r.rules for r in open_.select("rules").distinct().collect()]
    if sets:
        shared = spark.sparkContext.broadcast(
            [(names, membership_filter(open_.where(F.col("rules") == F.lit(names)), "place")) for names in sets])
        (versions.select(content.alias("content"), place.alias("place"), value.alias("text"))
         .mapInArrow(_scan(shared, {r.name: r for r in rules}), _LEDGER).write.mode("append").parquet(ledger))

    current = F.filter("findings", lambda f: F.array_contains(wanted, f["rule"]))
    known = (_read_ledger(spark, ledger).select("content", F.array_sort(current).alias("findings"))
             .where(F.size("findings") > 0)
             .withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))))
    return (addressed.withColumn("salt", F.pmod("place", F.lit(SALTS))).join(known, ["content", "salt"], "left")
            .select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(carry)], F.lower(F.hex("content")).alias("content"),
                    F.coalesce("findings", F.array().cast(f"array<{_SPAN}>")).alias("findings")))


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """The secrets in each document. Without a ``ledger`` of earlier runs all are new."""
    found = scan_versions(document_table(spark, folder), ledger or new_work_dir(spark, "secret-ledger"), ["doc_id"])
    kinds = F.lit([r.kind for r in RULES])
    spans = F.array_sort(F.transform("findings", lambda f: F.struct(
        f["start"].alias("start"), F.array_position(kinds, f["kind"]).alias("order"), f["kind"].alias("kind"), f["end"].alias("end"))))

    def listed(of):
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["order"] <= 3)
    return found.withColumn("spans", spans).select(
        "doc_id", *[F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
                    for k in ("assign", "access", "hex")],
        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
