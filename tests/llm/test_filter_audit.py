import os
import re
from itertools import permutations

from martflow.llm.filter_audit import audit_filters, count_failures, document_filter_audit, text_failures

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


def brute(docs, labels):
    """The figures of every step, by removing documents in all 120 orders."""
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    rows = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": any(None not in (d, doc_id) and d < doc_id and (t or "") == text for d, t, _ in docs)}
        rows.append((lang or "", {f for f in fails if fails[f]}, doc_id in good, doc_id in toxic))
    out = []
    for part in {r[0] for r in rows}:
        steps, total = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                total[f] += len(gone)
                own = [r for r in rows if r[0] == part and f in r[1]]
                steps.append((f, (part, "".join(order), step, len(left), len(gone), len(own) - len(gone),
                                  sum(r[1] == {f} for r in own), sum(r[2] for r in gone), sum(r[3] for r in gone))))
        out += [s + (total[f],) for f, s in steps]
    return sorted(out)


def audit(spark, docs, labels):
    counts = count_failures(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS), text_failures())
    return sorted(tuple(r) for r in audit_filters(counts, "ABCDE").collect())


def test_matches_brute_force_on_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(150))
    docs = [(1, long, "en"), (2, long, "en"), (3, long, "de"), (3, long, "de"), (1, long, "en"), (4, None, None), (5, "", ""),
            (6, "UPPER CASE # " * 60, "en"), (7, "a b " * 80, "en"), (8, "a b\x0b\x0cc|", "en"), (None, long, "en"),
            (None, "", "xx"), (9, "É" * 9 + "A", "en"), (10, "É" * 8 + "A", "en"), (11, long + " $", "en"), (12, "word " * 200_000, "de")]
    labels = [(1, 1, 0), (2, 1, 1), (3, None, 1), (3, 1, None), (4, 0, 0), (7, 1, 1), (None, 1, 1), (99, 1, 1)]
    labels = [r for r in labels if r[0] is not None] + [(None, 0, 0)]
    assert audit(spark, docs, labels) == brute(docs, labels)


def test_empty_tables(spark):
    assert audit(spark, [], [(1, 1, 1)]) == []
    assert len(audit(spark, [(1, "a", "en")], [])) == 600


def test_other_columns_do_not_clash(spark):
    docs = spark.createDataFrame([(1, "a", "en", 5, 6, 7)], f"{DOCS}, failed int, content int, good int")
    counts = count_failures(docs, spark.createDataFrame([(1, 1, 0)], LABELS), text_failures())
    assert [tuple(r) for r in counts.collect()] == [("en", 1, True, False, 1)]


def test_documents_table(spark, small_dir):
    def table(name, *columns):
        return [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).select(*columns).collect()]

    got = sorted(tuple(r) for r in document_filter_audit(spark, small_dir).collect())
    assert got == brute(table("documents", "doc_id", "text", "lang"), table("labels", "doc_id", "quality", "toxic"))
    assert any(r[-1] for r in got)
