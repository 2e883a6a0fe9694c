import hashlib
import os
import re
import tempfile

from martflow.llm.secret_scan import RULES, document_secrets, scan_versions

PLAIN = {
    "assign": r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}
# Made up for the test: keys, tokens and passwords that open nothing.
TEXTS = [
    'password = "hunter2-hunter2" PASSWD:abc secret=secret=abcdef token:token:"abcdefgh" api_key=\'x1234567\' apikey: 12345',
    "AKIA" + "A1" * 8 + " AKIA" + "A1" * 7 + "Z AKIAAKIA" + "B2" * 8 + " xAKIA" + "C3" * 9, "é😀 token=abcdefé" + "0a" * 12 + "g" + "f" * 23,
    "toKen=abcdef ſecret=abcdef " + "a" * 200_000, None, "", "nothing to see here, a secret: no", "secret\n=abcdefgh",
]
KEY = "-----BEGIN RSA PRIVATE KEY-----\nMIIB\n-----END RSA PRIVATE KEY-----"


def plain(text):
    out = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            if {"assign": lambda: len(m[2]) >= 6, "access": lambda: len(m[0]) >= 20, "hex": lambda: len(m[0]) >= 24}[kind]():
                out.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(out)]


def scanned(spark, ledger):
    """Rows that the ledger says were scanned, with the number of rules."""
    return sorted(len(r.rules) for r in spark.read.parquet(ledger).collect())


def test_matches_plain_patterns_on_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x"), (None, TEXTS[0], "y"), (50, KEY, "z")]
    df = spark.createDataFrame(rows, "path long, text string, findings string")
    with tempfile.TemporaryDirectory() as folder:
        got = scan_versions(df, f"{folder}/ledger", ["path"]).collect()
        assert len(got) == len(rows)
        texts = {i: t for i, t, _ in rows}
        for r in got:
            base = [f"{s.kind}:{s.start}:{s.end}" for s in r.findings if s.kind in PLAIN]
            assert sorted(base) == sorted(plain(texts[r.path]))
            assert r.content == hashlib.sha256((texts[r.path] or "").encode()).hexdigest()
        assert [s.kind for r in got if r.path == 50 for s in r.findings] == ["private_key"]


def test_only_new_texts_and_rules_are_scanned(spark):
    def versions(*rows):
        return spark.createDataFrame(list(rows), "path string, revision int, text string")

    with tempfile.TemporaryDirectory() as folder:
        ledger = f"{folder}/ledger"
        first = versions(("a", 1, "token=abcdef"), ("b", 1, "token=abcdef"), ("b", 2, "clean"))
        assert sorted(len(r.findings) for r in scan_versions(first, ledger, ["path", "revision"]).collect()) == [0, 1, 1]
        assert scanned(spark, ledger) == [len(RULES)] * 2
        more = first.union(versions(("a", 2, "clean"), ("c", 1, "token=ghijkl")))
        assert sorted(len(r.findings) for r in scan_versions(more, ledger, ["path", "revision"]).collect()) == [0, 0, 1, 1, 1]
        assert scanned(spark, ledger) == [len(RULES)] * 3
        # A new version of one rule: every text is scanned with that rule alone.
        stricter = (RULES[0]._replace(version=2, pattern="token=(ghijkl)"), *RULES[1:])
        found = scan_versions(more, ledger, ["path"], stricter).where("size(findings) > 0").collect()
        assert [(r.path, r.findings[0].rule) for r in found] == [("c", "assign@2")]
        assert scanned(spark, ledger) == [1] * 3 + [len(RULES)] * 3
        scan_versions(more, ledger, ["path"], stricter).collect()
        assert len(scanned(spark, ledger)) == 6


def test_empty_table(spark):
    with tempfile.TemporaryDirectory() as folder:
        assert scan_versions(spark.createDataFrame([], "text string, path int"), f"{folder}/ledger", ["path"]).collect() == []


def test_documents_table(spark, small_dir):
    texts = dict(spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect())
    got = document_secrets(spark, small_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        want = plain(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in want) for k in PLAIN)
        assert set(want) <= set(r.spans.split(","))
