import hashlib
import os

from martflow.llm.pii import find_personal_data, personal_data_report, redact
from tests.llm.plain import personal_spans

# Made up for the test: addresses, phone, card, account and security numbers that belong to nobody.
TEXTS = [
    "a@b.c_d@e.f x@y +1 (23) 456-78.9 1.2.3.4.5.6.7.8 999.1.1.1 é 00010.000.0.1",
    "4111 1111 1111 1111 é 4111-1111-1111-1111 4111  1111 41111111111111111111111 4111 1111 1111 1112",
    "😀 x@y.z 😀 +49 30 1234567 😀 4111111111111111-", None, "", "1" * 30_000 + "a" * 30_000 + "4 " * 9_000,
    "+" * 500 + "+1" + "(" * 500, "@" * 300 + "a@a.a" * 300,
]


def found(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    return {r.id: r for r in find_personal_data(df).collect()}


def test_base_kinds_match_plain_patterns(spark):
    rows = found(spark, TEXTS)
    for i, text in enumerate(TEXTS):
        got = [s for s in rows[i].spans if s.kind in ("email", "ip", "card", "phone")]
        assert ",".join(f"{s.kind}:{s.start}:{s.end}" for s in got) == personal_spans(text)
        assert all(s.value == text[s.start:s.end] for s in got)


def test_checksums_and_context(spark):
    rows = found(spark, ["DE89 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00", "GB82WEST12345698765432",
                         "part 123-45-6789", "her social security number: 123-45-6789"])
    assert [[s.kind for s in rows[i].spans] for i in range(5)] == [["iban"], [], ["iban"], [], ["ssn"]]
    plain, near = found(spark, ["+49 30 1234567", "call +49 30 1234567"]).values()
    assert plain.spans[0].score < near.spans[0].score


def test_account_numbers_end_by_country(spark):
    # Made up for the test: sample account numbers that belong to nobody.
    de, gb = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    texts = [f"{de} Please", f"{de} BIC", f"{de} 12 EUR", f"{gb} {de} {gb}", "NO12 1234567 DE89 3704 0044 0532 0130 00 OK", f"{de}1"]
    got = [[s.value for s in r.spans if s.kind == "iban"] for r in found(spark, texts).values()]
    assert got == [[de], [de], [de], [gb, de, gb], ["DE89 3704 0044 0532 0130 00"], []]
    assert all(s.value == texts[r.id][s.start:s.end] for r in found(spark, texts).values() for s in r.spans)


def test_context_reaches_over_lists_and_follows(spark):
    # Made up for the test: security numbers that belong to nobody.
    numbers = [f"123-45-{i}" for i in range(6000, 6030)]
    texts = ["SSN: 123-45-6789, 234-56-7890", "123-45-6789 (SSN)", "SSN:\n- " + "\n- ".join(numbers), ", ".join(numbers) + " (SSN)",
             "part 123-45-6789, 234-56-7890", "SSN of " + "another thing " * 5 + "123-45-6789"]
    assert [len(r.spans) for r in found(spark, texts).values()] == [2, 1, 30, 30, 0, 0]


def test_redaction_keeps_the_rest(spark):
    df = spark.createDataFrame([("é a@b.cd, 1.2.3.4!", 1), (None, 2), ("clean", 3)], "text string, spans int")
    out = redact(find_personal_data(df, into="found"), spans="found").drop("found").collect()
    assert [tuple(r) for r in out] == [("é [email], [ip]!", 1), (None, 2), ("clean", 3)]


def test_documents_table(spark, small_dir):
    texts = dict(spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect())
    got = personal_data_report(spark, small_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.base_sha256 == hashlib.sha256(personal_spans(texts[r.doc_id]).encode()).hexdigest()


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "text string")).collect() == []
