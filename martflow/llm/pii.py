"""Personal data in texts: patterns propose spans, checksums and ranges confirm them,
nearby words adjust their score. Built-in column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.shared import document_table

# Patterns are possessive or start only where a longer match cannot have started, so
# that one pass over a text is enough however long its runs of letters or digits are.
# `\G` is the end of the previous match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+"
# Digits with single blanks or hyphens between them: runs of 16 to 19 digits.
CARD = (r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])")
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Characters of an account number by country: it ends there, whatever follows a blank.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
# Country, two check digits, then letters or digits, with single blanks or unbroken.
IBAN = r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    rf"(?:{names.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}"
    for size, names in _IBAN_COUNTRIES.items()) + r")(?![A-Za-z0-9])"
# United States social security numbers, which have no check digit.
SSN = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"

KINDS = ["email", "ip", "card", "phone", "iban", "ssn"]
_PATTERNS = dict(zip(KINDS, [EMAIL, IP, CARD, PHONE, IBAN, SSN]))

# How sure a confirmed span of each kind is by itself, and words nearby that add to it.
_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.6, "iban": 0.9, "ssn": 0.3}
_CONTEXT = {
    "email": r"e-?mail|contact|write",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|master|credit|payment",
    "phone": r"phone|tel|call|mobile|fax",
    "iban": r"iban|account|bank|transfer",
    "ssn": r"ssn|social|security|tax",
}
_CONTEXT_CHARS = 40
_CONTEXT_BONUS = 0.3
# A kind without a checksum of its own counts only when its surroundings speak for it.
MIN_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    digits = F.split(F.reverse(_digits(match)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _mod97(match: Column) -> Column:
    code = F.regexp_replace(match, " ", "")
    turned = F.split(F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4)), "")

    def add(rest: Column, char: Column) -> Column:
        letter = char.rlike("[A-Z]")
        value = F.when(letter, F.ascii(char) - 55).otherwise(char.cast("int"))
        return F.when(char == "", rest).otherwise((rest * F.when(letter, 100).otherwise(10) + value) % 97)

    return F.aggregate(turned, F.lit(0), add) == 1


_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return _luhn(match)
    if kind == "phone":
        return F.length(_digits(match)).between(8, 15)
    if kind == "iban":
        return _mod97(match)
    return F.lit(True)


def _near(gaps: Column, join) -> Column:
    """The text that leads up to the end of each gap, after an empty one. Gaps without
    letters or digits only separate the entries of a list and take up no room."""
    return F.aggregate(gaps, F.array(F.lit("")), lambda done, gap: F.concat(done, F.array(
        F.when(gap.rlike(r"[\p{L}\p{N}]"), join(F.element_at(done, -1), gap)).otherwise(F.element_at(done, -1)))))


def _surrounded(gaps: Column, matches: Column, every: bool) -> Column:
    """Each match with its place and the text before and after it, other matches left out."""
    placed = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), matches.alias("match")),
        F.struct(F.lit(-1 if every else 0).alias("at"), F.expr(
            "cast(array() as array<struct<start:int,end:int,match:string>>)").alias("found")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["gap"]) + (F.lit(0) if every else F.coalesce(F.length(x["match"]), F.lit(0)))).alias("at"),
            F.when(x["match"].isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(F.struct(
                (done["at"] + F.length(x["gap"])).alias("start"),
                (done["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
                x["match"].alias("match"))))).alias("found")))["found"]
    if every:  # here a match stands at the start of the gap behind it
        gaps = F.transform(gaps, lambda gap, i: F.when(i == 0, gap).otherwise(
            F.substr(gap, F.length(F.get(matches, i - 1)) + 1)))
    before = _near(gaps, lambda last, gap: F.right(F.concat(last, F.lit(" "), gap), F.lit(_CONTEXT_CHARS)))
    after = F.reverse(_near(F.reverse(gaps), lambda last, gap: F.left(F.concat(gap, F.lit(" "), last), F.lit(_CONTEXT_CHARS))))
    size = F.size(matches)
    return F.arrays_zip(placed.alias("span"), F.slice(before, 2, size).alias("before"), F.slice(after, 2, size).alias("after"))


def _spans(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind with code point positions, by start."""
    pattern = _PATTERNS[kind]
    # What looks like an account number may reach into a real one, so these are proposed
    # at every start. The blank in front keeps a first piece where the text starts with one.
    every = kind == "iban"
    between = F.split(F.concat(F.lit(" "), text), f"(?={pattern})") if every else F.split(text, pattern)
    matches = F.regexp_extract_all(text, F.lit(f"(?=({pattern}))" if every else pattern), F.lit(int(every)))
    # An array of one, so that each text is searched once for all uses of the result.
    found = F.flatten(F.transform(F.array(F.struct(between.alias("gaps"), matches.alias("matches"))),
                                  lambda x: _surrounded(x["gaps"], x["matches"], every)))
    scored = F.transform(
        F.filter(found, lambda s: _confirmed(kind, s["span"]["match"])),
        lambda s: F.struct(
            F.lit(kind).alias("kind"), s["span"]["start"].alias("start"), s["span"]["end"].alias("end"),
            s["span"]["match"].alias("value"),
            F.least(F.lit(1.0), F.lit(_SCORE[kind]) + F.when(
                F.lower(F.concat(s["before"], F.lit(" "), s["after"])).rlike(_CONTEXT[kind]),
                F.lit(_CONTEXT_BONUS)).otherwise(F.lit(0.0))).alias("score")))
    return F.filter(scored, lambda s: s["score"] >= MIN_SCORE)


_NONE = "cast(array() as array<struct<kind:string,start:int,end:int,value:string,score:double>>)"


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """``docs`` with a column ``into``: the personal data in each text.

    A span has ``kind`` (email, ip, card, phone, iban, ssn), ``start`` and ``end``
    in code points, ``value`` and ``score`` (0 to 1). They are ordered by kind, then
    start; spans of different kinds may overlap. Null and empty texts have none.
    An existing column ``into`` is replaced; rows are neither merged nor dropped.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    parts = []
    for kind in KINDS:
        proposed = whole.contains("@") if kind == "email" else whole.contains("+") if kind == "phone" else (
            whole.rlike(_PATTERNS[kind]))
        parts.append(F.when(proposed, _spans(whole, kind)).otherwise(F.expr(_NONE)))
    return docs.withColumn(into, F.concat(*parts))


def redact(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with the spans cut out of the texts and their kind put in place, as
    in ``[email]``. Where spans overlap, the first by start takes the others in."""
    by_start = F.array_sort(F.transform(
        F.col(spans), lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))
    body = F.col(text)
    built = F.aggregate(
        by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda done, s: F.struct(
            F.greatest(done["at"], -s["back"]).alias("at"),
            F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(
                done["out"], F.substr(body, done["at"] + 1, s["start"] - done["at"]),
                F.lit("["), s["kind"], F.lit("]"))).alias("out")),
        lambda done: F.concat(done["out"], F.substr(body, done["at"] + 1)))
    return docs.withColumn(text, F.when(F.size(spans) > 0, built).otherwise(body))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts by kind and the places of all spans."""
    found = find_personal_data(document_table(spark, folder).select("doc_id", "text"))
    base = KINDS[:4]

    def places(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in base],
        F.sha2(places(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"))
