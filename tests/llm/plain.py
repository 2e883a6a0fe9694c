"""Plain Python statements of what the corpus operators return, for small inputs."""

from __future__ import annotations

import re


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))


def alnum_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))


def overlap(docs: list[tuple], items: list[tuple]) -> dict:
    """Per document (id, words, words hit, ids of the items found)."""
    windows: dict[tuple, set] = {}
    for item_id, text in items:
        w = alnum_words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(item_id)
    sizes = {len(k) for k in windows}
    out = []
    for doc_id, text in docs:
        w, hit, ids = alnum_words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (found := windows.get(tuple(w[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    ids |= found
        out.append((doc_id, len(w), len(hit), tuple(sorted(str(i) for i in ids if i is not None))))
    return sorted(out, key=str)


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        x = int(c) * (1 + i % 2)
        total += x - 9 * (x > 9)
    return total % 10 == 0


PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def personal_spans(text: str | None) -> str:
    """Places of e-mail and IP addresses, card and phone numbers, as kind:start:end."""
    out = []
    for kind, pattern in PERSONAL.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255
                    or kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 8 <= len(digits) <= 15):
                continue
            out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def shingles(text: str | None, n: int) -> frozenset:
    w = spaced_words(text)
    return frozenset(tuple(w[i:i + n]) for i in range(len(w) - n + 1)) or frozenset([tuple(w)] if w else [])


def similar(docs: list[tuple], n: int, percent: int) -> list[tuple]:
    """Per document its id, shingles and the smallest id that links lead to."""
    sets = [shingles(t, n) for _, t in docs]
    root = list(range(len(docs)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                if 100 * len(a & b) >= percent * len(a | b):
                    root[find(i)] = find(j)
    least: dict = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted(((d, len(s), least.get(find(i)) if s else d) for i, ((d, _), s) in enumerate(zip(docs, sets))), key=str)


def without_repeats(docs: list[tuple], size: int = 400) -> list[tuple]:
    """Per document its id, bytes, bytes removed, runs removed, the hash of the rest and its text."""
    from collections import Counter
    from hashlib import sha256

    texts = [(t or "").encode() for _, t in docs]
    seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for (doc_id, _), t in zip(docs, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if seen[t[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(t)))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((doc_id, len(t), sum(gone), runs, sha256(kept).hexdigest(), kept.decode(errors="ignore")))
    return sorted(out, key=str)
