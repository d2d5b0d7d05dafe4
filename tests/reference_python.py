"""Plain-Python statements of the review rules, used as brute-force references in tests."""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict

HEADER = re.compile(r"^Review\s\d")


def parse(lines: list[tuple[str, int, bytes]]) -> list[tuple[str, int, int | None, str]]:
    """(file, header line_no, listing_id, review) per review, by the parsing rules."""
    by_file = defaultdict(list)
    for f, n, raw in lines:
        by_file[f].append((n, raw.decode("iso-8859-1")))
    out = []
    for f, rows in by_file.items():
        rows.sort()
        current = None
        for n, text in rows:
            if HEADER.match(text):
                if current:
                    out.append(_finish(f, current))
                current = [n, text, []]
            elif current is not None:
                current[2].append(text)
        if current:
            out.append(_finish(f, current))
    return out


def _finish(f, current):
    n, header, body = current
    fields = header.split(" ")
    lid = None
    if len(fields) > 4 and re.fullmatch(r"[0-9]+", fields[4]) and int(fields[4]) < 2**63:
        lid = int(fields[4])
    text = "".join(header.split(":")[1:]) if ":" in header else ""
    review = "\n".join([text] + body).replace('"', "").replace("\n", " ").strip()
    return (f, n, lid, review)


def tokens(text: str) -> list[str]:
    out = []
    for t in (text or "").split():
        t = t.strip(string.punctuation)
        if len(t) >= 2:
            out.append(t)
    return out


def compound(text: str, lexicon: dict[str, tuple[float | None, str]]) -> float:
    toks = tokens(text)
    has_lower = any(c.islower() for c in (text or ""))
    lowered = [t.lower() for t in toks]
    but = lowered.index("but") + 1 if "but" in lowered else 0
    total = 0.0
    for i, t in enumerate(toks):
        v, kind = lexicon.get(t.lower(), (None, None))
        v = v if kind == "word" and v is not None else 0.0
        if v == 0:
            continue
        sign = 1.0 if v > 0 else -1.0
        adj = v
        if has_lower and t.isupper():
            adj += sign * 0.733
        negs = 0
        for back, decay in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - back < 0:
                continue
            k = lexicon.get(toks[i - back].lower(), (None, None))[1]
            if k == "booster":
                adj += sign * 0.293 * decay
            elif k == "dampener":
                adj -= sign * 0.293 * decay
            elif k == "negator":
                negs += 1
        adj *= (-0.74) ** negs
        pos = i + 1
        if but:
            adj *= 0.5 if pos < but else 1.5 if pos > but else 1.0
        total += adj
    if total != 0:
        bangs = min((text or "").count("!"), 4) * 0.292
        q = (text or "").count("?")
        qm = 0.96 if q > 3 else q * 0.18 if q > 1 else 0.0
        total += (1 if total > 0 else -1) * (bangs + qm)
    return total / math.sqrt(total * total + 15)
