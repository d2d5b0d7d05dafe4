"""Finding short licence notices in texts, spelling errors allowed.

A notice with up to k errors, cut into k + 1 pieces, holds at least one piece unchanged. An
exact search for the pieces finds the candidates; bounded-error matching verifies them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staymart.llm import hashing

#: Phrases whose words must stand in a row, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices that may be misspelt: text, label, errors allowed.
NOTICES = (
    ("licensed under the apache license", "apache", 3),
    ("released under the mit license", "mit", 2),
    ("permission is hereby granted free of charge", "mit", 4),
    ("licensed under the gnu general public license", "gpl", 4),
    ("redistribution and use in source and binary forms", "bsd", 4),
    ("subject to the terms of the mozilla public license", "mpl", 4),
    ("licensed under a creative commons attribution", "cc-by", 4),
    ("this work is in the public domain", "public-domain", 2),
    ("all rights reserved", "reserved", 1),
)

#: Everything but letters, digits and non-ASCII characters separates words.
GAP = np.ones(256, bool)
GAP[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _finds(data: bytes, seed: bytes) -> Iterator[int]:
    at = data.find(seed)
    while at >= 0:
        yield at
        at = data.find(seed, at + 1)


def _chars(data: np.ndarray, upto: int) -> int:
    return int(np.count_nonzero((data[:upto] & 0xC0) != 0x80))


def _pieces(notice: str, errors: int) -> list[tuple[int, bytes]]:
    cuts = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, notice[a:b].encode()) for a, b in zip(cuts, cuts[1:], strict=False)]


def _scan(phrases: dict, notices: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import regex

    exact = [(max(p.split(), key=len).encode(), re.compile(rb"(?<!\S)" + p.encode() + rb"(?!\S)"), label) for p, label in phrases.items()]
    fuzzy = [(_pieces(n, k), regex.compile(f"(?b)(?:{regex.escape(n)}){{e<={k}}}".encode()), n, label, k) for n, label, k in notices]
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int64())]))
    for batch in batches:
        for at, data, offsets in hashing.pieces(batch["text"]):
            starts, _, of = hashing.word_spans(hashing.LOWER[data], offsets, GAP)
            # Words joined by single spaces; a line break between texts keeps them apart.
            clean = np.where(GAP[hashing.LOWER[data]], 32, hashing.LOWER[data]).astype(np.uint8)
            keep = (clean != 32) | np.concatenate([[True], clean[:-1] != 32])
            edges = offsets[1:-1]
            keep[edges[edges < len(data)]] = True
            index = np.flatnonzero(keep)
            begin = np.searchsorted(index, offsets)
            flat = clean[index].tobytes()
            found: dict[int, set] = {}
            for seed, pattern, label in exact:
                for text in {int(np.searchsorted(begin, p, "right")) - 1 for p in _finds(flat, seed)}:
                    for m in pattern.finditer(flat[begin[text] : begin[text + 1]]):
                        found.setdefault(text, set()).add((label, int(index[begin[text] + m.start()]), int(index[begin[text] + m.end() - 1]) + 1, -1))
            for pieces, pattern, notice, label, k in fuzzy:
                tried = set()
                for shift, seed in pieces:
                    for p in _finds(flat, seed):
                        text = int(np.searchsorted(begin, p, "right")) - 1
                        low = max(begin[text], p - shift - k)
                        if (text, low) in tried:
                            continue
                        tried.add((text, low))
                        m = pattern.search(flat[low : min(begin[text + 1], low + len(notice) + 3 * k)])
                        if m:
                            a, b = low + m.start(), low + m.end()
                            found.setdefault(text, set()).add((label, int(index[a]), int(index[b - 1]) + 1, sum(m.fuzzy_counts)))
            rows = []
            for text in range(len(offsets) - 1):
                hits = sorted(found.get(text, ()))
                places = [int(np.searchsorted(starts, h[1], "right")) - 1 - int(of[text]) for h in hits if h[3] < 0]
                own = data[offsets[text] : offsets[text + 1]]
                spans = [{"label": h[0], "start": _chars(own, h[1] - offsets[text]), "end": _chars(own, h[2] - offsets[text]), "errors": h[3]} for h in hits if h[3] >= 0]
                score = 1.0 if places else max([1 - h["errors"] / max(1, h["end"] - h["start"]) for h in spans], default=0.0)
                rows.append((
                    len(places), min(places, default=None), max(places, default=None),
                    ",".join(sorted({h[0] for h in hits if h[3] < 0})), ",".join(sorted({h[0] for h in hits})), score, spans,
                ))
            n = len(rows)
            columns = list(zip(*rows, strict=True))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), kind]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(at, n), pa.array(np.diff(of)), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"],
            )


def license_notices(docs: DataFrame, phrases: dict = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """One row per document with the licence phrases and notices of its whole text.

    n_base counts the places of the exact phrases, first_word and last_word number the
    words at which the first and last of them start, and base_labels names them. labels
    adds those of misspelt notices, listed in `notices` with character offsets and the
    number of errors. score is 1 for an exact phrase, else the best notice's share of
    correct characters, else 0. Null and empty texts have no words and no labels.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, notices array<struct<label: string, start: long, end: long, errors: long>>"
    )
    return docs.select("doc_id", "text").mapInArrow(partial(_scan, phrases, notices), schema)
