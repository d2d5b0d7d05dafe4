"""Token counts of the sections of a document, from one encoding of the whole text.

Encoding sections apart gives other tokens at their edges. Here the text is encoded once,
each token keeps the bytes it covers, and a sorted search joins tokens to sections.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: How texts are split before merging, as the vocabulary's authors published it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Which byte of a token that crosses a boundary decides its section.
RULES = ("first", "middle", "last")

_ready: dict = {}


def _encoding(ranks: bytes):
    import tiktoken

    key = hash(ranks)
    if key not in _ready:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        sizes = np.zeros(max(merges.values()) + 1, np.int64)
        for token, rank in merges.items():
            sizes[rank] = len(token)
        _ready[key] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}), sizes
    return _ready[key]


def section_counts(text: str, encoding, sizes: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the lines of the text start, and the tokens that each has."""
    raw = np.frombuffer(text.encode(), np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(raw == 10) + 1])
    ends = np.cumsum(sizes[encoding.encode_ordinary(text)])
    begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    at = {"first": begins, "middle": (begins + ends - 1) // 2, "last": ends - 1}[rule]
    return starts, np.bincount(np.searchsorted(starts, at, "right") - 1, minlength=len(starts))


def _attribute(ranks: bytes, rule: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoding, sizes = _encoding(ranks)
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows, sections, begins, counts = [], [], [], []
            for k, text in enumerate(batch["text"].slice(at, 500).to_pylist(), at):
                starts, tokens = section_counts(text or "", encoding, sizes, rule)
                rows.append(np.full(len(starts), k))
                sections.append(np.arange(len(starts)))
                begins.append(starts)
                counts.append(tokens)
            columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in (sections, begins, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(np.concatenate(rows))), *columns], ["doc_id", "section", "start_byte", "n_tokens"])


def token_counts(docs: DataFrame, rule: str = "first", ranks_file: str | None = None) -> DataFrame:
    """One row per line of each text: doc_id, section, start_byte, n_tokens.

    A line includes its line break. A token that crosses a boundary counts once, for the
    section that holds its first, middle or last byte, so a document's counts add up to the
    tokens of its whole text. Null and empty texts have one section without tokens.
    ranks_file: a byte-pair vocabulary with one token and rank a line, by default
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_attribute, ranks, rule), f"doc_id {kind}, section long, start_byte long, n_tokens long"
    )
