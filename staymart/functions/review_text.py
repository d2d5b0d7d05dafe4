"""Expressions over review dump lines and review texts.

Whitespace follows Python's definition (Unicode whitespace plus the four ASCII
separator controls 0x1C-0x1F), so that stripping and splitting agree with text tools
that produced or consume the dumps; a no-break space (0xA0) counts as whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\s\x1c-\x1f]"
# ASCII punctuation stripped from both ends of a token: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
PUNCT = r"[!-/:-@\[-`{-~]"

HEADER_PATTERN = rf"(?U)^Review{WS}\d"
DUMP_ENCODING = "ISO-8859-1"


def decode_latin1(raw: Column) -> Column:
    """Dump line bytes as text; every byte maps to the code point of the same value."""
    return F.decode(raw, DUMP_ENCODING)


def is_header(line: Column) -> Column:
    """A line opening a review: 'Review', one whitespace character, then a digit (case matters)."""
    return line.rlike(HEADER_PATTERN)


def header_fields(line: Column) -> Column:
    """The header split on single spaces; empty fields count."""
    return F.split(line, " ", -1)


def header_listing_id(line: Column) -> Column:
    """Fifth field of the header as a listing id, NULL unless a plain decimal integer fitting bigint."""
    field = F.get(header_fields(line), 4)
    return F.when(field.rlike(r"^[0-9]+$"), field.try_cast("bigint"))


def header_date(line: Column) -> Column:
    """Seventh field of the header read as a yyyy-mm-dd date, else NULL."""
    field = F.get(header_fields(line), 6)
    return F.when(field.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(field, "yyyy-MM-dd"))


def header_text(line: Column) -> Column:
    """Header text after the first colon with later colons deleted; empty without a colon."""
    return F.translate(F.regexp_extract(line, r"(?s)^[^:]*:(.*)$", 1), ":", "")


def clean_review(text: Column) -> Column:
    """Delete double quotes, turn newlines into spaces, strip outer whitespace; inner spacing kept."""
    flat = F.translate(text, '\n"', " ")
    return F.regexp_replace(flat, rf"(?U)^{WS}+|{WS}+$", "")


def city_of_file(path: Column) -> Column:
    """The city a dump file belongs to: its base name's prefix before 'Reviews'."""
    return F.regexp_extract(path, r"([^/]*?)Reviews[^/]*$", 1)


# One token per whitespace-separated chunk: leading and trailing ASCII punctuation is
# skipped, and the captured core must end in a non-punctuation character and hold at
# least two characters. The look-behind anchors every match at the start of a chunk, and
# possessive runs of punctuation are never given back, so the core cannot start with one.
_NOT_WS = r"[^\s\x1c-\x1f]"
_CORE_END = r"[^\s\x1c-\x1f!-/:-@\[-`{-~]"
TOKEN_PATTERN = rf"(?U)(?<!{_NOT_WS}){PUNCT}*+({_NOT_WS}+?{_CORE_END}){PUNCT}*+(?!{_NOT_WS})"


def raw_tokens(text: Column) -> Column:
    """Whitespace-separated tokens with outer ASCII punctuation stripped, two characters or more.

    Case is kept; callers lower-case for matching. One regular-expression scan per
    text, evaluated in generated code.
    """
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 1)


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a review."""
    return F.transform(raw_tokens(text), lambda t: F.lower(t))
