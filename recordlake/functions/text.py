"""Narrative redaction, cleaning and tokenisation as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordlake.functions.common import as_col

# Redaction patterns, applied in this order, each on the previous result.
# Contacts run first, because removing digits would break their matches.
# \w, \s and \d are ASCII-only in Java regular expressions.
REDACTION_PATTERNS: list[tuple[str, str]] = [
    ("url", r"https?://\S+|www\.\S+"),
    ("email", r"[\w.+-]+@[\w-]+(\.[\w-]+)+"),
    ("ipv4", r"\d{1,3}(\.\d{1,3}){3}"),
    ("phone", r"\(?\d{3}\)?[-. ]\d{3}[-. ]\d{4}"),
    ("mask", r"X+(\sX+)*"),
    ("digits", r"\d+"),
]

# Substrings every match of a pattern contains. Redaction only removes text
# and inserts spaces, so a narrative whose original text lacks them cannot
# match later either; such narratives skip that pattern's scan.
REQUIRED_SUBSTRINGS: dict[str, tuple[str, ...]] = {
    "url": ("://", "www."),
    "email": ("@",),
    "mask": ("X",),
}

# Runs of characters that are neither Unicode letters nor Unicode digits.
NON_WORD_RUN = r"[^\p{L}\p{N}]+"


def redact(col: Column | str, patterns: list[tuple[str, str]] | None = None, replacement: str = " ") -> Column:
    """Replace every match of each pattern, in order, by ``replacement``.

    NULL stays NULL and '' stays ''. Any capital X counts as a mask, so 'TX'
    becomes 'T '; case, other spaces, punctuation and Unicode are kept.
    """
    original = as_col(col)
    out = original
    for name, pattern in patterns or REDACTION_PATTERNS:
        replaced = F.regexp_replace(out, pattern, replacement)
        needed = REQUIRED_SUBSTRINGS.get(name) if patterns is None else None
        if needed:
            present = None
            for text in needed:
                hit = F.instr(original, text) > F.lit(0)
                present = hit if present is None else present | hit
            replaced = F.when(present, replaced).otherwise(out)
        out = replaced
    return out


def lower_letters(col: Column | str) -> Column:
    """Lower case, letter by letter: the two letters that ``lower`` maps by context or to two characters are mapped one by one."""
    plain = F.replace(F.replace(as_col(col), F.lit("\u03a3"), F.lit("\u03c3")), F.lit("\u0130"), F.lit("i"))
    return F.lower(plain)


def clean_text(col: Column | str) -> Column:
    """Lower-case, turn each run of non-letters/non-digits into one space, trim.

    Accents stay: 'Été  Straße_x' gives 'été straße x'; '!!!' gives ''.
    Cleaning is idempotent.
    """
    return F.trim(F.regexp_replace(lower_letters(col), NON_WORD_RUN, " "))
