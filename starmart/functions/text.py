"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ALNUM_RUNS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_LETTER_RUNS = r"\p{L}+|[^\p{L}]+"
_PLAIN_WORDS = r"\A[A-Za-z0-9À-ÖØ-Þà-öø-þ '-]*\z"
# Separators inside plain words and what stands for them while ``initcap`` looks for spaces.
_SPACED = (("-", "_ "), ("'", "@ "))
_REST = 1 << 30


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Removes leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(col_of(c))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed value, or null when the trimmed value is empty."""
    return F.nullif(trim_spaces(c), F.lit(""))


def _capitalise_runs(c: Column, runs: str, word_start: str) -> Column:
    parts = F.regexp_extract_all(c, F.lit(runs), 0)
    fixed = F.transform(
        parts,
        lambda x: F.when(
            x.rlike(word_start),
            F.concat(F.upper(F.substring(x, 1, 1)), F.lower(F.substring(x, 2, _REST))),
        ).otherwise(x),
    )
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(fixed, ""))


def title_case(c: str | Column) -> Column:
    """Capitalises each maximal run of Unicode letters and digits and lower-cases the rest of
    the run; other characters are kept. ``mid-west`` gives ``Mid-West``, ``ÖSTMARK`` ``Östmark``.

    In plain words, which most labels are, the runs are what ``initcap`` capitalises, at a fraction of the
    time, if a space follows each hyphen and apostrophe."""
    c = col_of(c)
    plain = c
    for separator, spaced in _SPACED:
        plain = F.replace(plain, F.lit(separator), F.lit(spaced))
    plain = F.initcap(plain)
    for separator, spaced in _SPACED:
        plain = F.replace(plain, F.lit(spaced), F.lit(separator))
    return F.when(c.rlike(_PLAIN_WORDS), plain).otherwise(_capitalise_runs(c, _ALNUM_RUNS, r"^[\p{L}\p{N}]"))


def letter_title_case(c: str | Column) -> Column:
    """Upper-cases a letter that starts the value or follows a non-letter, lower-cases the
    other letters (digits count as non-letters): ``l4x`` gives ``L4X``."""
    return _capitalise_runs(col_of(c), _LETTER_RUNS, r"^\p{L}")


def alternating_case(c: str | Column) -> Column:
    """Characters at even 0-based positions upper-cased, odd ones lower-cased."""
    c = col_of(c)
    chars = F.regexp_extract_all(c, F.lit(r"(?s)."), 0)
    flipped = F.transform(chars, lambda ch, i: F.when(i % 2 == 0, F.upper(ch)).otherwise(F.lower(ch)))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(flipped, ""))


def label_or_default(c: str | Column, default: str) -> Column:
    """Trimmed, title-cased label; null or blank gives ``default``."""
    t = trim_spaces(c)
    return F.when(t != "", title_case(t)).otherwise(F.lit(default))


def code_or_default(c: str | Column, default: str) -> Column:
    """Trimmed, upper-cased code; null or blank gives ``default``."""
    t = trim_spaces(c)
    return F.when(t != "", F.upper(t)).otherwise(F.lit(default))


def key_or_default(c: str | Column, default: str) -> Column:
    """Trimmed key with its case kept; null or blank gives ``default``."""
    return F.coalesce(blank_to_null(c), F.lit(default))
