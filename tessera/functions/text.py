"""Text expressions: line normalization, tokens and character shingles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a line before deletion: Unicode
# white space (\t-\r, U+0085 and the separator categories) plus the
# information separators U+001C-U+001F.
_EDGE = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
STRIP_PATTERN = rf"^{_EDGE}+|{_EDGE}+$"
# Everything a normalized line may keep.
DELETE_PATTERN = r"[^a-z0-9 ]"


def normalize(line: Column) -> Column:
    """Lower-case, strip white space at both ends, then keep only a-z, 0-9 and space.

    Stripping comes before deletion, so deleted characters can expose end
    spaces ("Hi !" gives "hi ") and glue words ("well-known" gives
    "wellknown").  Null stays null.
    """
    stripped = F.regexp_replace(F.lower(line), STRIP_PATTERN, "")
    return F.regexp_replace(stripped, DELETE_PATTERN, "")


def split_tokens(norm: Column) -> Column:
    """Array of the pieces of ``norm`` between single spaces, empty pieces kept."""
    return F.split(norm, " ", -1)


def shingle_pattern(w: int) -> str:
    """Regex whose group 1 matches every run of ``w`` code points.

    The look-ahead captures the run, and the trailing ``.`` advances one
    code point, so runs overlap and never start inside a surrogate pair.
    """
    return rf"(?s)(?=(.{{{w}}}))."


def shingle_array(text: Column, w: int) -> Column:
    """All runs of ``w`` consecutive code points in order, repeats kept.

    A text of L code points gives max(L - w + 1, 0) runs; null gives an
    empty array.
    """
    return F.coalesce(F.regexp_extract_all(text, F.lit(shingle_pattern(w)), 1),
                      F.array().cast("array<string>"))


def shingle_set(text: Column, w: int) -> Column:
    """Distinct runs of ``w`` code points (an empty array for null)."""
    return F.array_distinct(shingle_array(text, w))


def char_length(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text)
