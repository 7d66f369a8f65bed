"""String column functions: whitespace cleaning, name normalisation and paths.

All functions map Column -> Column and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts (29 in all); the same set is
# used everywhere text is cleaned or trimmed.  U+200B (zero-width space) is
# deliberately not part of it.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class.
WS_CLASS = (
    r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# A whitespace run that contains a newline, from the run's first character
# through its last newline.  The look-behind anchors the match at the start of
# the run, which keeps matching linear on very long runs.
_RUN_TO_LAST_NEWLINE = rf"(?<!{WS_CLASS}){WS_CLASS}+\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_trim(c) -> Column:
    """Trim the whitespace set from both ends."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def is_blank(c) -> Column:
    """True when the string is NULL or holds only whitespace."""
    c = _col(c)
    return c.isNull() | (ws_trim(c) == F.lit(""))


def clean_text(c) -> Column:
    """Normalise item text for indexing.

    Inside every whitespace run, everything up to and including its last
    newline becomes a single newline: CRLF turns into LF, blank lines and
    trailing blanks disappear, indentation after the newline stays.  Then the
    outer whitespace is trimmed, and an empty result becomes NULL.
    """
    collapsed = F.regexp_replace(_col(c), _RUN_TO_LAST_NEWLINE, "\n")
    return F.nullif(ws_trim(collapsed), F.lit(""))


def snake_case(c) -> Column:
    """Normalise a display name to snake_case.

    Every run of characters other than ASCII letters and digits is a separator;
    a lower-case letter or digit followed by a capital is split, and so is the
    last capital of an acronym that is followed by a lower-case letter.  The
    pieces are lower-cased and joined with ``_``; NULL stays NULL.
    """
    spaced = F.regexp_replace(_col(c), r"[^0-9A-Za-z]+", " ")
    split = F.regexp_replace(spaced, r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", " ")
    return F.lower(F.regexp_replace(F.btrim(split, F.lit(" ")), r" +", "_"))


def local_path(c, schemes=("dbfs",)) -> Column:
    """Strip one leading storage scheme, then a following ``//`` if present.

    ``dbfs:/Volumes/a`` becomes ``/Volumes/a`` and ``dbfs://foo`` becomes
    ``foo``.  Matching is case-sensitive; other paths are returned unchanged.
    """
    alternatives = "|".join(schemes)
    return F.regexp_replace(_col(c), rf"^(?:{alternatives}):(?://)?", "")
