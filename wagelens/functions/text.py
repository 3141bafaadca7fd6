"""Text helpers with Unicode-aware white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: the Unicode White_Space
# property plus the four information separators U+001C..U+001F.
WS = r"[\s\x{1C}-\x{1F}]"


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip_ws(x) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(x), rf"(?U)^{WS}+|{WS}+$", "")


def squeeze_ws(x) -> Column:
    """Strip, then collapse inner runs of white space to one U+0020.

    Collapsing every run first leaves at most one plain space at either end,
    which ``trim`` removes: one regular expression pass instead of two.
    """
    return F.trim(F.regexp_replace(_col(x), rf"(?U){WS}+", " "))


def title_key(x) -> Column:
    """Case- and spacing-insensitive key of a job title (accents kept)."""
    return F.lower(squeeze_ws(x))
