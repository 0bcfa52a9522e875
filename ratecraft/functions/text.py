"""String expressions for raw lines and titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end, carriage returns included.
_EDGE_SPACE = r"^\s+|\s+$"
# A non-negative decimal integer.
DIGITS = r"^[0-9]+$"
# A plain decimal number, optionally signed, with an optional fraction.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A title that ends in a four-digit year in parentheses.
TITLE_YEAR = r"^(.*)\((\d{4})\)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove white space, including carriage returns and tabs, at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def positive_id(c) -> Column:
    """The text as a bigint when it is a decimal integer above 0, else null."""
    s = _col(c)
    value = F.when(s.rlike(DIGITS), s.try_cast("bigint"))
    return F.when(value > 0, value)


def title_and_year(raw_title) -> tuple[Column, Column]:
    """Split ``Title (YYYY)`` into the title without trailing space and the year."""
    raw = _col(raw_title)
    matches = raw.rlike(TITLE_YEAR)
    title = F.when(matches, F.regexp_replace(F.regexp_extract(raw, TITLE_YEAR, 1), r"\s+$", ""))
    year = F.when(matches, F.regexp_extract(raw, TITLE_YEAR, 2).try_cast("int"))
    return title, year


def split_tags(genres) -> Column:
    """Tags of a pipe-joined genre string, in order; null stays null."""
    return F.split(_col(genres), r"\|")


def shorten_title(title, width: int = 20) -> Column:
    """Drop the first ': Episode', then cut titles over ``width`` code points to ``width - 3`` plus '...'."""
    t = F.regexp_replace(_col(title), r"^(.*?): Episode", "$1")
    return F.when(F.char_length(t) > width, F.concat(F.substring(t, 1, width - 3), F.lit("..."))).otherwise(t)


def half_star(c) -> Column:
    """True when the value is one of 0.5, 1.0, ..., 5.0."""
    r = _col(c)
    return (r >= 0.5) & (r <= 5.0) & ((r * 2) == F.floor(r * 2))
