"""Typing and cleaning rules for raw page fields.

Each rule maps the raw text found by :mod:`cinecrawl.functions.html_fields`
to a typed value; a value that does not fit its rule becomes NULL, so a bad
field never spoils the rest of the record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinecrawl.schemas import SCORE

# Characters deleted from names: no-break space, newline, tab.
NAME_DELETED_CHARS = "\u00a0\n\t"
PLAIN_NUMBER = r"\A[0-9]+(\.[0-9]+)?\z"
FOUR_DIGIT_YEAR = r"\A[0-9]{4}\z"
# 1-4 digits with no digit, comma or point before them, then a unit.
HOURS = r"(?<![0-9,.])([0-9]{1,4}) *h"
MINUTES = r"(?<![0-9,.])([0-9]{1,4}) *min"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(raw) -> Column:
    """Deletes no-break spaces, newlines and tabs; plain spaces stay."""
    return F.translate(_col(raw), NAME_DELETED_CHARS, "")


def score_value(raw) -> Column:
    """A plain decimal number rounded half up to one decimal, else NULL."""
    raw = _col(raw)
    return F.when(raw.rlike(PLAIN_NUMBER), raw.try_cast(SCORE))


def year_value(raw) -> Column:
    """Exactly four digits, else NULL (a leading space or trailing newline fails)."""
    raw = _col(raw)
    return F.when(raw.rlike(FOUR_DIGIT_YEAR), raw.try_cast("int"))


def strip_text(raw) -> Column:
    """Outer whitespace (Unicode, no-break space included) removed; '' becomes NULL."""
    return F.nullif(F.regexp_replace(_col(raw), r"(?U)\A\s+|\s+\z", ""), F.lit(""))


def gross_value(raw) -> Column:
    return strip_text(raw)


def aspect_ratio_value(raw) -> Column:
    """All whitespace removed; '' becomes NULL."""
    return F.nullif(F.regexp_replace(_col(raw), r"(?U)\s", ""), F.lit(""))


def runtime_minutes(times) -> Column:
    """Minutes from the ``<time>`` texts: the last of exactly two, else the first.

    60 x hours before 'h' plus minutes before 'min'; either part alone also counts.
    """
    times = _col(times)
    picked = F.when(F.size(times) == 2, F.element_at(times, 2)).otherwise(F.try_element_at(times, F.lit(1)))
    hours = F.regexp_extract(picked, HOURS, 1).try_cast("int")
    minutes = F.regexp_extract(picked, MINUTES, 1).try_cast("int")
    return F.coalesce(hours * 60 + minutes, hours * 60, minutes)


def score_text(score) -> Column:
    """A decimal(3,1) rating written with one decimal."""
    return _col(score).cast("string")
