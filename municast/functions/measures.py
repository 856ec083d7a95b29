"""Parsing of measurement text such as ``" 23.40"`` into doubles.

Feeds deliver temperatures as text.  Spaces around the number are trimmed;
null, empty text and ``NaN`` (any case) mean "no value"; anything else that is
not a plain decimal number is junk.  Junk fails the job by default, as a
numeric parse of the raw feed would, or becomes null on request.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: Column | str) -> Column:
    """True for empty text or text of spaces only (false for null)."""
    return F.trim(_col(text)) == ""


def is_nan_text(text: Column | str) -> Column:
    """True for ``NaN`` in any case after trimming spaces."""
    return F.lower(F.trim(_col(text))) == "nan"


def is_padded(text: Column | str) -> Column:
    """True for non-empty text with a leading or trailing space."""
    t = _col(text)
    return (F.length(t) > 0) & (t.startswith(" ") | t.endswith(" "))


def is_decimal(text: Column | str) -> Column:
    return F.trim(_col(text)).rlike(DECIMAL_PATTERN)


def parse_measure(text: Column | str, on_invalid: str = "error") -> Column:
    """Parse measurement text to double; missing values give null.

    ``on_invalid`` is ``"error"`` (raise on junk) or ``"null"``.
    """
    t = _col(text)
    trimmed = F.trim(t)
    missing = t.isNull() | (trimmed == "") | is_nan_text(t)
    if on_invalid == "error":
        junk = F.raise_error(F.concat(F.lit("unparsable measurement: '"), t, F.lit("'")))
    elif on_invalid == "null":
        junk = F.lit(None)
    else:
        raise ValueError(f"on_invalid must be 'error' or 'null', not {on_invalid!r}")
    return (
        F.when(missing, F.lit(None).cast("double"))
        .when(trimmed.rlike(DECIMAL_PATTERN), trimmed.cast("double"))
        .otherwise(junk.cast("double"))
    )
