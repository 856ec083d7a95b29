"""State-municipality keys (``esmun``).

Feed keys join the two id texts verbatim with a hyphen, so ``09`` and ``9``
stay different keys.  Snapshot keys come from ids parsed as integers, so
their padding is gone.  A null id gives a null key, which never matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_key(ides: Column | str = "ides", idmun: Column | str = "idmun") -> Column:
    """``ides-idmun`` verbatim; null when either id is null."""
    return F.concat(_col(ides), F.lit("-"), _col(idmun))


def parse_integer(text: Column | str) -> Column:
    """Base-10 integer text after trimming spaces, zero-padded or not; null
    where it is blank, no integer or beyond a bigint."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def integer_key(state: Column | str, municipality: Column | str) -> Column:
    """Key from integer ids in plain decimal; null when either is null."""
    return F.concat(_col(state).cast("string"), F.lit("-"), _col(municipality).cast("string"))


def unpadded_key(key: Column | str) -> Column:
    """Drop leading zeros on each side of the hyphen, keeping one digit."""
    return F.regexp_replace(_col(key), r"(^|-)0+(?=[0-9])", "$1")


def has_padded_id(text: Column | str) -> Column:
    """True when an id has a leading zero followed by more digits."""
    return F.trim(_col(text)).rlike(r"^0[0-9]")
