"""Lenient casts for text exported by collectors and spreadsheets.

Every cast maps junk to NULL instead of failing, so one bad row never stops a job,
and the quality checks can count what was unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

# 'YYYY-MM-DD HH:MM:SS' with a space or a 'T' between date and time.
TS_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
# A bare calendar date, read as midnight where a caller allows it.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# Decimal text: sign, integer digits, optional fraction, optional exponent.
_NUMBER = r"^[+-]?(\d*)(?:\.(\d*))?(?:[eE]([+-]?\d+))?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed by :func:`strip_ws`: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c) -> Column:
    """Empty text becomes NULL."""
    c = _col(c)
    return F.when(c != "", c)


def clean_label(c) -> Column:
    """A label with outer white space removed and case kept; empty gives NULL."""
    return blank_to_null(strip_ws(c))


def to_id(c, dtype: DataType | None = None) -> Column:
    """Lenient 64-bit id.

    Trimmed text of a whole number ('12', '12.0', '1e3') gives that integer; fractions,
    junk, out-of-range values and NULL give NULL. Text goes through a wide decimal,
    because a double loses digits above 2^53. Columns that are already numeric are
    cast directly.
    """
    c = _col(c)
    if dtype is not None and not isinstance(dtype, StringType):
        return c.try_cast("bigint")
    # Fast path: plain integer text (the common case) casts directly; only the rest
    # ('12.0', '1e3', junk) takes the decimal route. A number is whole when its mantissa
    # is zero or its significant fractional digits do not outnumber its exponent; this
    # is decided on the text, so no rounding of long fractions can pass a fraction.
    t = strip_ws(c)
    frac = F.regexp_extract(t, _NUMBER, 2)
    exp = F.regexp_extract(t, _NUMBER, 3)
    digits = F.length(F.regexp_replace(frac, "0+$", ""))
    zero = F.regexp_replace(F.concat(F.regexp_extract(t, _NUMBER, 1), frac), "0", "") == ""
    power = F.coalesce(F.when(exp != "", exp.try_cast("int")), F.lit(0))
    whole = t.rlike(_NUMBER) & (zero | (digits <= power))
    return F.coalesce(c.try_cast("bigint"),
                      F.when(whole, t.try_cast("decimal(38,18)").try_cast("bigint")))


def to_number(c, dtype: DataType | None = None) -> Column:
    """Lenient double from decimal text; junk, NaN and infinities give NULL."""
    c = _col(c)
    x = c.try_cast("double")
    if dtype is not None and not isinstance(dtype, StringType):
        return x
    # A plain cast also reads Java's number suffixes and hexadecimal digits.
    return F.when(strip_ws(c).rlike(_NUMBER) & (F.abs(x) != F.lit(float("inf"))), x)


def to_int(c, dtype: DataType | None = None) -> Column:
    """Lenient integer: the number read as by :func:`to_number`, truncated toward zero."""
    return to_number(c, dtype).try_cast("int")


def to_ts(c, dtype: DataType | None = None, *, date_only: bool = False) -> Column:
    """Lenient zone-less timestamp.

    Accepts 'YYYY-MM-DD HH:MM:SS' with a space or 'T'; with ``date_only`` also a bare
    date read as midnight. Anything else, including impossible dates such as
    '0000-00-00 00:00:00', gives NULL. Timestamp columns pass through.
    """
    c = _col(c)
    if dtype is not None and not isinstance(dtype, StringType):
        return c.try_cast("timestamp_ntz")
    ok = c.rlike(TS_PATTERN)
    if date_only:
        ok = ok | c.rlike(DATE_PATTERN)
    return F.when(ok, c.try_cast("timestamp_ntz"))
