"""Reusable column expressions.

All of them are built from Spark's own functions so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Integer text: optional sign and digits, white space around it allowed.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# Decimal text: digits with an optional fraction (or a bare fraction) and an
# optional exponent, white space around it allowed. 'NaN' and 'Infinity' are
# not decimal text.
_DECIMAL_TEXT = r"^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*$"
# Calendar dates written as YYYY-MM-DD.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Lap times: 'm:ss.fff' or plain seconds 'ss.fff'.
_MINUTES_TIME = r"^([0-9]+):([0-9]+([.][0-9]+)?)$"
_SECONDS_TIME = r"^([0-9]+([.][0-9]+)?)$"

# Stand-in for null parts of a hashed key, so (a, null) and (null, a) differ.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_long(c: ColumnOrName) -> Column:
    """Integer text to bigint; anything else (including '1.0') to null."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT),
                  F.regexp_extract(c, _INTEGER_TEXT, 1).try_cast("bigint"))


def lenient_double(c: ColumnOrName) -> Column:
    """Decimal text to double; anything else (including 'NaN') to null."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT),
                  F.regexp_extract(c, _DECIMAL_TEXT, 1).try_cast("double"))


def iso_date(c: ColumnOrName) -> Column:
    """'YYYY-MM-DD' text to a date; other text, or an impossible date, to null."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))


def clean_double(c: ColumnOrName) -> Column:
    """NaN to null, so aggregates skip it the way pandas does."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def whole_number(c: ColumnOrName) -> Column:
    """A float-held integer (NaN allowed) as bigint."""
    return clean_double(c).cast("bigint")


def lap_time_seconds(c: ColumnOrName) -> Column:
    """Lap-time text to seconds.

    'm:ss.fff' gives 60 * m + s, plain 'ss.fff' gives that number; null, ''
    and any other text ('DNF', 'DNS') give null instead of an error.
    """
    c = _col(c)
    minutes = F.regexp_extract(c, _MINUTES_TIME, 1).try_cast("double")
    seconds = F.regexp_extract(c, _MINUTES_TIME, 2).try_cast("double")
    return (F.when(c.rlike(_MINUTES_TIME), minutes * 60 + seconds)
            .when(c.rlike(_SECONDS_TIME), F.regexp_extract(c, _SECONDS_TIME, 1).try_cast("double")))


def surrogate_key(*cols: ColumnOrName) -> Column:
    """MD5 of the natural key's values as text, nulls replaced, joined by '-'."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def is_lapped_status(c: ColumnOrName) -> Column:
    """'+N Lap(s)' statuses: start with '+' and contain 'Lap' later (case-sensitive)."""
    c = _col(c)
    return c.startswith("+") & (F.locate("Lap", c, 2) > 0)


def format_gap_seconds(gap_ms: ColumnOrName, suffix: str = "") -> Column:
    """Millisecond gap as '+0.257' seconds text, with an optional unit suffix."""
    return F.format_string("+%.3f" + suffix.replace("%", "%%"), _col(gap_ms) / 1000.0)


def format_lap_time(ms: ColumnOrName) -> Column:
    """Millisecond lap time as 'm:ss.fff', such as '1:20.122'."""
    ms = _col(ms)
    minutes = F.floor(ms / 60000)
    seconds = (ms - minutes * 60000) / 1000.0
    return F.format_string("%d:%06.3f", minutes, seconds)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null as a value; the result has the left side's keys once."""
    right = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    return left.join(right, on, how).drop(*[f"_right_{k}" for k in keys])
