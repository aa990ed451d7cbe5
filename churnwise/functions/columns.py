"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they run inside whole-stage code
generation.  Timestamps are ``timestamp_ntz`` (UTC wall clock); every
helper works on their fields directly, so results do not depend on the
session time zone (no value is passed through a zoned timestamp).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The only text layout read as a time: 'yyyy-MM-dd HH:mm:ss'.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
EPOCH = "1970-01-01"


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def suffix_id(c: ColumnOrName, suffix: str = "u") -> Column:
    """Bare numeric id to the canonical text id (``42`` -> ``'42u'``)."""
    return F.concat(_c(c).cast("string"), F.lit(suffix))


def whole_seconds(c: ColumnOrName) -> Column:
    """Drop the fraction of a second, keeping the same wall clock."""
    t = _c(c)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t)
    )


def parse_time_text(c: ColumnOrName) -> Column:
    """Text to a time from its first 19 characters as 'yyyy-MM-dd HH:mm:ss'.

    Anything else (other layout, impossible date or time) gives NULL.
    """
    t = F.substring(_c(c), 1, 19)

    def part(pos: int, size: int) -> Column:
        return F.substring(t, pos, size).cast("int")

    sec = part(18, 2)
    stamp = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), sec)
    return F.when(t.rlike(TIME_TEXT) & (sec < 60), stamp)


def local_date(c: ColumnOrName, offset_hours: int) -> Column:
    """Calendar day of a UTC time seen at a fixed offset."""
    return F.to_date(_c(c) + F.make_interval(hours=F.lit(offset_hours)))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole days from one date to another, as bigint."""
    return F.datediff(_c(end), _c(start)).cast("bigint")


def day_lit(day: dt.date) -> Column:
    return F.lit(day)


def membership_flag(c: ColumnOrName, values: Sequence[str]) -> Column:
    """1 when the value is in the list, else 0; NULL gives 0."""
    return F.when(_c(c).isin(list(values)), 1).otherwise(0).cast("int")


def comparison_flag(predicate: Column) -> Column:
    """A predicate as 0/1 that stays NULL when its input is NULL."""
    return predicate.cast("int")


def logged_in_flag(c: ColumnOrName) -> Column:
    """1 when the login is neither NULL nor empty, else 0."""
    return F.when(_c(c).isNotNull() & (_c(c) != ""), 1).otherwise(0).cast("int")


def blank_to_unknown(c: ColumnOrName) -> Column:
    """NULL or exactly empty text becomes 'unknown'; other values are kept."""
    return F.when(_c(c).isNull() | (_c(c) == ""), F.lit("unknown")).otherwise(_c(c))


def age_years(birth: ColumnOrName, today: dt.date) -> Column:
    """Age in years: days since birth divided by 365, rounded up."""
    return F.ceil(F.datediff(F.lit(today), _c(birth)) / F.lit(365.0)).cast("bigint")


def age_band(age: ColumnOrName, edges: Sequence[int] = (10, 20, 30, 40, 50)) -> Column:
    """Right-closed bands '0-10', '10-20', ... '50-inf'; NULL is 'unknown'.

    Zero and negative ages fall in the first band.
    """
    a = _c(age)
    expr = F.when(a.isNull(), F.lit("unknown"))
    lower = 0
    for edge in edges:
        expr = expr.when(a <= edge, F.lit(f"{lower}-{edge}"))
        lower = edge
    return expr.otherwise(F.lit(f"{lower}-inf"))


def collapse_categories(c: ColumnOrName, keep: Sequence[str], other: str = "others") -> Column:
    """Values outside the kept list (and NULL) become ``other``."""
    return F.when(_c(c).isin(list(keep)), _c(c)).otherwise(F.lit(other))


def relative_change(short: ColumnOrName, long: ColumnOrName, smoothing: float = 0.01) -> Column:
    """(short - long) / (long + smoothing)."""
    return (_c(short) - _c(long)) / (_c(long) + F.lit(smoothing))


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as double, NULL when the denominator is zero or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def epoch_micros(c: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time."""
    t = _c(c)
    days = F.datediff(F.to_date(t), F.lit(EPOCH).cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), t)  # seconds with their fraction
    return (
        days * 86_400_000_000
        + F.hour(t).cast("bigint") * 3_600_000_000
        + F.minute(t).cast("bigint") * 60_000_000
        + (seconds * 1_000_000).cast("bigint")
    )


def month_key(c: ColumnOrName) -> Column:
    """'yyyyMM' of a time."""
    return F.format_string("%04d%02d", F.year(_c(c)), F.month(_c(c)))


def sort_key_asc(c: ColumnOrName) -> list[Column]:
    """Null-free sort fields that order ascending with NULL last."""
    return [_c(c).isNull(), _c(c)]


def sort_key_desc_time(c: ColumnOrName) -> list[Column]:
    """Null-free sort fields that order a time descending with NULL last."""
    return [_c(c).isNull(), F.coalesce(-epoch_micros(c), F.lit(0))]
