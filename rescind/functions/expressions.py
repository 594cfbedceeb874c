"""Column expressions used by the reason rules and the reports.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call Python per row. Timestamps are
wall-clock ``timestamp_ntz`` values; nothing here depends on the session
time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rescind.config import NO_PARENT_SHIPMENT

MONEY = DecimalType(38, 2)
_EPOCH_DATE = "1970-01-01"
_MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: datetime | str) -> Column:
    """A wall-clock timestamp literal, folded to a constant by the optimizer."""
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: date | str) -> Column:
    return F.lit(value.isoformat() if isinstance(value, date) else value).cast("date")


def in_window(ts: Column | str, start: datetime, cutoff: datetime) -> Column:
    """``start < ts < cutoff``: both bounds excluded; a null time fails."""
    ts = _col(ts)
    return (ts > ntz_literal(start)) & (ts < ntz_literal(cutoff))


def before_cutoff(ts: Column | str, cutoff: datetime) -> Column:
    """A set time strictly before the cutoff, with no lower bound."""
    ts = _col(ts)
    return ts.isNotNull() & (ts < ntz_literal(cutoff))


def trimmed_equals(text: Column | str, word: str) -> Column:
    """Trim leading and trailing U+0020 spaces only, then compare exactly.

    Tabs and no-break spaces are kept, and case matters. Null text gives null.
    """
    return F.btrim(_col(text), F.lit(" ")) == F.lit(word)


def no_parent_shipment(parent: Column | str) -> Column:
    """An original shipment: the parent is exactly ``'0'`` or missing."""
    parent = _col(parent)
    return parent.isNull() | (parent == F.lit(NO_PARENT_SHIPMENT))


def positive(qty: Column | str) -> Column:
    """Greater than zero; null fails."""
    return _col(qty) > F.lit(0)


def _days_since_epoch(ts: Column) -> Column:
    return F.datediff(ts.cast("date"), date_literal(_EPOCH_DATE)).cast("bigint")


def minute_index(ts: Column | str) -> Column:
    """Whole wall-clock minutes since 1970-01-01 00:00, rounded down.

    Built from the value's own date, hour and minute fields, so no time zone
    (and no daylight-saving change) enters the arithmetic.
    """
    ts = _col(ts)
    return _days_since_epoch(ts) * F.lit(1440) + F.hour(ts) * F.lit(60) + F.minute(ts)


def wallclock_micros(ts: Column | str) -> Column:
    """Wall-clock microseconds since 1970-01-01 00:00, independent of any time zone."""
    ts = _col(ts)
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        _days_since_epoch(ts) * F.lit(86_400_000_000)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(_MICROS_PER_MINUTE)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``; negative when ``end`` is earlier.

    Both times are truncated to the minute first, so 10:00:59 to 10:45:00 is 45
    and 10:00:00 to 10:44:59 is 44. Null if either time is null.
    """
    return minute_index(end) - minute_index(start)


def first_as_of_after(ts: Column | str) -> Column:
    """The earliest ``as_of`` whose cutoff (23:59:59 the day before) lies after ``ts``.

    A time before 23:59:59 on its day first counts on the next day's run; a
    time at or after it (fractions included) on the run after that.
    """
    ts = _col(ts)
    day = ts.cast("date")
    seconds = F.hour(ts) * F.lit(3600) + F.minute(ts) * F.lit(60) + F.date_part(F.lit("SECOND"), ts)
    return F.when(seconds < F.lit(86399), F.date_add(day, 1)).otherwise(F.date_add(day, 2))


def line_cost(price: Column | str = "unit_price", qty: Column | str = "quantity") -> Column:
    """Exact line value ``unit_price * quantity``; null if either is null."""
    return (_col(price) * _col(qty)).cast(MONEY)


def day_of(ts: Column | str) -> Column:
    """The calendar date of a wall-clock timestamp."""
    return _col(ts).cast("date")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Fractional ``n / d`` as a double; null when either is null or ``d`` is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def relative_deviation(value: Column | str, baseline: Column | str) -> Column:
    """``value / baseline - 1``; null when either is null or the baseline is 0."""
    return ratio(value, baseline) - F.lit(1.0)


def _num(c: Column | str) -> Column:
    return _col(c).cast("string")


def fiscal_week_label(year: Column | str, period: Column | str, week: Column | str) -> Column:
    """Compact label such as ``FY21P1W2``; null when any part is null."""
    return F.concat(
        F.lit("FY"), F.right(_num(year), F.lit(2)), F.lit("P"), _num(period), F.lit("W"), _num(week)
    )


def period_week_label(period: Column | str, week: Column | str) -> Column:
    """Display label such as ``P1 - W2``; null when a part is null."""
    return F.concat(F.lit("P"), _num(period), F.lit(" - W"), _num(week))


def period_label(period: Column | str) -> Column:
    """Display label such as ``P1``; null when the period is null."""
    return F.concat(F.lit("P"), _num(period))


def week_range_label(week_end: Column | str) -> Column:
    """``yyyy-MM-dd -- yyyy-MM-dd`` for the Monday-to-Sunday week ending on ``week_end``."""
    week_end = _col(week_end)
    return F.concat(
        F.date_format(F.date_sub(week_end, 6), "yyyy-MM-dd"),
        F.lit(" -- "),
        F.date_format(week_end, "yyyy-MM-dd"),
    )
