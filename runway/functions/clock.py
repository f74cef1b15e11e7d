"""HHMM clock arithmetic as Spark column expressions.

A clock is an integer ``HHMM`` (724 is 07:24). Arithmetic runs on the minute of
day (0..1439) or on whole microseconds, so no date, time zone or daylight
saving rule enters the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runway.functions.flight import ColumnOrName, as_col

MINUTES_PER_DAY = 1440
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = MINUTES_PER_DAY * MICROS_PER_MINUTE

# The fixed arrival-delay line of the scoring model: delay * 1.02 - 5.9 minutes.
FIXED_SLOPE = 1.02
FIXED_INTERCEPT = -5.9


def clock_hour(t: ColumnOrName) -> Column:
    """Hour part of an HHMM clock (integer division by 100); no range check."""
    return F.floor(as_col(t) / 100).cast("int")


def clock_minute(t: ColumnOrName) -> Column:
    """Minute part of an HHMM clock; no range check (775 gives 75)."""
    return F.pmod(as_col(t), F.lit(100)).cast("int")


def is_valid_clock(t: ColumnOrName) -> Column:
    """True for 0 <= t <= 2359 with a minute part below 60; NULL for NULL."""
    c = as_col(t)
    return (c >= 0) & (c <= 2359) & (F.pmod(c, F.lit(100)) < 60)


def clock_to_minute_of_day(t: ColumnOrName, on_invalid: str = "null") -> Column:
    """Minute of day of an HHMM clock.

    ``on_invalid`` decides what an out-of-range clock gives: ``"null"`` (the
    default), ``"roll"`` (any non-negative value is read as hours and minutes,
    so 775 is 08:15 and 2400 is the next midnight) or ``"error"`` (the query
    fails).
    """
    c = as_col(t)
    minutes = clock_hour(c) * 60 + clock_minute(c)
    if on_invalid == "roll":
        return F.when(c >= 0, minutes)
    if on_invalid == "null":
        return F.when(is_valid_clock(c), minutes)
    if on_invalid == "error":
        return F.when(is_valid_clock(c), minutes).when(
            c.isNotNull(), F.raise_error(F.concat(F.lit("invalid HHMM clock value: "), c.cast("string")))
        )
    raise ValueError(f"on_invalid must be 'null', 'roll' or 'error', not {on_invalid!r}")


def minute_of_day_to_clock(m: ColumnOrName) -> Column:
    """HHMM clock of a minute count, wrapped into one day: midnight is 0, never 2400."""
    wrapped = F.pmod(as_col(m).cast("bigint"), F.lit(MINUTES_PER_DAY))
    return (F.floor(wrapped / 60) * 100 + F.pmod(wrapped, F.lit(60))).cast("int")


def encode_clock(hour: ColumnOrName, minute: ColumnOrName) -> Column:
    """HHMM clock of an hour and minute: (60 * hour + minute) mod 1440, re-encoded."""
    return minute_of_day_to_clock(as_col(hour).cast("bigint") * 60 + as_col(minute))


def shift_micros(shift_minutes: ColumnOrName) -> Column:
    """A signed, fractional minute shift as whole microseconds (half to even).

    NULL when the shift is not finite or too large to count in microseconds.
    """
    s = as_col(shift_minutes).cast("double")
    finite = s.isNotNull() & ~F.isnan(s) & (F.abs(s) < 1.0e11)
    return F.when(finite, F.bround(s * float(MICROS_PER_MINUTE), 0).cast("bigint"))


def add_minutes_to_minute_of_day(m: ColumnOrName, shift_minutes: ColumnOrName) -> Column:
    """floor(m + shift) mod 1440 for a minute of day and a minute shift.

    The shift is first rounded to a whole microsecond, then seconds are dropped
    (floor, so -5.9 minutes moves the clock back six) and the day wraps.
    Integer arithmetic on microseconds keeps the floor exact.
    """
    m_c = as_col(m)
    s = as_col(shift_minutes).cast("double")
    total = m_c.cast("bigint") * MICROS_PER_MINUTE + shift_micros(s)
    exact = F.floor(F.pmod(total, F.lit(MICROS_PER_DAY)) / MICROS_PER_MINUTE)
    # Shifts beyond 1e11 minutes (about 190,000 years) have no microsecond
    # precision left in a double; wrap them in floating point instead.
    coarse = F.floor(F.pmod(m_c.cast("double") + s, F.lit(float(MINUTES_PER_DAY))))
    finite = s.isNotNull() & ~F.isnan(s) & (F.abs(s) != float("inf"))
    return F.when(F.abs(s) < 1.0e11, exact).when(finite, coarse).cast("int")


def add_minutes_to_clock(t: ColumnOrName, shift_minutes: ColumnOrName, on_invalid: str = "null") -> Column:
    """Minute of day reached from clock ``t`` after ``shift_minutes`` (0..1439)."""
    return add_minutes_to_minute_of_day(clock_to_minute_of_day(t, on_invalid), shift_minutes)


def linear_delay(delay: ColumnOrName, slope: float | Column = FIXED_SLOPE, intercept: float | Column = FIXED_INTERCEPT) -> Column:
    """Predicted arrival delay in minutes: ``delay * slope + intercept`` as a double."""
    slope_c = slope if isinstance(slope, Column) else F.lit(float(slope))
    intercept_c = intercept if isinstance(intercept, Column) else F.lit(float(intercept))
    return as_col(delay).cast("double") * slope_c + intercept_c


def predicted_arrival_clock(
    sched_arr_time: ColumnOrName,
    dep_delay: ColumnOrName,
    slope: float | Column = FIXED_SLOPE,
    intercept: float | Column = FIXED_INTERCEPT,
    on_invalid: str = "null",
) -> Column:
    """HHMM arrival clock predicted from the scheduled arrival and departure delay.

    The scheduled clock is moved by the linear delay and re-encoded; (724, 43)
    gives 801. NULL when the delay is NULL or not finite, or (by default) when the
    clock is out of range.
    """
    shifted = add_minutes_to_clock(sched_arr_time, linear_delay(dep_delay, slope, intercept), on_invalid)
    return minute_of_day_to_clock(shifted)
