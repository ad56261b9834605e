"""Column expressions shared by the reports, features and stream jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
Calendar helpers read timestamps in UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around score and date texts.
WHITESPACE = " \t\n\r\f\u000b"

# A number as text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A date-time as text: yyyy-MM-dd HH:mm:ss, nothing before or after.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

MONEY = "decimal(18,2)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """The text with surrounding white space removed."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def parse_number(c: Column | str) -> Column:
    """The trimmed text read as a double; any other text, and NULL, give NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_score(c: Column | str = "review_score") -> Column:
    """A review's score: its text trimmed and read as a number, else NULL."""
    return parse_number(c)


def parse_datetime_text(c: Column | str) -> Column:
    """A yyyy-MM-dd HH:mm:ss text read as a UTC instant; anything else gives NULL, never an error."""
    t = trim_ws(c)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ"))
    return F.when(t.rlike(DATETIME_PATTERN), parsed)


def utc_wallclock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as a zone-free timestamp."""
    return F.convert_timezone(None, F.lit("UTC"), col_of(ts))


def utc_month(ts: Column | str) -> Column:
    """yyyy-MM of an instant in UTC."""
    return F.date_format(utc_wallclock(ts), "yyyy-MM")


def utc_date(ts: Column | str) -> Column:
    return F.to_date(utc_wallclock(ts))


def utc_text(ts: Column | str) -> Column:
    """yyyy-MM-dd HH:mm:ss of an instant in UTC."""
    return F.date_format(utc_wallclock(ts), "yyyy-MM-dd HH:mm:ss")


def day_diff(end: Column | str, start: Column | str) -> Column:
    """UTC calendar days from start to end: the midnights crossed, negative when end is earlier."""
    return F.datediff(utc_date(end), utc_date(start))


def money(c: Column | str) -> Column:
    """A money value as an exact two-place decimal, so sums do not depend on row order."""
    return col_of(c).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    return F.sum(money(c))


def _integer_units(c: Column, scale: int) -> Column:
    """c as an exact integer count of 10^-scale units."""
    if scale == 0:
        return c.cast("decimal(38,0)")
    return (c.cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast("decimal(38,0)")


def rounded_mean(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """A mean from a sum of doubles, rounded half away from zero, exactly if the sum is under 10^15."""
    total, count = col_of(total), col_of(count)
    moderate = F.abs(total) < 1e15
    units = F.when(moderate, total).cast("decimal(38,6)")
    return F.when(moderate, rounded_ratio(units, count, places, scale=6)).otherwise(F.round(total / count, places))


def rounded_ratio(
    num: Column | str,
    den: Column | str,
    places: int = 2,
    times: int = 1,
    scale: int = 0,
) -> Column:
    """times x num / den, rounded half away from zero to ``places``, computed exactly.

    ``num`` and ``den`` are exact values with at most ``scale`` decimal places (counts, cents,
    integer scores). The quotient is formed in integer arithmetic, so no binary rounding of an
    intermediate value can tip the last digit. NULL when either side is NULL or den is 0.
    """
    n = _integer_units(col_of(num), scale)
    d = _integer_units(col_of(den), scale)
    q = times * 10**places
    magnitude = (F.lit(2) * F.abs(n) * F.lit(q) + F.abs(d)).cast("decimal(38,0)")
    twice_d = (F.lit(2) * F.abs(d)).cast("decimal(38,0)")
    # Exact floor division: subtract the remainder, then the quotient is a whole number.
    whole = ((magnitude - magnitude % twice_d) / twice_d).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**places)))


def first_non_null_by(value: Column | str, order: Column | str) -> Column:
    """The non-NULL value with the lowest ``order``, ties by value ascending; NULL if none."""
    v = col_of(value)
    return F.min_by(v, F.when(v.isNotNull(), F.struct(col_of(order).alias("o"), v.alias("v"))))
