"""Column expressions: exact rounding, calendar numbers, validation, tiers.

All helpers return native Spark expressions, so they stay inside whole-stage
code generation.  Rounding of ratios is done in exact integer arithmetic:
floating-point rounding of a quotient disagrees between engines on near-ties,
while ``num / den`` rounded from integers has one right answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "ISO_DATE_PATTERN",
    "ISO_DATE_SHAPE",
    "parse_iso_date",
    "valid_iso_date",
    "utc_date",
    "utc_instant",
    "cents",
    "ratio_half_up",
    "ratio_half_even",
    "monday_week_text",
    "iso_week",
    "week_start",
    "day_of_week",
    "is_weekend",
    "COVER_FLOOR",
    "COVER_HIGH_BELOW",
    "COVER_MEDIUM_BELOW",
    "days_of_cover",
    "cover_risk",
    "STOCK_TIERS",
    "stock_tier",
    "MODEL_LINEAR",
    "MODEL_FOREST",
]

#: Text form of a sale date in the feed, as a date pattern and as a shape.
ISO_DATE_PATTERN = "yyyy-MM-dd"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

#: Days-of-cover risk: velocity is floored at 0.1 units a day; cover below 3
#: days is HIGH, below 7 days MEDIUM, otherwise LOW.
COVER_FLOOR = 0.1
COVER_HIGH_BELOW = 3
COVER_MEDIUM_BELOW = 7

#: Absolute stock tiers of the alert view and the low-stock report, as
#: (label, strict upper bound): below 10 CRITICAL, below 25 HIGH, below 50
#: MEDIUM, else LOW.
STOCK_TIERS = (("CRITICAL", 10), ("HIGH", 25), ("MEDIUM", 50))

#: Display names of the two demand models.
MODEL_LINEAR = "Linear Regression"
MODEL_FOREST = "Random Forest"

_DEC = "decimal(38,0)"


def parse_iso_date(text: Column) -> Column:
    """The date named by ``text``, or null when Spark's date cast rejects it.

    The cast alone is lenient (it trims spaces and accepts one-digit fields);
    use it together with :func:`valid_iso_date`.
    """
    return text.try_cast("date")


def valid_iso_date(text: Column) -> Column:
    """True when ``text`` is exactly ``YYYY-MM-DD`` and names a real day.

    A fixed ``dddd-dd-dd`` shape (no padding, no other separators, two-digit
    month and day) plus a successful date cast, which rejects impossible days
    such as 2024-02-30.  Never null.  Both checks are cheap native
    expressions, unlike pattern-based parsing.
    """
    shape = text.rlike(ISO_DATE_SHAPE)
    return F.coalesce(shape & parse_iso_date(text).isNotNull(), F.lit(False))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_instant(value) -> Column:
    """A timestamp literal; text or naive datetimes without a zone are taken as UTC."""
    import datetime as _dt

    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if isinstance(value, _dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def cents(money: Column) -> Column:
    """A decimal(18,2) amount as whole cents (long)."""
    return (money * 100).cast("long")


def _pmod_div(t: Column, d: Column) -> Column:
    """Exact floor(t / d) for integral decimals, d > 0."""
    return ((t - F.pmod(t, d)) / d).cast(_DEC)


def _rounded_ratio(num: Column, den: Column, places: int, quotient: Callable[[Column, Column], Column]) -> Column:
    """Rounds ``num / den`` by its magnitude, so that negative divisors round as positive ones do."""
    n, d, scale = num.cast(_DEC), den.cast(_DEC), 10**places
    value = F.signum(n) * F.signum(d) * quotient(F.abs(n) * scale, F.abs(d)).cast("double") / scale
    return F.when(d != 0, value + F.lit(0.0))


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded to ``places`` decimals, ties away from zero.

    ``num`` and ``den`` are integral (long, or decimal with scale 0 such as
    cents); null when ``den`` is null or zero.  Returns a double.
    """
    return _rounded_ratio(num, den, places, lambda n, d: _pmod_div(n * 2 + d, d * 2))


def ratio_half_even(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded to ``places`` decimals, ties to even.

    Same inputs as :func:`ratio_half_up`.
    """

    def quotient(n: Column, d: Column) -> Column:
        rest = F.pmod(n, d)
        whole = ((n - rest) / d).cast(_DEC)
        odd_tie = (rest * 2 == d) & (F.pmod(whole, F.lit(2)) == 1)
        return whole + F.when((rest * 2 > d) | odd_tie, 1).otherwise(0)

    return _rounded_ratio(num, den, places, quotient)


def monday_week_text(d: Column) -> Column:
    """Monday-based week of the year as two-digit text ('00' to '53').

    Days before the year's first Monday are week '00'; that Monday starts
    '01'.
    """
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7)
    return F.lpad(week.cast("string"), 2, "0")


def iso_week(d: Column) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(d)


def week_start(d: Column) -> Column:
    """The Monday on or before ``d``."""
    return F.trunc(d, "week")


def day_of_week(d: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(d)


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(d) >= 5


def days_of_cover(stock: Column, velocity: Column) -> Column:
    """Stock divided by daily velocity, the velocity floored at 0.1."""
    return stock / F.greatest(F.coalesce(velocity, F.lit(0.0)), F.lit(COVER_FLOOR))


def cover_risk(stock: Column, velocity: Column) -> Column:
    """'HIGH' below 3 days of cover, 'MEDIUM' below 7, else 'LOW'."""
    cover = days_of_cover(stock, velocity)
    return (
        F.when(cover < COVER_HIGH_BELOW, "HIGH")
        .when(cover < COVER_MEDIUM_BELOW, "MEDIUM")
        .otherwise("LOW")
    )


def stock_tier(stock: Column, tiers=STOCK_TIERS, otherwise: str | None = "LOW") -> Column:
    """Label ``stock`` with the first tier whose strict bound it is under."""
    expr = None
    for label, bound in tiers:
        expr = F.when(stock < bound, label) if expr is None else expr.when(stock < bound, label)
    return expr.otherwise(otherwise) if otherwise is not None else expr
