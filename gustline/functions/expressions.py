"""Null-safe numeric expressions.

Spark orders NaN above every number and ``least``/``greatest`` skip NULL, so a
plain clip turns NULL into the lower bound and NaN into the upper one. The
helpers here keep missing values missing, which is what every operator needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as written by the telemetry loggers: optional sign,
# digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# Settlement tiers: (largest normalised error, price per kWh), best first.
PRICE_TIERS = ((0.06, 4), (0.08, 3))
TOP_PRICE = 4
# Hours with an actual below this share of capacity are not settled.
ELIGIBLE_SHARE = 0.10


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """The value when it is a finite number, else NULL (NaN and infinities become NULL)."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def clip(c, lo, hi) -> Column:
    """``min(max(c, lo), hi)`` that keeps NULL as NULL. Apply ``finite`` first for NaN."""
    c = col(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, col_or_lit(lo)), col_or_lit(hi)))


def col_or_lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def parse_decimal(text) -> Column:
    """Trim a text reading and read it as a decimal number, else NULL."""
    t = F.trim(col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def settlement_price(e) -> Column:
    """Price per kWh for a normalised absolute error ``e``."""
    e = col(e)
    expr = None
    for bound, price in PRICE_TIERS:
        expr = F.when(e <= bound, price) if expr is None else expr.when(e <= bound, price)
    return expr.otherwise(0).cast("int")


def eligible(actual, capacity, share: float = ELIGIBLE_SHARE) -> Column:
    """True when the actual is known and at least ``share`` of capacity; never NULL."""
    return F.coalesce(col(actual) >= col(capacity) * share, F.lit(False))


def normalised_error(forecast, actual, capacity) -> Column:
    """``|forecast - actual| / capacity``, in that order so tier edges match exactly."""
    return F.abs(col(forecast) - col(actual)) / col(capacity)


def hour_end_label(ts) -> Column:
    """The hour H whose interval (H-1h, H] holds ``ts``: stamps on the hour map to themselves."""
    ts = col(ts)
    floor = F.date_trunc("hour", ts).cast("timestamp_ntz")
    return F.when(floor == ts, ts).otherwise(floor + F.expr("INTERVAL 1 HOUR"))


def seconds_between(start, end) -> Column:
    """Seconds from one zoneless time to another, whatever the session's time zone."""
    span = col(end) - col(start)
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    return sum(F.extract(F.lit(part), span).cast("double") * seconds for part, seconds in parts.items())


def quote(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def finite_sql(name: str) -> str:
    """SQL text of ``finite``: the value when it is a finite number, else NULL."""
    q = quote(name)
    return f"CASE WHEN isnan({q}) OR abs({q}) = double('Infinity') THEN NULL ELSE {q} END"
