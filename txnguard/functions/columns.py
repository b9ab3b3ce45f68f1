"""Row-level feature expressions, all built from Spark SQL functions so they
stay inside whole-stage code generation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def norm_lower(c) -> Column:
    return F.lower(strip_ws(c))


def norm_upper(c) -> Column:
    return F.upper(strip_ws(c))


def flag(cond: Column) -> Column:
    """0/1 integer flag; a null condition counts as false."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def safe_log1p(c) -> Column:
    """ln(1 + x), null where undefined (x <= -1) or x is null."""
    return F.when(col(c) > -1, F.log1p(col(c).cast("double")))


def safe_sqrt(c) -> Column:
    return F.when(col(c) >= 0, F.sqrt(col(c).cast("double")))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km; null if any coordinate is null."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = F.radians(col(lat2) - col(lat1))
    dlmb = F.radians(col(lon2) - col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def planar_km(lat1, lon1, lat2, lon2) -> Column:
    """Flat-earth approximation: 111 km per degree of coordinate difference."""
    return F.lit(111.0) * F.sqrt(F.pow(col(lat2) - col(lat1), 2) + F.pow(col(lon2) - col(lon1), 2))


def right_closed_bucket(x, buckets, zero_in_first: bool = True) -> Column:
    """Label of the right-closed bucket holding ``x``.

    ``buckets`` is a list of (upper edge, label), the last edge None (open).
    The first bucket starts at 0, included when ``zero_in_first`` and excluded
    otherwise; values below it and nulls give null.
    """
    x = col(x)
    lower_ok = (x >= 0) if zero_in_first else (x > 0)
    expr = None
    for upper, label in buckets:
        cond = lower_ok if upper is None else (lower_ok & (x <= upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def weekday_monday0(ts) -> Column:
    return F.weekday(col(ts))


def grid_cell(c) -> Column:
    """Round to 0.1 degree, half to even, as text in shortest decimal form."""
    return (F.rint(col(c) * 10) / 10).cast("string")


def cyclic(x, period: float):
    ang = F.lit(2 * math.pi) * col(x).cast("double") / F.lit(period)
    return F.sin(ang), F.cos(ang)


def hours_between(later, earlier) -> Column:
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(3.6e9)


def age_in_days_years(dob, as_of: str) -> Column:
    """Whole days from ``dob`` to ``as_of`` divided by 365.25."""
    return F.datediff(F.to_date(F.lit(as_of)), col(dob)) / F.lit(365.25)


def completed_years(dob, as_of: str) -> Column:
    """Completed years of age at ``as_of`` (month and day compared)."""
    d = F.to_date(F.lit(as_of))
    years = F.year(d) - F.year(col(dob))
    before_birthday = (F.month(d) < F.month(col(dob))) | (
        (F.month(d) == F.month(col(dob))) & (F.dayofmonth(d) < F.dayofmonth(col(dob))))
    return years - F.when(before_birthday, 1).otherwise(0)


def risk_level(p) -> Column:
    lo, hi = 0.3, 0.7
    return (F.when(col(p) < lo, F.lit("LOW")).when(col(p) < hi, F.lit("MEDIUM"))
            .when(col(p).isNotNull(), F.lit("HIGH")))


def safe_div(a, b) -> Column:
    """a / b, 0 when b is 0 or null."""
    return F.coalesce(F.try_divide(col(a), col(b)), F.lit(0.0))


def tagged(rows, names) -> Column:
    """Array of structs with the same field names, for one-scan unpivots:
    ``explode(tagged([(a, b), (c, d)], ["k", "v"]))``."""
    def lit_or_col(x):
        return x if isinstance(x, Column) else F.lit(x)
    return F.array(*[F.struct(*[lit_or_col(x).alias(n) for x, n in zip(r, names)]) for r in rows])
