"""Column expressions shared by the operators. All run JVM-side inside whole-stage codegen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted vendor quote-time forms: ISO with Z, ISO with a +HH:MM/-HH:MM offset,
# naive "date time" (meant as UTC) and a bare date (midnight UTC).
QUOTE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})| \d{2}:\d{2}:\d{2})?$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_symbol(c) -> Column:
    """Trimmed, upper-case ticker."""
    return F.upper(F.trim(col_(c)))


def normalize_option_type(c) -> Column:
    """C or CALL (any case) becomes C, P or PUT becomes P; anything else is left as written."""
    u = F.upper(col_(c))
    return (F.when(u.isin("C", "CALL"), F.lit("C"))
            .when(u.isin("P", "PUT"), F.lit("P"))
            .otherwise(col_(c)))


def side_of(c) -> Column:
    """'call', 'put' or NULL for a call/put label in any case."""
    u = F.upper(col_(c))
    return F.when(u.isin("C", "CALL"), F.lit("call")).when(u.isin("P", "PUT"), F.lit("put"))


def finite(c) -> Column:
    """NULL for NaN and infinities, so comparisons and aggregates behave like SQL NULL."""
    x = col_(c)
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None).cast("double")).otherwise(x)


def parse_quote_time(c) -> Column:
    """Vendor quote-time text to a UTC timestamp; NULL when the text is not an accepted form
    or names an impossible date."""
    s = col_(c)
    iso = (F.when(F.length(s) == 10, F.concat(s, F.lit("T00:00:00Z")))
           .when(F.substring(s, 11, 1) == " ", F.concat(F.regexp_replace(s, " ", "T"), F.lit("Z")))
           .otherwise(s))
    parsed = F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(s.rlike(QUOTE_TIME_PATTERN), parsed)


def week_ending_sunday(ts) -> Column:
    """The Sunday that closes the week of a timestamp's UTC date (the date itself if Sunday)."""
    return F.next_day(F.date_sub(F.to_date(col_(ts)), 1), "Sun")


def safe_corr(x, y) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL when fewer than two such rows
    or when a variance is zero. Works as an aggregate and over window frames."""
    x, y = col_(x), col_(y)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def safe_corr_over(x, y, w) -> Column:
    """``safe_corr`` over a window frame ``w``."""
    x, y = col_(x), col_(y)
    return F.try_divide(F.regr_sxy(y, x).over(w), F.sqrt(F.regr_sxx(y, x).over(w) * F.regr_syy(y, x).over(w)))


def try_number(c) -> Column:
    """Lenient text-to-double: plain numeric text parses, anything else (None, '-', '1,234.5') is NULL."""
    return finite(F.expr(f"try_cast({c} AS DOUBLE)") if isinstance(c, str) else c.try_cast("double"))


def _poly(x: Column, coeffs) -> Column:
    return reduce(lambda acc, a: acc * x + F.lit(a), list(coeffs)[::-1][1:], F.lit(list(coeffs)[-1]))


# Coefficients of Wichura's algorithm AS 241 (PPND16) for the inverse normal CDF,
# Applied Statistics 37 (1988), in the published order a0..a7, b1..b7 (b0 = 1), and so on.
_AS241_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
            1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
            3.3430575583588128105e4, 2.5090809287301226727e3]
_AS241_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
            2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
            5.2264952788528545610e3]
_AS241_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
            3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
            2.27238449892691845833e-2, 7.74545014278341407640e-4]
_AS241_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
            1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
            1.05075007164441684324e-9]
_AS241_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
            2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
            2.71155556874348757815e-5, 2.01033439929228813265e-7]
_AS241_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
            7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
            2.04426310338993978564e-15]


def probit(p) -> Column:
    """Inverse standard normal CDF of a probability in (0, 1), as a column expression."""
    p = col_(p)
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(r_central, _AS241_A) / _poly(r_central, _AS241_B)
    tail_p = F.when(q < 0, p).otherwise(F.lit(1.0) - p)
    r = F.sqrt(-F.log(tail_p))
    near = _poly(r - F.lit(1.6), _AS241_C) / _poly(r - F.lit(1.6), _AS241_D)
    far = _poly(r - F.lit(5.0), _AS241_E) / _poly(r - F.lit(5.0), _AS241_F)
    tail = F.when(r <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(tail)
