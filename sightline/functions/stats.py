"""Statistics as Spark column expressions.

Least-squares fits are built from the ``regr_*`` aggregates, which compute
centred sums with a numerically stable one-pass update and combine partial
results across tasks, so a fit per group is an ordinary grouped aggregate.

Two-sided Student t probabilities use the finite series for integer degrees
of freedom (Abramowitz and Stegun, Handbook of Mathematical Functions,
26.7.3 and 26.7.4).  Written in terms of Pearson's r, with ``s = |r|`` and
``c = 1 - r^2``, the probability that |T| stays below the observed t is

* even v:  A = s * u
* odd v:   A = (2/pi) * (asin(s) + s * sqrt(c) * u)

where ``u`` sums the terms t(0) = 1, t(k) = t(k-1) * c * (2k-1+o)/(2k+o)
for k = 0 .. floor(v/2) - 1 (``o = v mod 2``; no terms when v = 1).  The
p-value is 1 - A.  The series is exact for every v and costs O(v).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column, low: float, high: float) -> Column:
    """``value`` limited to [low, high]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _paired(value: str, other: str) -> Column:
    """``value`` on rows where ``other`` is present too (else NULL)."""
    return F.when(F.col(other).isNotNull(), F.col(value))


def is_constant(value: str, other: str) -> Column:
    """Aggregate: true when ``value`` takes a single value over the pairs
    with both present.  Exact, unlike a test of a centred sum against zero,
    which floating-point rounding can leave a little above it."""
    return F.min(_paired(value, other)) == F.max(_paired(value, other))


def pearson_r(y: str, x: str) -> Column:
    """Aggregate: Pearson r over rows where both are present.

    NULL with fewer than two pairs or a constant side; never raises (unlike
    ``corr`` under ANSI mode) and never leaves [-1, 1].
    """
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(~(is_constant(y, x) | is_constant(x, y)), clamp(r, -1.0, 1.0))


def _exact_centred(n: Column, s_ab: Column, s_a: Column, s_b: Column) -> Column:
    """n * sum(a*b) - sum(a) * sum(b) in exact decimal arithmetic, as a
    double; NULL beyond 38 digits."""
    return F.try_subtract(F.try_multiply(n, s_ab), F.try_multiply(s_a, s_b)).cast("double")


def fit_moments(y: str, x: str, exact: bool = False) -> list[Column]:
    """Aggregates a least-squares fit of ``y`` on ``x`` needs.

    The fit only uses ratios of the centred sums, so they may carry a common
    factor.  With ``exact`` (integer x and y, such as years and counts) the
    sums are n times the centred sums computed from exact decimal sums:
    points exactly on a line then give r = 1 and a zero standard error
    exactly, instead of rounding noise.  The same sums serve every size of
    count; 38 digits hold counts up to about 10^17, and beyond that the fit
    is NULL.
    """
    moments = [F.regr_count(y, x).cast("long").alias("_n"),
               F.regr_avgx(y, x).alias("_mean_x"), F.regr_avgy(y, x).alias("_mean_y"),
               is_constant(x, y).alias("_flat_x"), is_constant(y, x).alias("_flat_y")]
    if not exact:
        return moments + [F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy"),
                          F.regr_sxy(y, x).alias("_sxy")]
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xd = F.when(both, F.col(x).cast("decimal(19,0)"))
    yd = F.when(both, F.col(y).cast("decimal(19,0)"))
    n = F.count_if(both)
    sx, sy = F.try_sum(xd), F.try_sum(yd)
    sxx, syy, sxy = (F.try_sum(F.try_multiply(a, b)) for a, b in ((xd, xd), (yd, yd), (xd, yd)))
    moments[1] = (sx.cast("double") / n.cast("double")).alias("_mean_x")
    moments[2] = (sy.cast("double") / n.cast("double")).alias("_mean_y")
    n = n.cast("decimal(19,0)")
    return moments + [_exact_centred(n, sxx, sx, sx).alias("_sxx"), _exact_centred(n, syy, sy, sy).alias("_syy"),
                      _exact_centred(n, sxy, sx, sy).alias("_sxy")]


MOMENT_COLUMNS = ["_n", "_mean_x", "_mean_y", "_flat_x", "_flat_y", "_sxx", "_syy", "_sxy"]


def student_t_two_sided_p(r: Column, dof: Column) -> Column:
    """Two-sided p-value of a fit's slope from its r and integer dof >= 1."""
    s = F.abs(r)
    c = F.greatest(F.lit(0.0), 1.0 - r * r)
    odd = (dof % 2).cast("int")
    last = (F.floor(dof / 2) - 1).cast("int")

    def step(acc: Column, k: Column) -> Column:
        term = acc["term"] * c * (2 * k - 1 + odd) / (2 * k + odd)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    series = F.aggregate(
        F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        step, lambda acc: acc["total"])
    u = (F.when(dof == 1, F.lit(0.0)).when(dof < 4, F.lit(1.0)).otherwise(series))
    inside = F.when(odd == 0, s * u).otherwise(
        (2.0 / math.pi) * (F.asin(s) + s * F.sqrt(c) * u))
    return clamp(1.0 - inside, 0.0, 1.0)


def fit_from_moments() -> list[dict[str, Column]]:
    """Fit columns from the moment columns of :func:`fit_moments`, as two
    stages to add in order (the second refers to ``slope`` and ``r`` by
    name, which keeps the p-value expression small).

    Rules that keep one sparse series from failing a job: fewer than two
    points or a constant x give a NULL fit; a constant y gives slope 0, r 0,
    standard error 0 and p 1; exactly two points give standard error 0 and
    p 0.
    """
    n, sxx, syy, sxy = F.col("_n"), F.col("_sxx"), F.col("_syy"), F.col("_sxy")
    no_fit = n.isNull() | (n < 2) | sxx.isNull() | syy.isNull() | sxy.isNull() | F.col("_flat_x")
    flat_y = F.col("_flat_y")
    first = {
        "slope": F.when(no_fit, None).when(flat_y, 0.0).otherwise(sxy / sxx),
        "r": (F.when(no_fit, None).when(flat_y, 0.0)
              .otherwise(clamp(sxy / F.sqrt(sxx * syy), -1.0, 1.0))),
    }
    r, dof = F.col("r"), n - 2
    second = {
        "intercept": F.col("_mean_y") - F.col("slope") * F.col("_mean_x"),
        "std_err": (F.when(no_fit, None).when(flat_y | (n == 2), 0.0)
                    .otherwise(F.sqrt(F.greatest(F.lit(0.0), 1.0 - r * r) * syy / sxx / dof))),
        "p_value": (F.when(no_fit, None).when(flat_y, 1.0).when(n == 2, 0.0)
                    .otherwise(student_t_two_sided_p(r, dof))),
    }
    return [first, second]


def line_value(x: Column) -> Column:
    """Value of the fitted line at ``x``, centred on the mean of x.

    Equal to intercept + slope * x, but without the cancellation that the
    large intercepts of fits on calendar years would cause.
    """
    return F.col("_mean_y") + F.col("slope") * (x - F.col("_mean_x"))
