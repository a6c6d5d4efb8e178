"""Tail probabilities and quantiles as column expressions.

Neither Spark nor SQL has ``erf`` or an F distribution built in, but Spark ships Apache
Commons Math, whose static special functions can be called per row with ``try_reflect``
(null in, null out). Those calls run on small per-group tables. The normal quantile is
needed once per sorted position (Shapiro-Wilk scores), so it is written as a pure
column expression (Wichura's AS 241 rational approximation) to stay inside generated
code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _d(c) -> Column:
    return (F.col(c) if isinstance(c, str) else F.lit(c) if isinstance(c, (int, float)) else c).cast("double")


def poly(coeffs: Sequence[float], x: Column) -> Column:
    """c0 + c1 x + c2 x^2 + ... by Horner's rule."""
    out = F.lit(float(coeffs[-1]))
    for c in reversed(coeffs[:-1]):
        out = out * x + F.lit(float(c))
    return out


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b), the regularised incomplete beta function."""
    return F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), _d(x), _d(a), _d(b)).cast("double")


def erfc(x) -> Column:
    return F.try_reflect(F.lit(_ERF), F.lit("erfc"), _d(x)).cast("double")


def f_upper_tail(f, d1, d2) -> Column:
    """P(F > f) for an F(d1, d2) variable; null when an argument is undefined."""
    f, d1, d2 = _d(f), _d(d1), _d(d2)
    ok = f.isNotNull() & ~F.isnan(f) & (d1 > 0) & (d2 > 0)
    x = d2 / (d2 + d1 * F.greatest(f, F.lit(0.0)))
    return F.when(ok, regularized_beta(x, d2 / 2.0, d1 / 2.0))


def chi_squared_upper_tail(x, df) -> Column:
    """P(X > x) for a chi-squared variable with ``df`` degrees of freedom; null for df = 0."""
    x, df = _d(x), _d(df)
    return F.when(df > 0, F.try_reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), df / 2.0, x / 2.0).cast("double"))


def t_p_value(t, df, alternative: str = "two-sided") -> Column:
    """P-value of Student's t with ``df`` degrees of freedom.

    ``greater`` tests mean_a > mean_b (large t), ``less`` the opposite.
    """
    t, df = _d(t), _d(df)
    ok = t.isNotNull() & ~F.isnan(t) & (df > 0)
    two = regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))
    if alternative == "two-sided":
        p = two
    elif alternative == "greater":
        p = F.when(t > 0, two / 2.0).otherwise(1.0 - two / 2.0)
    elif alternative == "less":
        p = F.when(t < 0, two / 2.0).otherwise(1.0 - two / 2.0)
    else:
        raise ValueError(f"unknown alternative {alternative!r}")
    return F.when(ok, p)


def normal_upper_tail(z) -> Column:
    """P(Z > z) for a standard normal Z."""
    return erfc(_d(z) / math.sqrt(2.0)) * 0.5


# Wichura (1988), algorithm AS 241 (PPND16): coefficients of the three rational
# approximations of the normal quantile, numerators then denominators, rising powers.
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


def normal_quantile(p) -> Column:
    """Phi^-1(p) for 0 < p < 1, accurate to about 1e-16 (AS 241)."""
    p = _d(p)
    q = p - 0.5
    r_central = F.lit(0.180625) - q * q
    central = q * poly(_AS241_A, r_central) / poly(_AS241_B, r_central)
    r = F.sqrt(-F.log(F.least(p, 1.0 - p)))
    tail = F.when(r <= 5.0, poly(_AS241_C, r - 1.6) / poly(_AS241_D, r - 1.6)) \
        .otherwise(poly(_AS241_E, r - 5.0) / poly(_AS241_F, r - 5.0))
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when((p > 0) & (p < 1), F.when(F.abs(q) <= 0.425, central).otherwise(tail))
