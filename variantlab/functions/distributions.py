"""Tail probabilities and quantiles as Spark column expressions.

Spark SQL has no t, F or chi-square distribution functions.  The
regularised incomplete beta and gamma functions and ``erfc`` of Apache
Commons Math (shipped with Spark) are reached with ``try_reflect``.
``reflect`` is non-deterministic for the optimizer and returns text, so these
helpers are only used in projections over small summary rows (one row per
variant, pair or experiment), never inside an aggregate.

The normal quantile used once per observation by Shapiro-Wilk is Wichura's
algorithm AS 241 (PPND16, 1988) written as a plain expression, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantlab.functions.numeric import poly

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"


def _d(col: Column) -> Column:
    return col.cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); NULL when any argument is NULL."""
    return F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), _d(x), _d(a), _d(b)).cast("double")


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Upper regularised gamma Q(a, x)."""
    return F.try_reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), _d(a), _d(x)).cast("double")


def erfc(z: Column) -> Column:
    return F.try_reflect(F.lit(_ERF), F.lit("erfc"), _d(z)).cast("double")


def t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    return regularized_beta(x, df / 2.0, F.lit(0.5))


def f_upper_p(f: Column, df1: Column, df2: Column) -> Column:
    """P(F >= f) for the F distribution with (df1, df2) degrees of freedom."""
    x = df2 / (df2 + df1 * f)
    return regularized_beta(x, df2 / 2.0, df1 / 2.0)


def chi2_upper_p(x: Column, k: Column) -> Column:
    """P(X >= x) for chi-square with ``k`` degrees of freedom."""
    return regularized_gamma_q(k / 2.0, x / 2.0)


def normal_upper_p(z: Column) -> Column:
    """P(Z >= z) for the standard normal."""
    return erfc(z / F.lit(math.sqrt(2.0))) / 2.0


def t_quantile(p: Column, df: Column, steps: int = 56) -> Column:
    """Student t quantile for p > 0.5 by bisection on x = df / (df + q^2).

    The two-sided tail 2(1 - p) equals I_x(df/2, 1/2), which increases with
    x; 56 bisection steps over [0, 1] leave an error below 1e-16 in x.
    """
    target = F.lit(2.0) * (F.lit(1.0) - p)
    half_df = df / 2.0
    init = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi"))

    def step(acc: Column, _i: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / 2.0
        below = regularized_beta(mid, half_df, F.lit(0.5)) < target
        return F.struct(
            F.when(below, mid).otherwise(acc["lo"]).alias("lo"),
            F.when(below, acc["hi"]).otherwise(mid).alias("hi"),
        )

    x = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step, lambda acc: (acc["lo"] + acc["hi"]) / 2.0)
    return F.when(
        df.isNotNull() & (df > 0) & p.isNotNull(),
        F.sqrt(df * (F.lit(1.0) - x) / x),
    )


# Coefficients of Wichura's AS 241 (PPND16): rational approximations for the
# central region |p - 0.5| <= 0.425 (A over B), the near tail r <= 5 (C over D)
# and the far tail (E over F), ascending powers.
AS241_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
           1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
           3.3430575583588128105e4, 2.5090809287301226727e3]
AS241_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
           2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
           5.2264952788528545610e3]
AS241_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
           3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
           2.27238449892691845833e-2, 7.74545014278341407640e-4]
AS241_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
           1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
           1.05075007164441684324e-9]
AS241_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
           2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
           2.71155556874348757815e-5, 2.01033439929228813265e-7]
AS241_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
           7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
           2.04426310338993978564e-15]


def with_normal_quantile(df: DataFrame, p: str, out: str) -> DataFrame:
    """Add ``out`` = inverse standard normal CDF of column ``p`` (0 < p < 1).

    AS 241 is accurate to about 1e-16.  The shared terms are added as
    columns one step at a time so that the generated code stays small.
    """
    q, rc, r, s1, s2 = (f"_{out}_{name}" for name in ("q", "rc", "r", "s1", "s2"))
    staged = (
        df.withColumn(q, F.col(p) - 0.5)
        .withColumn(rc, F.lit(0.180625) - F.col(q) * F.col(q))
        .withColumn(r, F.sqrt(-F.log(F.least(F.col(p), F.lit(1.0) - F.col(p)))))
        .withColumn(s1, F.col(r) - 1.6)
        .withColumn(s2, F.col(r) - 5.0)
    )
    central = F.col(q) * poly(F.col(rc), AS241_A) / poly(F.col(rc), AS241_B)
    near = poly(F.col(s1), AS241_C) / poly(F.col(s1), AS241_D)
    far = poly(F.col(s2), AS241_E) / poly(F.col(s2), AS241_F)
    tail = F.signum(F.col(q)) * F.when(F.col(r) <= 5.0, near).otherwise(far)
    return staged.withColumn(out, F.when(F.abs(F.col(q)) <= 0.425, central).otherwise(tail)).drop(q, rc, r, s1, s2)
