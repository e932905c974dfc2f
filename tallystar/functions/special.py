"""Special functions missing from Spark, implemented as native double-precision column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.numeric import polynomial

# The (numerator, denominator) coefficients of a rational approximation, in ascending order of degree.
RationalCoefficients = tuple[tuple[float, ...], tuple[float, ...]]

# Normal tail probability divided by exp(-z*z/2): Hart, Computer Approximations (1968), no. 5666.
_NORMAL_TAIL_COEFFS: RationalCoefficients = (
    (
        220.206867912376,
        221.213596169931,
        112.079291497871,
        33.912866078383,
        6.37396220353165,
        0.700383064443688,
        0.0352624965998911,
    ),
    (
        440.413735824752,
        793.826512519948,
        637.333633378831,
        296.564248779674,
        86.7807322029461,
        16.064177579207,
        1.75566716318264,
        0.0883883476483184,
    ),
)

# Normal quantile in the central, tail and far-tail regions: Wichura, Algorithm AS 241 (1988).
_QUANTILE_CENTRAL_COEFFS: RationalCoefficients = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
_QUANTILE_TAIL_COEFFS: RationalCoefficients = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        2.27238449892691845833e-2,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        1.51986665636164571966e-2,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)
_QUANTILE_FAR_TAIL_COEFFS: RationalCoefficients = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        2.6532189526576123093e-2,
        1.2426609473880784386e-3,
        2.71155556874348757815e-5,
        2.0103343992922881327e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        1.48753612908506148525e-2,
        7.868691311456132591e-4,
        1.8463183175100546818e-5,
        1.4215117583164458887e-7,
        2.04426310338993978564e-15,
    ),
)

# Stirling's series for log-gamma in powers of 1/x^2. Accurate to double precision for x >= 9.
_STIRLING_COEFFS = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188, -691 / 360360)
_STIRLING_SHIFT = 8


def _evaluate_rational(x: Column, coefficients: RationalCoefficients) -> Column:
    return polynomial(x, coefficients[0]) / polynomial(x, coefficients[1])


def normal_cdf(z: Column) -> Column:
    """Return the standard normal CDF, with an absolute error of about 1e-15."""
    abs_z = F.abs(z)
    tail = F.when(abs_z > 38, 0.0).otherwise(
        F.exp(z * z / -2.0) * _evaluate_rational(abs_z, _NORMAL_TAIL_COEFFS)
    )
    return F.when(z == 0, 0.5).when(z < 0, tail).otherwise(1.0 - tail)


def normal_quantile(u: Column) -> Column:
    """Return the inverse of `normal_cdf` for `u` in the open interval (0, 1)."""
    offset = u - 0.5
    r = F.sqrt(-F.ln(F.least(u, 1.0 - u)))
    # Spark only eliminates common subexpressions outside conditional branches, so evaluate all regions up front.
    regions = F.array(
        F.abs(offset)
        * _evaluate_rational(0.180625 - offset * offset, _QUANTILE_CENTRAL_COEFFS),
        _evaluate_rational(r - 1.6, _QUANTILE_TAIL_COEFFS),
        _evaluate_rational(r - 5.0, _QUANTILE_FAR_TAIL_COEFFS),
    )
    return (
        F.signum(offset)
        * regions[F.when(F.abs(offset) <= 0.425, 0).when(r <= 5, 1).otherwise(2)]
    )


def log_gamma_ratio(x: Column, step: Column) -> Column:
    """Return ``ln(gamma(x + step) / gamma(x))`` for ``x >= 1`` and ``step >= 0``. Accurate even for very large `x`."""

    def stirling_series(y: Column) -> Column:
        return polynomial(1.0 / (y * y), _STIRLING_COEFFS) / y

    shifted = x + float(_STIRLING_SHIFT)
    shifted_end = shifted + step
    shift_correction = F.lit(1.0)
    for offset in range(_STIRLING_SHIFT):
        shift_correction = shift_correction * (1.0 + step / (x + float(offset)))
    leading_terms = (shifted - 0.5) * F.log1p(step / shifted) + step * (
        F.ln(shifted_end) - 1.0
    )
    return (
        leading_terms
        + stirling_series(shifted_end)
        - stirling_series(shifted)
        - F.ln(shift_correction)
    )


def log_factorial(count: Column) -> Column:
    return log_gamma_ratio(F.lit(1.0), count)
