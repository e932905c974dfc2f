"""Probability distributions to compare observed data against."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions.numeric import polynomial
from tallystar.functions.special import log_factorial, normal_cdf, normal_quantile


@dataclass(frozen=True)
class Normal:
    mean: float = 0.0
    std_dev: float = 1.0

    def pdf(self, x: Column) -> Column:
        z = (x - self.mean) / self.std_dev
        return F.exp(z * z / -2.0) / (self.std_dev * math.sqrt(math.tau))

    def cdf(self, x: Column) -> Column:
        return normal_cdf((x - self.mean) / self.std_dev)

    def quantile(self, u: Column) -> Column:
        return self.mean + self.std_dev * normal_quantile(u)


@dataclass(frozen=True)
class Exponential:
    mean: float = 1.0

    def pdf(self, x: Column) -> Column:
        return F.when(x < 0, 0.0).otherwise(F.exp(-x / self.mean) / self.mean)

    def cdf(self, x: Column) -> Column:
        return F.when(x < 0, 0.0).otherwise(-F.expm1(-x / self.mean))

    def quantile(self, u: Column) -> Column:
        return -self.mean * F.log1p(-u)


@dataclass(frozen=True)
class Cauchy:
    """Cauchy (Breit-Wigner) distribution. `full_width` is the full width at half maximum, or twice the scale."""

    peak: float = 0.0
    full_width: float = 2.0

    def pdf(self, x: Column) -> Column:
        z = (x - self.peak) / (self.full_width / 2)
        return 2.0 / (math.pi * self.full_width * (1.0 + z * z))

    def cdf(self, x: Column) -> Column:
        return 0.5 + F.atan((x - self.peak) / (self.full_width / 2)) / math.pi

    def quantile(self, u: Column) -> Column:
        return self.peak + self.full_width / 2 * F.tan(math.pi * (u - 0.5))


@dataclass(frozen=True)
class Beta:
    """Beta distribution with integer shape parameters, for which the CDF is a finite sum."""

    a: int
    b: int

    def pdf(self, x: Column) -> Column:
        norm = float(self.a * math.comb(self.a + self.b - 1, self.a))
        density = norm * F.pow(x, self.a - 1) * F.pow(1.0 - x, self.b - 1)
        return F.when(~x.between(0, 1), 0.0).otherwise(density)

    def cdf(self, x: Column) -> Column:
        coefficients = [
            float(math.comb(self.b + power - 1, power)) for power in range(self.a)
        ]
        probability = 1.0 - F.pow(1.0 - x, self.b) * polynomial(x, coefficients)
        return (
            F.when(x > 1, 1.0)
            .when((x < 0) | (probability < 0), 0.0)
            .otherwise(probability)
        )


@dataclass(frozen=True)
class Poisson:
    mean: float

    def pmf(self, count: Column) -> Column:
        log_pmf = count * math.log(self.mean) - self.mean - log_factorial(count)
        return F.when(count < 0, 0.0).otherwise(F.exp(log_pmf))


@dataclass(frozen=True)
class Binomial:
    trials: int
    chance: float

    @property
    def mean(self) -> float:
        return self.trials * self.chance

    @property
    def variance(self) -> float:
        return self.mean * (1 - self.chance)

    def pmf(self, count: Column) -> Column:
        failures = self.trials - count
        log_binom_coeff = (
            math.lgamma(self.trials + 1)
            - log_factorial(count)
            - log_factorial(failures)
        )
        log_pmf = (
            log_binom_coeff
            + count * math.log(self.chance)
            + failures * math.log1p(-self.chance)
        )
        return F.when(~count.between(0, self.trials), 0.0).otherwise(F.exp(log_pmf))


InvertibleModel = Normal | Exponential | Cauchy
ContinuousModel = InvertibleModel | Beta
