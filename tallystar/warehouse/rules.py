"""Business rules per product category, and the measures derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.labels import map_lookup
from tallystar.functions.numeric import MONEY
from tallystar.operators.joins import lookup_join


class CategoryRule(NamedTuple):
    min_value: int
    max_value: int
    rate: Decimal
    has_premium: bool


# Per category: the allowed contract value range in euros, the commission rate, and whether a monthly premium applies.
CATEGORY_RULES = {
    "Insurance": CategoryRule(5_000, 150_000, Decimal("0.04"), True),
    "Pension": CategoryRule(20_000, 400_000, Decimal("0.05"), True),
    "Investment": CategoryRule(2_000, 250_000, Decimal("0.02"), False),
    "Mortgage": CategoryRule(100_000, 800_000, Decimal("0.01"), True),
}

# A negotiated commission may deviate from the standard one by this fraction, and any amount by a cent for rounding.
COMMISSION_TOLERANCE = Decimal("0.2")
CENT = Decimal("0.01")


def with_category_rules(
    df: DataFrame,
    rules: Mapping[str, CategoryRule] = CATEGORY_RULES,
    *,
    strict: bool = False,
) -> DataFrame:
    """Add each row's `CategoryRule` fields as columns. An unknown category yields nulls, or an error if `strict`."""
    return df.withColumns(
        {
            field: map_lookup(
                "product_category",
                {category: getattr(rule, field) for category, rule in rules.items()},
                strict=strict,
            )
            for field in CategoryRule._fields
        }
    )


def derive_measures(
    df: DataFrame,
    products: DataFrame,
    rules: Mapping[str, CategoryRule] = CATEGORY_RULES,
) -> DataFrame:
    """Add ``product_category``, ``commission`` and ``premium_monthly``, rounding each amount once to cents.

    ``lookup_failed`` flags rows with an unknown product or category; their derived amounts are null.
    """
    with_rules_df = with_category_rules(
        lookup_join(
            df, products.select("product_sk", "product_category"), "product_sk", "left"
        ),
        rules,
    )
    commission = F.expr("contract_value * rate * coalesce(commission_factor, 1.0)")
    premium = F.expr(
        "IF(has_premium AND duration_months > 0, try_divide(contract_value, duration_months), NULL)"
    )
    return with_rules_df.select(
        *df.columns,
        "product_category",
        F.round(commission, 2).cast(MONEY).alias("commission"),
        F.round(premium, 2).cast(MONEY).alias("premium_monthly"),
        F.isnull("rate").alias("lookup_failed"),
    )


def audit_measures(
    contracts: DataFrame, rules: Mapping[str, CategoryRule] = CATEGORY_RULES
) -> DataFrame:
    """Return one row per contract and violated ``rule``, skipping contracts with an unknown ``product_category``.

    The premium is multiplied by the duration before comparison, so no check depends on a rounded division.
    """
    violation_conditions = {
        "value": "contract_value NOT BETWEEN min_value AND max_value",
        "commission": f"""abs(commission - contract_value * rate)
                              > {CENT} + abs(contract_value * rate) * {COMMISSION_TOLERANCE}""",
        "premium": f"""IF(has_premium AND duration_months > 0,
                          premium_monthly IS NULL
                              OR abs(premium_monthly * duration_months - contract_value) > {CENT} * duration_months,
                          premium_monthly IS NOT NULL)""",
    }
    violations = F.array(
        *[
            F.when(F.expr(condition), rule)
            for rule, condition in violation_conditions.items()
        ]
    )
    with_rules_df = with_category_rules(
        contracts.where(F.col("product_category").isin(*rules)), rules
    )
    return with_rules_df.select(
        *contracts.columns, F.explode(violations).alias("rule")
    ).where("rule IS NOT NULL")
