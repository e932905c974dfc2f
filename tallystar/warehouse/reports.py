"""The ten business reports. Contracts of every status are included unless a report states otherwise."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import age_in_years
from tallystar.functions.labels import (
    bucket_label,
    collation_key,
    full_name,
    label_sort_key,
)
from tallystar.functions.numeric import money_sum, percent, safe_divide
from tallystar.operators.ordered import top_per_group
from tallystar.sources.snapshots import Snapshot, publish
from tallystar.warehouse.schema import ACTIVE, CANCELLED, COMPLETED, StarSchema

# The lower bound of each age group after the first, and the group labels in ascending order.
AGE_BOUNDS = (30, 45, 60)
AGE_GROUPS = ("< 30", "30-44", "45-59", "60+")


def book_snapshot(star: StarSchema) -> DataFrame:
    """Return a single-row summary of all contracts: count, total value, total commission and average value."""
    return star.contracts.agg(
        F.count("*").alias("total_contracts"),
        money_sum("contract_value").alias("total_contract_value_eur"),
        money_sum("commission").alias("total_commission_eur"),
        safe_divide(F.sum("contract_value"), F.count("*")).alias(
            "avg_contract_value_eur"
        ),
    )


def revenue_by_category(star: StarSchema) -> DataFrame:
    """Aggregate contract count, value and commission by product category, sorted by total value descending."""
    return (
        star.contracts_with("product_category", "contract_value", "commission")
        .groupBy("product_category")
        .agg(
            F.count("*").alias("contracts_signed"),
            money_sum("contract_value").alias("total_value_eur"),
            money_sum("commission").alias("total_commission_eur"),
            safe_divide(F.sum("contract_value"), F.count("*")).alias("avg_value_eur"),
        )
        .orderBy(F.desc("total_value_eur"))
    )


def top_advisers(star: StarSchema, count: int = 10) -> DataFrame:
    """Return the top `count` advisers by commission. Ties share a rank; at the cutoff, the lower key wins."""
    commissions_df = star.contracts.groupBy("adviser_sk").agg(
        money_sum("commission").alias("total_commission")
    )
    commission_desc = F.desc("total_commission")
    # Limiting before ranking does not change the ranks, and keeps the unpartitioned window small.
    top_df = (
        commissions_df.join(star.advisers, "adviser_sk")
        .orderBy(commission_desc, "adviser_sk")
        .limit(count)
    )
    return top_df.select(
        F.rank()
        .over(Window.orderBy(commission_desc))
        .cast("long")
        .alias("commission_rank"),
        full_name().alias("adviser_name"),
        "region",
        "experience_level",
        "total_commission",
    ).orderBy(commission_desc)


def monthly_ytd(star: StarSchema) -> DataFrame:
    """Return the value signed in each month that has contracts, with a year-to-date running total."""
    ytd_window = Window.partitionBy("year_num").orderBy("month_num")
    return (
        star.contracts_with("year_num", "month_num", "month_name", "contract_value")
        .groupBy("year_num", "month_num", "month_name")
        .agg(money_sum("contract_value").alias("monthly_total"))
        .withColumn("ytd_running_total", F.sum("monthly_total").over(ytd_window))
        .orderBy("year_num", "month_num")
    )


def client_age_groups(star: StarSchema, as_of: date) -> DataFrame:
    """Aggregate clients, contracts and value by age group on the `as_of` date, including clients with no contracts."""
    client_totals_df = star.contracts.groupBy("client_sk").agg(
        F.count("*").alias("contracts"), F.sum("contract_value").alias("value")
    )
    age_group = bucket_label(
        age_in_years("date_of_birth", as_of), AGE_BOUNDS, AGE_GROUPS
    )
    return (
        star.clients.join(client_totals_df, "client_sk", "left")
        .groupBy(age_group.alias("age_group"))
        .agg(
            F.count("*").alias("clients"),
            F.zeroifnull(F.sum("contracts")).alias("contracts_signed"),
            money_sum("value").alias("total_value_eur"),
        )
        .orderBy(label_sort_key("age_group", AGE_GROUPS))
    )


def quarter_over_quarter(star: StarSchema, precision: int = 6) -> DataFrame:
    """Return the value signed per quarter and its change from the previous quarter that had contracts."""
    # The unpartitioned window is safe because its input has only one row per quarter.
    previous_total = F.lag("quarter_total").over(
        Window.orderBy("year_num", "quarter_num")
    )
    return (
        star.contracts_with("year_num", "quarter_num", "contract_value")
        .groupBy("year_num", "quarter_num")
        .agg(money_sum("contract_value").alias("quarter_total"))
        .withColumn("prev_quarter_total", previous_total)
        .withColumn("qoq_delta", F.expr("quarter_total - prev_quarter_total"))
        .withColumn(
            "qoq_pct_change", percent("qoq_delta", "prev_quarter_total", precision)
        )
        .orderBy("year_num", "quarter_num")
    )


def status_mix(star: StarSchema) -> DataFrame:
    """Count contracts by status for each product category, sorted by cancellation rate descending."""
    return (
        star.contracts_with("product_category", "status")
        .groupBy("product_category")
        .agg(
            F.count("*").alias("total_contracts"),
            *[
                F.count_if(F.col("status") == status).alias(f"{status.lower()}_cnt")
                for status in (ACTIVE, CANCELLED, COMPLETED)
            ],
        )
        .withColumn(
            "cancellation_rate_pct", percent("cancelled_cnt", "total_contracts")
        )
        .orderBy(F.desc("cancellation_rate_pct"))
    )


def weekend_share(star: StarSchema) -> DataFrame:
    """Return the value signed on weekdays and weekends per product category, sorted by weekend share descending."""
    return (
        star.contracts_with("product_category", "is_weekend", "contract_value")
        .groupBy("product_category")
        .agg(
            money_sum(F.expr("IF(is_weekend, 0, contract_value)")).alias(
                "weekday_revenue_eur"
            ),
            money_sum(F.expr("IF(is_weekend, contract_value, 0)")).alias(
                "weekend_revenue_eur"
            ),
        )
        .withColumn(
            "weekend_share_pct",
            percent(
                "weekend_revenue_eur",
                F.expr("weekday_revenue_eur + weekend_revenue_eur"),
            ),
        )
        .orderBy(F.desc_nulls_last("weekend_share_pct"))
    )


def advisers_without_cancellations(star: StarSchema) -> DataFrame:
    """Return advisers with at least one contract and no cancellations, sorted alphabetically by name."""
    cancellations_df = star.contracts.groupBy("adviser_sk").agg(
        F.count_if(F.col("status") == CANCELLED).alias("cancelled")
    )
    return (
        star.advisers.join(
            cancellations_df.where("cancelled = 0"), "adviser_sk", "left_semi"
        )
        .orderBy(collation_key("last_name"), collation_key("first_name"))
        .select(
            "adviser_id",
            full_name().alias("adviser_name"),
            "region",
            "experience_level",
        )
    )


def top_products_per_region(star: StarSchema, count: int = 3) -> DataFrame:
    """Return the top `count` products by revenue in each adviser region, grouping products by name and category."""
    revenue_df = (
        star.contracts_with(
            "region", "product_name", "product_category", "contract_value"
        )
        .groupBy("region", "product_name", "product_category")
        .agg(money_sum("contract_value").alias("revenue_eur"))
    )
    order_by = [F.desc("revenue_eur"), "product_name", "product_category"]
    return (
        top_per_group(revenue_df, count, order_by, ["region"], "rank_in_region")
        .select(
            "region",
            "rank_in_region",
            "product_name",
            "product_category",
            "revenue_eur",
        )
        .orderBy("region", "rank_in_region")
    )


def get_report_builders(as_of: date) -> dict[str, Callable[[StarSchema], DataFrame]]:
    """Return the report builders by name, in presentation order."""
    return {
        "book_snapshot": book_snapshot,
        "revenue_by_category": revenue_by_category,
        "top_advisers": top_advisers,
        "monthly_ytd": monthly_ytd,
        "client_age_groups": partial(client_age_groups, as_of=as_of),
        "quarter_over_quarter": quarter_over_quarter,
        "status_mix": status_mix,
        "weekend_share": weekend_share,
        "advisers_without_cancellations": advisers_without_cancellations,
        "top_products_per_region": top_products_per_region,
    }


def write_reports(
    star: StarSchema, as_of: date, output: str, names: Sequence[str] | None = None
) -> Snapshot:
    """Run the named reports (all by default) and publish them atomically, replacing their previous results."""
    builders = get_report_builders(as_of)
    return publish({name: builders[name](star) for name in names or builders}, output)
