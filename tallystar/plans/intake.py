"""Jobs that ingest messages about new and updated contracts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.numeric import money_sum
from tallystar.operators.joins import lookup_join
from tallystar.operators.ordered import with_surrogate_keys
from tallystar.plans.inputs import SCHEMAS, read_star_schema, read_table, stream_table
from tallystar.sources.scratch import new_scratch_path
from tallystar.sources.snapshots import LAST_WRITE, Snapshot, publish, save_result
from tallystar.streaming.monitors import live_contract_states
from tallystar.warehouse import rules
from tallystar.warehouse.intake import append_contracts, merge_changes
from tallystar.warehouse.schema import CONTRACTS

_MESSAGES = "contract_intake"

logger = logging.getLogger(__name__)


def derive_measures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Work out each message's commission and premium, and store those of unknown products as errors."""
    messages = read_table(spark, data_dir, _MESSAGES).select(
        "message_id",
        "product_sk",
        "contract_value",
        "commission_factor",
        "duration_months",
    )
    enriched = rules.derive_measures(
        messages, read_star_schema(spark, data_dir).products
    )
    failed_lookups = (
        enriched.where("lookup_failed")
        .select("message_id", "product_sk", "product_category")
        .distinct()
    )
    if error_count := save_result("lookup_errors", failed_lookups, output).count():
        logger.warning(
            "%d messages have an unknown product or category; see the table lookup_errors",
            error_count,
        )
    return enriched.select(
        "message_id",
        "product_category",
        "commission",
        "premium_monthly",
        "lookup_failed",
    ).distinct()


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys and matching business IDs to all contracts in signing order."""
    sort_keys = ["signing_date_sk", "adviser_sk", "contract_sk"]
    contracts = read_star_schema(spark, data_dir).contracts.select(sort_keys)
    return with_surrogate_keys(
        contracts, sort_keys, "new_sk", "new_id", "C-", 7
    ).select("contract_sk", "new_sk", "new_id")


def contract_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new, valid contracts to a stored copy of the fact table and return the appended rows.

    The counts of appended contracts and invalid messages are recorded in the stored table's metadata (``notes``).
    """
    star = read_star_schema(spark, data_dir)
    location = output or new_scratch_path(spark, "contracts")
    if CONTRACTS.name not in Snapshot.latest(spark, location).tables:
        publish({CONTRACTS.name: star.contracts}, location)
    return append_contracts(read_table(spark, data_dir, _MESSAGES), star, location).rows


def contract_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the messages into a stored table of each contract's current value and status."""
    location = output or new_scratch_path(spark, "contract-states")
    return merge_changes(
        read_table(spark, data_dir, _MESSAGES),
        read_star_schema(spark, data_dir).contracts,
        location,
    )


def archive_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new messages to the archive table, preserving their IDs, and count the loaded rows per day."""
    location = output or new_scratch_path(spark, "archive")
    archive = Snapshot.latest(spark, location).with_empty(
        {_MESSAGES: SCHEMAS[_MESSAGES]}
    )
    new_rows = (
        read_table(spark, data_dir, _MESSAGES)
        .distinct()
        .join(archive.table(_MESSAGES), "message_id", "left_anti")
    )
    loaded_rows = (
        archive.with_rows(_MESSAGES, new_rows).commit().table(_MESSAGES, LAST_WRITE)
    )
    return loaded_rows.groupBy(
        F.col("changed_at").cast("date").alias("changed_on")
    ).agg(
        F.count("*").alias("rows_loaded"), F.max("message_id").alias("last_message_id")
    )


def contract_intake_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the messages into a table of each contract's latest state, then aggregate by category and status."""
    location = output or new_scratch_path(spark, "contract-stream")
    states = live_contract_states(
        stream_table(spark, data_dir, _MESSAGES), location
    ).catch_up()
    categories = read_star_schema(spark, data_dir).products.select(
        "product_sk", "product_category"
    )
    return (
        lookup_join(states, categories, "product_sk", "left")
        .groupBy("product_category", "status")
        .agg(
            F.count("*").alias("contracts"),
            money_sum("contract_value").alias("total_value_eur"),
        )
    )
