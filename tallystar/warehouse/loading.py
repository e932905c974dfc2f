"""Full reloads of the warehouse from CSV deliveries."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallystar.sources.deliveries import (
    get_distinct_columns,
    has_table_files,
    read_delivery,
)
from tallystar.sources.scratch import condensed, inline_table, scratch_scope
from tallystar.sources.snapshots import publish
from tallystar.sources.specs import TableSpec
from tallystar.warehouse.schema import DATES, DELIVERED_TABLES, STAR_TABLES
from tallystar.warehouse.storage import Warehouse
from tallystar.warehouse.validation import (
    summarize_deliveries,
    find_invalid_deliveries,
    stage_records,
)

PUBLISHED = "published"
MISSING_FILE = "missing_file"
REJECTED = "rejected"
SUPERSEDED = "superseded"
FAILED_OUTCOMES = (MISSING_FILE, REJECTED)

_LOG_SCHEMA = "delivery_id bigint, table_name string, outcome string, records_read bigint, rows_stored bigint"

logger = logging.getLogger(__name__)


@scratch_scope()
def load_csv(folder: str, warehouse: Warehouse) -> DataFrame:
    """Run `reload_warehouse` on a folder of CSV files as the next delivery, which may include a date dimension."""
    specs = (
        STAR_TABLES
        if has_table_files(warehouse.spark, folder, DATES)
        else DELIVERED_TABLES
    )
    lines = read_delivery(
        warehouse.spark, folder, max(warehouse.deliveries(), default=0) + 1, specs
    )
    return reload_warehouse(lines, warehouse, specs)


def reload_warehouse(
    lines: DataFrame,
    warehouse: Warehouse,
    specs: Sequence[TableSpec] = DELIVERED_TABLES,
    *,
    only_newest: bool = False,
) -> DataFrame:
    """Load deliveries oldest first, then write and return a load log with one row per delivery and table.

    A complete delivery that passes validation replaces the entire warehouse; any other leaves it unchanged.
    The warehouse stores a fingerprint of each published delivery, so a rerun or restart does only the remaining work
    and never reverts to older data. A published delivery is revalidated if its lines have changed.
    With `only_newest`, deliveries are tried newest first, and those older than the latest valid one are skipped.
    """
    warehouse.create()
    # Each delivery is a separate transaction, so collect one summary row per delivery to drive the loops below.
    summaries = sorted(
        summarize_deliveries(lines, specs).collect(),
        key=lambda delivery: delivery.delivery_id,
    )
    complete_deliveries = [delivery for delivery in summaries if delivery.complete]
    outcomes = {
        delivery.delivery_id: SUPERSEDED if delivery.complete else MISSING_FILE
        for delivery in summaries
    }
    for batch in (
        [[delivery] for delivery in reversed(complete_deliveries)]
        if only_newest
        else [complete_deliveries]
    ):
        outcomes |= _load_deliveries(batch, lines, warehouse, specs)
        if PUBLISHED in outcomes.values():
            break
    return _write_load_log(summaries, outcomes, warehouse, specs)


@condensed
def delivery_changes(lines: DataFrame) -> DataFrame:
    """Diff each valid delivery against the previous valid one, by table and ``business_key``.

    ``change_type`` is inserted, deleted or updated, and ``changed_columns`` lists the columns an update modified.
    Values are compared after casting, so a differently formatted number does not count as a change.
    """
    staged_df = stage_records(lines)
    complete_deliveries = (
        summarize_deliveries(lines).where("complete").select("delivery_id").collect()
    )
    valid_ids = sorted(
        {row.delivery_id for row in complete_deliveries}
        - find_invalid_deliveries(staged_df)
    )
    join_keys = ["delivery_id", "table_name", "business_key"]
    column_names = sorted(
        column.name for column in get_distinct_columns(DELIVERED_TABLES)
    )
    business_key = F.coalesce(*[spec.business_key for spec in DELIVERED_TABLES]).alias(
        "business_key"
    )
    records_df = staged_df.select(
        "delivery_id",
        "table_name",
        business_key,
        F.struct(column_names).alias("record"),
    )

    new_df = records_df.where(F.col("delivery_id").isin(valid_ids)).toDF(
        *join_keys, "new"
    )
    old_df = records_df.where(F.col("delivery_id").isin(valid_ids[:-1])).toDF(
        *join_keys, "old"
    )
    valid_id_array = F.lit(valid_ids).cast("array<bigint>")
    delivery_index = (
        F.array_position(valid_id_array, F.col("delivery_id")).cast("int") - 1
    )
    joined_df = new_df.join(
        old_df.withColumn("delivery_id", F.get(valid_id_array, delivery_index + 1)),
        join_keys,
        "full",
    )

    changed_columns_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in column_names
    )
    return joined_df.where("NOT old <=> new").select(
        "delivery_id",
        F.get(valid_id_array, delivery_index - 1).alias("previous_delivery_id"),
        "table_name",
        "business_key",
        F.expr(
            "IF(old IS NULL, 'inserted', IF(new IS NULL, 'deleted', 'updated')) AS change_type"
        ),
        F.expr(
            f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns"
        ),
    )


@scratch_scope()
def _load_deliveries(
    deliveries: list[Row],
    lines: DataFrame,
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
) -> dict[int, str]:
    """Validate complete deliveries as a batch, publish the valid ones in order, and return the outcome of each."""
    published_fingerprints = warehouse.fingerprints()
    outcomes = {
        d.delivery_id: PUBLISHED
        for d in deliveries
        if published_fingerprints.get(d.delivery_id) == d.fingerprint
    }
    pending = {d.delivery_id: d for d in deliveries if d.delivery_id not in outcomes}
    if not pending:
        return outcomes

    staged_df = stage_records(lines.where(F.col("delivery_id").isin(*pending)), specs)
    invalid_ids = find_invalid_deliveries(staged_df, specs)
    for delivery_id, delivery in pending.items():
        if delivery_id in invalid_ids:
            outcomes[delivery_id] = REJECTED
        elif delivery_id < max(warehouse.deliveries(), default=delivery_id):
            outcomes[delivery_id] = SUPERSEDED
        else:
            delivery_df = staged_df.where(F.col("delivery_id") == delivery_id)
            tables = {
                spec.name: delivery_df.where(F.col("table_name") == spec.name).select(
                    spec.names
                )
                for spec in specs
            }
            warehouse.publish_delivery(
                delivery_id,
                tables,
                {name: delivery[name] for name in tables},
                delivery.fingerprint,
            )
            outcomes[delivery_id] = PUBLISHED
    return outcomes


def _write_load_log(
    summaries: list[Row],
    outcomes: dict[int, str],
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
) -> DataFrame:
    """Write and return the load log: each delivery's outcome and the warehouse row counts after processing it."""
    published = warehouse.deliveries()
    log_rows = []
    for delivery in summaries:
        delivery_id, outcome = delivery.delivery_id, outcomes[delivery.delivery_id]
        logger.log(
            logging.WARNING if outcome in FAILED_OUTCOMES else logging.INFO,
            "delivery %d: %s",
            delivery_id,
            outcome,
        )
        effective_id = max(
            (published_id for published_id in published if published_id <= delivery_id),
            default=None,
        )
        row_counts = published.get(effective_id, {})
        log_rows += [
            (
                delivery_id,
                spec.name,
                outcome,
                delivery[spec.name],
                row_counts.get(spec.name, 0),
            )
            for spec in specs
        ]
    log_df = inline_table(warehouse.spark, log_rows, _LOG_SCHEMA).coalesce(1)
    return publish({"attempts": log_df}, f"{warehouse.location}/load_log").table(
        "attempts"
    )
