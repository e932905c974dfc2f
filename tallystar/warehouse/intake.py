"""Incremental contract updates between full reloads, from messages that each carry a contract's full state."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import date_key
from tallystar.operators.constraints import violated_rule
from tallystar.operators.joins import join_star
from tallystar.operators.ordered import first_per_group, with_row_number
from tallystar.sources.keyed_tables import KeyedTable
from tallystar.sources.scratch import materialize, scratch_scope
from tallystar.sources.snapshots import LAST_WRITE, Snapshot
from tallystar.warehouse.calendar import get_calendar_range
from tallystar.warehouse.layout import CLUSTERED_PARQUET_OPTIONS, clustered
from tallystar.warehouse.rules import derive_measures
from tallystar.warehouse.schema import CONTRACTS, StarSchema

# Ordering columns for a contract's messages; the message that sorts highest is the latest.
MESSAGE_ORDER = ("changed_at", "message_id")
STATE_COLUMNS = ("contract_id", "contract_value", "status")

_STATE_SCHEMA = (
    "contract_id string, contract_value decimal(18,2), status string, message_id bigint, changed_at timestamp_ntz,"
    " origin string"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppendReport:
    """The result of an append: the stored `rows`, their count, and the number of messages that failed validation."""

    rows: DataFrame
    appended: int
    unsound: int


def validate_messages(messages: DataFrame, star: StarSchema) -> DataFrame:
    """Add derived measures and a ``sound`` flag that marks messages that are valid for the fact table."""
    dimension_lookups = {
        "adviser_sk": star.advisers.selectExpr("adviser_sk", "true AS _adviser"),
        "client_sk": star.clients.selectExpr("client_sk", "true AS _client"),
    }
    enriched_df = join_star(
        derive_measures(messages, star.products), dimension_lookups, "left"
    )
    is_valid = F.expr(
        "_adviser AND _client AND NOT lookup_failed AND duration_months > 0"
    )
    is_valid &= F.col("signing_date").between(
        *get_calendar_range(messages.sparkSession)
    )
    is_valid &= F.coalesce(
        *[violated_rule(c) for c in CONTRACTS.columns if c.name in messages.columns]
    ).isNull()
    return enriched_df.withColumn("sound", F.coalesce(is_valid, F.lit(False))).drop(
        "_adviser", "_client"
    )


@scratch_scope()
def append_contracts(
    messages: DataFrame, star: StarSchema, location: str
) -> AppendReport:
    """Append new contracts to the fact table at `location`, using the first valid message for each.

    Surrogate keys continue from the current maximum, in arrival order. Rows are committed atomically and existing
    contracts are skipped, so reruns and restarts never create duplicates. The commit's notes record the number of
    new contracts (``appended``) and invalid messages (``unsound``).
    """
    snapshot = Snapshot.latest(messages.sparkSession, location)
    existing_df = snapshot.table(CONTRACTS.name)
    validated_df = materialize(validate_messages(messages, star))
    invalid_count = (
        validated_df.where("NOT sound").select("message_id").distinct().count()
    )

    first_valid_df = first_per_group(
        validated_df.where("sound"), ["message_id"], ["contract_id"]
    )
    # Semi-join to the incoming ids first, to avoid shuffling the fact table when there are few messages.
    existing_ids_df = existing_df.select("contract_id").join(
        first_valid_df, "contract_id", "left_semi"
    )
    new_df = materialize(
        first_valid_df.join(existing_ids_df, "contract_id", "left_anti")
    )
    max_key = existing_df.agg(F.zeroifnull(F.max("contract_sk"))).scalar()
    keyed_df = with_row_number(new_df, "_arrival", ["message_id"]).withColumns(
        {
            "contract_sk": max_key + F.col("_arrival"),
            "signing_date_sk": date_key("signing_date"),
        }
    )

    clustered_df = clustered(materialize(keyed_df.select(CONTRACTS.names)))
    pending_snapshot = snapshot.with_rows(
        CONTRACTS.name, clustered_df, **CLUSTERED_PARQUET_OPTIONS
    )
    appended_df = pending_snapshot.table(CONTRACTS.name, LAST_WRITE)
    report = AppendReport(appended_df, appended_df.count(), invalid_count)
    (pending_snapshot if report.appended else snapshot).commit(
        appended=report.appended, unsound=invalid_count
    )
    level = logging.WARNING if invalid_count else logging.INFO
    logger.log(
        level,
        "appended %d contracts; %d messages were unsound",
        report.appended,
        invalid_count,
    )
    return report


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per contract, ignoring messages with a null contract id, value or status."""
    complete_df = messages.dropna(subset=STATE_COLUMNS)
    return first_per_group(
        complete_df, [F.desc(name) for name in MESSAGE_ORDER], ["contract_id"]
    )


@scratch_scope()
def merge_changes(
    messages: DataFrame, contracts: DataFrame, location: str
) -> DataFrame:
    """Upsert messages into the current-state table at `location`, initialized from `contracts`, and return it.

    The merge is idempotent, and the latest message wins regardless of arrival order. ``origin`` records whether a
    contract is unchanged (``kept``), or was ``updated`` or ``inserted`` by a message.
    """
    state_table = KeyedTable(
        messages.sparkSession, location, _STATE_SCHEMA, ["contract_id"], MESSAGE_ORDER
    )
    if not state_table.exists():
        initial_df = contracts.selectExpr(
            *STATE_COLUMNS,
            "NULL AS message_id",
            "NULL AS changed_at",
            "'kept' AS origin",
        )
        state_table.upsert(initial_df)

    latest_df = materialize(
        get_latest_messages(messages).select(*STATE_COLUMNS, *MESSAGE_ORDER)
    )
    existing_df = state_table.read(only=latest_df).select("contract_id", "origin")
    origin = F.expr("IF(origin != 'inserted', 'updated', 'inserted')")
    state_table.upsert(
        latest_df.join(existing_df, "contract_id", "left").withColumn("origin", origin)
    )
    return state_table.read()
