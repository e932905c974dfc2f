"""Live tables for beliefs, screening metrics and contract states.

None of these streams sets a watermark, so late rows are always included and duplicates are always dropped. The cost
is one small state entry per row id, which is why the library's sessions use the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.numeric import safe_divide
from tallystar.operators.beliefs import BeliefModel, final_beliefs
from tallystar.sources.keyed_tables import KeyedTable
from tallystar.streaming.live_tables import LiveTable
from tallystar.warehouse.intake import MESSAGE_ORDER, get_latest_messages


def live_beliefs(
    events: DataFrame,
    model: BeliefModel,
    entity_cols: Sequence[str],
    event_id_col: str,
    event_time_col: str,
    location: str,
) -> LiveTable:
    """Build a live table of each entity's number of ``outcomes``, current ``belief`` and ``last_event_at``."""
    deduplicated_df = events.select(
        *entity_cols, event_id_col, event_time_col, "prior", "outcome"
    ).dropDuplicates([event_id_col])
    beliefs_df = final_beliefs(
        deduplicated_df,
        model,
        entity_cols,
        F.max(event_time_col).alias("last_event_at"),
    )
    result_df = beliefs_df.select(
        *entity_cols, model.count().alias("outcomes"), "belief", "last_event_at"
    )
    return LiveTable.of_aggregate(result_df, list(entity_cols), location)


def live_screening_rates(tests: DataFrame, location: str) -> LiveTable:
    """Build a live table of daily test counts, positive rates and false-positive rates per lab.

    The false-positive rate is computed over confirmed uninfected cases only.
    """
    daily_rates_df = (
        tests.dropna(subset=["tested_at", "test_positive"])
        .select(
            "test_id",
            F.col("tested_at").cast("date").alias("test_day"),
            "lab",
            "infected",
            "test_positive",
        )
        .dropDuplicates(["test_id"])
        .groupBy("test_day", "lab")
        .agg(
            F.count("*").alias("tests"),
            F.count_if("test_positive").alias("positives"),
            F.expr("count_if(NOT infected) AS uninfected"),
            F.expr("count_if(NOT infected AND test_positive) AS false_positives"),
        )
        .withColumns(
            {
                "positive_rate": safe_divide("positives", "tests"),
                "false_positive_rate": safe_divide("false_positives", "uninfected"),
            }
        )
    )
    return LiveTable.of_aggregate(daily_rates_df, ["test_day", "lab"], location)


def live_contract_states(messages: DataFrame, location: str) -> LiveTable:
    """Build a live table of the latest message per contract. Upserts resolve ordering, so the stream is stateless."""
    schema = messages.schema.toNullable().toDDL()
    state_table = KeyedTable(
        messages.sparkSession, location, schema, ["contract_id"], MESSAGE_ORDER
    )
    return LiveTable(
        messages,
        location,
        lambda batch: state_table.upsert(get_latest_messages(batch)),
        state_table.read,
    )
