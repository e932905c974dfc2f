"""Streaming alerts for ledger sessions with insufficient balance for a step, corrected as late steps arrive."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.numeric import MONEY_TOTAL
from tallystar.operators.groups import null_safe_join
from tallystar.operators.joins import join_group_aggregates, measured
from tallystar.operators.ledgers import LedgerSpec, find_first_shortfall
from tallystar.sources.keyed_tables import KeyedLog, KeyedTable
from tallystar.sources.scratch import materialize
from tallystar.streaming.live_tables import LiveTable


def live_shortfall_alerts(
    steps: DataFrame, ledger: LedgerSpec, location: str
) -> LiveTable:
    """Build a live table of sessions with a shortfall: ``shortfall_step``, ``amount_required`` and ``final_balance``.

    A late step can create, update or retract an alert, so all steps are retained. They are stored in a table rather
    than in streaming state, where a long session would have to fit in a single task.
    """
    dtypes = dict(steps.dtypes)
    column_types = {name: dtypes[name] for name in ledger.session} | {
        "ruined": "boolean",
        "shortfall_step": dtypes[ledger.step],
        "amount_required": dtypes[ledger.required],
        "final_balance": MONEY_TOTAL,
        "last_step": dtypes[ledger.step],
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    sessions = KeyedTable(steps.sparkSession, location, schema, ledger.session)
    steps = steps.select(ledger.columns)
    history = KeyedLog(
        steps.sparkSession,
        f"{location}/history",
        steps.schema.toNullable().toDDL(),
        ledger.session,
    )
    return LiveTable(
        steps,
        location,
        partial(_process_step_batch, ledger=ledger, sessions=sessions, history=history),
        lambda: sessions.read().where("ruined").drop("ruined", "last_step"),
    )


def _process_step_batch(
    batch: DataFrame, ledger: LedgerSpec, sessions: KeyedTable, history: KeyedLog
) -> None:
    """Append a micro-batch to the history and upsert the affected sessions, reading as little history as possible.

    Steps at or after a session's shortfall have no effect. Steps after its last known step are applied incrementally
    to the stored balance. A session is fully recomputed only if it receives a late or replayed step.
    """
    new_steps_df = history.append(batch)
    batch_sessions_df = measured(
        new_steps_df.groupBy(*ledger.session).agg(
            F.min(ledger.step).alias("_first_new")
        )
    )
    affected_df = materialize(
        null_safe_join(
            batch_sessions_df,
            sessions.read(only=batch_sessions_df),
            ledger.session,
            "left",
        )
        .where("(_first_new >= shortfall_step) IS NOT TRUE")
        .selectExpr(
            *ledger.session,
            "_first_new <= last_step AS _afresh",
            "IF(_afresh, NULL, final_balance) AS _carried",
        )
    )

    steps_df = join_group_aggregates(
        new_steps_df, affected_df.where("_afresh IS NOT TRUE"), ledger.session
    )
    recompute_df = affected_df.where("_afresh")
    if not recompute_df.isEmpty():
        steps_df = materialize(
            steps_df.unionByName(
                history.read(only=recompute_df), allowMissingColumns=True
            )
        )
    with_opening_df = steps_df.withColumn(
        "_opening", F.coalesce("_carried", ledger.opening_balance)
    )
    sessions.upsert(
        find_first_shortfall(with_opening_df, replace(ledger, opening="_opening")).drop(
            "steps_completed"
        )
    )
