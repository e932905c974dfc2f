"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.sources.deliveries import LINES_SCHEMA
from tallystar.streaming.replay import replay_table
from tallystar.warehouse.calendar import build_calendar
from tallystar.warehouse.schema import DATES, DELIVERED_TABLES, StarSchema

SCHEMAS = {spec.name: spec.ddl for spec in DELIVERED_TABLES} | {
    "staging_lines": LINES_SCHEMA,
    "contract_intake": (
        "message_id bigint, contract_id string, adviser_sk bigint, client_sk bigint, product_sk bigint,"
        " signing_date date, contract_value decimal(18,2), commission_factor decimal(4,3),"
        " duration_months smallint, status string, changed_at timestamp_ntz"
    ),
    "screening_tests": (
        "test_id bigint, person_id bigint, risk_group string, lab string, round_no int,"
        " tested_at timestamp_ntz, infected boolean, test_positive boolean"
    ),
    "application_outcomes": (
        "event_id bigint, applicant_id bigint, role_type string, outcome string, occurred_at timestamp_ntz"
    ),
    "sample_draws": "draw_id bigint, series string, experiment_id bigint, x double, y double",
    "wealth_panel": "household_id bigint, period_no int, wealth double, spending_bias double",
    "bet_ledger": (
        "bettor_id bigint, step_no bigint, strategy string, stake decimal(18,2), net_change decimal(18,2),"
        " landed string"
    ),
    "batting_lines": "player_id bigint, league_id bigint, season int, week_no int, hits int, at_bats int",
    "player_pairs": "pair_id bigint, league_id bigint, player_a bigint, player_b bigint",
    "lineitem": "l_suppkey bigint, l_returnflag string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay_table(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def read_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    """Return a star schema of the four warehouse tables in `data_dir` and the generated date dimension."""
    return StarSchema(
        lambda name: (
            build_calendar(spark)
            if name == DATES.name
            else read_table(spark, data_dir, name)
        )
    )
