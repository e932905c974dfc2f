"""Test streaming jobs for failure recovery and late-arriving data."""

from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tallystar.plans import (
    betting,
    betting_sql,
    intake,
    intake_sql,
    job_search,
    job_search_sql,
    screening,
    screening_sql,
)
from tallystar.plans.inputs import SCHEMAS
from tallystar.session import STREAM_BATCH_BYTES, overridden
from tallystar.sources.keyed_tables import KeyedTable
from tallystar.streaming.live_tables import LiveTable
from tallystar.streaming.replay import replay_table
from tallystar.streaming.shortfalls import live_shortfall_alerts
from tests.support.results import assert_tables_equal, run_sql, collect_sorted

STREAMS = {
    "beliefs": (job_search.belief_stream, job_search_sql.BELIEF_STREAM),
    "contracts": (intake.contract_intake_stream, intake_sql.CONTRACT_INTAKE_STREAM),
    "screening": (
        screening.screening_monitor_stream,
        screening_sql.SCREENING_MONITOR_STREAM,
    ),
    "shortfalls": (betting.shortfall_alert_stream, betting_sql.SHORTFALL_ALERT_STREAM),
}


@pytest.fixture(autouse=True)
def one_file_per_batch(spark):
    with overridden(spark, {STREAM_BATCH_BYTES: "1"}):
        yield


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_without_losing_or_duplicating_rows(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    """Fail the second micro-batch twice: before the upsert, then between the upsert and the checkpoint commit."""
    job, reference_sql = STREAMS[name]
    original_upsert = KeyedTable.upsert
    call_counter = count(1)

    def flaky_upsert(keyed_table, df):
        call_number = next(call_counter)
        if call_number != 2:
            original_upsert(keyed_table, df)
        if call_number in (2, 3):
            raise RuntimeError("stopped")

    monkeypatch.setattr(KeyedTable, "upsert", flaky_upsert)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped"):
            job(spark, awkward_dir, str(tmp_path))
    assert_tables_equal(
        job(spark, awkward_dir, str(tmp_path)).toArrow(),
        run_sql(awkward_dir, reference_sql),
    )
    assert next(call_counter) == 6


def test_late_events_raise_update_and_retract_shortfall_alert(spark, table, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    bets_stream = spark.readStream.schema(SCHEMAS["bet_ledger"]).parquet(str(input_dir))
    alerts = live_shortfall_alerts(bets_stream, betting.BETS, str(tmp_path / "alerts"))

    def process_bet(step, stake, change):
        bet_df = table(
            [(1, step, "classic", Decimal(stake), Decimal(change), None)],
            SCHEMAS["bet_ledger"],
        )
        bet_df.write.mode("append").parquet(str(input_dir))
        return collect_sorted(alerts.catch_up(), "shortfall_step", "final_balance")

    assert process_bet(step=50, stake=900, change=900) == []
    assert process_bet(step=40, stake=200, change=-200) == [(50, 800)]
    assert process_bet(step=60, stake=5000, change=0) == [(50, 800)]
    assert process_bet(step=30, stake=850, change=-850) == [(40, 150)]
    assert process_bet(step=20, stake=1000, change=1000) == [(60, 1850)]
    assert process_bet(step=10, stake=1, change=4000) == []


@pytest.mark.parametrize(
    ("pattern", "expected"), [("table", [3, 3, 4]), ("table/part-00000*", [3])]
)
def test_directory_or_file_is_replayed_exactly_once_in_bounded_batches(
    spark, tmp_path, pattern, expected
):
    spark.range(0, 10, numPartitions=3).write.parquet(str(tmp_path / "table"))
    batch_sizes = []
    for _ in range(2):
        stream = replay_table(spark, str(*tmp_path.glob(pattern)), "id bigint")
        LiveTable(
            stream,
            str(tmp_path / "job"),
            lambda batch_df: batch_sizes.append(batch_df.count()),
            list,
        ).catch_up()
    assert sorted(batch_sizes) == expected


@pytest.mark.parametrize("files", [1, 2, 3])
def test_running_and_restarted_streams_pick_up_new_files(spark, tmp_path, files):
    def append_rows(start, num_partitions):
        spark.range(start, start + 10, numPartitions=num_partitions).write.mode(
            "append"
        ).parquet(str(tmp_path / "table"))

    processed_rows = []
    append_rows(0, files)
    stream = replay_table(spark, str(tmp_path / "table"), "id bigint")
    live_table = LiveTable(
        stream,
        str(tmp_path / "job"),
        lambda batch_df: processed_rows.extend(collect_sorted(batch_df)),
        list,
    )
    query = live_table.start(every="100 milliseconds")
    query.processAllAvailable()
    append_rows(10, 1)
    query.processAllAvailable()
    query.stop()
    assert len(processed_rows) == 20
    append_rows(20, files)
    live_table.catch_up()
    assert sorted(processed_rows) == [(i,) for i in range(30)]


def test_state_store_defaults_to_rocksdb_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    job_search.belief_stream(spark, awkward_dir, str(tmp_path))
    assert "RocksDB" in (tmp_path / "progress/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
