import csv
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallystar.sources import scratch
from tallystar.sources.csv_files import export_csv, read_csv, write_csv
from tallystar.sources.deliveries import read_delivery, split_records
from tallystar.sources.keyed_tables import KeyedLog, KeyedTable
from tallystar.sources.scratch import (
    condensed,
    new_scratch_path,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tallystar.sources.snapshots import ConcurrentWriteError, Snapshot, publish
from tallystar.warehouse.schema import ADVISERS, DELIVERED_TABLES
from tests.support.plans import get_executed_nodes, count_scanned_rows
from tests.support.results import collect_sorted, values


def test_csv_round_trip_preserves_text_but_reads_empty_strings_as_null(spark, table):
    special_chars = ',"\\\r\n\t #\x00\ufeff𝒳'
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in product(special_chars, repeat=length)
        ),
    ]
    schema = "first string, key int, last string"
    path = new_scratch_path(spark, "csv")
    write_csv(
        table([(text, key, text) for key, text in enumerate(texts)], schema), path
    )
    actual = collect_sorted(read_csv(spark, path, schema), "key", "first", "last")
    assert actual == [
        (key, text or None, text or None) for key, text in enumerate(texts)
    ]


def test_write_csv_uses_iso_dates_numeric_booleans_and_two_decimals(table, tmp_path):
    rows = [(date(2020, 2, 9), True, Decimal(5), "a,b"), (None, False, None, "")]
    write_csv(
        table(rows, "day date, ok boolean, eur decimal(18,2), note string").coalesce(1),
        str(tmp_path / "out"),
    )
    (file,) = (tmp_path / "out").glob("*.csv")
    assert file.read_text() == 'day,ok,eur,note\n2020-02-09,1,5.00,"a,b"\n,0,,\n'


def test_export_overwrite_leaves_no_stale_part_files(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t/notes.txt").write_text("kept")
    for num_rows, num_partitions in [(100, 5), (7, 2)]:
        output_dirs = export_csv(
            {"t": spark.range(0, num_rows, numPartitions=num_partitions)}, str(tmp_path)
        )
        csv_rows = [
            row
            for file in tmp_path.rglob("*.csv")
            for row in csv.DictReader(file.read_text().splitlines())
        ]
        assert sorted(int(row["id"]) for row in csv_rows) == list(range(num_rows))
        assert (
            read_csv(spark, f"{output_dirs['t']}/*.csv", "id bigint").count()
            == num_rows
        )
    assert (tmp_path / "t/notes.txt").read_text() == "kept" and [
        path.name for path in tmp_path.iterdir()
    ] == ["t"]


def test_failed_export_preserves_previous_export(spark, tmp_path):
    export_csv({"a": spark.range(3), "b": spark.range(3)}, str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        export_csv(
            {
                "a": spark.range(9),
                "b": spark.range(1).where(F.raise_error("lost").isNull()),
            },
            str(tmp_path),
        )
    assert read_csv(spark, str(tmp_path / "a"), "id bigint").count() == 3


# These files are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "text", ["n,ok\nx,1\n", "n,ok\n1,2\n", "n,ok\n1\n", "ok,n\n1,1\n"]
)
def test_read_csv_fails_on_malformed_file(spark, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE|must be 0 or 1"):
        read_csv(spark, str(tmp_path), "n int, ok boolean").collect()


def test_read_delivery_numbers_lines_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    client_lines = [
        f"line {line_no}" if line_no % 50 else "" for line_no in range(1, 1000)
    ]
    (tmp_path / "dim_client").mkdir()
    (tmp_path / "dim_client/a.csv").write_text("\r\n".join(client_lines))
    (tmp_path / "dim_adviser.csv").write_text("﻿header\nrecord\n")
    lines = collect_sorted(
        read_delivery(session, str(tmp_path), 4, DELIVERED_TABLES),
        "table_name",
        "line_no",
        "line_text",
    )
    assert lines[:2] == [("dim_adviser", 1, "header"), ("dim_adviser", 2, "record")]
    assert lines[2:] == [
        ("dim_client", line_no, text)
        for line_no, text in enumerate(client_lines, start=1)
    ]


def test_read_delivery_preserves_multiline_records_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    records = [
        f'{n},"a\r\n\n""b","\nc"' if n % 3 else f'{n},"plain"' for n in range(600)
    ]
    (tmp_path / "dim_client.csv").write_bytes("\r\n".join(records).encode())
    # This file is intentionally malformed: it has an unclosed quote.
    (tmp_path / "dim_adviser.csv").write_text('h\n"' + "x\n" * 10_001)
    lines_df = read_delivery(session, str(tmp_path), 1, DELIVERED_TABLES)
    assert (
        values(lines_df.where("table_name = 'dim_client'"), "line_text", "line_no")
        == records
    )
    assert lines_df.where("table_name = 'dim_adviser'").count() == 10_002


@pytest.mark.parametrize(
    "city", ["Ulm", '"Neu\nUlm"'], ids=["plain", "line break in another file"]
)
def test_delivery_lines_are_materialized_once_and_not_rescanned_for_headers(
    spark, tmp_path, monkeypatch, city
):
    materialized_dfs = []
    original_materialize = scratch._materialize
    num_records = 200_000

    def spy_materialize(*args):
        materialized_dfs.append(original_materialize(*args))
        return materialized_dfs[-1]

    monkeypatch.setattr(scratch, "_materialize", spy_materialize)
    monkeypatch.setattr(
        "tallystar.sources.deliveries.measured", lambda headers: headers
    )
    (tmp_path / "dim_adviser.csv").write_text(
        "\n".join(["adviser_sk", *map(str, range(num_records))])
    )
    (tmp_path / "dim_client.csv").write_text(f"city\n{city}\n")
    lines_df = read_delivery(spark, str(tmp_path), 1, DELIVERED_TABLES)
    parsed_count_df = split_records(lines_df, DELIVERED_TABLES).agg(F.count("fields"))
    assert sum(df.count() for df in materialized_dfs) < 1.1 * num_records
    assert count_scanned_rows(parsed_count_df) < 1.5 * num_records and collect_sorted(
        parsed_count_df
    ) == [(num_records + 1,)]


def test_headers_are_resolved_per_file_within_one_partition(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionNum", "1")
    # These files are synthetic, and the last one intentionally has no header.
    texts = [
        "city\r\nUlm\r\nUlm\r\n",
        "gender,city\n,\n\ngender,city",
        'city\n"a\r\nb"\r\n',
        "",
        "city\n",
        "\ncity",
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"dim_client_{i}.csv").write_bytes(text.encode())
    records_df = split_records(
        read_delivery(session, str(tmp_path), 1, DELIVERED_TABLES), DELIVERED_TABLES
    )
    assert collect_sorted(records_df, "line_no", "fields") == [
        (2, None),
        (2, ["", ""]),
        (2, ["Ulm"]),
        (2, ["a\r\nb"]),
        (3, ["Ulm"]),
        (4, ["gender", "city"]),
    ]


def test_invalid_utf8_is_replaced_and_parsing_skips_line_number_join(spark, tmp_path):
    # This file is intentionally malformed: it is not valid UTF-8.
    (tmp_path / "dim_client.csv").write_bytes(b"city\nK\xf6ln\nUlm\r\r\n")
    lines_df = read_delivery(spark, str(tmp_path), 1, DELIVERED_TABLES)
    assert values(lines_df, "line_text", "line_no") == ["city", "K\ufffdln", "Ulm\r"]
    node_names = [
        node.nodeName()
        for node in get_executed_nodes(
            split_records(lines_df, DELIVERED_TABLES).select("fields")
        )
    ]
    assert sum("Join" in name for name in node_names) == 1


def test_conform_applies_defaults_to_missing_columns_but_not_nulls(spark):
    adviser_df = spark.range(1).select(
        *[F.lit("2020").alias(name) for name in reversed(ADVISERS.names[:-1])]
    )
    assert ADVISERS.conform(adviser_df).dtypes == [
        (column.name, column.type) for column in ADVISERS.columns
    ]
    assert values(ADVISERS.conform(adviser_df), "is_active") == [True]
    assert values(
        ADVISERS.conform(adviser_df.withColumn("is_active", F.lit(None))), "is_active"
    ) == [None]
    with pytest.raises(ValueError, match="region"):
        ADVISERS.conform(adviser_df.drop("region"))


def test_publish_replaces_tables_with_snapshot_isolation(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("kept")
    old_snapshot = publish({"a": spark.range(1), "b": spark.range(2)}, str(tmp_path))
    publish({"a": spark.range(5)}, str(tmp_path))
    new_snapshot = Snapshot.latest(spark, str(tmp_path))
    assert [
        old_snapshot.table("a").count(),
        new_snapshot.table("a").count(),
        new_snapshot.table("b").count(),
    ] == [1, 5, 2]
    assert new_snapshot.unused_paths() == old_snapshot.paths("a")
    assert (tmp_path / "unrelated.txt").read_text() == "kept"


def test_publish_is_atomic_when_one_table_fails(spark, tmp_path):
    initial_snapshot = publish(
        {"a": spark.range(1), "b": spark.range(1)}, str(tmp_path)
    )
    failing_df = spark.range(1).where(F.raise_error("lost").isNull())
    with pytest.raises(Exception, match="lost"):
        publish({"a": spark.range(9), "b": failing_df}, str(tmp_path))
    assert Snapshot.latest(spark, str(tmp_path)) == initial_snapshot


def test_append_from_stale_snapshot_raises_concurrent_write_error(spark, tmp_path):
    base_snapshot = publish({"a": spark.range(1)}, str(tmp_path))
    base_snapshot.with_rows("a", spark.range(1, 2)).commit()
    with pytest.raises(ConcurrentWriteError):
        base_snapshot.with_rows("a", spark.range(2, 3)).commit()
    assert values(Snapshot.latest(spark, str(tmp_path)).table("a"), "id", "id") == [
        0,
        1,
    ]


def test_append_matches_columns_by_name(table, tmp_path):
    base_snapshot = publish({"t": table([(1, 2)], "a bigint, b bigint")}, str(tmp_path))
    assert collect_sorted(
        base_snapshot.with_rows("t", table([(4, 3)], "b int, a int")).table("t")
    ) == [(1, 2), (3, 4)]
    with pytest.raises(ValueError, match="columns"):
        base_snapshot.with_rows("t", table([(1,)], "a int"))


def test_keyed_table_keeps_latest_row_per_key_after_compaction(spark, table, tmp_path):
    schema = "key string, at int, note string"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], newest=["at"])
    assert keyed_table.read().isEmpty()
    for batch_id, event_time in enumerate([1, 5, 5, 2, 3, 1, 1, 1, 1, 4]):
        keyed_table.upsert(
            table(
                [(None, event_time, f"write {batch_id}"), ("rising", batch_id, "x")],
                schema,
            )
        )
    assert collect_sorted(keyed_table.read()) == [
        (None, 5, "write 2"),
        ("rising", 9, "x"),
    ]
    assert collect_sorted(keyed_table.read(only=table([(None,)], "key string"))) == [
        (None, 5, "write 2")
    ]
    assert len(Snapshot.latest(spark, str(tmp_path)).paths("rows")) == 2


def test_keyed_log_point_lookup_skips_most_rows(spark, table, tmp_path):
    keyed_log = KeyedLog(spark, str(tmp_path), "key bigint, step bigint", ["key"])
    for _ in range(2):
        keyed_log.append(
            spark.range(0, 500_000, numPartitions=1).selectExpr(
                "id % 10000 AS key", "id AS step"
            )
        )
    result_df = keyed_log.read(only=table([(7,)], "key int"))
    assert result_df.count() == 100 and count_scanned_rows(result_df) < 0.05 * 1_000_000


def test_compaction_bounds_directory_count_without_rewriting_large_base(
    spark, tmp_path
):
    def upsert_range(target_table, start, num_rows):
        target_table.upsert(
            spark.range(start, start + num_rows, numPartitions=1).selectExpr(
                "id AS key", "hash(id) AS value"
            )
        )

    upsert_range(
        KeyedTable(spark, str(tmp_path), "key bigint, value int", ["key"]), 0, 100_000
    )
    (base_dir,) = (tmp_path / "rows").iterdir()
    keyed_table = KeyedTable(spark, str(tmp_path), "key bigint, value int", ["key"])
    for batch_id in range(30):
        upsert_range(keyed_table, 99_999 + batch_id, 2)
        assert len(list((tmp_path / "rows").iterdir())) <= 17
    assert (
        Snapshot.latest(spark, str(tmp_path)).paths("rows")[0].endswith(base_dir.name)
    )
    assert keyed_table.read().count() == 100_030


def test_condensed_operator_cleans_up_intermediate_results(spark):
    intermediate_dfs = []

    @condensed
    def double_ids():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    assert values(double_ids(), "id", "id") == [0, 2, 4]
    assert not Path(urlparse(intermediate_dfs[0].inputFiles()[0]).path).parent.exists()


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_file.exists() and not scoped_file.parent.exists()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
