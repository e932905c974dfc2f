import math
from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallystar.operators import constraints
from tallystar.operators.unions import row_counts
from tallystar.plans import (
    intake,
    listings,
    loading,
    reports,
    reports_sql,
    sales,
    sales_sql,
)
from tallystar.plans.inputs import read_star_schema, read_table
from tallystar.plans.intake_sql import CONTRACT_UPSERT
from tallystar.session import LAST_DAY
from tallystar.sources.deliveries import LINES_SCHEMA
from tallystar.sources.scratch import inline_table
from tallystar.sources.snapshots import Snapshot
from tallystar.sources.specs import ColumnSpec, TableSpec
from tallystar.warehouse.calendar import build_calendar
from tallystar.warehouse.intake import append_contracts, merge_changes
from tallystar.warehouse.layout import CLUSTER_KEYS, read_clustered, write_clustered
from tallystar.warehouse.loading import delivery_changes, reload_warehouse
from tallystar.warehouse.reports import advisers_without_cancellations
from tallystar.warehouse.schema import CONTRACTS, STAR_TABLES, StarSchema
from tallystar.warehouse.storage import ReconciliationError, Warehouse
from tallystar.warehouse.validation import find_invalid_deliveries, stage_records
from tests.support.awkward import NAMES, write_tables
from tests.support.deliveries import (
    INVALID_FILES,
    VALID_FILES,
    make_contract_file,
    delivery,
)
from tests.support.plans import count_scanned_rows
from tests.support.results import assert_tables_equal, run_sql, collect_sorted, values


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the firm's warehouse"))


def test_calendar_covers_seven_years(spark):
    calendar_df = build_calendar(spark)
    assert collect_sorted(
        calendar_df.selectExpr(
            "count(*)", "count_if(is_weekend)", "count_if(is_month_end)"
        )
    ) == [(2557, 730, 84)]
    assert tuple(calendar_df.first()) == (
        20200101,
        date(2020, 1, 1),
        1,
        1,
        "Januar",
        1,
        2020,
        3,
        "Mittwoch",
        False,
        False,
    )


def test_extended_calendar_accepts_later_signing_dates(spark):
    session = spark.newSession()
    lines_df = inline_table(
        session,
        delivery(1, [*VALID_FILES, make_contract_file(signing_date_sk="20270101")]),
        LINES_SCHEMA,
    )
    assert find_invalid_deliveries(stage_records(lines_df)) == {1}
    session.conf.set(LAST_DAY, "2027-12-31")
    assert not find_invalid_deliveries(stage_records(lines_df))


def test_any_single_violation_invalidates_delivery(table):
    cases = {"nothing wrong": make_contract_file(), **INVALID_FILES}
    lines = [
        line
        for delivery_id, file in enumerate(cases.values())
        for line in delivery(delivery_id, [*VALID_FILES, file])
    ]
    invalid_ids = find_invalid_deliveries(stage_records(table(lines, LINES_SCHEMA)))
    assert [
        name for delivery_id, name in enumerate(cases) if delivery_id not in invalid_ids
    ] == ["nothing wrong"]


def test_interrupted_load_is_atomic_and_resumes_on_restart(
    table, warehouse, monkeypatch
):
    lines_df = table(
        delivery(1, VALID_FILES) + delivery(2, [*VALID_FILES, make_contract_file()]),
        LINES_SCHEMA,
    )
    original_commit = Snapshot.commit

    def fail_on_second_delivery(snapshot, **metadata):
        if metadata.get("delivery_id") == 2:
            raise InterruptedError
        return original_commit(snapshot, **metadata)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Snapshot, "commit", fail_on_second_delivery)
        reload_warehouse(lines_df, warehouse)
    star = warehouse.star()
    assert collect_sorted(star.advisers, "adviser_sk", "last_name", "is_active") == [
        (1, 'Lo, "Ve"', False),
        (2, "Bo", True),
    ]
    assert collect_sorted(star.contracts, "contract_sk", "commission", "status") == [
        (1, Decimal("5.50"), "Active"),
        (2, 0, "nan"),
    ]

    load_log = collect_sorted(reload_warehouse(lines_df, warehouse))
    final_snapshot = warehouse.snapshot()
    assert final_snapshot.table(CONTRACTS.name).count() == 3
    assert (2, CONTRACTS.name, "published", 3, 3) in load_log

    assert collect_sorted(reload_warehouse(lines_df, warehouse)) == load_log
    late_log_df = reload_warehouse(
        table(delivery(0, VALID_FILES), LINES_SCHEMA), warehouse
    )
    assert set(values(late_log_df, "outcome")) == {"superseded"}
    assert warehouse.snapshot() == final_snapshot


def test_changed_delivery_with_published_id_is_revalidated(table, warehouse):
    def load_delivery(*extra_files):
        log_df = reload_warehouse(
            table(delivery(1, [*VALID_FILES, *extra_files]), LINES_SCHEMA), warehouse
        )
        return collect_sorted(
            log_df.where(f"table_name = '{CONTRACTS.name}'"),
            "outcome",
            "records_read",
            "rows_stored",
        )

    assert load_delivery() == [("published", 2, 2)]
    assert load_delivery(INVALID_FILES["unclosed quote"]) == [("rejected", 3, 2)]
    assert load_delivery(make_contract_file()) == [("published", 3, 3)]
    assert load_delivery(INVALID_FILES["unknown client"]) == [("rejected", 3, 3)]


def test_latest_valid_delivery_is_published_without_parsing_older_ones(
    table, warehouse, monkeypatch
):
    file_sets = [
        VALID_FILES,
        [*VALID_FILES, make_contract_file()],
        [*VALID_FILES, INVALID_FILES["extra field"]],
        VALID_FILES[:1],
    ]
    lines_df = table(
        [
            line
            for delivery_id, files in enumerate(file_sets)
            for line in delivery(delivery_id, files)
        ],
        LINES_SCHEMA,
    )
    parsed_ids = []

    def spy_stage_records(df, specs):
        parsed_ids.extend(set(values(df, "delivery_id")))
        return stage_records(df, specs)

    monkeypatch.setattr("tallystar.warehouse.loading.stage_records", spy_stage_records)
    outcomes = dict(
        collect_sorted(
            reload_warehouse(lines_df, warehouse, only_newest=True),
            "delivery_id",
            "outcome",
        )
    )
    assert outcomes == {
        0: "superseded",
        1: "published",
        2: "rejected",
        3: "missing_file",
    } and parsed_ids == [2, 1]


def test_row_counts_use_parquet_footers_including_for_empty_tables(
    spark, warehouse, awkward_dir, monkeypatch
):
    star = read_star_schema(spark, awkward_dir)
    count_dfs = []
    original_conf = spark.conf.getAll

    def spy_row_counts(tables):
        count_dfs.append(row_counts(tables))
        return count_dfs[-1]

    monkeypatch.setattr("tallystar.warehouse.storage.row_counts", spy_row_counts)
    tables = star.by_name() | {CONTRACTS.name: star.contracts.limit(0)}
    expected_counts = {name: df.count() for name, df in tables.items()}
    warehouse.publish_delivery(1, tables, expected_counts, "any")
    assert (
        warehouse.deliveries() == {1: expected_counts}
        and spark.conf.getAll == original_conf
    )
    assert count_scanned_rows(count_dfs[0]) == 0
    assert (
        "PushedAggregation: [COUNT(*)]"
        in count_dfs[0]._jdf.queryExecution().executedPlan().toString()
    )


def test_delivery_changes_skip_invalid_deliveries_and_ignore_formatting(table):
    extra_files = [
        [],
        [make_contract_file()],
        [make_contract_file(status='"')],
        [make_contract_file(commission="1", contract_sk="009")],
    ]
    extra_files += [
        [make_contract_file(status="active", premium_monthly="", contract_sk="8")],
        [],
    ]
    lines = [
        line
        for delivery_id, files in enumerate(extra_files)
        for line in delivery(delivery_id, [*VALID_FILES, *files])
    ]
    assert collect_sorted(
        delivery_changes(table(lines, LINES_SCHEMA))
        .where("delivery_id > 0")
        .drop("table_name")
    ) == [
        (1, 0, "C9", "inserted", None),
        (4, 3, "C9", "updated", "contract_sk,premium_monthly,status"),
        (5, 4, "C9", "deleted", None),
    ]


def test_export_and_reload_round_trip_is_idempotent(spark, tmp_path):
    names = [*filter(None, NAMES), "\n\n", 'a"\n"b', "ends\r", "lone\rreturn", "\ufeff"]
    day = date(2020, 1, 1)
    tables = {
        "dim_adviser": [
            (key, f"A{key}", name, name, "Ulm", "Mid", day, False)
            for key, name in enumerate(names)
        ],
        "dim_client": [
            (key, f"K{key}", "a", "b", day, g, "c", "d", "e")
            for key, g in enumerate([None, "NaN", "f"])
        ],
        "dim_product": [
            (key, name, "Plan", "Pension", "X", name) for key, name in enumerate(names)
        ],
        "fact_contracts": [
            (
                1,
                "C\n1",
                0,
                0,
                0,
                20200101,
                Decimal("1.50"),
                Decimal(0),
                None,
                12,
                "Active",
            )
        ],
    }
    data_dir = write_tables(tmp_path, tables, files=2)
    for _ in range(2):
        assert collect_sorted(
            loading.export_then_reload(spark, data_dir, str(tmp_path / "out"))
        ) == [
            ("dim_adviser", "published", len(names), len(names), len(names), None),
            ("dim_client", "published", 3, 3, 2, None),
            ("dim_date", "published", 2557, 2557, 2557, None),
            ("dim_product", "published", len(names), len(names), len(names), None),
            ("fact_contracts", "published", 1, 1, 1, Decimal("1.50")),
        ]


def test_lookups_use_data_skipping_for_loaded_and_appended_contracts(
    spark, warehouse, awkward_dir
):
    def generate_contracts(num_rows: int, *extra_exprs: str):
        key_exprs = [
            f"pmod(xxhash64(id, '{key}'), {n}) AS {key}"
            for key, n in [("adviser_sk", 30), ("client_sk", 30)]
        ]
        df = spark.range(0, num_rows, numPartitions=2).selectExpr(
            "id", "date'2020-01-01' + int(id % 2000) AS day"
        )
        attribute_exprs = [
            "CAST(id AS decimal(18,2)) AS contract_value",
            "12S AS duration_months",
            "'Active' AS status",
        ]
        return df.selectExpr(
            *key_exprs,
            "array(0L, 1, 2, 3, 6, 7, 8, 9)[hash(id) & 7] AS product_sk",
            *attribute_exprs,
            *extra_exprs,
        )

    date_key_expr = "int(date_format(day, 'yyyyMMdd')) AS signing_date_sk"
    contracts_df = generate_contracts(
        300_000,
        "id AS contract_sk",
        "string(id) AS contract_id",
        "0 AS commission",
        date_key_expr,
    )
    warehouse.replace(
        read_star_schema(spark, awkward_dir).by_name() | {CONTRACTS.name: contracts_df}
    )
    messages_df = generate_contracts(
        100_000, "id AS message_id", "'N' || id AS contract_id", "day AS signing_date"
    )
    messages_df = messages_df.withColumn("commission_factor", F.lit(Decimal(1)))
    assert (
        append_contracts(messages_df, warehouse.star(), warehouse.location).appended
        == 100_000
    )
    # A 4D space-filling curve splits p pages into p^(1/4) ranges per key, and one value can span two ranges.
    max_scanned_rows = sum(
        2 * num_rows / (num_rows / 1024) ** 0.25 for num_rows in (300_000, 100_000)
    )
    for key, value in zip(CLUSTER_KEYS, [20220517, 11, 17, 2]):
        result_df = warehouse.contracts_of(key, value)
        assert 0 < result_df.count() <= count_scanned_rows(result_df) < max_scanned_rows
    with pytest.raises(ValueError, match="status"):
        warehouse.contracts_of("status", 1)


def test_row_count_mismatch_aborts_publish(spark, warehouse, awkward_dir):
    initial_snapshot = warehouse.create()
    with pytest.raises(ReconciliationError):
        warehouse.publish_delivery(
            1, read_star_schema(spark, awkward_dir).by_name(), {CONTRACTS.name: 1}, ""
        )
    assert warehouse.create() == initial_snapshot


def test_registered_database_reflects_latest_snapshot(spark, warehouse, awkward_dir):
    def count_catalog_contracts():
        return spark.sql(
            f"SELECT count(*) FROM {warehouse.register('book')}.fact_contracts"
        ).first()[0]

    assert count_catalog_contracts() == 0
    for spec in STAR_TABLES:
        assert spark.table(f"book_v1.{spec.name}").dtypes == [
            (column.name, column.type) for column in spec.columns
        ]

    star = read_star_schema(spark, awkward_dir)
    warehouse.replace(star.by_name())
    assert count_catalog_contracts() == star.contracts.count()

    report = append_contracts(
        read_table(spark, awkward_dir, "contract_intake"), star, warehouse.location
    )
    assert report.appended > 0 and report.unsound > 0
    assert count_catalog_contracts() == star.contracts.count() + report.appended


def test_interrupted_registration_leaves_active_database_intact(
    spark, warehouse, awkward_dir, monkeypatch
):
    def get_row_counts(database):
        return [spark.table(f"{database}.{spec.name}").count() for spec in STAR_TABLES]

    def fail_on_fact_table(snapshot, name):
        if name == CONTRACTS.name:
            raise InterruptedError
        return original_pattern(snapshot, name)

    active_database = warehouse.register("stopped")
    original_pattern = Snapshot.pattern
    warehouse.replace(read_star_schema(spark, awkward_dir).by_name())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Snapshot, "pattern", fail_on_fact_table)
        warehouse.register("stopped")
    assert not any(get_row_counts(active_database)) and all(
        get_row_counts(warehouse.register("stopped"))
    )


def test_contract_append_is_idempotent(spark, awkward_dir, tmp_path):
    appended_df = intake.contract_append(spark, awkward_dir, str(tmp_path))
    metadata = Snapshot.latest(spark, str(tmp_path)).notes
    assert metadata["appended"] == appended_df.count() > 0 and metadata["unsound"] > 0
    assert intake.contract_append(spark, awkward_dir, str(tmp_path)).isEmpty()
    assert Snapshot.latest(spark, str(tmp_path)).notes == metadata | {"appended": 0}
    stored_df = Snapshot.latest(spark, str(tmp_path)).table(CONTRACTS.name)
    assert collect_sorted(stored_df) == collect_sorted(
        read_star_schema(spark, awkward_dir).contracts.unionByName(appended_df)
    )


def test_late_and_duplicate_messages_do_not_overwrite_newer_state(
    spark, awkward_dir, tmp_path
):
    messages_df = read_table(spark, awkward_dir, "contract_intake")
    contracts_df = read_star_schema(spark, awkward_dir).contracts
    is_recent = "changed_at >= '2026-10-03'"
    for predicate in (is_recent, is_recent, f"NOT {is_recent}"):
        merged_df = merge_changes(
            messages_df.where(predicate), contracts_df, str(tmp_path)
        )
    assert_tables_equal(merged_df.toArrow(), run_sql(awkward_dir, CONTRACT_UPSERT))


def test_clustering_enables_row_group_skipping_and_partition_pruning(spark, tmp_path):
    contracts_df = spark.range(60_000).selectExpr(
        "id AS contract_sk",
        *[
            f"xxhash64(id, '{key}') AS {key}"
            for key in ("adviser_sk", "client_sk", "product_sk")
        ],
        "int(20240115 + 10000 * (id % 2)) AS signing_date_sk",
    )
    snapshot = write_clustered(
        contracts_df, str(tmp_path), **{"parquet.block.size": 16_384}
    )
    footers = [
        pq.read_metadata(file)
        for file in Path(urlparse(*snapshot.paths(CONTRACTS.name)).path).rglob(
            "*.parquet"
        )
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    for key in ("adviser_sk", "client_sk", "product_sk"):
        column_stats = [
            row_group.column(contracts_df.columns.index(key)).statistics
            for row_group in row_groups
        ]
        assert sum(
            stats.min <= 2**61 + 1 <= stats.max for stats in column_stats
        ) < 0.6 * len(row_groups)

    single_year_df = read_clustered(snapshot, signed_between=(20250101, 20251231))
    assert (
        "(signing_year"
        in single_year_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("PartitionFilters")[1]
    )
    assert single_year_df.count() == 30_000
    assert read_clustered(snapshot).exceptAll(contracts_df).isEmpty()


@pytest.mark.parametrize(
    ("job", "statement", "sorted_by"),
    [
        (
            reports.revenue_by_category,
            reports_sql.REVENUE_BY_CATEGORY,
            "total_value_eur",
        ),
        (reports.top_advisers, reports_sql.TOP_ADVISERS, "total_commission"),
        (reports.monthly_ytd, reports_sql.MONTHLY_YTD, "ytd_running_total"),
        (reports.client_age_groups, reports_sql.CLIENT_AGE_GROUPS, "age_group"),
        (
            reports.quarter_over_quarter,
            reports_sql.QUARTER_OVER_QUARTER,
            "quarter_total",
        ),
        (reports.status_mix, reports_sql.STATUS_MIX, "cancellation_rate_pct"),
        (reports.weekend_share, reports_sql.WEEKEND_SHARE, "weekend_share_pct"),
        (
            reports.top_products_per_region,
            reports_sql.TOP_PRODUCTS_PER_REGION,
            "revenue_eur",
        ),
        (
            sales.commission_by_experience,
            sales_sql.COMMISSION_BY_EXPERIENCE,
            "experience_level",
        ),
    ],
    ids=lambda param: getattr(param, "__name__", ""),
)
def test_report_sort_order_matches_reference_sql(
    spark, awkward_dir, job, statement, sorted_by
):
    assert (
        values(job(spark, awkward_dir), sorted_by)
        == run_sql(awkward_dir, statement)[sorted_by].to_pylist()
    )


def test_advisers_are_sorted_by_unicode_collation(table):
    names = list(enumerate(["Stein", "schulz", "Sänger", "Sander"]))
    advisers_df = table(names, "adviser_sk int, last_name string").selectExpr(
        "*",
        "'A' AS first_name",
        "'' AS adviser_id",
        "'' AS region",
        "'' AS experience_level",
    )
    tables = {
        "dim_adviser": advisers_df,
        "fact_contracts": advisers_df.selectExpr("adviser_sk", "'Active' AS status"),
    }
    adviser_names = values(
        advisers_without_cancellations(StarSchema(tables.get)), "adviser_name"
    )
    assert adviser_names == ["A Sander", "A Sänger", "A schulz", "A Stein"]


def test_client_directory_sorts_by_city_last_name_and_descending_birth_date(
    spark, tmp_path
):
    expected_order = [
        ("aachen", "Zorn", 1980),
        ("Ägeri", "sander", 1980),
        ("Ägeri", "Sänger", 1999),
    ]
    expected_order += [
        ("Ägeri", "Sänger", 1950),
        ("Ägeri", "Stein", 2001),
        ("Bonn", "Abel", 1980),
    ]
    clients = [
        (
            -position,
            str(position),
            "A",
            last_name,
            date(birth_year, 1, 1),
            None,
            city,
            "Germany",
            "Web",
        )
        for position, (city, last_name, birth_year) in enumerate(expected_order)
    ]
    data_dir = write_tables(tmp_path, {"dim_client": clients}, files=3)
    assert values(listings.client_directory(spark, data_dir), "client_id") == list(
        "012345"
    )


def test_commission_year_on_year_aligns_each_year_with_previous_year(spark, tmp_path):
    commissions = [
        (1, 2020, 10),
        (1, 2021, 4),
        (1, 2021, 8),
        (2, 2020, 5),
        (2, 2022, 7),
    ]
    contracts = [
        (
            key,
            str(key),
            adviser_sk,
            1,
            1,
            year * 10_000 + 101,
            Decimal(0),
            Decimal(amount),
            None,
            1,
            "Active",
        )
        for key, (adviser_sk, year, amount) in enumerate(commissions)
    ]
    data_dir = write_tables(tmp_path, {"fact_contracts": contracts}, files=1)
    assert collect_sorted(sales.commission_year_on_year(spark, data_dir)) == [
        (1, 2020, None, 10, None),
        (1, 2021, 10, 12, 2),
        (1, 2022, 12, None, None),
        (2, 2020, None, 5, None),
        (2, 2021, 5, None, None),
        (2, 2022, None, 7, None),
    ]


def test_strict_lookup_fails_on_unmapped_category(spark, awkward_dir):
    with pytest.raises(Exception, match="unknown key"):
        listings.standard_commissions(spark, awkward_dir, strict=True).collect()


def test_typed_columns_are_checked_for_nulls_range_and_length(table):
    spec = TableSpec(
        "t",
        (ColumnSpec("n", "smallint"), ColumnSpec("text", "string", 2, required=False)),
    )
    df = table(
        [(1, "𝒳𝒳"), (None, None), (40_000, "abc"), (-40_000, "")],
        "n bigint, text string",
    )
    assert collect_sorted(constraints.count_column_violations(df, spec)) == [
        ("n", "not_null", 1),
        ("n", "type", 2),
        ("text", "length", 1),
    ]


def test_reconcile_counts_flags_missing_tables_and_count_mismatches(spark):
    source_tables = {"a": spark.range(2), "b": spark.range(2), "c": spark.range(0)}
    result_df = constraints.reconcile_counts(
        source_tables, {"a": spark.range(2), "b": spark.range(1)}
    )
    assert collect_sorted(result_df) == [
        ("a", 2, 2, True),
        ("b", 2, 1, False),
        ("c", 0, None, False),
    ]


def test_normalize_missing_applies_defaults_only_to_missing_columns(table):
    df = table([(math.nan, None)], "x float, country string")
    normalized_df = constraints.normalize_missing(
        df, {"country": "Germany", "is_active": True}
    )
    assert collect_sorted(normalized_df) == [(None, None, True)]
