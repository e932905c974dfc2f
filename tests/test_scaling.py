"""Scalability tests for query plans, chiefly that a hot key with a third of the rows is spread across tasks."""

import re

import pytest
from pyspark.sql import functions as F

from tallystar.operators.joins import fits_broadcast, lookup_join
from tallystar.operators.matchups import (
    build_member_records,
    build_all_pairs_matchups,
    detect_simpson_reversals,
)
from tallystar.operators.ordered import with_row_number, with_running_sums
from tallystar.operators.percentiles import checkpoint_medians
from tallystar.operators.ranges import MAX_BOUNDARIES, RangePartitioner
from tallystar.operators.ranks import rank_rows, rank_values
from tallystar.plans import betting, listings, loading, readings, reports
from tallystar.session import BROADCAST_BYTES_KEY, ROWS_PER_RANGE_KEY, TASK_BYTES
from tallystar.sources import scratch
from tallystar.sources.deliveries import read_delivery
from tallystar.sources.scratch import materialize
from tallystar.warehouse.schema import DELIVERED_TABLES, PRODUCTS
from tallystar.warehouse.validation import find_invalid_deliveries, stage_records
from tests.support.plans import get_executed_nodes, count_shuffled_rows
from tests.support.results import collect_sorted

NUM_ROWS = 300_000
RECORDS_PER_TASK = 5_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with many shuffle partitions and no built-in skew mitigation (AQE, automatic broadcast joins)."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_BYTES_KEY, "100000")
    return session


@pytest.fixture(scope="module")
def skewed(cluster):
    return cluster.range(0, NUM_ROWS, numPartitions=16).withColumn(
        "key", F.expr("IF(id % 3 = 0, 0, id % 10000)")
    )


@pytest.fixture(scope="module", params=[10_000, 50_000])
def delivery(spark, tmp_path_factory, request):
    """Return the record count and staged records of one synthetic product CSV. The last record has a duplicate key."""
    session = spark.newSession()
    delivery_dir = tmp_path_factory.mktemp("delivery")
    num_records = request.param
    session.conf.set(TASK_BYTES, "32768")
    lines = [
        f"{n % (num_records - 1)},P{n},Plan {n},Pension,X,Low"
        for n in range(num_records)
    ]
    (delivery_dir / "dim_product.csv").write_text(
        "\n".join([",".join(PRODUCTS.names), *lines])
    )
    return num_records, stage_records(
        read_delivery(session, str(delivery_dir), 1, DELIVERED_TABLES)
    )


def measure_largest_task_share(df):
    """Return the fraction of rows in the largest partition after the last shuffle. Forces evaluation of all columns."""
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(F.to_json(F.struct("*")))
    )
    row_counts = [partition.rows for partition in partition_stats_df.collect()]
    return max(row_counts) / sum(row_counts)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("by", [[], ["key"]])
def test_row_number_splits_large_groups_across_tasks(skewed, by):
    assert (
        measure_largest_task_share(with_row_number(skewed, "position", ["id"], by))
        < 0.2
    )


def test_range_boundaries_are_capped_and_row_numbers_are_correct_at_the_cap(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_RANGE_KEY, "1")
    df = session.range(3 * MAX_BOUNDARIES).selectExpr("id DIV 7 AS day", "id")
    assert RangePartitioner.plan(df, ["day", "id"]).most_cuts == MAX_BOUNDARIES - 1
    assert (
        with_row_number(df, "position", ["day", "id"])
        .where("position = id + 1")
        .count()
        == 3 * MAX_BOUNDARIES
    )


def test_deduplication_adds_a_shuffle_only_for_heavily_duplicated_rows(skewed):
    def count_shuffles_before_window(df):
        partitioner = RangePartitioner.plan(df, ["key"])
        numbered_df = partitioner.label(df, distinct=True).withColumn(
            "number", F.row_number().over(partitioner.window)
        )
        assert numbered_df.count() == 10_000
        return get_physical_plan(numbered_df).count("Exchange hashpartitioning")

    assert count_shuffles_before_window(skewed.select("key")) == 2
    assert count_shuffles_before_window(skewed.selectExpr("id % 10000 AS key")) == 1


def test_deduplicating_small_groups_reuses_window_shuffle_and_sort(table):
    rows = [
        (None, 1, 5),
        (None, 2, None),
        (None, 3, 5),
        (7, None, 1),
        (7, 1, 2),
        (8, 1, None),
        (8, 1, 0),
    ]
    result_df = with_running_sums(
        table(rows * 3, "key int, step int, x int"),
        {"sum": "x"},
        ["step"],
        ["key"],
        distinct=True,
    )
    assert collect_sorted(result_df) == [
        (*row, total) for row, total in zip(rows, [5, 5, 10, 1, 3, 0, 0])
    ]
    node_names = [node.nodeName() for node in get_executed_nodes(result_df)]
    assert node_names.count("Exchange") == node_names.count("Sort") == 1


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: rank_values(df, "id", ["key"]),
        lambda df: with_running_sums(df, {"sum": "id"}, ["id"], ["key"]),
        lambda df: with_running_sums(df, {"sum": "id"}, ["id"], ["key"], distinct=True),
    ],
    ids=["ranks", "sums", "distinct sums"],
)
def test_ordered_operators_evaluate_input_at_most_three_times_and_shuffle_once(
    spark, operator
):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    input_df = spark.range(0, NUM_ROWS, numPartitions=4).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 100) AS key"
    )
    shuffle_row_counts = count_shuffled_rows(
        operator(input_df.mapInArrow(count_rows, input_df.schema)).agg(
            F.max(F.xxhash64("*"))
        )
    )
    assert (
        rows_evaluated.value <= 3 * NUM_ROWS
        and sum(shuffle_row_counts) < 1.01 * NUM_ROWS
    )


@pytest.mark.parametrize("series", [3, 7000])
def test_checkpoint_medians_shuffle_a_small_multiple_of_input_rows(
    spark, monkeypatch, series
):
    shuffle_row_counts = []
    original_materialize = scratch._materialize

    def materialize_spy(df, *args):
        shuffle_row_counts.extend(count_shuffled_rows(df.agg(F.max(F.xxhash64("*")))))
        return original_materialize(df, *args)

    monkeypatch.setattr(scratch, "_materialize", materialize_spy)
    checkpoint_medians(
        spark.range(NUM_ROWS).selectExpr("id", f"id % {series} AS g", "hash(id) AS x"),
        "x",
        ["id"],
        ["g"],
    )
    assert sum(shuffle_row_counts) < 3.2 * NUM_ROWS


@pytest.mark.parametrize(
    "bettor", ["id % 1000", "IF(id % 3 = 0, 0, id % 1000)"], ids=["even", "skewed"]
)
def test_backtest_shuffles_ledger_once_for_both_strategies(
    spark, monkeypatch, tmp_path, bettor
):
    shuffle_row_counts = []
    original_materialize = scratch._materialize

    def materialize_spy(df, *args):
        shuffle_row_counts.extend(count_shuffled_rows(df.agg(F.max(F.xxhash64("*")))))
        return original_materialize(df, *args)

    columns = [
        f"{bettor} AS bettor_id",
        "id AS step_no",
        "IF(hash(id) > 0, 'heads', 'tails') AS landed",
    ]
    spark.range(NUM_ROWS).selectExpr(*columns).write.parquet(
        str(tmp_path / "bet_ledger.parquet")
    )
    monkeypatch.setattr(scratch, "_materialize", materialize_spy)
    assert (
        betting.martingale_backtest(spark, str(tmp_path), str(tmp_path / "out")).count()
        == 2000
    )
    assert NUM_ROWS <= sum(shuffle_row_counts) < 1.1 * NUM_ROWS


def test_rank_rows_spreads_hot_key_across_tasks(skewed):
    assert measure_largest_task_share(rank_rows(skewed, "key")) < 0.2


def test_rank_values_prunes_values_far_from_median(skewed):
    assert rank_values(skewed, "id", near=[0.5]).count() < NUM_ROWS / 20


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(cluster, skewed):
    lookup_df = cluster.range(10_000).selectExpr("id AS key", "string(id) AS name")
    joined_df = lookup_join(skewed, lookup_df, "key")
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert measure_largest_task_share(joined_df) < 0.2
    assert (
        joined_df.where("name = string(key)").count() == joined_df.count() == NUM_ROWS
    )


def test_fits_broadcast_uses_row_count_for_highly_compressible_table(cluster):
    constant_df = materialize(
        cluster.range(0, 100_000, numPartitions=4).selectExpr("0L AS a", "1L AS b")
    )
    assert not fits_broadcast(constant_df)
    assert fits_broadcast(materialize(constant_df.limit(100)))


def test_large_pool_matchups_are_complete_and_spread_across_tasks(cluster):
    season_stats_df = cluster.range(300).selectExpr(
        "1 AS pool", "id", "2026 AS season", "1 AS successes", "3 AS trials"
    )
    pairs_df = build_all_pairs_matchups(
        build_member_records(materialize(season_stats_df), "pool", "id", "season"),
        "pool",
        members_per_tile=30,
    )
    assert (
        pairs_df.count()
        == pairs_df.select("member_a", "member_b").distinct().count()
        == 300 * 299 // 2
    )
    assert measure_largest_task_share(pairs_df) < 0.2
    assert (
        "Exchange"
        not in get_physical_plan(detect_simpson_reversals(pairs_df, "pool")).split(
            "SortMergeJoin"
        )[0]
    )


def test_records_parsed_per_task_are_bounded_regardless_of_file_size(delivery):
    num_records, staged_df = delivery
    records_per_file = [
        row["count"] for row in staged_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert (
        sum(records_per_file) == num_records
        and max(records_per_file) <= RECORDS_PER_TASK
    )


def test_key_validation_scales_task_count_and_detects_duplicates_across_tasks(
    delivery, monkeypatch
):
    num_records, staged_df = delivery
    collected_dfs = []
    original_collect = type(staged_df).collect
    original_conf = staged_df.sparkSession.conf.getAll

    def collect_spy(df):
        collected_dfs.append(df)
        return original_collect(df)

    monkeypatch.setattr(type(staged_df), "collect", collect_spy)
    assert find_invalid_deliveries(staged_df) == {1}
    num_merge_tasks, num_scan_tasks = [
        node.numMappers()
        for node in get_executed_nodes(collected_dfs[-1])
        if node.nodeName() == "Exchange"
    ]
    assert (
        num_records / num_scan_tasks <= RECORDS_PER_TASK
        and num_records / num_merge_tasks <= RECORDS_PER_TASK
    )
    assert staged_df.sparkSession.conf.getAll == original_conf


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    assert "ReadSchema: struct<product_sk:bigint,status:string>" in get_physical_plan(
        reports.status_mix(spark, sample_dir)
    )
    assert "EqualTo(status,Active)" in get_physical_plan(
        listings.lapsed_clients(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job", [loading.staged_contracts_scan, loading.check_columns, readings.quantile_map]
)
def test_codegen_method_size_stays_below_jit_limit(spark, sample_dir, capsys, job):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    job(session, sample_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
