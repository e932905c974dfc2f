"""Check that running sums and ranks do not depend on how groups are range-partitioned."""

from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pytest import approx

from tallystar.operators import ordered
from tallystar.operators.grids import explode_large_range
from tallystar.operators.percentiles import (
    checkpoint_medians,
    filter_by_percentile,
    percentiles,
)
from tallystar.operators.ranks import rank_rows
from tests.support.results import collect_sorted, values

few_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
grouped_values = st.lists(
    st.tuples(
        st.sampled_from(["a", "a", "a", "b", None]),
        st.integers(-4, 4) | st.integers(-1000, 1000),
    ),
    min_size=40,
    max_size=120,
)


def group_by_key(rows):
    return {
        key: list(group_rows)
        for key, group_rows in groupby(
            sorted(rows, key=lambda row: str(row[0])), lambda row: row[0]
        )
    }


@few_examples
@given(grouped_values)
def test_running_sums_match_sequential_accumulation(large_table, pairs):
    rows = [(group, step, amount) for step, (group, amount) in enumerate(pairs)]
    df = large_table(rows + rows[:9], "g string, step int, x int")
    result_df = ordered.with_running_sums(
        df, {"so_far": "x"}, ["step"], ["g"], totals={"total": "so_far"}, distinct=True
    )
    expected = [
        (row[1], running_sum, sum(x for *_, x in group_rows))
        for group_rows in group_by_key(rows).values()
        for row, running_sum in zip(group_rows, accumulate(x for *_, x in group_rows))
    ]
    assert collect_sorted(result_df, "step", "so_far", "total") == sorted(expected)


@few_examples
@given(grouped_values)
def test_percentiles_match_numpy(large_table, pairs):
    percents = [0.0, 12.5, 50.0, 99.0, 100.0]
    result_df = percentiles(large_table(pairs, "g string, x int"), "x", percents, ["g"])
    assert {(row.g, row.percent): row.value for row in result_df.collect()} == {
        (group, percent): approx(np.percentile([x for _, x in group_rows], percent))
        for group, group_rows in group_by_key(pairs).items()
        for percent in percents
    }


@pytest.fixture(scope="module")
def tied(large_table):
    rows = [
        (key, key % 2 or None, [None, "é", "z", "z", "z", "Z", str(key)][key % 7])
        for key in range(150)
    ]
    return large_table(rows, "key int, g int, text string")


@pytest.mark.parametrize("by", [[], ["g"]])
def test_row_number_lag_and_ntile_match_builtin_window_functions(tied, by):
    order_by = ["text", "key"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    cases = [
        (ordered.with_row_number(tied, "found", order_by, by), F.row_number()),
        (ordered.with_lag(tied, {"found": "text"}, order_by, by), F.lag("text")),
        (ordered.with_ntile(tied, "found", 7, order_by, by), F.ntile(7)),
    ]
    for result_df, window_function in cases:
        assert collect_sorted(result_df) == collect_sorted(
            tied.withColumn("found", window_function.over(window))
        )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_ranks_with_ties_match_builtin_window_functions(tied, by):
    expected_df = tied.select(
        "*",
        F.rank().over(Window.partitionBy(*by).orderBy("text")) - 1,
        F.count("*").over(Window.partitionBy(*by, "text")),
        F.count("*").over(Window.partitionBy(*by)),
    )
    assert collect_sorted(rank_rows(tied, "text", by)) == collect_sorted(expected_df)


def test_ntile_assigns_remainder_to_first_buckets(spark):
    for num_rows, expected in {
        13: [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 5, 5],
        3: [1, 2, 3],
    }.items():
        result_df = spark.range(num_rows).withColumn(
            "slice", ordered.ntile_for_position(F.col("id"), F.lit(num_rows), 5)
        )
        assert values(result_df, "slice", "id") == expected


def test_percentiles_interpolate_linearly(table):
    squares_df = table([(n * n,) for n in range(10)], "x int")
    assert values(
        percentiles(squares_df, "x", [5, 50, 80, 99]), "value", "percent"
    ) == approx([0.45, 20.5, 52, 79.47])


@pytest.mark.parametrize(
    ("comparison", "kept"), [("<", 7), ("<=", 8), (">", 93), (">=", 94)]
)
def test_percentile_filter_boundary_is_unaffected_by_rounding_error(
    large_table, comparison, kept
):
    # In double precision, 100 * 0.07 is slightly greater than 7.
    assert (
        filter_by_percentile(
            large_table([(n,) for n in range(101)], "x int"), "x", comparison, 0.07
        ).count()
        == kept
    )


def test_checkpoint_medians_without_grouping(large_table):
    readings = np.random.default_rng(1).integers(0, 30, 90).tolist()
    result_df = checkpoint_medians(
        large_table(enumerate(readings), "step int, x int"), "x", ["step"], points=8
    )
    assert collect_sorted(result_df) == [
        (k, np.median(readings[:k])) for k in (1, 3, 6, 13, 24, 47, 90)
    ]


def test_explode_large_range_generates_each_integer_once(table):
    exploded_df = explode_large_range(
        table([(-5, 200_000)], "low int, high int"), "n", "low", "high"
    )
    stats_df = exploded_df.selectExpr(
        "count(*)", "count(DISTINCT n)", "min(n)", "max(n)"
    )
    assert collect_sorted(stats_df) == [(200_006, 200_006, -5, 200_000)]
