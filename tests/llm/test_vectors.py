import math

import numpy as np
import pytest

from tallystar.llm import embedding_duplicates
from tallystar.llm.embedding_duplicates import embedding_duplicate_groups
from tallystar.llm.multi_index import MultiIndex, fit_multi_index, normalize_rows
from tallystar.llm.threshold_search import _select_by_upper_bound, top_inner_products
from tallystar.sources.scratch import inline_table
from tests.llm import brute_force
from tests.llm.texts import with_clashing_columns
from tests.support.results import collect_sorted

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def generate_neighbour_pairs(
    rng, count: int, dim: int, cosine_range: tuple[float, float]
) -> list[tuple]:
    """Generate random unit vectors, each with a neighbour whose cosine similarity is within `cosine_range`."""
    anchors = normalize_rows(rng.normal(size=(count, dim)))
    noise = rng.normal(size=(count, dim))
    orthogonal = normalize_rows(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    cosine = rng.uniform(*cosine_range, size=(count, 1))
    return list(
        enumerate(
            np.vstack(
                [anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal]
            ).tolist()
        )
    )


def test_multi_index_visits_cells_in_distance_order():
    rng = np.random.default_rng(0)
    index = MultiIndex(rng.normal(size=(7, 3)), rng.normal(size=(7, 2)))
    points = rng.normal(size=(50, 5))
    centroids = np.array(
        [[*left, *right] for left in index.first for right in index.second]
    )
    expected = np.linalg.norm(points[:, None] - centroids, axis=2).argsort(axis=1)
    for count in (1, 5, 49):
        assert np.array_equal(index.nearest_cells(points, count), expected[:, :count])
    assert index.visits_to_reach(points[0], expected[0]).tolist() == list(range(1, 50))


def test_high_recall_and_no_false_positives_near_threshold(table):
    rows = generate_neighbour_pairs(np.random.default_rng(1), 2000, 64, (0.89, 0.92))
    actual = collect_sorted(embedding_duplicate_groups(table(rows, VECTORS_SCHEMA)))
    expected = brute_force.cosine_groups(rows, 0.9)
    assert all(
        row == expected_row or row[1:] == (0, row[0], True)
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual) >= 0.97 * sum(row[1] for row in expected) > 2000
    )

    index = fit_multi_index(
        table(rows, "id long, vector array<double>"), 0.9, 0.99, 1000, 1024, seed=0
    )
    assert index.measured_recall >= 0.99 and index.probes < index.codewords**2 / 4


def test_tiling_skewed_cells_counts_each_pair_once(large_table):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(4, 9))[[0] * 120 + [1, 2, 3] * 30]
    vectors = (centroids + rng.normal(scale=0.35, size=centroids.shape)).tolist()
    rows = list(
        zip(
            rng.permutation(1000).tolist(),
            vectors + [vectors[0]] * 70 + vectors[100:130],
        )
    )
    groups = embedding_duplicate_groups(
        large_table(rows, VECTORS_SCHEMA), recall=1.0, max_codewords=2, tile_rows=1
    )
    assert collect_sorted(groups) == brute_force.cosine_groups(rows, 0.9)


def test_vector_replication_is_bounded_by_core_count_when_tiles_have_capacity(
    spark, table, monkeypatch
):
    row_counts = []
    original_verify = embedding_duplicates._verify
    num_cores = 4

    def verify_spy(tiles, *args):
        row_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(embedding_duplicates, "_verify", verify_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
    rows = generate_neighbour_pairs(np.random.default_rng(5), 2500, 64, (0.89, 0.92))
    embedding_duplicate_groups(table(rows, VECTORS_SCHEMA), tile_rows=200)
    assert len(rows) < sum(row_counts) <= (1 + num_cores) * len(rows)


def test_skewed_cell_is_split_across_many_tiles(spark):
    cells_df = spark.range(5000).selectExpr(
        "array(int(IF(id < 1000, 7, id % 400))) AS cells"
    )
    index = MultiIndex(np.zeros((20, 1)), np.zeros((20, 1)))
    cell_to_region, indexed_splits, probe_splits = (
        embedding_duplicates._group_cells_into_regions(cells_df, index, tile_rows=50)
    )
    assert (indexed_splits * probe_splits)[cell_to_region[7]] >= 20


def test_transitive_duplicates_and_invalid_rows_across_arrow_batches(spark):
    session = spark.newSession()
    rng = np.random.default_rng(6)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    vectors = rng.normal(size=(300, 5)).tolist()
    valid_rows = list(zip(rng.permutation(1000).tolist(), vectors + vectors[:20]))
    invalid_rows = list(enumerate([*INVALID_VECTORS, [], [0.0]], 1000))
    vectors_df = inline_table(
        session,
        [*valid_rows, *valid_rows[:9], *invalid_rows, (None, vectors[0])],
        VECTORS_SCHEMA,
    )
    groups = embedding_duplicate_groups(
        vectors_df, recall=1.0, max_codewords=2, tile_rows=20
    )
    assert collect_sorted(groups) == brute_force.cosine_groups(valid_rows, 0.9) + [
        (i, 0, i, True) for i, _ in invalid_rows
    ]


def test_deduplication_handles_invalid_vectors_duplicate_rows_and_clashing_columns(
    table,
):
    rows = [
        (1, [1.0]),
        (1, [1.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [1e200, -0.0]),
        (4, [-1.0, 0.0]),
        (None, [1.0]),
    ]
    rows += enumerate(
        [*INVALID_VECTORS, *INVALID_VECTORS, [], [0.0, 0.0], [0.0, 0.0]], 5
    )
    groups = collect_sorted(
        embedding_duplicate_groups(with_clashing_columns(table(rows, VECTORS_SCHEMA)))
    )
    assert groups == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *((i, 0, i, True) for i in range(4, 16)),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(table, rows):
    vectors = table(rows, VECTORS_SCHEMA)
    assert (
        collect_sorted(embedding_duplicate_groups(vectors))
        == [(1, 0, 1, True)][: len(rows)]
    )
    assert top_inner_products(table([(7, [1.0])], VECTORS_SCHEMA), vectors, 3).isEmpty()
    assert top_inner_products(vectors, table([(7, [1.0])], VECTORS_SCHEMA), 3).isEmpty()


@pytest.mark.parametrize(("lists", "block_rows"), [(2, 8192), (3, 16), (9, 64)])
def test_top_k_matches_brute_force_with_ties_and_negative_scores(
    table, lists, block_rows
):
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [
            rng.uniform(0.1, 1, size=(100, 7)),
            rng.integers(1, 3, size=(60, 7)),
            np.full((40, 7), 2.0),
        ]
    )
    rows = list(zip(rng.permutation(200).tolist(), vectors.tolist()))
    queries = (
        rows[::8]
        + list(enumerate(rng.normal(size=(10, 7)).tolist(), 300))
        + [(-1, [-1.0] * 7), (-2, [0.0] * 7)]
    )
    result_df = top_inner_products(
        table(queries, VECTORS_SCHEMA),
        table(rows, VECTORS_SCHEMA),
        5,
        lists=lists,
        block_rows=block_rows,
    )
    assert collect_sorted(result_df) == brute_force.top_scores(queries, rows, 5)


def test_search_handles_invalid_vectors_duplicate_rows_and_clashing_columns(table):
    valid_rows = [
        (1, [3e6 + 1 / 256, 1.0]),
        (2, [3e6 + 3 / 256, -0.001]),
        (3, [0.5]),
        (4, []),
    ]
    rows = [
        *valid_rows,
        *valid_rows,
        (None, [1.0]),
        (5, [1e300, 0.0]),
        *enumerate(INVALID_VECTORS, 6),
    ]
    vectors = with_clashing_columns(table(rows, VECTORS_SCHEMA))
    assert collect_sorted(
        top_inner_products(vectors, vectors, 5)
    ) == brute_force.top_scores(valid_rows, valid_rows, 5)


def test_upper_bound_prunes_most_candidates_and_keeps_top_k():
    partial_scores = (
        np.random.default_rng(4).normal(scale=1000, size=(2, 20, 5000)).astype(np.int64)
    )
    thresholds = np.sort(partial_scores.sum(axis=0), axis=1)[:, -5]
    candidate_mask = _select_by_upper_bound(partial_scores, thresholds)
    assert (
        candidate_mask[partial_scores.sum(axis=0) >= thresholds[:, None]].all()
        and candidate_mask.mean() < 0.05
    )
