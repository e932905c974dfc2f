import random

import pytest

from tallystar.llm.boilerplate import plan_node_pruning
from tallystar.llm.chosen_path import find_spanning_edges
from tallystar.llm.components import connected_components
from tallystar.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallystar.llm.shingles import compute_minhash_sketches
from tallystar.llm.subtrees import ForestConfig
from tallystar.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from tests.support.results import collect_sorted


def make_numbered_words(start: int, stop: int, prefix: str) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_groups_match_brute_force_on_clusters_chains_and_edge_cases(table):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for length in (12, 40, 150, 150, 400):
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(length // 25 + 2))
            for _ in range(40)
        ]
    revision = generate_text(rng, 200)
    texts += [revision := apply_random_edits(rng, revision, 3) for _ in range(30)]
    shared_prefix = generate_text(rng, 80)
    texts += [f"{shared_prefix} {generate_text(rng, 15)}" for _ in range(40)]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    assert collect_sorted(
        near_duplicate_groups(table(rows, DOCS_SCHEMA))
    ) == brute_force.duplicate_groups(rows, 5)


def test_pairs_match_at_threshold_but_not_one_shingle_below(table):
    rows = []
    for pair in range(100):
        rows += [
            (4 * pair, make_numbered_words(0, 103, f"a{pair}_")),
            (4 * pair + 1, make_numbered_words(0, 83, f"a{pair}_")),
        ]
        rows += [
            (4 * pair + 2, make_numbered_words(0, 103, f"b{pair}_")),
            (4 * pair + 3, make_numbered_words(0, 82, f"b{pair}_")),
        ]
    groups = near_duplicate_groups(table(rows, DOCS_SCHEMA), shingle_words=4)
    assert collect_sorted(groups.where("NOT kept"), "doc_id", "n_shingles") == [
        (4 * pair + 1, 80) for pair in range(100)
    ]


def test_long_texts_are_compared_without_truncation(table):
    shared_prefix = make_numbered_words(0, 150_000, "w")
    rows = [
        (1, shared_prefix + make_numbered_words(0, 60_000, " a")),
        (2, shared_prefix + make_numbered_words(0, 60_000, " b")),
    ]
    rows.append((3, rows[0][1] + " more"))
    groups = near_duplicate_groups(table(rows, DOCS_SCHEMA))
    assert collect_sorted(groups) == [
        (1, 209_996, 1, True),
        (2, 209_996, 2, True),
        (3, 209_997, 1, False),
    ]


def test_groups_match_brute_force_when_nodes_exceed_task_limit(large_table):
    rng = random.Random(2)
    original = generate_text(rng, 300)
    rows = list(
        enumerate(
            apply_random_edits(rng, original, 1 if i % 4 else rng.randrange(4, 10))
            for i in range(120)
        )
    )
    groups = near_duplicate_groups(
        large_table(rows, DOCS_SCHEMA), leaf_size=4, task_shingles=4000
    )
    assert collect_sorted(groups) == brute_force.duplicate_groups(rows, 5)


def test_large_near_duplicate_group_is_connected_with_linear_edge_count(table):
    rng = random.Random(3)
    original = generate_text(rng, 200)
    texts = table(
        [(doc_id, apply_random_edits(rng, original, 1)) for doc_id in range(2000)],
        "id long, text string",
    )
    edges = materialize(
        find_spanning_edges(
            materialize(compute_minhash_sketches(texts, 5, 0)),
            texts,
            ForestConfig(5, 0.8, 0.999, 32, 10**6, 0),
        )
    )
    assert edges.count() < 40 * 2000
    assert collect_sorted(
        connected_components(edges).groupBy("component_id").count()
    ) == [(0, 2000)]


def test_groups_match_brute_force_for_pages_sharing_a_template(table):
    rng, texts = random.Random(5), []
    for min_unique_words in (8, 22):
        template = generate_text(rng, 120)
        pages = [
            f"{template} {generate_text(rng, rng.randrange(min_unique_words, 70))}"
            for _ in range(130)
        ]
        texts += pages + [
            apply_random_edits(rng, page, rng.randrange(1, 6))
            for page in pages[:40] + pages[:3] * 6
        ]
    rows = list(enumerate(texts))
    rows += [rows[0], (1, texts[2] + " again")]
    groups = near_duplicate_groups(table(rows, DOCS_SCHEMA), leaf_size=4)
    edges = [
        (doc_id, component_id)
        for doc_id, _, component_id, _ in brute_force.duplicate_groups(rows[:-2], 5)
    ]
    expected = brute_force.components(range(len(texts)), [*edges, (1, 2)])
    assert dict(groups.select("doc_id", "component_id").collect()) == expected


def test_pruning_keeps_docs_matching_on_template_alone_and_moves_near_duplicates_to_leaves(
    table,
):
    template = make_numbered_words(0, 84, "t")
    unique_word_counts = {0: 10, 1: 10, 2: 11, 3: 30, 4: 30, 5: 30}
    rows = [
        (doc_id, f"{template} {make_numbered_words(0, word_count, f'own{doc_id}_')}")
        for doc_id, word_count in unique_word_counts.items()
    ]
    texts = table([*rows, (6, rows[5][1] + " more")], "id long, text string")
    members = compute_minhash_sketches(texts, 5, 0).selectExpr(
        "0L AS node", "id", "n_shingles"
    )
    pruned, leaves = plan_node_pruning(
        members, texts, ForestConfig(5, 0.8, 0.999, 4, 10**6, 0)
    )
    assert collect_sorted(pruned, "id") == [
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
    ] and collect_sorted(leaves, "id") == [(5,), (6,)]


def test_handles_nulls_duplicate_rows_and_column_name_collisions(table):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (2, "c"),
        (3, "c"),
        (None, "a b"),
        (None, None),
        (4, None),
        (5, None),
    ]
    docs = with_clashing_columns(table(rows, DOCS_SCHEMA))
    groups = collect_sorted(
        near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    )
    assert groups[:4] == [
        (None, None, True),
        (None, None, True),
        (1, 1, True),
        (1, 1, True),
    ]
    assert groups[4:] == [
        (2, 1, False),
        (2, 1, False),
        (3, 1, False),
        (4, 4, True),
        (5, 5, True),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "text") == [
        (None, None),
        (None, "a b"),
        (1, "a b"),
        (4, None),
        (5, None),
    ]


def test_empty_input_returns_no_groups(table):
    assert near_duplicate_groups(table([], DOCS_SCHEMA)).isEmpty()


def test_tree_count_grows_with_recall_and_invalid_threshold_is_rejected(table):
    targets = [(1.0, 0.9), (0.8, 0.9), (0.8, 0.999)]
    exact_match_trees, low_recall_trees, high_recall_trees = (
        ForestConfig(5, threshold, recall, 1, 1, 0).trees
        for threshold, recall in targets
    )
    assert exact_match_trees < low_recall_trees < high_recall_trees
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(table([], DOCS_SCHEMA), threshold=0)


def test_connected_components_handles_chains_and_stars_exceeding_task_limit(table):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(150)] + [
        (999, node) for node in range(500, 600)
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1200, 1400)) for _ in range(150)
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert (
        dict(
            connected_components(
                table(edges, "a long, b long"), links_per_task=60
            ).collect()
        )
        == expected
    )
