import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallystar.llm.mixing import MixtureLevel, Mixture, leaf_budgets, mix_sources
from tests.llm.texts import with_clashing_columns
from tests.support.results import collect_sorted

SIZED_DOCS_SCHEMA = "doc_id long, domain string, source string, tokens long"
NESTED_MIXTURE = Mixture(
    [MixtureLevel("domain", {"a": 1, "b": 1}), MixtureLevel("source", {"big": 3})],
    "tokens",
    identity=["doc_id"],
)


@pytest.mark.parametrize(
    ("total", "max_epochs", "expected"),
    [
        (80, 1, [30, 10, 30, 10]),
        (200, 1, [90, 10, 75, 25]),
        (620, 1, [100, 10, 382, 128]),
        (400, 2, [180, 20, 150, 50]),
        (9999, 1, [100, 10, 1000, 200]),
    ],
)
def test_unmet_budget_is_redistributed_to_siblings_before_parent_level(
    table, total, max_epochs, expected
):
    docs = table(
        [
            (1, "a", "big", 100),
            (2, "a", "small", 10),
            (3, "b", "big", 1000),
            (4, "b", "small", 200),
        ],
        SIZED_DOCS_SCHEMA,
    )
    budgets = leaf_budgets(
        docs, replace(NESTED_MIXTURE, total_tokens=total, max_epochs=max_epochs)
    )
    assert [
        budget for _, _, budget in collect_sorted(budgets, "domain", "source", "budget")
    ] == expected


def test_weights_support_full_paths_null_keys_and_zero(table):
    leaves = [(None, "x"), ("a", None), ("a", "x"), ("b", "x"), ("b", "y")]
    docs = table(
        [(doc_id, *leaf, 1000) for doc_id, leaf in enumerate(leaves)], SIZED_DOCS_SCHEMA
    )
    levels = [
        MixtureLevel("domain", {None: 2}),
        MixtureLevel("source", {("a", "x"): 3, "x": 0}),
    ]
    budgets = leaf_budgets(
        docs, replace(NESTED_MIXTURE, levels=levels, corpus_share=0.16)
    )
    assert [row[-1] for row in collect_sorted(budgets)] == [0, 100, 300, 0, 400]


def test_each_leaf_samples_full_epochs_then_seeded_prefix_closest_to_budget(
    large_table,
):
    rng = random.Random(0)
    rows = [
        (n, rng.choice("aaab"), rng.choice(["big", "small"]), rng.randrange(1, 200))
        for n in range(1500)
    ]
    docs = large_table(rows, SIZED_DOCS_SCHEMA)
    mixture = replace(NESTED_MIXTURE, max_epochs=4, corpus_share=0.9)
    expected = []
    for leaf in leaf_budgets(docs, mixture).collect():
        full_epochs, remaining_tokens = divmod(leaf.budget, leaf.tokens)
        leaf_docs = docs.where(
            (F.col("domain") == leaf.domain) & (F.col("source") == leaf.source)
        )
        candidates = mixture.place(
            leaf_docs,
            F.col("doc_id"),
            F.col("tokens"),
            F.expr(f"{full_epochs}L AS full_epochs"),
        )
        for doc in candidates.orderBy(mixture.draw()).collect():
            expected += [
                (doc.doc_id, epoch)
                for epoch in range(full_epochs + (remaining_tokens >= doc.tokens / 2))
            ]
            remaining_tokens -= doc.tokens
    assert collect_sorted(
        mix_sources(docs.repartition(5), mixture), "doc_id", "epoch"
    ) == sorted(expected)
    assert max(epoch for _, epoch in expected) >= 2


def test_different_seeds_sample_different_documents_with_same_budget(table):
    docs = table([(n, "a", "big", 10) for n in range(200)], SIZED_DOCS_SCHEMA)
    mixture = replace(NESTED_MIXTURE, total_tokens=500)
    first, second = (
        collect_sorted(mix_sources(docs, replace(mixture, seed=seed)), "doc_id")
        for seed in (0, 1)
    )
    assert len(first) == len(second) == 50 and first != second


def test_handles_nulls_duplicate_rows_column_name_collisions_and_empty_input(table):
    docs = with_clashing_columns(
        table(
            [(None, None, None, 5)] * 3 + [(1, "a", "x", None), (2, "a", "x", 15)],
            SIZED_DOCS_SCHEMA,
        )
    )
    mixed = mix_sources(docs, NESTED_MIXTURE)
    assert mixed.columns == docs.columns and collect_sorted(mixed) == collect_sorted(
        docs.withColumn("epoch", F.lit(0))
    )
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()
    assert mix_sources(table([], SIZED_DOCS_SCHEMA), NESTED_MIXTURE).collect() == []
    with pytest.raises(ValueError, match="weights"):
        MixtureLevel("source", {"x": -1})
