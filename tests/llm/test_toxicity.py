"""Tests for the toxicity classifier. The insults and groups in these texts are fictional."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystar.llm.factorization_machine import FactorizationMachine, TermSets
from tallystar.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
)
from tests.support.results import collect_sorted, values

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, toxic int"


def held_out_accuracy(docs, **options) -> float:
    model = fit_toxicity(docs, docs.where("doc_id % 4 > 0"), **options)
    is_correct = (model.score("text") >= 0.5) == (F.col("toxic") == 1)
    return np.mean(
        values(docs.where("doc_id % 4 = 0").select(is_correct.alias("right")), "right")
    )


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([-1.0]), rng.normal(size=6), rng.normal(size=(3, 6))
    )
    term_sets = [[], [2], [0, 3, 5], [], [0, 1, 2, 3, 4, 5], []]
    log_odds = [
        -1
        + model.weights[terms].sum()
        + sum(
            model.factors[:, a] @ model.factors[:, b] / len(terms) ** 0.5
            for a, b in combinations(terms, 2)
        )
        for terms in term_sets
    ]
    scores = model.probabilities(
        TermSets(np.array(list(map(len, term_sets))), np.array(sum(term_sets, [])))
    )
    assert scores == pytest.approx(1 / (1 + np.exp(-np.array(log_odds))))


def test_pairwise_interactions_outperform_linear_model_on_xor_labels(table):
    rng, rows = random.Random(1), []
    for doc_id in range(1200):
        word = rng.choice(["soggy", "dusty"])
        group = rng.choice(["gnomes", "sprites"])
        is_toxic = (word, group) in [("soggy", "gnomes"), ("dusty", "sprites")]
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, 10, 300)} {word} {generate_text(rng, 10, 300)} {group}",
                int(is_toxic),
            )
        )
    docs = table(rows, LABELLED_DOCS_SCHEMA)
    assert held_out_accuracy(docs) > 0.97 and held_out_accuracy(docs, rank=0) < 0.65


def test_ambiguous_term_is_toxic_only_in_short_texts(table):
    rng, rows = random.Random(3), []
    for doc_id in range(800):
        num_words = rng.choice([20, 600])
        has_term = rng.random() < 0.4
        rows.append(
            (
                doc_id,
                generate_text(rng, num_words) + " turnip" * has_term,
                int(has_term and num_words == 20),
            )
        )
    assert held_out_accuracy(table(rows, LABELLED_DOCS_SCHEMA)) > 0.98


def test_two_forms_of_a_stem_score_higher_than_one_repeated_form(table):
    rng, rows = random.Random(4), []
    for doc_id in range(800):
        is_toxic = rng.random() < 0.3
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, 20)} turnip{doc_id} turnip{doc_id}{'s' * is_toxic}",
                int(is_toxic),
            )
        )
    assert held_out_accuracy(table(rows, LABELLED_DOCS_SCHEMA)) > 0.98


def test_training_and_filtering_handle_edge_case_rows(table):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, 30) + " blockhead" * (n % 5 == 0), int(n % 5 == 0))
        for n in range(400)
    ]
    rows += [
        *rows[:50],
        (None, "w1", 1),
        (900, "w2", None),
        *((n, text, 0) for n, text in enumerate(EDGE_CASE_TEXTS, 500)),
    ]
    train_df = with_clashing_columns(table(rows, LABELLED_DOCS_SCHEMA))
    model = fit_toxicity(train_df, train_df, max_examples=300)

    long_text = generate_text(rng, 200_000)
    clean_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (1, "w1 w2"),
        (1, "w1 w2"),
        (2, long_text),
    ]
    docs = with_clashing_columns(
        table(
            [*clean_rows, (3, "“BLOCKHEAD!!”"), (None, f"{long_text} you,blockhead")],
            DOCS_SCHEMA,
        )
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and collect_sorted(
        filtered_df, "doc_id", "text"
    ) == collect_sorted(table(clean_rows, DOCS_SCHEMA))

    refit_model = fit_toxicity(
        train_df.repartition(5), train_df.repartition(3), max_examples=300
    )
    assert np.array_equal(refit_model.terms, model.terms) and np.allclose(
        refit_model.machine.weights, model.machine.weights
    )


def test_empty_training_set_scores_documents_as_non_toxic(table):
    model = fit_toxicity(table([], DOCS_SCHEMA), table([], LABELLED_DOCS_SCHEMA))
    scored = table([(1, "a"), (2, None)], DOCS_SCHEMA).withColumn(
        "score", model.score("text")
    )
    assert values(scored, "score") == pytest.approx([0.1, 0.1])
    assert drop_toxic(table([], DOCS_SCHEMA), model).collect() == []
