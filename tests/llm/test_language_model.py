import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystar.llm.count_exchange import pack, unpack
from tallystar.llm.language_model import fit_mixture_weights, score_documents
from tests.llm.brute_force import InterpolatedModel
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, with_clashing_columns
from tests.support.results import assert_tables_equal, collect_sorted


def generate_markov_text(rng: random.Random, length: int) -> str:
    states = [rng.randrange(12), rng.randrange(12)]
    while len(states) < length:
        states.append(
            (states[-1] + 2 * states[-2]) % 12
            if rng.random() < 0.7
            else int(rng.paretovariate(0.6))
        )
    return " ".join(f"w{state}" for state in states)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *(generate_markov_text(rng, rng.randrange(2, 80)) for _ in range(100)),
            ]
        )
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model(table, rows, order):
    model = InterpolatedModel([text for doc_id, text in rows if doc_id % 4], order)
    scored = collect_sorted(
        score_documents(
            with_clashing_columns(table(rows, DOCS_SCHEMA)),
            F.expr("doc_id % 4 > 0"),
            order=order,
        )
    )
    for (doc_id, text), (*exact_fields, base_score, score) in zip(
        rows, scored, strict=True
    ):
        counts = model.token_counts(text)
        assert exact_fields == [
            doc_id,
            doc_id % 4 > 0,
            len(counts),
            sum(map(bool, counts)),
            model.tokens,
        ]
        laplace_score = sum(
            math.log10((count + 1) / (model.tokens + model.vocabulary + 1))
            for count in counts
        )
        assert base_score == pytest.approx(laplace_score, rel=1e-12)
        assert score == pytest.approx(model.score(text), rel=0.01)


def test_scores_are_independent_of_fan_in_and_block_size_and_beat_unigram_baseline(
    table, rows
):
    docs = table(rows, DOCS_SCHEMA)
    is_training = F.expr("doc_id % 4 > 0")
    scored = score_documents(docs, is_training, order=2)
    small_block_scores = score_documents(
        docs.repartition(3), is_training, order=2, block_bytes=1200, fan_in=3
    )
    assert_tables_equal(small_block_scores.toArrow(), scored.toArrow())
    score, base_score = (
        scored.where("NOT learned").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < score < 0


def test_handles_duplicate_rows_null_ids_and_long_text(table):
    docs = table(
        [(1, "a b"), (1, "a b"), (None, "a c"), (2, "a b " * 300_000 + "z")],
        DOCS_SCHEMA,
    )
    scored = score_documents(docs, F.col("doc_id") == 1)
    assert collect_sorted(
        scored, "doc_id", "learned", "n_tokens", "n_known", "train_tokens"
    ) == [
        (None, False, 3, 2, 6),
        (1, True, 3, 3, 6),
        (1, True, 3, 3, 6),
        (2, False, 600_002, 600_001, 6),
    ]
    assert all(-math.inf < row.score < 0 for row in scored.collect())


def test_handles_empty_training_set_and_empty_input(table):
    assert collect_sorted(
        score_documents(table([(1, "a b")], DOCS_SCHEMA), F.lit(False))
    ) == [(1, False, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(table([], DOCS_SCHEMA), F.lit(True)).isEmpty()


def test_expectation_maximisation_recovers_known_mixture_weights():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    token_counts = 10**6 * np.array([0.25, 0.75]) @ components
    assert fit_mixture_weights(components, token_counts) == pytest.approx(
        [0.25, 0.75], abs=1e-4
    )


@pytest.mark.parametrize(
    "numbers", [[0], [255, 1], [256, 0], [2**32, 7], [2**64 - 1, 0]]
)
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64)), np.uint64).tolist() == numbers
