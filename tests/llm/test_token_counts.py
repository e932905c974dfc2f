import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tallystar.llm.unigram_counts import UnigramCounter, count_tokens, get_piece_scores
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, with_clashing_columns
from tests.support.results import values


def build_reference_encoder(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [*((piece, min(scores.values())) for piece in reserved), *scores.items()],
        0,
        byte_fallback,
    )


def test_breaks_score_ties_by_longest_final_piece():
    assert UnigramCounter({"a": -1, "aa": -2, "aaa": -3}, False).count("aaaaaa") == 2
    assert (
        UnigramCounter(
            {"a": -1, "b": -1, "c": -9, "d": -1, "abc": -3, "cd": -2}, False
        ).count("abcd")
        == 3
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=3),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.text("abé▁😀", max_size=14),
    st.booleans(),
)
def test_counts_match_reference_encoder_with_tied_scores(scores, text, byte_fallback):
    expected = len(build_reference_encoder(scores, byte_fallback).tokenize(text))
    assert UnigramCounter(scores, byte_fallback).count(text) == expected


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return f"{tokenizer_dir}/piece_bpe_32k.model"


def test_document_counts_match_reference_encoder(table, model_path):
    rng = random.Random(0)
    model = SentencePieceProcessor(model_file=model_path)
    scores = get_piece_scores(model)
    pieces = [piece.replace("▁", " ") for piece in scores] + ["\n", "  ", "𝔘"] * 500
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ab" * 50_000]
    texts += ["".join(rng.choices(pieces, k=k)) for k in [30] * 200 + [100_000]]
    encoder = build_reference_encoder(scores, byte_fallback=True)
    counts_df = count_tokens(
        with_clashing_columns(table([(None, text) for text in texts], DOCS_SCHEMA)),
        model_path,
    )
    assert values(counts_df, "n_tokens") == [
        len(encoder.tokenize(model.normalize(text or ""))) for text in texts
    ]


def test_tie_breaking_matches_sentencepiece_when_score_sums_are_exact(model_path):
    # The appended protobuf fields set the model type to unigram and disable the leading space (dummy prefix),
    # whose score of -1e9 would cause rounding errors.
    model = SentencePieceProcessor(
        model_proto=Path(model_path).read_bytes() + b"\x12\x02\x18\x01\x1a\x02\x18\x00"
    )
    rng = random.Random(1)
    scores = get_piece_scores(model)
    counter = UnigramCounter(scores, True)
    alpha_pieces = [piece for piece in scores if piece.isalpha()]
    texts = ["".join(rng.choices(alpha_pieces, k=20)) for _ in range(500)]
    assert [counter.count(model.normalize(text)) for text in texts] == [
        len(model.encode(text)) for text in texts
    ]


def test_empty_input_returns_no_rows(table, model_path):
    assert count_tokens(table([], DOCS_SCHEMA), model_path).collect() == []
