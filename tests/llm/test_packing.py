import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallystar.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_chunks,
)
from tallystar.llm.token_pieces import tokenize_into_chunks
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
)
from tests.support.results import collect_sorted

RULES = ["residual_norm", "dot_product"]


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_concatenated_chunks_match_full_text_token_ids(
    table, tokenizer_dir, vocabulary
):
    rng = random.Random(0)
    path = f"{tokenizer_dir}/{vocabulary}"
    fragments = [
        *" \n\t\r,.'1aZé😀<\u00a0\u2003\u3000\u1680\x1c",
        " ",
        "the",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 40_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(2000)]
    docs = with_clashing_columns(table(list(enumerate(texts)), DOCS_SCHEMA))
    chunks = collect_sorted(tokenize_into_chunks(docs, path, max_tokens=16, end_id=0))
    tokenizer = Tokenizer.from_file(path)
    for text, (_, doc_chunks) in zip(
        texts, groupby(chunks, key=lambda chunk: chunk[0]), strict=True
    ):
        token_ids = []
        for position, (_, chunk_index, start, length, ids) in enumerate(doc_chunks):
            assert (chunk_index, start, length) == (
                position,
                len(token_ids),
                len(ids) // 4,
            )
            assert length == 16 if position else 1 <= length <= 16
            token_ids += unpack_token_ids(ids)
        assert token_ids == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]


def test_sequence_assignment_depends_on_rule_and_capacity():
    lengths = np.array([6, 7, 3])
    assert pack_best_fit(lengths, SequenceCapacity(10), "residual_norm")[
        0
    ].tolist() == [0, 1, 1]
    assert pack_best_fit(lengths, SequenceCapacity(10), "dot_product")[0].tolist() == [
        0,
        1,
        0,
    ]
    assert pack_best_fit(lengths, SequenceCapacity(10, attention=50), "residual_norm")[
        0
    ].tolist() == [0, 1, 0]
    assert pack_best_fit(lengths, SequenceCapacity(10, documents=1), "residual_norm")[
        0
    ].tolist() == [0, 1, 2]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 12), min_size=1, max_size=60),
    st.integers(1, 6),
    st.sampled_from(RULES),
)
def test_sequences_respect_capacity_and_have_contiguous_offsets(
    lengths, max_documents, rule
):
    lengths = np.array(lengths)
    sequence_ids, offsets = pack_best_fit(
        lengths, SequenceCapacity(20, max_documents, attention=160), rule
    )
    for sequence_id in set(sequence_ids):
        chunk_lengths = lengths[sequence_ids == sequence_id]
        assert (
            chunk_lengths.sum() <= 20
            and len(chunk_lengths) <= max_documents
            and (chunk_lengths**2).sum() <= 160
        )
        assert np.array_equal(
            offsets[sequence_ids == sequence_id],
            np.cumsum(chunk_lengths) - chunk_lengths,
        )


def test_sorted_input_in_multiple_groups_packs_near_lower_bound(table):
    lengths = np.sort(
        np.random.default_rng(1).lognormal(6, 1, 12_000).astype(int).clip(1, 2048)
    ).tolist()
    packed = pack_chunks(
        table([(length,) for length in lengths], "length long"),
        SequenceCapacity(2048),
        group_pieces=3000,
    )
    sequence_lengths = [
        total for _, total in packed.groupBy("sequence_id").sum("length").collect()
    ]
    assert (
        sum(sequence_lengths) == sum(lengths)
        and max(sequence_lengths) <= 2048
        and len(sequence_lengths) < 1.005 * sum(lengths) / 2048
    )


def test_sequences_preserve_token_ids_with_duplicate_rows_and_null_doc_ids(
    table, tokenizer_dir
):
    docs = table(
        [(1, "one two three")] * 3 + [(None, "a " * 20), (2, None)], DOCS_SCHEMA
    )
    chunks = tokenize_into_chunks(
        docs, f"{tokenizer_dir}/byte_bpe_50k.json", max_tokens=8, end_id=0
    )
    packed = pack_chunks(with_clashing_columns(chunks), SequenceCapacity(8))
    assert collect_sorted(packed, *chunks.columns) == collect_sorted(chunks)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for chunk in packed.collect():
        assert unpack_token_ids(sequences[chunk.sequence_id].ids)[chunk.offset :][
            : chunk.length
        ] == unpack_token_ids(chunk.ids)
    assert all(4 * sum(row.lengths) == len(row.ids) <= 32 for row in sequences.values())


def test_empty_input_null_lengths_and_oversized_chunks(table, tokenizer_dir):
    empty_df = tokenize_into_chunks(
        table([], DOCS_SCHEMA),
        f"{tokenizer_dir}/byte_bpe_50k.json",
        max_tokens=8,
        end_id=0,
    )
    assert pack_chunks(empty_df, SequenceCapacity(8)).collect() == []
    assert collect_sorted(
        pack_chunks(table([(None,), (3,)], "length long"), SequenceCapacity(8))
    ) == [(None, 0, 3), (3, 0, 0)]
    with pytest.raises(ValueError, match="outside 0 to 4"):
        pack_chunks(table([(5,)], "length long"), SequenceCapacity(8, attention=24))
