"""Integration tests for the built-in corpus jobs and the pipeline, run on the sample tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallystar.llm import jobs, jobs_sql
from tallystar.llm.__main__ import main
from tallystar.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support.results import assert_tables_equal, collect_sorted


@pytest.fixture(scope="module")
def documents(spark, sample_dir):
    return jobs.read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def texts(documents):
    return dict(documents.select("doc_id", "text").collect())


def assert_pieces_match_texts(packed, texts: dict, tokenizer_dir: str) -> None:
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, stop in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(stop - 2048, 0)
            expected.append(
                (doc_id, piece, start, stop - start, zlib.crc32(token_ids[start:stop]))
            )
    assert collect_sorted(
        packed, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            jobs.document_duplicates, jobs_sql.DOCUMENT_DUPLICATES, id="documents"
        ),
        pytest.param(
            jobs.embedding_duplicates, jobs_sql.EMBEDDING_DUPLICATES, id="embeddings"
        ),
        pytest.param(jobs.url_verdicts, jobs_sql.URL_VERDICTS, id="urls"),
        pytest.param(jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS, id="search"),
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as connection:
        for name in jobs.SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert_tables_equal(
            job(spark, sample_dir).toArrow(), connection.sql(statement).to_arrow_table()
        )


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    main(["url_verdicts", "--data", sample_dir, "--output", str(tmp_path / "out")])
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == collect_sorted(
        jobs.url_verdicts(spark, sample_dir)
    )


def test_pii_report_counts_and_hashes_core_spans(spark, sample_dir, texts):
    report = jobs.personal_data_report(spark, sample_dir).collect()
    assert len(report) == len(texts)
    for doc_id, *counts, digest, reported_spans in report:
        spans = brute_force.core_spans(texts[doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(
            ",".join(span_strings).encode()
        ).hexdigest() and set(span_strings) <= set(reported_spans.split(","))


def test_token_counts_are_bounded_by_word_and_byte_counts(
    spark, sample_dir, tokenizer_dir, texts
):
    counts = dict(
        jobs.document_token_counts(spark, sample_dir)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert all(
        len(text.split()) <= counts[doc_id] <= len(text.encode()) + 1
        for doc_id, text in texts.items()
    )


def test_language_model_beats_baseline_on_held_out_documents(spark, sample_dir, texts):
    held_out = jobs.language_model_scores(spark, sample_dir).where("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_toxicity_is_predicted_for_held_out_documents(spark, sample_dir):
    scored = jobs.toxicity_scores(spark, sample_dir).join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = scored.where("held_out").collect()
    assert np.mean([row.predicted for row in held_out if row.toxic]) > 0.5
    assert np.mean([row.predicted for row in held_out if not row.toxic]) < 0.05


def test_mixture_matches_domain_and_language_weights(spark, sample_dir):
    mixed = materialize(jobs.source_mixture(spark, sample_dir))
    for level, weights in [
        ("domain", jobs.DOMAIN_WEIGHTS),
        ("lang", jobs.LANGUAGE_WEIGHTS),
    ]:
        token_counts = dict(mixed.groupBy(level).sum("n_tokens").collect())
        assert {
            name: n / sum(token_counts.values()) for name, n in token_counts.items()
        } == pytest.approx(weights, abs=0.02)


def test_packing_preserves_all_tokens_with_minimal_padding(
    spark, sample_dir, tokenizer_dir, texts
):
    packed = materialize(jobs.packed_sequences(spark, sample_dir))
    assert_pieces_match_texts(packed, texts, tokenizer_dir)
    sequence_count, token_count = packed.agg(
        F.count_distinct("sequence_id"), F.sum("length")
    ).first()
    assert sequence_count < 1.01 * token_count / 2048


def test_each_pipeline_stage_produces_expected_output(
    spark, sample_dir, tokenizer_dir, documents, texts
):
    docs, texts_by_stage = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        assert (
            docs.dtypes == documents.dtypes
            and docs.where("n_chars != length(text)").isEmpty()
        )
        texts_by_stage[name] = dict(docs.select("doc_id", "text").collect())

    predicted_non_toxic = (
        jobs.toxicity_scores(spark, sample_dir).where("predicted = 0").collect()
    )
    assert (
        texts_by_stage["toxicity"]
        == {row.doc_id: texts[row.doc_id] for row in predicted_non_toxic}
        != texts
    )
    labelled_non_toxic = (
        jobs.read_table(spark, sample_dir, "labels").where("toxic = 0").collect()
    )
    assert (
        np.mean(
            [row.doc_id in texts_by_stage["toxicity"] for row in labelled_non_toxic]
        )
        > 0.99
    )
    groups = brute_force.duplicate_groups(texts_by_stage["toxicity"].items(), 5)
    assert texts_by_stage["near_duplicates"] == {
        doc_id: texts[doc_id] for doc_id, *_, is_canonical in groups if is_canonical
    }
    for doc_id, text in texts_by_stage["near_duplicates"].items():
        masked = texts_by_stage["personal_data"][doc_id]
        assert not brute_force.core_spans(masked) and (masked != text) == bool(
            brute_force.core_spans(text)
        )
    assert texts_by_stage["mixing"].items() < texts_by_stage["personal_data"].items()
    assert_pieces_match_texts(
        corpus_pipeline.run(spark, sample_dir), texts_by_stage["mixing"], tokenizer_dir
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, table, sample_dir, tokenizer_dir, name, stage
):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, "the " * 5000, "en", "src1", 20_000),
        *[(50, "the same row", "en", "src1", 12)] * 2,
    ]
    docs = with_clashing_columns(table(rows, jobs.SCHEMAS["documents"]))
    result = stage(spark, docs, sample_dir)
    expected_counts = {
        "near_duplicates": [len(rows) - 2],
        "mixing": range(1, len(rows) + 1),
        "packing": [len(rows) + 2],
    }
    assert len(result.collect()) in expected_counts.get(name, [len(rows)])
    assert (
        name == "packing" or tuple(result.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    )
    assert stage(spark, docs.limit(0), sample_dir).collect() == []
