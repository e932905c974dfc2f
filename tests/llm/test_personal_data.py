"""Tests for PII detection and masking. All addresses and numbers are synthetic or published format examples."""

import random

from pyspark.sql import functions as F

from tallystar.llm.personal_data import CORE_RECOGNIZERS, find_pii, mask_pii
from tests.llm import brute_force
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, with_clashing_columns
from tests.support.results import values

FRAGMENTS = [
    *"aZ_%+-.@() \n019é😀",
    *[
        "@b.c",
        "+1 ",
        "255",
        "256",
        "0001.",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "4111-1111",
        "555-0100",
        "000000",
    ],
]


def detect_spans(table, texts, **options) -> list[list[tuple]]:
    spans_df = find_pii(table(list(enumerate(texts)), DOCS_SCHEMA), **options)
    return [list(map(tuple, spans)) for spans in values(spans_df, "spans", "doc_id")]


def test_core_spans_match_reference_regexes_on_random_fragments(table):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "version 1.2.3.4",
        "order 4111111111111111",
        "1.2.3." + "9" * 30,
    ]
    core_kinds = {recognizer.kind for recognizer in CORE_RECOGNIZERS}
    actual = [
        [span[:3] for span in spans if span[0] in core_kinds]
        for spans in detect_spans(table, texts)
    ]
    assert actual == list(map(brute_force.core_spans, texts))
    assert {span[0] for spans in actual for span in spans} == core_kinds


def test_checksums_validate_matches_and_context_adjusts_scores(table):
    expected = {
        "DE89 3704 0044 0532 0130 00 BIC": [("iban", 0, 27, 80)],
        "IBAN GB82WEST12345698765432": [("iban", 5, 27, 100)],
        "IBAN GB82WEST12345698765431": [],
        "4111111111111112": [],
        "Visa 4111111111111111": [("card", 5, 21, 100)],
        "order 4111111111111111": [("card", 6, 22, 60)],
        "4111 1111 1111 1111 12/30": [("adjoined_card", 0, 19, 50)],
        "serial 4111 1111 1111 1111 12/30": [],
        "Téléphone : 01 99 00 12 34": [("local_phone", 12, 26, 55)],
        "call (202) 555-0100": [("local_phone", 5, 19, 55)],
        "recall 202-555-0100": [],
        "078-05-1120 is the SSN": [("ssn", 0, 11, 60)],
        "SSN 666-05-1120": [],
        "part 078-05-1120": [],
    }
    assert dict(zip(expected, detect_spans(table, expected))) == expected
    assert detect_spans(table, ["part 078-05-1120"], min_score=40) == [
        [("ssn", 5, 16, 40)]
    ]


def test_handles_long_character_runs_and_many_spans(table):
    repeated_emails = "é a@b.co " * 20_000
    actual = detect_spans(
        table,
        [
            "7" * 10**6 + " x 1.2.3.4",
            "a" * 10**6 + " @",
            "a@b" + ".c" * 10**5,
            repeated_emails,
        ],
    )
    assert [[span[:3] for span in spans] for spans in actual] == [
        [("ip", 10**6 + 3, 10**6 + 10)],
        [],
        [("email", 0, 200_003)],
        brute_force.core_spans(repeated_emails),
    ]
    assert values(mask_pii(table([(1, repeated_emails)], DOCS_SCHEMA)), "text") == [
        "é <EMAIL> " * 20_000
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_text(table):
    expected = {text: text for text in EDGE_CASE_TEXTS} | {
        "😀 a@b.co,\ufeff10.0.0.1\ufeff!": "😀 <EMAIL>,\ufeff<IP>\ufeff!",
        "x1.2.3.4y5.6.7.8@host.example end": "<EMAIL> end",
        "+1 202 555 0100@sms.example.": "<PHONE>.",
        "1.2.3.4+1 202 555 0100": "<IP><PHONE>",
    }
    docs = with_clashing_columns(table(list(enumerate(expected)) * 2, DOCS_SCHEMA))
    masked = mask_pii(docs)
    assert (
        masked.columns == docs.columns
        and values(masked, "text") == [*expected.values()] * 2
    )
    assert find_pii(docs).columns == docs.columns


def test_masking_handles_empty_input_and_invalid_utf8_without_udfs_or_shuffle(
    spark, table
):
    assert mask_pii(table([], DOCS_SCHEMA)).collect() == []
    masked = mask_pii(
        spark.range(1).select(F.lit(b"\xff a@b.co").cast("string").alias("text"))
    )
    assert values(masked, "text") == ["\ufffd <EMAIL>"]
    plan = (
        mask_pii(spark.range(9).selectExpr("string(id) AS text"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(name in plan.toString() for name in ("Python", "Arrow", "Exchange"))
