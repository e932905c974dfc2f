"""Predefined corpus jobs. Each takes a Spark session and a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.embedding_duplicates import embedding_duplicate_groups
from tallystar.llm.language_model import score_documents
from tallystar.llm.mixing import MixtureLevel, Mixture, mix_sources
from tallystar.llm.near_duplicates import near_duplicate_groups
from tallystar.llm.packing import SequenceCapacity, pack_chunks
from tallystar.llm.personal_data import CORE_RECOGNIZERS, find_pii
from tallystar.llm.threshold_search import top_inner_products
from tallystar.llm.token_pieces import tokenize_into_chunks
from tallystar.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel, fit_toxicity
from tallystar.llm.unigram_counts import count_tokens
from tallystar.llm.url_filter import glob_rule, apply_url_rules, build_site_rules

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string",
}

SITE_RULES = build_site_rules(
    [
        ("allow", "com", "/"),
        ("block", "example.com", "/en/"),
        ("allow", "www.example.com", "/en/"),
        ("block", "net", "/es/"),
        ("block", "net", "/fr/"),
    ]
)

# Block gambling, adult, pharmacy, spam and advertising hosts, and non-text files. Site rules take precedence.
JUNK_RULES = [
    glob_rule("block", glob)
    for glob in (
        "*casino*/**",
        "*-bets.*/**",
        "adult-*/**",
        "*.adult-*/**",
        "*-pills.*/**",
        "*spam-*/**",
        "ads-*/**",
        "*.ads-*/**",
        "*/**.exe",
        "*/**.zip",
    )
]

# Training mixture. Any source not listed under a domain is treated as web crawl data.
DOMAIN_SOURCES = {
    "books": [f"src{number}" for number in range(10, 16)],
    "encyclopedia": [f"src{number}" for number in range(16, 20)],
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.3, "encyclopedia": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
OTHER_LANGUAGE_WEIGHT = 0.02

SEQUENCE_CAPACITY = SequenceCapacity(tokens=2048)
END_OF_DOCUMENT_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold out of `n_folds` that is held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 2


def estimate_token_count() -> Column:
    """Estimate the token count for budgeting without a tokenizer: the word count plus one end-of-document token."""
    return F.zeroifnull(F.regexp_count("text", F.lit(r"\S+"))).cast("long") + 1


def build_training_mixture(corpus_share: float, max_epochs: int) -> Mixture:
    """Build a mixture with the target domain and language weights, weighting sources equally within each."""
    domain_cases = [
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    levels = [
        MixtureLevel(
            "domain", DOMAIN_WEIGHTS, key=F.coalesce(*domain_cases, F.lit("web"))
        ),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, default=OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return Mixture(
        levels, estimate_token_count(), corpus_share=corpus_share, max_epochs=max_epochs
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on three quarters of the labels in `data_dir`."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(4))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def build_sequence_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of byte-level BPE ids that fit within `SEQUENCE_CAPACITY`."""
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    return tokenize_into_chunks(
        docs,
        tokenizer_path,
        max_tokens=SEQUENCE_CAPACITY.longest_piece,
        end_id=END_OF_DOCUMENT_ID,
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, defined by a Jaccard similarity of at least 0.8 over four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and near-duplicate group at a cosine similarity threshold of 0.9."""
    return embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, then by ``junk_pattern``. Defaults to allow."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), SITE_RULES + JUNK_RULES
    )
    is_site_rule = F.col("rule").isin([rule.name for rule in SITE_RULES])
    site_rule = F.when(is_site_rule, F.col("rule"))
    junk_pattern = F.when(~is_site_rule, F.col("rule"))
    return verdicts.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        junk_pattern.alias("junk_pattern"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the four core kinds for auditing."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ],
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth id, return the top five other vectors by inner product, at a resolution of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using unigram segmentation with a vocabulary of 32,000 scored pieces."""
    model_path = _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), model_path).select(
        "doc_id", "lang", "source", "n_tokens"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus, and with a unigram model."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), learn_from=~held_out(7)
    )
    return scores.select(
        "doc_id",
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, its predicted label, and whether it was held out from training."""
    score = train_toxicity_model(spark, data_dir).score("text")
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out(4).alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training set the size of the corpus that meets the target weights, using each document at most twice."""
    mixture = build_training_mixture(corpus_share=1.0, max_epochs=2)
    sampled_docs = mix_sources(read_table(spark, data_dir, "documents"), mixture)
    domain = mixture.levels[0].key.alias("domain")
    return sampled_docs.select(
        "doc_id",
        "epoch",
        domain,
        "lang",
        "source",
        estimate_token_count().alias("n_tokens"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, replacing each chunk's token ids with a checksum."""
    chunks = build_sequence_chunks(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_CAPACITY
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
