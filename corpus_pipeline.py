"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
returns the schema of the documents table. See each stage's operator for how it handles nulls, empty and very long
texts, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import jobs
from tallystar.llm.mixing import mix_sources
from tallystar.llm.near_duplicates import drop_near_duplicates
from tallystar.llm.packing import pack_chunks
from tallystar.llm.personal_data import mask_pii
from tallystar.llm.toxicity import drop_toxic
from tallystar.llm.words import limit_arrow_batch_size
from tallystar.session import build_session
from tallystar.sources.scratch import condensed, materialize, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`. Null text is scored as empty."""
    with limit_arrow_batch_size(spark):
        model = jobs.train_toxicity_model(spark, sf_dir)
    return drop_toxic(docs.select(*DOCUMENT_COLUMNS), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row with the smallest id.

    Rows with no words or a null id are never treated as duplicates and are always kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and adjust ``n_chars`` by the change in length. Preserves all rows and nulls."""
    masked = mask_pii(
        docs.select(*DOCUMENT_COLUMNS, F.length("text").alias("length_before"))
    )
    length_delta = F.zeroifnull(F.length("text") - F.col("length_before"))
    return masked.withColumn("n_chars", F.col("n_chars") + length_delta).select(
        *DOCUMENT_COLUMNS
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample 80% of the tokens, matching the target weights as closely as that budget allows.

    Sampling is capped at one epoch, so it introduces no duplicates. A null language or source forms its own group,
    and duplicate rows are kept or dropped together.
    """
    mixture = jobs.build_training_mixture(corpus_share=0.8, max_epochs=1)
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), mixture).drop("epoch")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks and pack the chunks into sequences.

    Returns one row per chunk with its checksum, sequence id and offset. Null text is treated as empty.
    """
    with limit_arrow_batch_size(spark):
        packed = pack_chunks(jobs.build_sequence_chunks(docs), jobs.SEQUENCE_CAPACITY)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_private_details),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


@condensed
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each intermediate result as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


@scratch_scope()
def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="the folder with documents and labels",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="a new folder for the packed pieces",
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
