"""Run a corpus job on a directory of Parquet tables."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallystar.llm import jobs
from tallystar.session import build_session
from tallystar.sources.scratch import scratch_scope

JOBS = (
    jobs.document_duplicates,
    jobs.embedding_duplicates,
    jobs.url_verdicts,
    jobs.personal_data_report,
    jobs.nearest_embeddings,
    jobs.document_token_counts,
    jobs.language_model_scores,
    jobs.toxicity_scores,
    jobs.packed_sequences,
    jobs.source_mixture,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tallystar.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, metavar="PATH", help="the folder of input tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="PATH",
            help="a new folder for the result",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    with scratch_scope():
        args.job(
            SparkSession.getActiveSession() or build_session(), args.data
        ).write.parquet(args.output)


if __name__ == "__main__":
    main()
