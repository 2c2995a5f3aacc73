"""Run a corpus query from the command line: ``python -m tickloom.llm QUERY --data FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.cli.options import deliver
from tickloom.llm import queries
from tickloom.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.html_extraction,
        queries.quality_classifier,
        queries.personal_data,
        queries.exact_dedup,
        queries.jaccard_join,
        queries.substring_dedup,
        queries.suffix_dedup,
        queries.document_fingerprints,
        queries.source_mixing,
        queries.sequence_packing,
        queries.periodic_runs,
        queries.embedding_whitening,
        queries.sentence_pieces,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named in ``argv``, using the given Spark session or creating one."""
    parser = argparse.ArgumentParser(
        prog="tickloom.llm", description="Corpus queries on Spark."
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="one of: %(choices)s"
    )
    parser.add_argument("--data", required=True, help="folder with the corpus tables")
    parser.add_argument(
        "--output", help="new Parquet folder to write to, instead of showing some rows"
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that spark-submit or the settings name",
    )
    args = parser.parse_args(argv)
    deliver(
        QUERIES[args.query](spark or build_session(args.master), args.data), args.output
    )


if __name__ == "__main__":
    main()
