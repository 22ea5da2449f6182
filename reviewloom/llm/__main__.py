"""Write one of the corpus reports as a Parquet table: ``python -m reviewloom.llm REPORT --tables IN --to OUT``."""

import argparse
from collections.abc import Sequence

from reviewloom.llm import queries
from reviewloom.runtime.session import ScratchScope, build_session

REPORTS = (
    queries.secret_spans,
    queries.url_verdicts,
    queries.quality_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages,
    queries.embedding_neighbours,
    queries.source_mix,
    queries.token_file_index,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="reviewloom.llm", description="Corpus preparation on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        command = commands.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        command.set_defaults(report=report)
        command.add_argument(
            "--tables", required=True, help="folder of documents, pages and embeddings"
        )
        command.add_argument("--to", required=True, help="path of the new table")
    args = parser.parse_args(argv)
    spark = build_session()
    with ScratchScope(spark):
        args.report(spark, args.tables).write.parquet(args.to)


if __name__ == "__main__":
    main()
