"""Run a corpus query from the command line: ``python -m kinelake.llm``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from kinelake.llm import queries
from kinelake.runtime import create_session_builder

COMMANDS = (
    queries.archived_pages,
    queries.near_duplicates,
    queries.personal_data_spans,
    queries.quality_scores,
    queries.packed_sequences,
    queries.secret_spans,
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = ArgumentParser(
        prog="python -m kinelake.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="a folder of <table>.parquet"
        )
        subparser.add_argument(
            "--save", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(create_session_builder().getOrCreate(), args.data).write.parquet(
        args.save
    )


if __name__ == "__main__":
    main()
