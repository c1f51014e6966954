"""``python -m tradeprep.llm JOB DATA_DIR``: run a corpus job on a directory of tables."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tradeprep.llm import queries
from tradeprep.operators.scratch import cleanup_scratch
from tradeprep.session import build_session

JOBS = (
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.repeated_string_digests,
    queries.temperature_mix,
    queries.piece_digests,
    queries.token_file_digests,
    queries.archived_pages,
    queries.exact_neighbours,
    queries.approximate_neighbours,
)


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command-line arguments."""
    parser = ArgumentParser(
        prog="python -m tradeprep.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument("data_dir", help="a folder of <table>.parquet")
        subparser.add_argument(
            "--output", help="new folder for the result; without it, rows are shown"
        )
        if "folder" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--folder",
                help="new folder for the files; without it, they are not kept",
            )
        subparser.set_defaults(job=job, folder=None)
    return parser.parse_args(argv)


def run(spark: SparkSession, options: Namespace) -> None:
    """Execute the selected job and write or display its result."""
    result = options.job(
        spark,
        options.data_dir,
        **({"folder": options.folder} if options.folder else {})
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def main() -> None:
    """Run a job in its own Spark session, then clean up its scratch files."""
    options = parse_args()
    spark = build_session()
    try:
        run(spark, options)
    finally:
        cleanup_scratch(spark)
        spark.stop()


if __name__ == "__main__":
    main()
