"""Command-line interface for the corpus jobs. See `python -m milepost.llm --help`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from milepost.llm import queries
from milepost.session import build_session
from milepost.sources.sinks import validate_output_paths, write_table

JOBS = (
    queries.repeated_substrings,
    queries.repeated_lines,
    queries.near_duplicate_groups,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.license_notices,
    queries.sampled_encodings,
    queries.predicted_languages,
    queries.pseudonymised_texts,
    queries.benchmark_overlap,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job on a data directory and write the result to `<output>/<job>`."""
    parser = argparse.ArgumentParser(prog="milepost.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("output")
        subparser.set_defaults(job=job)
    options = parser.parse_args(arguments)

    spark = SparkSession.getActiveSession() or build_session(f"milepost {options.name}")
    validate_output_paths(spark, [options.data_dir], options.output, [options.name])
    write_table(options.job(spark, options.data_dir), options.output, options.name)


if __name__ == "__main__":
    main()
