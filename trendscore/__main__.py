"""Run a job from the command line: ``python -m trendscore JOB LOCATION [name=value ...]``."""

import argparse
import inspect
import json
from collections.abc import Sequence

from trendscore.jobs import all_jobs
from trendscore.operators.score import ScoreWindows
from trendscore.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = all_jobs()
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(jobs.items())
    )
    parser = argparse.ArgumentParser(
        prog="trendscore",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "location", help="a folder of <table>.parquet, or catalog:<schema>"
    )
    parser.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="name=value",
        help="a keyword argument of the job",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; by default that of spark-submit",
    )
    args = parser.parse_intermixed_args(argv)

    result_df = jobs[args.job](
        build_session(args.master), args.location, **dict(args.options)
    )
    if args.output:
        result_df.write.format(args.format).option("header", True).save(args.output)
    else:
        result_df.show(truncate=False)


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as JSON or else as a string. ``windows`` takes a JSON object of lengths."""
    name, value = text.split("=", 1)
    try:
        parsed = json.loads(value)
    except json.JSONDecodeError:
        parsed = value
    return name, ScoreWindows(**parsed) if name == "windows" else parsed


if __name__ == "__main__":
    main()
